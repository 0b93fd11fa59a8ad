-- needs: normalise_reviews
SELECT property_id, year_month, count(*) AS n_reviews, count(rating) AS n_rated,
  round_even(avg(rating) * 1000, 0) / 1000 AS avg_rating, avg(text_len) AS avg_text_len
FROM normalise_reviews GROUP BY ALL
