-- needs: normalise_reviews
SELECT property_id, count(*) AS n_reviews, min(reviewed_at) AS first_review, max(reviewed_at) AS last_review,
  round_even(avg(rating) * 100, 0) / 100 AS avg_rating
FROM normalise_reviews GROUP BY property_id
