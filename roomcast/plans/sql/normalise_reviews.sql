WITH j AS (
  SELECT review_id, property_id, try_cast(payload AS JSON) AS v FROM guest_reviews
), f AS (
  SELECT review_id, property_id,
    coalesce(nullif(v->>'text', ''), nullif(v->>'reviewText', ''), nullif(v->>'review', ''), nullif(v->>'body', '')) AS txt,
    coalesce(nullif(v->>'title', ''), nullif(v->>'reviewTitle', '')) AS title,
    coalesce(
      nullif(coalesce(try_cast(v->>'rating' AS DOUBLE), try_cast(v->'rating'->>'ratingValue' AS DOUBLE), try_cast(v->'rating'->>'value' AS DOUBLE)), 0),
      nullif(coalesce(try_cast(v->>'bubbleRating' AS DOUBLE), try_cast(v->'bubbleRating'->>'ratingValue' AS DOUBLE), try_cast(v->'bubbleRating'->>'value' AS DOUBLE)), 0),
      nullif(coalesce(try_cast(v->>'score' AS DOUBLE), try_cast(v->'score'->>'ratingValue' AS DOUBLE), try_cast(v->'score'->>'value' AS DOUBLE)), 0)) AS rating,
    coalesce(nullif(v->>'publishedDate', ''), nullif(v->>'date', ''), nullif(v->>'reviewDate', ''), nullif(v->>'createdAt', '')) AS ds
  FROM j
), g AS (
  SELECT review_id, property_id,
    timezone('UTC', coalesce(try_strptime(regexp_replace(ds, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z'), try_strptime(regexp_replace(ds, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z')))::TIMESTAMP AS reviewed_at,
    rating, txt,
    trim(CASE WHEN title IS NOT NULL THEN title || '. ' || txt ELSE txt END, ' .') AS review_text
  FROM f
)
SELECT review_id, property_id, reviewed_at, date_trunc('month', reviewed_at)::DATE AS year_month, rating, review_text,
  length(review_text)::INT AS text_len
FROM g WHERE txt IS NOT NULL AND review_text <> '' AND reviewed_at IS NOT NULL
