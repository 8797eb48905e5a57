WITH rated AS (
    SELECT row_number() OVER () AS id, lower(review_message) AS message, review_score < 3 AS low
    FROM (SELECT DISTINCT * FROM stg_order_reviews) WHERE review_score IS NOT NULL AND review_message IS NOT NULL
),
words AS (SELECT DISTINCT id, low, unnest(regexp_extract_all(message, '\p{L}[\p{L}\p{M}]*')) AS word FROM rated)
SELECT word, count(*) AS reviews, count(*) FILTER (WHERE low) AS low_reviews, avg(low::INT) AS low_share,
       avg(low::INT) / nullif((SELECT avg(low::INT) FROM rated), 0) AS lift
FROM words GROUP BY word
