SELECT CASE WHEN delivery_delay_days <= -8 THEN 'early_8_plus'
            WHEN delivery_delay_days <= -1 THEN 'early_1_7'
            WHEN delivery_delay_days = 0 THEN 'on_day'
            WHEN delivery_delay_days <= 3 THEN 'late_1_3'
            WHEN delivery_delay_days <= 10 THEN 'late_4_10'
            ELSE 'late_11_plus' END AS delay_bucket,
       count(*) AS orders, avg(CAST(review_score AS DOUBLE)) AS avg_review_score,
       avg(CASE WHEN review_score < 3 THEN 1.0 ELSE 0.0 END) AS low_score_share
FROM one_order WHERE review_score IS NOT NULL AND delivery_delay_days IS NOT NULL GROUP BY 1
