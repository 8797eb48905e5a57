WITH m AS (SELECT DISTINCT customer_unique_id, date_trunc('month', purchased_at) AS mo FROM person_orders),
c AS (SELECT customer_unique_id, min(mo) AS cohort FROM m GROUP BY 1),
sizes AS (SELECT strftime(cohort, '%Y-%m') AS cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
cells AS (SELECT strftime(c.cohort, '%Y-%m') AS cohort_month,
                 CAST(datediff('month', c.cohort, m.mo) AS INTEGER) AS months_since, count(*) AS buyers
          FROM m JOIN c USING (customer_unique_id) GROUP BY 1, 2)
SELECT cells.cohort_month, months_since, buyers, cohort_size, CAST(buyers AS DOUBLE) / cohort_size AS retention
FROM cells JOIN sizes ON cells.cohort_month = sizes.cohort_month
