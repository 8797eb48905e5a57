SELECT CAST(year(b.valid_from) AS INTEGER) AS year, a.customer_state AS from_state,
       b.customer_state AS to_state, count(*) AS moves, count(DISTINCT b.customer_unique_id) AS persons
FROM replay_history a JOIN replay_history b
  ON a.customer_unique_id = b.customer_unique_id AND a.valid_to = b.valid_from
GROUP BY 1, 2, 3
