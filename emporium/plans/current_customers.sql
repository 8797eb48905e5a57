SELECT * FROM current_customers
