SELECT * FROM fct_payments
