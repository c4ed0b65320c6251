-- Order fact: every order row with its item totals.
SELECT * FROM {{int_order_totals}}
