-- Backfilling a range of a table built from the same exports gives fct_orders.
SELECT * FROM {{fct_orders}}
