-- Customer dimension: the staged customer rows.
SELECT * FROM {{stg_customers}}
