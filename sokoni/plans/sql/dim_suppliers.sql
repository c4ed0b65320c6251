-- Supplier dimension.
SELECT * FROM {{stg_suppliers}}
