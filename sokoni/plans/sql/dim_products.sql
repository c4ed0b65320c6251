-- Product dimension with the supplier's name.
WITH s AS (SELECT supplier_id, min(supplier_name) AS supplier_name FROM suppliers GROUP BY supplier_id)
SELECT p.product_id, p.product_name, p.category, p.brand, p.unit_cost, p.unit_price, p.perishable_flag,
       p.supplier_id, s.supplier_name
FROM products p LEFT JOIN s ON p.supplier_id = s.supplier_id
