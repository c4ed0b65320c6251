-- Staging of the product catalogue.
SELECT product_id, product_name, category, brand, unit_cost, unit_price, supplier_id, perishable_flag FROM products
