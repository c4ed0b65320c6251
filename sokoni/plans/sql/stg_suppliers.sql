-- Staging of suppliers.
SELECT supplier_id, supplier_name, lead_time_days, payment_terms, country FROM suppliers
