-- Supplier order fact.
SELECT * FROM {{int_supplier_lead_times}}
