-- Delivery fact.
SELECT * FROM {{int_delivery_times}}
