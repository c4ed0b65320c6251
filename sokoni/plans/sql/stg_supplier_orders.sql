-- Typed staging of purchase orders.
SELECT supplier_order_id, supplier_id, product_id, ordered_qty, received_qty, timezone('UTC', ordered_at) AS ordered_at,
       timezone('UTC', received_at) AS received_at FROM supplier_orders
