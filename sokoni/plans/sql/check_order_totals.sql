-- Orders whose item subtotal differs from the summed line totals by more than a cent.
WITH f AS ({{fct_orders}}), li AS (SELECT order_id, sum(line_total)::DECIMAL(38,2) AS summed_line_total
                                   FROM {{fct_order_items}} GROUP BY order_id)
SELECT f.order_id, f.items_subtotal, li.summed_line_total FROM f JOIN li ON f.order_id = li.order_id
WHERE abs(f.items_subtotal - li.summed_line_total) > 0.01
