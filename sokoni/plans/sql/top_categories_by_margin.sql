-- Categories ranked by mean margin.
SELECT category, avg_margin FROM {{ai_products_summary}} ORDER BY avg_margin DESC NULLS LAST, category ASC
