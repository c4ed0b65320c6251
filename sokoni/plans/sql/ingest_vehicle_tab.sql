-- Lines of the Vehicle Log tab under the header's sanitised names, padded with ''.
WITH l AS (SELECT DISTINCT ON (export_id, tab, row_idx) * FROM sheet_rows WHERE tab = 'Vehicle Log'),
h AS (SELECT export_id,
             list_transform(cells, lambda c: regexp_replace(regexp_replace(lower(trim(c)), '[^a-z0-9_]', '_', 'g'),
                                                       '^_+|_+$', '', 'g')) AS names
      FROM l WHERE row_idx = 0)
SELECT l.export_id, l.row_idx,
       coalesce(l.cells[list_position(h.names, 'vehicle_reg')], '') AS vehicle_reg,
       coalesce(l.cells[list_position(h.names, 'description')], '') AS description,
       coalesce(l.cells[list_position(h.names, 'last_service')], '') AS last_service,
       coalesce(l.cells[list_position(h.names, 'cost')], '') AS cost,
       coalesce(l.cells[list_position(h.names, 'remarks')], '') AS remarks
FROM l JOIN h ON l.export_id = h.export_id
WHERE l.row_idx > 0 AND len(list_filter(l.cells, lambda c: regexp_replace(c, '\s', '', 'g') <> '')) > 0
