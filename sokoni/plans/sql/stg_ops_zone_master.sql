-- The cleaned zone master: one row per zone id, the most complete row winning.
WITH t AS (
  SELECT regexp_replace(zone_id, '^\s+|\s+$', '', 'g') AS zone_id, regexp_replace(zone_name, '^\s+|\s+$', '', 'g') AS zn, regexp_replace(county, '^\s+|\s+$', '', 'g') AS ct,
         regexp_replace(dispatch_hub, '^\s+|\s+$', '', 'g') AS dispatch_hub, upper(regexp_replace(active, '^\s+|\s+$', '', 'g')) AS act
  FROM ({{ingest_zone_tab}})),
c AS (
  SELECT zone_id, array_to_string(list_transform(range(1, length(lower(zn)) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(lower(zn), i - 1, 1), '[\pL\pN]') THEN upper(substr(lower(zn), i, 1)) ELSE substr(lower(zn), i, 1) END), '') AS zone_name,
         CASE WHEN lower(ct) IN ('nairobi', 'nbo') THEN 'Nairobi' WHEN lower(ct) IN ('kiambu', 'kbu', 'kia') THEN 'Kiambu'
              ELSE array_to_string(list_transform(range(1, length(lower(ct)) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(lower(ct), i - 1, 1), '[\pL\pN]') THEN upper(substr(lower(ct), i, 1)) ELSE substr(lower(ct), i, 1) END), '') END AS county,
         dispatch_hub,
         CASE WHEN act IN ('Y', 'YES', 'TRUE', '1') THEN true WHEN act = '' THEN NULL ELSE false END AS is_active
  FROM t WHERE zone_id <> '' AND NOT (upper(zone_id) LIKE 'ZONE_ID%'))
SELECT zone_id, zone_name, county, dispatch_hub, is_active FROM (
  SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY
           (zone_name IS NOT NULL)::INT + (county IS NOT NULL)::INT + (dispatch_hub IS NOT NULL)::INT
           + (is_active IS NOT NULL)::INT DESC,
           zone_name ASC NULLS FIRST, county ASC NULLS FIRST, dispatch_hub ASC NULLS FIRST, is_active ASC NULLS FIRST) AS rn
  FROM c) WHERE rn = 1
