-- Districts added, removed, renamed or unchanged between the legacy and current layers.
WITH legacy AS (
  SELECT TRY_CAST(trim(KODE2010) AS BIGINT) AS code, KABKOT AS legacy_name FROM legacy_district_layer
  WHERE TRY_CAST(trim(KODE2010) AS BIGINT) IS NOT NULL
), cur AS (
  SELECT KABKOT_ID AS code, KABKOT AS current_name FROM district_layer WHERE KABKOT_ID IS NOT NULL
)
SELECT coalesce(l.code, c.code) AS KABKOT_ID, l.legacy_name, c.current_name,
       CASE WHEN l.code IS NULL THEN 'added' WHEN c.code IS NULL THEN 'removed'
            WHEN l.legacy_name IS NOT DISTINCT FROM c.current_name THEN 'same' ELSE 'renamed' END AS status
FROM legacy l FULL OUTER JOIN cur c ON l.code = c.code
