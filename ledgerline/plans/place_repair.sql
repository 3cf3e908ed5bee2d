WITH sheet AS (
  SELECT source_file, sheet_row, loaded_at, Province, District, KABKOT_ID, Granularity,
         NULLIF(District, '`') AS named,
         upper(trim(regexp_replace(NULLIF(District, '`'), '\s+', ' ', 'g'))) AS district_key,
         upper(trim(regexp_replace(Province, '\s+', ' ', 'g'))) AS province_key,
         upper(trim(regexp_replace(Granularity, '\s+', ' ', 'g'))) AS level_key
  FROM (SELECT DISTINCT ON (source_file, sheet_row, loaded_at) * FROM funding_sheet)
), layer AS (
  SELECT KABKOT, PROVINSI, KABKOT_ID,
         upper(trim(regexp_replace(KABKOT, '\s+', ' ', 'g'))) AS district_key,
         upper(trim(regexp_replace(PROVINSI, '\s+', ' ', 'g'))) AS province_key
  FROM district_layer
), by_code AS (
  SELECT KABKOT_ID AS code, any_value(KABKOT) AS KABKOT, any_value(PROVINSI) AS PROVINSI
  FROM layer WHERE KABKOT_ID IS NOT NULL GROUP BY KABKOT_ID HAVING count(*) = 1
), by_name AS (
  SELECT district_key, province_key, any_value(KABKOT) AS KABKOT, any_value(PROVINSI) AS PROVINSI,
         any_value(KABKOT_ID) AS code
  FROM layer WHERE KABKOT_ID IS NOT NULL GROUP BY ALL HAVING count(*) = 1
), spelling AS (
  SELECT province_key, min(PROVINSI) AS spelled FROM layer GROUP BY province_key
), repaired AS (
  SELECT s.*,
         CASE WHEN c.code IS NOT NULL THEN coalesce(c.PROVINSI, s.Province)
              WHEN n.code IS NOT NULL THEN n.PROVINSI
              ELSE coalesce(p.spelled, s.Province) END AS new_province,
         CASE WHEN c.code IS NOT NULL THEN coalesce(c.KABKOT, s.named)
              ELSE coalesce(n.KABKOT, s.named) END AS new_district,
         coalesce(c.code, n.code, s.KABKOT_ID) AS new_code,
         CASE level_key WHEN 'DISTRICT' THEN 'District' WHEN 'PROVINCIAL' THEN 'Provincial'
                        WHEN 'NATIONWIDE' THEN 'Nationwide' ELSE Granularity END AS new_level
  FROM sheet s
  LEFT JOIN by_code c ON s.KABKOT_ID = c.code
  LEFT JOIN by_name n ON s.district_key = n.district_key AND s.province_key = n.province_key
  LEFT JOIN spelling p ON s.province_key = p.province_key
), changes AS (
  SELECT source_file, sheet_row, loaded_at, 'Province' AS "column", Province AS old_value, new_province AS new_value
  FROM repaired
  UNION ALL SELECT source_file, sheet_row, loaded_at, 'District', District, new_district FROM repaired
  UNION ALL SELECT source_file, sheet_row, loaded_at, 'KABKOT_ID', KABKOT_ID::BIGINT::VARCHAR, new_code::BIGINT::VARCHAR
  FROM repaired
  UNION ALL SELECT source_file, sheet_row, loaded_at, 'Granularity', Granularity, new_level FROM repaired
)
SELECT * FROM changes WHERE old_value IS DISTINCT FROM new_value
