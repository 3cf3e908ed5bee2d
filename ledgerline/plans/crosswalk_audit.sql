-- Rows per named district and code, with the district layer's attributes by code.
WITH src AS (
  SELECT Province, CASE WHEN District = '`' THEN NULL ELSE District END AS District, KABKOT_ID FROM funding_sheet
), counts AS (
  SELECT Province, District, KABKOT_ID, count(*) AS n FROM src WHERE District IS NOT NULL
  GROUP BY Province, District, KABKOT_ID
)
SELECT c.Province, c.District, c.KABKOT_ID, c.n, d.OBJECTID, d.KABKOT, d.PROVINSI
FROM counts c LEFT JOIN district_layer d ON c.KABKOT_ID IS NOT DISTINCT FROM d.KABKOT_ID
