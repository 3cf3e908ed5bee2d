-- (Province, code) pairs whose province differs from the district layer's for that code.
SELECT s.Province, s.KABKOT_ID, d.PROVINSI AS layer_province, count(*) AS n
FROM funding_sheet s JOIN district_layer d ON s.KABKOT_ID = d.KABKOT_ID
WHERE s.KABKOT_ID IS NOT NULL AND NOT coalesce(s.Province = d.PROVINSI, false)
GROUP BY s.Province, s.KABKOT_ID, d.PROVINSI
