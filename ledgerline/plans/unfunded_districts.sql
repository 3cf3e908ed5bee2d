-- District features with a code that no sheet row carries.
SELECT OBJECTID, KABKOT_ID, KABKOT, PROVINSI FROM district_layer d
WHERE KABKOT_ID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM funding_sheet s WHERE s.KABKOT_ID = d.KABKOT_ID)
