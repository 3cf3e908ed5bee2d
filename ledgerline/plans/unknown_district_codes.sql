-- Codes of named sheet districts that no district feature has, with row counts.
SELECT KABKOT_ID, count(*) AS n_rows FROM funding_sheet s
WHERE District IS NOT NULL AND District <> '`'
  AND NOT EXISTS (SELECT 1 FROM district_layer d WHERE d.KABKOT_ID IS NOT DISTINCT FROM s.KABKOT_ID)
GROUP BY KABKOT_ID
