-- The twenty district codes with the most district-level funding, with the layer name.
WITH src AS (
  SELECT * REPLACE (CASE WHEN District = '`' THEN NULL ELSE District END AS District)
  FROM funding_sheet
), long AS (
  SELECT * FROM src
  UNPIVOT INCLUDE NULLS (amount FOR Fiscal_year IN (FY13, FY14, FY15, FY16, FY17, FY18, FY19, FY20, fy21))
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount <> 0
), per_code AS (
  SELECT KABKOT_ID, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS amount FROM long
  WHERE Granularity = 'District' AND KABKOT_ID IS NOT NULL GROUP BY KABKOT_ID
), top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY amount DESC, KABKOT_ID) AS INTEGER) AS rank FROM per_code
), names AS (
  SELECT KABKOT_ID, min(KABKOT) AS KABKOT FROM district_layer WHERE KABKOT_ID IS NOT NULL GROUP BY KABKOT_ID
)
SELECT t.rank, t.KABKOT_ID, n.KABKOT, t.amount
FROM top t LEFT JOIN names n ON t.KABKOT_ID = n.KABKOT_ID
WHERE t.rank <= 20 ORDER BY t.rank
