-- One row per district feature with its district-level funding and geometry.
WITH src AS (
  SELECT * REPLACE (CASE WHEN District = '`' THEN NULL ELSE District END AS District)
  FROM funding_sheet
), long AS (
  SELECT * FROM src
  UNPIVOT INCLUDE NULLS (amount FOR Fiscal_year IN (FY13, FY14, FY15, FY16, FY17, FY18, FY19, FY20, fy21))
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount <> 0
), per_code AS (
  SELECT KABKOT_ID, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS amount, count(*) AS n_rows, count(DISTINCT IM) AS n_mechanisms
  FROM long WHERE Granularity = 'District' AND KABKOT_ID IS NOT NULL GROUP BY KABKOT_ID
)
SELECT d.OBJECTID, d.KABKOT_ID, d.KABKOT, d.PROVINSI, coalesce(p.amount, 0) AS amount,
       coalesce(p.n_rows, 0) AS n_rows, coalesce(p.n_mechanisms, 0) AS n_mechanisms, d.geometry
FROM district_layer d LEFT JOIN per_code p ON d.KABKOT_ID = p.KABKOT_ID
