-- One row per province feature with the funding of rows naming it, and geometry.
WITH src AS (
  SELECT * REPLACE (CASE WHEN District = '`' THEN NULL ELSE District END AS District)
  FROM funding_sheet
), long AS (
  SELECT * FROM src
  UNPIVOT INCLUDE NULLS (amount FOR Fiscal_year IN (FY13, FY14, FY15, FY16, FY17, FY18, FY19, FY20, fy21))
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount <> 0
), per_prov AS (
  SELECT Province, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS amount, count(*) AS n_rows, count(DISTINCT IM) AS n_mechanisms
  FROM long GROUP BY Province
)
SELECT g.OBJECTID, g.PROVINSI, g.Region, coalesce(p.amount, 0) AS amount,
       coalesce(p.n_rows, 0) AS n_rows, coalesce(p.n_mechanisms, 0) AS n_mechanisms, g.geometry
FROM province_layer g LEFT JOIN per_prov p ON g.PROVINSI = p.Province
