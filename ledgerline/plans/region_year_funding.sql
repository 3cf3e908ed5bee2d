-- Funding per region and year label; unmatched provinces under a null region.
WITH src AS (
  SELECT * REPLACE (CASE WHEN District = '`' THEN NULL ELSE District END AS District)
  FROM funding_sheet
), long AS (
  SELECT * FROM src
  UNPIVOT INCLUDE NULLS (amount FOR Fiscal_year IN (FY13, FY14, FY15, FY16, FY17, FY18, FY19, FY20, fy21))
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount <> 0
)
SELECT g.Region, l.Fiscal_year, CAST(sum(CAST(l.amount AS DECIMAL(38,6))) AS DOUBLE) AS amount, count(*) AS n_rows,
       count(*) FILTER (WHERE g.PROVINSI IS NULL) AS n_unmatched_rows
FROM long l LEFT JOIN province_layer g ON l.Province = g.PROVINSI
GROUP BY g.Region, l.Fiscal_year
