-- Legacy district-level amounts summed per province and district name.
WITH long AS (
  SELECT * FROM (SELECT * FROM funding_sheet WHERE IM IS NOT NULL)
  UNPIVOT INCLUDE NULLS (amount FOR Fiscal_year IN (FY13, FY14, FY15, FY16, FY17, FY18, FY19, FY20, fy21))
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount <> 0
)
SELECT Province, District, coalesce(CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE), 0) AS n
FROM long WHERE Granularity = 'District' GROUP BY Province, District
