-- Sheet names of the legacy long table that pair with no legacy feature by name.
WITH long AS (
  SELECT * FROM (SELECT * FROM funding_sheet WHERE IM IS NOT NULL)
  UNPIVOT INCLUDE NULLS (amount FOR Fiscal_year IN (FY13, FY14, FY15, FY16, FY17, FY18, FY19, FY20, fy21))
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount <> 0
), places AS (SELECT DISTINCT District, Province FROM long),
review AS (
  SELECT coalesce(p.District, g.KABKOT) AS District, p.Province, g.PROVNO
  FROM places p FULL OUTER JOIN legacy_district_layer g ON p.District IS NOT DISTINCT FROM g.KABKOT
)
SELECT District, Province, PROVNO FROM review WHERE PROVNO IS NULL AND District IS NOT NULL
ORDER BY Province DESC NULLS LAST, District DESC NULLS LAST
