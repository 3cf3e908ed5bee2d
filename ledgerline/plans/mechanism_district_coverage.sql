-- Per mechanism: districts reached at district level, named provinces, nationwide reach.
WITH src AS (
  SELECT * REPLACE (CASE WHEN District = '`' THEN NULL ELSE District END AS District)
  FROM funding_sheet
), long AS (
  SELECT * FROM src
  UNPIVOT INCLUDE NULLS (amount FOR Fiscal_year IN (FY13, FY14, FY15, FY16, FY17, FY18, FY19, FY20, fy21))
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount <> 0
)
SELECT IM,
       count(DISTINCT CASE WHEN Granularity = 'District' THEN KABKOT_ID END) AS n_districts,
       count(DISTINCT CASE WHEN Province <> 'NATIONWIDE' THEN Province END) AS n_provinces,
       bool_or(coalesce(Granularity = 'Nationwide', false)) AS nationwide
FROM long WHERE IM IS NOT NULL GROUP BY IM
