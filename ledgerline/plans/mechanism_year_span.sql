-- Per mechanism: first and last funded year, funded years and distinct places.
WITH src AS (
  SELECT * REPLACE (CASE WHEN District = '`' THEN NULL ELSE District END AS District)
  FROM funding_sheet
), long AS (
  SELECT * FROM src
  UNPIVOT INCLUDE NULLS (amount FOR Fiscal_year IN (FY13, FY14, FY15, FY16, FY17, FY18, FY19, FY20, fy21))
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount <> 0
), years AS (
  SELECT *, CAST(2000 + CAST(regexp_extract(Fiscal_year, '^[Ff][Yy](\d+)', 1) AS INTEGER) AS INTEGER) AS year FROM long
)
SELECT IM, min(year) AS first_fy, max(year) AS last_fy, count(DISTINCT year) AS n_years,
       count(DISTINCT {'p': Province, 'd': District}) AS n_places
FROM years GROUP BY IM
