-- Long rows of the distinct sheet rows: one per non-empty yearly amount, with level flags, no totals.
WITH src AS (
  SELECT DISTINCT * REPLACE (CASE WHEN District = '`' THEN NULL ELSE District END AS District) FROM funding_sheet
), long AS (
  SELECT * FROM src
  UNPIVOT INCLUDE NULLS (amount FOR Fiscal_year IN (FY13, FY14, FY15, FY16, FY17, FY18, FY19, FY20, fy21))
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount <> 0
)
SELECT IM, amount, TEC, Mechanism_Name, Partner, Sector, Province, District, KABKOT_ID, Granularity, StartDate,
       Activity_Description, source_file, sheet_row, loaded_at, Fiscal_year,
       CAST(Granularity = 'Provincial' AS INTEGER) AS prov,
       CAST(Granularity = 'District' AS INTEGER) AS dist,
       CAST(Granularity = 'Nationwide' AS INTEGER) AS national
FROM long
