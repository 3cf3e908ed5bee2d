-- District-level long rows with district layer attributes and geometry joined by code.
WITH long AS (
  SELECT * FROM (SELECT * REPLACE (CASE WHEN District = '`' THEN NULL ELSE District END AS District) FROM funding_sheet)
  UNPIVOT INCLUDE NULLS (amount FOR Fiscal_year IN (FY13, FY14, FY15, FY16, FY17, FY18, FY19, FY20, fy21))
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount <> 0
), totals AS (
  SELECT IM, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total_amt FROM long GROUP BY IM
), facts AS (
  SELECT l.IM, l.amount, l.TEC, t.total_amt,
         CAST(abs(l.TEC - t.total_amt) < 2 AS INTEGER) AS TEC_diff,
         l.Mechanism_Name, l.Partner, l.Sector, l.Province, l.District, l.KABKOT_ID, l.Granularity,
         l.StartDate, l.Activity_Description, l.source_file, l.sheet_row, l.loaded_at, l.Fiscal_year,
         CAST(l.Granularity = 'Provincial' AS INTEGER) AS prov,
         CAST(l.Granularity = 'District' AS INTEGER) AS dist,
         CAST(l.Granularity = 'Nationwide' AS INTEGER) AS national
  FROM long l JOIN totals t ON l.IM IS NOT DISTINCT FROM t.IM
  WHERE l.Granularity = 'District'
)
SELECT f.*, d.OBJECTID, d.KABKOT, d.PROVINSI, d.geometry
FROM facts f LEFT JOIN district_layer d ON f.KABKOT_ID IS NOT DISTINCT FROM d.KABKOT_ID
