-- Per mechanism over the distinct sheet rows: rows, exact sum of present year values,
-- declared-total range and whether both extremes agree with the sum.
WITH src AS (SELECT DISTINCT * FROM funding_sheet WHERE IM IS NOT NULL),
per AS (
  SELECT IM, count(*) AS n_rows, CAST(sum(CASE WHEN FY13 IS NULL OR isnan(FY13) THEN CAST(0 AS DECIMAL(38,6)) ELSE CAST(FY13 AS DECIMAL(38,6)) END + CASE WHEN FY14 IS NULL OR isnan(FY14) THEN CAST(0 AS DECIMAL(38,6)) ELSE CAST(FY14 AS DECIMAL(38,6)) END + CASE WHEN FY15 IS NULL OR isnan(FY15) THEN CAST(0 AS DECIMAL(38,6)) ELSE CAST(FY15 AS DECIMAL(38,6)) END + CASE WHEN FY16 IS NULL OR isnan(FY16) THEN CAST(0 AS DECIMAL(38,6)) ELSE CAST(FY16 AS DECIMAL(38,6)) END + CASE WHEN FY17 IS NULL OR isnan(FY17) THEN CAST(0 AS DECIMAL(38,6)) ELSE CAST(FY17 AS DECIMAL(38,6)) END + CASE WHEN FY18 IS NULL OR isnan(FY18) THEN CAST(0 AS DECIMAL(38,6)) ELSE CAST(FY18 AS DECIMAL(38,6)) END + CASE WHEN FY19 IS NULL OR isnan(FY19) THEN CAST(0 AS DECIMAL(38,6)) ELSE CAST(FY19 AS DECIMAL(38,6)) END + CASE WHEN FY20 IS NULL OR isnan(FY20) THEN CAST(0 AS DECIMAL(38,6)) ELSE CAST(FY20 AS DECIMAL(38,6)) END + CASE WHEN fy21 IS NULL OR isnan(fy21) THEN CAST(0 AS DECIMAL(38,6)) ELSE CAST(fy21 AS DECIMAL(38,6)) END) AS DOUBLE) AS total_amt,
         min(TEC) AS tec_min, max(TEC) AS tec_max
  FROM src GROUP BY IM
)
SELECT *, abs(tec_min - total_amt) < 2 AND abs(tec_max - total_amt) < 2 AS agrees FROM per
