-- Per mechanism: long rows, summed total, declared range, agreement counts and status.
WITH src AS (
  SELECT * REPLACE (CASE WHEN District = '`' THEN NULL ELSE District END AS District)
  FROM funding_sheet
), long AS (
  SELECT * FROM src
  UNPIVOT INCLUDE NULLS (amount FOR Fiscal_year IN (FY13, FY14, FY15, FY16, FY17, FY18, FY19, FY20, fy21))
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount <> 0
), totals AS (
  SELECT IM, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total_amt FROM long GROUP BY IM
), flagged AS (
  SELECT l.IM, l.TEC, t.total_amt, CAST(abs(l.TEC - t.total_amt) < 2 AS INTEGER) AS TEC_diff
  FROM long l JOIN totals t ON l.IM IS NOT DISTINCT FROM t.IM
), per AS (
  SELECT IM, count(*) AS n_rows, max(total_amt) AS total_amt, min(TEC) AS tec_min, max(TEC) AS tec_max,
         count(*) FILTER (WHERE TEC_diff = 1) AS n_agree,
         count(*) FILTER (WHERE TEC_diff = 0) AS n_differ,
         count(*) FILTER (WHERE TEC_diff IS NULL) AS n_unknown
  FROM flagged GROUP BY IM
)
SELECT *, CASE WHEN n_differ = 0 AND n_agree > 0 THEN 'agrees'
               WHEN n_agree = 0 AND n_differ > 0 THEN 'differs'
               WHEN n_agree = 0 AND n_differ = 0 THEN 'unknown'
               ELSE 'mixed' END AS status
FROM per
