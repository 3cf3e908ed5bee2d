-- Mechanisms whose long rows disagree with their declared total:
-- mean declared total, mean summed total and their gap, largest gap first.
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
)
SELECT IM, CAST(sum(CAST(TEC AS DECIMAL(38,6))) AS DOUBLE) / count(TEC) AS TEC,
       CAST(sum(CAST(total_amt AS DECIMAL(38,6))) AS DOUBLE) / count(total_amt) AS FY_amount,
       CAST(sum(CAST(TEC AS DECIMAL(38,6))) AS DOUBLE) / count(TEC)
         - CAST(sum(CAST(total_amt AS DECIMAL(38,6))) AS DOUBLE) / count(total_amt) AS diff
FROM flagged WHERE TEC_diff = 0
GROUP BY IM
ORDER BY diff DESC
