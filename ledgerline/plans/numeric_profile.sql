-- Per numeric sheet column: count, mean, seven interpolated quantiles, Gini mean
-- difference and information index, over values that are neither null nor NaN.
WITH cells AS (
  SELECT 'KABKOT_ID' AS "column", CAST("KABKOT_ID" AS DOUBLE) AS x FROM funding_sheet
  UNION ALL SELECT 'TEC' AS "column", CAST("TEC" AS DOUBLE) AS x FROM funding_sheet
  UNION ALL SELECT 'FY13' AS "column", CAST("FY13" AS DOUBLE) AS x FROM funding_sheet
  UNION ALL SELECT 'FY14' AS "column", CAST("FY14" AS DOUBLE) AS x FROM funding_sheet
  UNION ALL SELECT 'FY15' AS "column", CAST("FY15" AS DOUBLE) AS x FROM funding_sheet
  UNION ALL SELECT 'FY16' AS "column", CAST("FY16" AS DOUBLE) AS x FROM funding_sheet
  UNION ALL SELECT 'FY17' AS "column", CAST("FY17" AS DOUBLE) AS x FROM funding_sheet
  UNION ALL SELECT 'FY18' AS "column", CAST("FY18" AS DOUBLE) AS x FROM funding_sheet
  UNION ALL SELECT 'FY19' AS "column", CAST("FY19" AS DOUBLE) AS x FROM funding_sheet
  UNION ALL SELECT 'FY20' AS "column", CAST("FY20" AS DOUBLE) AS x FROM funding_sheet
  UNION ALL SELECT 'fy21' AS "column", CAST("fy21" AS DOUBLE) AS x FROM funding_sheet
  UNION ALL SELECT 'sheet_row' AS "column", CAST("sheet_row" AS DOUBLE) AS x FROM funding_sheet
), v AS (
  SELECT * FROM cells WHERE x IS NOT NULL AND NOT isnan(x)
), ranked AS (
  SELECT "column", x, row_number() OVER (PARTITION BY "column" ORDER BY x) AS k,
         count(*) OVER (PARTITION BY "column") AS cnt
  FROM v
), g AS (
  SELECT "column", count(*) AS n, CAST(sum(CAST(x AS DECIMAL(38,6))) AS DOUBLE) / count(*) AS mean, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.1) AS p10, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.95) AS p95,
         sum(x * (2 * k - cnt - 1)) AS pair_sum
  FROM ranked GROUP BY "column"
), f AS (
  SELECT "column", sum(power(CAST(c AS DOUBLE), 3)) AS f3
  FROM (SELECT "column", x, count(*) AS c FROM v GROUP BY "column", x) GROUP BY "column"
), cols AS (
  SELECT * FROM (VALUES ('KABKOT_ID', 0), ('TEC', 1), ('FY13', 2), ('FY14', 3), ('FY15', 4), ('FY16', 5), ('FY17', 6), ('FY18', 7), ('FY19', 8), ('FY20', 9), ('fy21', 10), ('sheet_row', 11)) AS t("column", ord)
)
SELECT cols."column", coalesce(g.n, 0) AS n, g.mean, g.p05, g.p10, g.p25, g.p50, g.p75, g.p90, g.p95,
       CASE WHEN g.n >= 2 THEN 2 * g.pair_sum / (g.n * (g.n - 1)) END AS gmd,
       CASE WHEN g.n >= 2 THEN (1 - f.f3 / power(CAST(g.n AS DOUBLE), 3)) / (1 - 1 / power(CAST(g.n AS DOUBLE), 2)) END AS info
FROM cols LEFT JOIN g ON cols."column" = g."column" LEFT JOIN f ON cols."column" = f."column"
ORDER BY cols.ord
