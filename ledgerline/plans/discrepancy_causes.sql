-- Per mechanism with a declared total that its amounts miss: the first cause that explains it.
WITH counted AS (
  SELECT *, count(*) AS copies FROM funding_sheet GROUP BY ALL
), cells AS (
  SELECT IM, copies, CASE WHEN isnan(TEC) THEN NULL ELSE TEC END AS tec,
         [CAST(x AS DECIMAL(38,6)) FOR x IN [FY13, FY14, FY15, FY16, FY17, FY18, FY19, FY20, fy21]
          IF x IS NOT NULL AND NOT isnan(x) AND x <> 0] AS amounts
  FROM counted
), rows_once AS (
  SELECT IM, copies, tec, CAST(list_sum(amounts) AS DECIMAL(38,6)) AS total FROM cells WHERE len(amounts) > 0
), per AS (
  SELECT IM, CAST(sum(total * copies) AS DOUBLE) AS total_amt, CAST(sum(total) AS DOUBLE) AS total_once,
         CAST(sum(copies - 1) AS BIGINT) AS n_repeats, min(tec) AS tec_min, max(tec) AS tec_max
  FROM rows_once GROUP BY IM
), judged AS (
  SELECT p.IM, any_value(p.total_amt) AS total_amt, any_value(p.total_once) AS total_once,
         any_value(n_repeats) AS n_repeats, any_value(tec_min) AS tec_min, any_value(tec_max) AS tec_max,
         bool_or(abs(r.tec - p.total_amt) >= 2) AS differs,
         bool_and(abs(r.tec - p.total_once) < 2) AS once,
         bool_and(abs(r.tec - CAST(r.total AS DOUBLE)) < 2) AS own,
         count(DISTINCT r.tec) AS n_tec
  FROM per p JOIN rows_once r ON p.IM IS NOT DISTINCT FROM r.IM GROUP BY p.IM
)
SELECT IM, CASE WHEN once THEN 'repeats' WHEN own THEN 'row_totals' WHEN n_tec > 1 THEN 'varying' ELSE 'other' END AS cause,
       total_amt, total_once, n_repeats, tec_min, tec_max
FROM judged WHERE differs
