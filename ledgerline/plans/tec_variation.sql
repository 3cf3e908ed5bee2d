-- Mechanisms whose declared total takes more than one value across their rows.
SELECT * FROM (
  SELECT IM, count(*) AS n_rows, count(*) FILTER (WHERE TEC IS NULL) AS n_tec_null,
         count(DISTINCT TEC) AS n_distinct_tec, min(TEC) AS tec_min, max(TEC) AS tec_max
  FROM funding_sheet WHERE IM IS NOT NULL GROUP BY IM
) WHERE n_distinct_tec > 1
