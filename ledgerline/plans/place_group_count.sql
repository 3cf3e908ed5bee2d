-- Distinct (Province, District) pairs among rows with a mechanism, nulls included.
SELECT count(*) AS n_groups FROM (SELECT DISTINCT Province, District FROM funding_sheet WHERE IM IS NOT NULL)
