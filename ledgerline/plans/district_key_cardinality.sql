-- Distinct names, codes and name-code pairs of the sheet's named districts.
WITH pairs AS (
  SELECT DISTINCT District, KABKOT_ID FROM funding_sheet WHERE District IS NOT NULL AND District <> '`'
)
SELECT count(DISTINCT District) AS n_names, count(DISTINCT KABKOT_ID) AS n_codes, count(*) AS n_pairs FROM pairs
