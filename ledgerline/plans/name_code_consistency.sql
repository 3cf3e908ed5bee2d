-- Name-code pairs whose name has several codes or whose code has several names.
WITH pairs AS (
  SELECT District, KABKOT_ID, count(*) AS n FROM funding_sheet
  WHERE District IS NOT NULL AND District <> '`' AND KABKOT_ID IS NOT NULL
  GROUP BY District, KABKOT_ID
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY District) AS name_codes,
            count(*) OVER (PARTITION BY KABKOT_ID) AS code_names
  FROM pairs
)
SELECT * FROM counted WHERE name_codes > 1 OR code_names > 1
