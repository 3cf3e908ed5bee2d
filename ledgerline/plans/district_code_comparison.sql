-- District codes on one side only: the sheet's named districts against the district layer.
WITH x AS (SELECT DISTINCT KABKOT_ID AS v FROM funding_sheet WHERE District IS NOT NULL AND District <> '`'),
y AS (SELECT DISTINCT KABKOT_ID AS v FROM district_layer),
c AS (
  SELECT (SELECT count(*) FROM x WHERE NOT EXISTS (SELECT 1 FROM y WHERE y.v IS NOT DISTINCT FROM x.v)) AS only_in_x,
         (SELECT count(*) FROM y WHERE NOT EXISTS (SELECT 1 FROM x WHERE x.v IS NOT DISTINCT FROM y.v)) AS only_in_y
)
SELECT only_in_x, only_in_y, only_in_x = 0 AND only_in_y = 0 AS identical FROM c
