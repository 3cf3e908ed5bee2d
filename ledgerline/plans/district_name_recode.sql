-- For each sheet district name matching no layer name exactly, the layer feature with the
-- least edit distance between normalized names, within the province when it has features.
WITH places AS (
  SELECT DISTINCT Province, District FROM funding_sheet
  WHERE District IS NOT NULL AND District <> '`'
    AND District NOT IN (SELECT KABKOT FROM district_layer WHERE KABKOT IS NOT NULL)
), q AS (
  SELECT Province, District, upper(trim(regexp_replace(Province, '\s+', ' ', 'g'))) AS block,
         upper(trim(regexp_replace(District, '\s+', ' ', 'g'))) AS name FROM places
), c AS (
  SELECT upper(trim(regexp_replace(PROVINSI, '\s+', ' ', 'g'))) AS block,
         upper(trim(regexp_replace(KABKOT, '\s+', ' ', 'g'))) AS cand_name, KABKOT_ID, KABKOT
  FROM district_layer WHERE KABKOT IS NOT NULL
), pairs AS (
  SELECT q.Province, q.District, c.KABKOT_ID, c.KABKOT, levenshtein(q.name, c.cand_name) AS distance, c.cand_name
  FROM q JOIN c ON c.block = q.block OR NOT EXISTS (SELECT 1 FROM c c2 WHERE c2.block = q.block)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Province, District
                               ORDER BY distance, KABKOT_ID NULLS LAST, cand_name) AS rn FROM pairs
)
SELECT Province, District, KABKOT_ID, KABKOT, CAST(distance AS INTEGER) AS distance FROM ranked WHERE rn = 1
