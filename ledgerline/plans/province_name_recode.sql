-- For each named sheet province matching no province feature exactly, the feature with the
-- least edit distance between normalized names; ties to the smaller feature id.
WITH q AS (
  SELECT DISTINCT Province FROM funding_sheet
  WHERE Province IS NOT NULL AND Province <> 'NATIONWIDE'
    AND Province NOT IN (SELECT PROVINSI FROM province_layer WHERE PROVINSI IS NOT NULL)
), pairs AS (
  SELECT q.Province, p.OBJECTID, p.PROVINSI, p.Region,
         levenshtein(upper(trim(regexp_replace(q.Province, '\s+', ' ', 'g'))),
                     upper(trim(regexp_replace(p.PROVINSI, '\s+', ' ', 'g')))) AS distance,
         upper(trim(regexp_replace(p.PROVINSI, '\s+', ' ', 'g'))) AS cand_name
  FROM q CROSS JOIN province_layer p WHERE p.PROVINSI IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Province ORDER BY distance, OBJECTID NULLS LAST, cand_name) AS rn FROM pairs
)
SELECT Province, OBJECTID, PROVINSI, Region, CAST(distance AS INTEGER) AS distance FROM ranked WHERE rn = 1
