-- Names and codes linked by sheet rows or layer features, as connected clusters
-- labelled by their least code.
WITH RECURSIVE edges AS (
  SELECT DISTINCT District AS name, KABKOT_ID AS code FROM funding_sheet
  WHERE District IS NOT NULL AND District <> '`' AND KABKOT_ID IS NOT NULL
  UNION
  SELECT KABKOT, KABKOT_ID FROM district_layer WHERE KABKOT IS NOT NULL AND KABKOT_ID IS NOT NULL
), linked AS (
  SELECT DISTINCT a.code AS a, b.code AS b FROM edges a JOIN edges b ON a.name = b.name
), reach(a, b) AS (
  SELECT a, b FROM linked
  UNION
  SELECT r.a, l.b FROM reach r JOIN linked l ON l.a = r.b
), code_cluster AS (
  SELECT a AS code, min(b) AS cluster FROM reach GROUP BY a
), nodes AS (
  SELECT 'code' AS node_type, CAST(NULL AS VARCHAR) AS name, code, cluster FROM code_cluster
  UNION ALL
  SELECT DISTINCT 'name', e.name, CAST(NULL AS BIGINT), min(c.cluster) OVER (PARTITION BY e.name)
  FROM edges e JOIN code_cluster c ON e.code = c.code
)
SELECT node_type, name, code, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM nodes
