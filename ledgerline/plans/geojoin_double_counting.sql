-- District funding per place whose name several legacy features share, and what the join by name makes of it.
WITH long AS (
  SELECT * FROM (SELECT * FROM funding_sheet WHERE IM IS NOT NULL AND Granularity = 'District')
  UNPIVOT INCLUDE NULLS (amount FOR Fiscal_year IN (FY13, FY14, FY15, FY16, FY17, FY18, FY19, FY20, fy21))
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount <> 0
), sums AS (
  SELECT Province, District, sum(CAST(amount AS DECIMAL(38,6))) AS amount FROM long GROUP BY Province, District
), places AS (
  SELECT s.*, (SELECT count(*) FROM legacy_district_layer l WHERE l.KABKOT = s.District) AS n_features,
         (SELECT count(*) FROM legacy_district_layer l WHERE l.KABKOT = s.District AND l.PROVINSI = s.Province) AS n_same
  FROM sums s
)
SELECT Province, District, n_features, n_same AS n_same_province, CAST(amount AS DOUBLE) AS amount,
       CAST(amount * n_features AS DOUBLE) AS joined_amount, CAST(amount * (n_features - 1) AS DOUBLE) AS excess
FROM places WHERE n_features > 1
