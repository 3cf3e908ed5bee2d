-- Mechanisms whose name, partner or sector takes more than one value across their rows.
SELECT * FROM (
  SELECT IM, count(*) AS n_rows, count(DISTINCT Mechanism_Name) AS n_names,
         count(DISTINCT Partner) AS n_partners, count(DISTINCT Sector) AS n_sectors
  FROM funding_sheet WHERE IM IS NOT NULL GROUP BY IM
) WHERE n_names > 1 OR n_partners > 1 OR n_sectors > 1
