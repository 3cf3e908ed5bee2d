-- District features per province name of the district layer.
SELECT PROVINSI, count(*) AS n FROM district_layer GROUP BY PROVINSI
