-- Per sheet column: type, position, present, missing (null or NaN) and distinct counts.
SELECT 'IM' AS "column", 'string' AS type, 1 AS position,
       count(*) FILTER (WHERE NOT ("IM" IS NULL)) AS n_present, count(*) FILTER (WHERE "IM" IS NULL) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("IM" IS NULL) THEN "IM" END) AS n_distinct FROM funding_sheet
UNION ALL
SELECT 'Mechanism_Name' AS "column", 'string' AS type, 2 AS position,
       count(*) FILTER (WHERE NOT ("Mechanism_Name" IS NULL)) AS n_present, count(*) FILTER (WHERE "Mechanism_Name" IS NULL) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("Mechanism_Name" IS NULL) THEN "Mechanism_Name" END) AS n_distinct FROM funding_sheet
UNION ALL
SELECT 'Partner' AS "column", 'string' AS type, 3 AS position,
       count(*) FILTER (WHERE NOT ("Partner" IS NULL)) AS n_present, count(*) FILTER (WHERE "Partner" IS NULL) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("Partner" IS NULL) THEN "Partner" END) AS n_distinct FROM funding_sheet
UNION ALL
SELECT 'Sector' AS "column", 'string' AS type, 4 AS position,
       count(*) FILTER (WHERE NOT ("Sector" IS NULL)) AS n_present, count(*) FILTER (WHERE "Sector" IS NULL) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("Sector" IS NULL) THEN "Sector" END) AS n_distinct FROM funding_sheet
UNION ALL
SELECT 'Province' AS "column", 'string' AS type, 5 AS position,
       count(*) FILTER (WHERE NOT ("Province" IS NULL)) AS n_present, count(*) FILTER (WHERE "Province" IS NULL) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("Province" IS NULL) THEN "Province" END) AS n_distinct FROM funding_sheet
UNION ALL
SELECT 'District' AS "column", 'string' AS type, 6 AS position,
       count(*) FILTER (WHERE NOT ("District" IS NULL)) AS n_present, count(*) FILTER (WHERE "District" IS NULL) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("District" IS NULL) THEN "District" END) AS n_distinct FROM funding_sheet
UNION ALL
SELECT 'KABKOT_ID' AS "column", 'bigint' AS type, 7 AS position,
       count(*) FILTER (WHERE NOT ("KABKOT_ID" IS NULL)) AS n_present, count(*) FILTER (WHERE "KABKOT_ID" IS NULL) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("KABKOT_ID" IS NULL) THEN "KABKOT_ID" END) AS n_distinct FROM funding_sheet
UNION ALL
SELECT 'Granularity' AS "column", 'string' AS type, 8 AS position,
       count(*) FILTER (WHERE NOT ("Granularity" IS NULL)) AS n_present, count(*) FILTER (WHERE "Granularity" IS NULL) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("Granularity" IS NULL) THEN "Granularity" END) AS n_distinct FROM funding_sheet
UNION ALL
SELECT 'TEC' AS "column", 'double' AS type, 9 AS position,
       count(*) FILTER (WHERE NOT ("TEC" IS NULL OR isnan("TEC"))) AS n_present, count(*) FILTER (WHERE "TEC" IS NULL OR isnan("TEC")) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("TEC" IS NULL OR isnan("TEC")) THEN "TEC" END) AS n_distinct FROM funding_sheet
UNION ALL
SELECT 'StartDate' AS "column", 'timestamp_ntz' AS type, 10 AS position,
       count(*) FILTER (WHERE NOT ("StartDate" IS NULL)) AS n_present, count(*) FILTER (WHERE "StartDate" IS NULL) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("StartDate" IS NULL) THEN "StartDate" END) AS n_distinct FROM funding_sheet
UNION ALL
SELECT 'FY13' AS "column", 'double' AS type, 11 AS position,
       count(*) FILTER (WHERE NOT ("FY13" IS NULL OR isnan("FY13"))) AS n_present, count(*) FILTER (WHERE "FY13" IS NULL OR isnan("FY13")) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("FY13" IS NULL OR isnan("FY13")) THEN "FY13" END) AS n_distinct FROM funding_sheet
UNION ALL
SELECT 'FY14' AS "column", 'double' AS type, 12 AS position,
       count(*) FILTER (WHERE NOT ("FY14" IS NULL OR isnan("FY14"))) AS n_present, count(*) FILTER (WHERE "FY14" IS NULL OR isnan("FY14")) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("FY14" IS NULL OR isnan("FY14")) THEN "FY14" END) AS n_distinct FROM funding_sheet
UNION ALL
SELECT 'FY15' AS "column", 'double' AS type, 13 AS position,
       count(*) FILTER (WHERE NOT ("FY15" IS NULL OR isnan("FY15"))) AS n_present, count(*) FILTER (WHERE "FY15" IS NULL OR isnan("FY15")) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("FY15" IS NULL OR isnan("FY15")) THEN "FY15" END) AS n_distinct FROM funding_sheet
UNION ALL
SELECT 'FY16' AS "column", 'double' AS type, 14 AS position,
       count(*) FILTER (WHERE NOT ("FY16" IS NULL OR isnan("FY16"))) AS n_present, count(*) FILTER (WHERE "FY16" IS NULL OR isnan("FY16")) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("FY16" IS NULL OR isnan("FY16")) THEN "FY16" END) AS n_distinct FROM funding_sheet
UNION ALL
SELECT 'FY17' AS "column", 'double' AS type, 15 AS position,
       count(*) FILTER (WHERE NOT ("FY17" IS NULL OR isnan("FY17"))) AS n_present, count(*) FILTER (WHERE "FY17" IS NULL OR isnan("FY17")) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("FY17" IS NULL OR isnan("FY17")) THEN "FY17" END) AS n_distinct FROM funding_sheet
UNION ALL
SELECT 'FY18' AS "column", 'double' AS type, 16 AS position,
       count(*) FILTER (WHERE NOT ("FY18" IS NULL OR isnan("FY18"))) AS n_present, count(*) FILTER (WHERE "FY18" IS NULL OR isnan("FY18")) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("FY18" IS NULL OR isnan("FY18")) THEN "FY18" END) AS n_distinct FROM funding_sheet
UNION ALL
SELECT 'FY19' AS "column", 'double' AS type, 17 AS position,
       count(*) FILTER (WHERE NOT ("FY19" IS NULL OR isnan("FY19"))) AS n_present, count(*) FILTER (WHERE "FY19" IS NULL OR isnan("FY19")) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("FY19" IS NULL OR isnan("FY19")) THEN "FY19" END) AS n_distinct FROM funding_sheet
UNION ALL
SELECT 'FY20' AS "column", 'double' AS type, 18 AS position,
       count(*) FILTER (WHERE NOT ("FY20" IS NULL OR isnan("FY20"))) AS n_present, count(*) FILTER (WHERE "FY20" IS NULL OR isnan("FY20")) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("FY20" IS NULL OR isnan("FY20")) THEN "FY20" END) AS n_distinct FROM funding_sheet
UNION ALL
SELECT 'fy21' AS "column", 'double' AS type, 19 AS position,
       count(*) FILTER (WHERE NOT ("fy21" IS NULL OR isnan("fy21"))) AS n_present, count(*) FILTER (WHERE "fy21" IS NULL OR isnan("fy21")) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("fy21" IS NULL OR isnan("fy21")) THEN "fy21" END) AS n_distinct FROM funding_sheet
UNION ALL
SELECT 'Activity_Description' AS "column", 'string' AS type, 20 AS position,
       count(*) FILTER (WHERE NOT ("Activity_Description" IS NULL)) AS n_present, count(*) FILTER (WHERE "Activity_Description" IS NULL) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("Activity_Description" IS NULL) THEN "Activity_Description" END) AS n_distinct FROM funding_sheet
UNION ALL
SELECT 'source_file' AS "column", 'string' AS type, 21 AS position,
       count(*) FILTER (WHERE NOT ("source_file" IS NULL)) AS n_present, count(*) FILTER (WHERE "source_file" IS NULL) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("source_file" IS NULL) THEN "source_file" END) AS n_distinct FROM funding_sheet
UNION ALL
SELECT 'sheet_row' AS "column", 'bigint' AS type, 22 AS position,
       count(*) FILTER (WHERE NOT ("sheet_row" IS NULL)) AS n_present, count(*) FILTER (WHERE "sheet_row" IS NULL) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("sheet_row" IS NULL) THEN "sheet_row" END) AS n_distinct FROM funding_sheet
UNION ALL
SELECT 'loaded_at' AS "column", 'timestamp_ntz' AS type, 23 AS position,
       count(*) FILTER (WHERE NOT ("loaded_at" IS NULL)) AS n_present, count(*) FILTER (WHERE "loaded_at" IS NULL) AS n_missing,
       count(DISTINCT CASE WHEN NOT ("loaded_at" IS NULL) THEN "loaded_at" END) AS n_distinct FROM funding_sheet
