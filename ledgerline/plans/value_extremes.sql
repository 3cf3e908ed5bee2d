-- Per sheet column: the five lowest and five highest distinct present values, with frequencies.
WITH cells AS (
  SELECT 'IM' AS "column", CAST(NULL AS DOUBLE) AS num, "IM" AS text FROM funding_sheet WHERE "IM" IS NOT NULL
  UNION ALL SELECT 'Mechanism_Name' AS "column", CAST(NULL AS DOUBLE) AS num, "Mechanism_Name" AS text FROM funding_sheet WHERE "Mechanism_Name" IS NOT NULL
  UNION ALL SELECT 'Partner' AS "column", CAST(NULL AS DOUBLE) AS num, "Partner" AS text FROM funding_sheet WHERE "Partner" IS NOT NULL
  UNION ALL SELECT 'Sector' AS "column", CAST(NULL AS DOUBLE) AS num, "Sector" AS text FROM funding_sheet WHERE "Sector" IS NOT NULL
  UNION ALL SELECT 'Province' AS "column", CAST(NULL AS DOUBLE) AS num, "Province" AS text FROM funding_sheet WHERE "Province" IS NOT NULL
  UNION ALL SELECT 'District' AS "column", CAST(NULL AS DOUBLE) AS num, "District" AS text FROM funding_sheet WHERE "District" IS NOT NULL
  UNION ALL SELECT 'KABKOT_ID' AS "column", CAST("KABKOT_ID" AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS text FROM funding_sheet WHERE "KABKOT_ID" IS NOT NULL
  UNION ALL SELECT 'Granularity' AS "column", CAST(NULL AS DOUBLE) AS num, "Granularity" AS text FROM funding_sheet WHERE "Granularity" IS NOT NULL
  UNION ALL SELECT 'TEC' AS "column", CAST("TEC" AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS text FROM funding_sheet WHERE "TEC" IS NOT NULL AND NOT isnan("TEC")
  UNION ALL SELECT 'StartDate' AS "column", CAST(NULL AS DOUBLE) AS num, strftime("StartDate", '%Y-%m-%d %H:%M:%S.%f') AS text FROM funding_sheet WHERE "StartDate" IS NOT NULL
  UNION ALL SELECT 'FY13' AS "column", CAST("FY13" AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS text FROM funding_sheet WHERE "FY13" IS NOT NULL AND NOT isnan("FY13")
  UNION ALL SELECT 'FY14' AS "column", CAST("FY14" AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS text FROM funding_sheet WHERE "FY14" IS NOT NULL AND NOT isnan("FY14")
  UNION ALL SELECT 'FY15' AS "column", CAST("FY15" AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS text FROM funding_sheet WHERE "FY15" IS NOT NULL AND NOT isnan("FY15")
  UNION ALL SELECT 'FY16' AS "column", CAST("FY16" AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS text FROM funding_sheet WHERE "FY16" IS NOT NULL AND NOT isnan("FY16")
  UNION ALL SELECT 'FY17' AS "column", CAST("FY17" AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS text FROM funding_sheet WHERE "FY17" IS NOT NULL AND NOT isnan("FY17")
  UNION ALL SELECT 'FY18' AS "column", CAST("FY18" AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS text FROM funding_sheet WHERE "FY18" IS NOT NULL AND NOT isnan("FY18")
  UNION ALL SELECT 'FY19' AS "column", CAST("FY19" AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS text FROM funding_sheet WHERE "FY19" IS NOT NULL AND NOT isnan("FY19")
  UNION ALL SELECT 'FY20' AS "column", CAST("FY20" AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS text FROM funding_sheet WHERE "FY20" IS NOT NULL AND NOT isnan("FY20")
  UNION ALL SELECT 'fy21' AS "column", CAST("fy21" AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS text FROM funding_sheet WHERE "fy21" IS NOT NULL AND NOT isnan("fy21")
  UNION ALL SELECT 'Activity_Description' AS "column", CAST(NULL AS DOUBLE) AS num, "Activity_Description" AS text FROM funding_sheet WHERE "Activity_Description" IS NOT NULL
  UNION ALL SELECT 'source_file' AS "column", CAST(NULL AS DOUBLE) AS num, "source_file" AS text FROM funding_sheet WHERE "source_file" IS NOT NULL
  UNION ALL SELECT 'sheet_row' AS "column", CAST("sheet_row" AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS text FROM funding_sheet WHERE "sheet_row" IS NOT NULL
  UNION ALL SELECT 'loaded_at' AS "column", CAST(NULL AS DOUBLE) AS num, strftime("loaded_at", '%Y-%m-%d %H:%M:%S.%f') AS text FROM funding_sheet WHERE "loaded_at" IS NOT NULL
), counts AS (
  SELECT "column", num, text, count(*) AS freq FROM cells GROUP BY "column", num, text
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY num, text) AS lo,
            row_number() OVER (PARTITION BY "column" ORDER BY num DESC, text DESC) AS hi
  FROM counts
)
SELECT "column", 'lowest' AS side, CAST(lo AS INTEGER) AS rank, num AS value_num, text AS value_text, freq
FROM ranked WHERE lo <= 5
UNION ALL
SELECT "column", 'highest' AS side, CAST(hi AS INTEGER) AS rank, num AS value_num, text AS value_text, freq
FROM ranked WHERE hi <= 5
