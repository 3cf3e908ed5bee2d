-- Per source file: rows, blank rows, rows without mechanism, repeats, mechanisms and load times.
WITH rows AS (
  SELECT source_file, sheet_row, loaded_at, count(*) AS copies, any_value(IM) AS IM,
         bool_and("IM" IS NULL AND "Mechanism_Name" IS NULL AND "Partner" IS NULL AND "Sector" IS NULL AND "Province" IS NULL AND "District" IS NULL AND "KABKOT_ID" IS NULL AND "Granularity" IS NULL AND "TEC" IS NULL AND "StartDate" IS NULL AND "FY13" IS NULL AND "FY14" IS NULL AND "FY15" IS NULL AND "FY16" IS NULL AND "FY17" IS NULL AND "FY18" IS NULL AND "FY19" IS NULL AND "FY20" IS NULL AND "fy21" IS NULL AND "Activity_Description" IS NULL) AS blank
  FROM funding_sheet GROUP BY source_file, sheet_row, loaded_at
)
SELECT source_file, sum(copies) AS n_rows,
       coalesce(sum(copies) FILTER (WHERE blank), 0) AS n_blank,
       coalesce(sum(copies) FILTER (WHERE NOT blank AND IM IS NULL), 0) AS n_no_im,
       sum(copies - 1) AS n_repeated, count(DISTINCT IM) AS n_mechanisms,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, max(sheet_row) AS max_sheet_row
FROM rows GROUP BY source_file
