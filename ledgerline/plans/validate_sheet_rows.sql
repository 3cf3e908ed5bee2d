-- Distinct failing sheet rows with their reasons, in order, and copy counts.
WITH rows AS (
  SELECT source_file, sheet_row, loaded_at, count(*) AS copies,
         bool_and("IM" IS NULL AND "Mechanism_Name" IS NULL AND "Partner" IS NULL AND "Sector" IS NULL AND "Province" IS NULL AND "District" IS NULL AND "KABKOT_ID" IS NULL AND "Granularity" IS NULL AND "TEC" IS NULL AND "StartDate" IS NULL AND "FY13" IS NULL AND "FY14" IS NULL AND "FY15" IS NULL AND "FY16" IS NULL AND "FY17" IS NULL AND "FY18" IS NULL AND "FY19" IS NULL AND "FY20" IS NULL AND "fy21" IS NULL AND "Activity_Description" IS NULL) AS blank,
         bool_and(IM IS NULL) AS no_im,
         bool_and(coalesce(District = '`', false)) AS bad_district,
         bool_and(NOT coalesce(Granularity IN ('District', 'Provincial', 'Nationwide'), false)) AS unknown_level,
         bool_and(coalesce(isnan("FY13"), false) OR coalesce(isnan("FY14"), false) OR coalesce(isnan("FY15"), false) OR coalesce(isnan("FY16"), false) OR coalesce(isnan("FY17"), false) OR coalesce(isnan("FY18"), false) OR coalesce(isnan("FY19"), false) OR coalesce(isnan("FY20"), false) OR coalesce(isnan("fy21"), false)) AS nan_amount
  FROM funding_sheet GROUP BY source_file, sheet_row, loaded_at
), reasons AS (
  SELECT source_file, sheet_row, loaded_at, copies,
         CASE WHEN blank THEN ['blank']
              ELSE list_filter([CASE WHEN no_im THEN 'no_im' END, CASE WHEN bad_district THEN 'bad_district' END,
                                CASE WHEN unknown_level THEN 'unknown_level' END, CASE WHEN nan_amount THEN 'nan_amount' END,
                                CASE WHEN copies > 1 THEN 'repeat' END], lambda x: x IS NOT NULL) END AS reasons
  FROM rows
)
SELECT source_file, sheet_row, loaded_at, reasons, copies FROM reasons WHERE len(reasons) > 0
