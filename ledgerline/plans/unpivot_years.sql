-- Every year cell of the sheet as a row, empty, zero and NaN amounts kept.
SELECT IM, Mechanism_Name, Partner, Sector, Province, District, KABKOT_ID, Granularity, TEC, StartDate, Activity_Description, source_file, sheet_row, loaded_at, Fiscal_year, amount FROM funding_sheet
UNPIVOT INCLUDE NULLS (amount FOR Fiscal_year IN (FY13, FY14, FY15, FY16, FY17, FY18, FY19, FY20, fy21))
