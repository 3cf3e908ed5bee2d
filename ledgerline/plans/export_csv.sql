-- The exported table is handed on unchanged.
SELECT * FROM funding_sheet
