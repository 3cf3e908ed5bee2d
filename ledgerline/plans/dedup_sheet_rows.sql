-- One copy of each set of identical sheet rows.
SELECT DISTINCT * FROM funding_sheet
