-- Fiscal-year columns of the sheet (name starts with FY, any case) and their 1-based positions.
SELECT column_name AS "column", CAST(pos AS INTEGER) AS position FROM (
  SELECT name AS column_name, row_number() OVER () AS pos FROM (DESCRIBE funding_sheet) AS d(name, t, n, k, df, e)
) WHERE lower(column_name) LIKE 'fy%'
