-- Rows per distinct start date among rows with a mechanism.
SELECT StartDate, count(*) AS n FROM funding_sheet
WHERE IM IS NOT NULL AND StartDate IS NOT NULL GROUP BY StartDate
