-- Per month of load time: rows (repeats included), distinct files, and rows loaded
-- more than 30 days after the first load of their file.
WITH first AS (SELECT source_file, min(loaded_at) AS first_loaded FROM funding_sheet GROUP BY source_file)
SELECT CAST(date_trunc('month', s.loaded_at) AS DATE) AS month, count(*) AS n_rows,
       count(DISTINCT s.source_file) AS n_files,
       count(*) FILTER (WHERE s.loaded_at > f.first_loaded + INTERVAL 30 DAY) AS n_late
FROM funding_sheet s JOIN first f ON s.source_file = f.source_file
GROUP BY 1
