"""Sources and sinks: CSV exports, workbook and shapefile listings decoded on executors."""
