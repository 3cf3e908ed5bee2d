"""ledgerline: funding-portfolio preparation on Spark.

Reshape wide fiscal-year sheets into long rows, reconcile them against
declared totals, audit place names and codes against boundary layers,
attach boundary attributes and geometry, profile columns and export
named CSV datasets. Every job is a composition of DataFrame operations;
Python runs inside tasks only where raw workbook or shapefile bytes are
decoded.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
