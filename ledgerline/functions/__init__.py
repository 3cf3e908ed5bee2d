"""Column-to-Column expressions used by the operators and jobs."""

from ledgerline.functions.values import (
    BAD_DISTRICT,
    LEVELS,
    NATIONWIDE,
    decimal_sum,
    exact_mean,
    exact_sum,
    fiscal_year_number,
    is_missing,
    is_present,
    level_flags,
    most_frequent,
    near,
    normalize_name,
    reconcile_flag,
    sentinel_to_null,
)

__all__ = [
    "BAD_DISTRICT",
    "LEVELS",
    "NATIONWIDE",
    "decimal_sum",
    "exact_mean",
    "exact_sum",
    "fiscal_year_number",
    "is_missing",
    "is_present",
    "level_flags",
    "most_frequent",
    "near",
    "normalize_name",
    "reconcile_flag",
    "sentinel_to_null",
]
