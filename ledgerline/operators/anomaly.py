"""Anomaly scores for yearly amounts, relative to comparable amounts.

An amount is compared on a log scale with three peer groups: the other
years and places of its mechanism, amounts of the same sector and year,
and amounts of the same province and year. Each comparison is a robust
z-score, ``(m - median) / (1.4826 * MAD)`` with ``m = log10 |amount|``;
the score is the largest of the three. Reasons name recognisable faults:

* ``unit``: about a thousand times (or a thousandth of) its mechanism's
  typical amount, as when an amount is entered in the wrong unit;
* ``total``: equal, within the reconciliation tolerance, to the
  mechanism's declared total although the mechanism has other amounts,
  as when the total is typed into a year column;
* ``sign``: negative where the mechanism's amounts are otherwise positive;
* ``outlier``: a score above the cut-off with no specific fault.

Medians and MADs come from ``percentile_approx`` sketches, which combine
partially inside each task, so a mechanism holding a large share of the
rows is no harder than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.values import DEFAULT_TOLERANCE
from ledgerline.operators.columns import col
from ledgerline.operators.joins import attach_small, join_by
from ledgerline.session import reliable_checkpoint

SCALE = 1.4826
FLOOR = 0.05
CUTOFF = 3.5
PEERS = {"im": ["IM"], "sector": ["Sector", "Fiscal_year"], "province": ["Province", "Fiscal_year"]}


def _robust(df: DataFrame, keys: list[str], tag: str) -> DataFrame:
    med = df.groupBy(*keys).agg(
        F.percentile_approx("m", 0.5, 1000).alias(f"med_{tag}"), F.count(F.lit(1)).alias(f"n_{tag}"),
        F.count_if(col("amount") > 0).alias(f"pos_{tag}"),
    )
    dev = attach_small(df.select(*keys, "m"), med.select(*keys, f"med_{tag}"), keys, salt_by=["m"])
    mad = dev.groupBy(*keys).agg(F.percentile_approx(F.abs(col("m") - col(f"med_{tag}")), 0.5, 1000).alias(f"mad_{tag}"))
    return join_by(med, mad, keys, "left")


def score_amounts(long: DataFrame) -> DataFrame:
    """Score every long row; returns its identity, amount, score and reason."""
    base = reliable_checkpoint(long.withColumn("m", F.log10(F.abs(col("amount")))))
    scored = base
    zs = []
    for tag, keys in PEERS.items():
        stats = _robust(base, keys, tag)
        scored = attach_small(scored, stats, keys, salt_by=["source_file", "sheet_row", "Fiscal_year"])
        spread = F.greatest(col(f"mad_{tag}") * SCALE, F.lit(FLOOR))
        z = F.when(col(f"n_{tag}") >= 3, F.abs(col("m") - col(f"med_{tag}")) / spread)
        zs.append(F.coalesce(z, F.lit(0.0)))
    scored = scored.withColumn("score", F.greatest(*zs))
    unit = F.abs(F.abs(col("m") - col("med_im")) - 3) < 0.3
    total = (F.abs(col("amount") - col("TEC")) < DEFAULT_TOLERANCE) & (col("n_im") > 1)
    sign = (col("amount") < 0) & (col("pos_im") >= col("n_im") - 1) & (col("n_im") >= 3)
    reason = (
        F.when(total, "total").when(unit & (col("n_im") >= 3), "unit").when(sign, "sign")
        .when(col("score") > CUTOFF, "outlier")
    )
    return scored.select(
        "source_file", "sheet_row", "loaded_at", "IM", "Fiscal_year", "amount",
        F.round("score", 6).alias("score"), reason.alias("reason"),
    )
