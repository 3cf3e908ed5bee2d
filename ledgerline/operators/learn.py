"""Learning missing place attributes from the rest of the sheet.

Both models are count-based and trained with Spark aggregations, so
training cost grows linearly with the rows and the model is a small table
joined back to the rows to predict:

* Level: the majority level of labelled training rows sharing a row's
  pattern of place fields (nationwide marker, district present, code
  present), falling back to coarser patterns and then the overall
  majority.
* District code: the most frequent code of training rows spelling the
  same district in the same province (normalized), then the layer's own
  name, then the same lookups on a canonical spelling (administrative
  prefixes and suffixes removed, doubled letters squeezed), and finally
  the nearest layer name by edit distance within the province (anywhere
  when the province is unknown).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.values import BAD_DISTRICT, NATIONWIDE, normalize_name
from ledgerline.operators.columns import col
from ledgerline.operators.joins import attach_small, join_by
from ledgerline.operators.matching import nearest
from ledgerline.session import reliable_checkpoint

LEVEL_LABELS = ("District", "Provincial", "Nationwide")
# Administrative words that sheets add to or drop from district names.
NAME_PREFIXES = ("KABUPATEN ", "KAB. ", "KAB ", "KOTA ADM. ", "KOTA ADMINISTRASI ")
NAME_SUFFIXES = (" KABUPATEN", " KAB.", " KAB")


def level_features(df: DataFrame) -> list[Column]:
    district = col("District")
    return [
        (normalize_name(col("Province")) == F.lit(NATIONWIDE)).alias("f_nationwide"),
        (district.isNotNull() & (district != F.lit(BAD_DISTRICT))).alias("f_district"),
        col("KABKOT_ID").isNotNull().alias("f_code"),
    ]


def _majority(train: DataFrame, keys: list[str], label: str, out: str) -> DataFrame:
    counts = train.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*keys).orderBy(F.desc("n"), F.asc(label))
    return counts.withColumn("rk", F.row_number().over(w)).filter(col("rk") == 1).select(
        *keys, col(label).alias(out)
    )


def predict_level(rows: DataFrame, is_train: Column, label: str = "label") -> DataFrame:
    """Add ``predicted``: a level learned from rows where ``is_train`` holds and ``label`` is set."""
    feats = rows.select("*", *level_features(rows))
    train = feats.filter(is_train & col(label).isNotNull())
    full = ["f_nationwide", "f_district", "f_code"]
    coarse = ["f_nationwide", "f_district"]
    m_full = _majority(train, full, label, "p_full")
    m_coarse = _majority(train, coarse, label, "p_coarse")
    top = train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc(label)).first()
    overall = top[label] if top is not None else LEVEL_LABELS[0]
    # A few dozen patterns meet all rows, so the rows stay where they are.
    out = attach_small(feats, m_full, full, salt_by=rows.columns, null_safe=False)
    out = attach_small(out, m_coarse, coarse, salt_by=rows.columns, null_safe=False)
    predicted = F.coalesce("p_full", "p_coarse", F.lit(overall))
    return out.withColumn("predicted", predicted).drop(*full, "p_full", "p_coarse")


def canonical_name(c: Column) -> Column:
    """Normalized name without administrative prefixes or suffixes, doubled letters squeezed."""
    n = normalize_name(c)
    prefix = "^(" + "|".join(p.replace(".", r"\.") for p in NAME_PREFIXES) + ")"
    suffix = "(" + "|".join(s.replace(".", r"\.") for s in NAME_SUFFIXES) + ")$"
    n = F.regexp_replace(F.regexp_replace(n, prefix, ""), suffix, "")
    return F.regexp_replace(n, r"([A-Z])\1+", "$1")


def _lookup(train: DataFrame, keys: list[str], out: str) -> DataFrame:
    return _majority(train, keys, "code", out)


def predict_codes(targets: DataFrame, train: DataFrame, layer: DataFrame) -> DataFrame:
    """Add ``predicted`` (a layer code) to ``targets(Province, District, ...)``.

    ``train``: rows with ``Province``, ``District`` and a known ``code``.
    ``layer``: ``KABKOT``, ``KABKOT_ID``, ``PROVINSI``.
    """
    def keyed(df, prov, name):
        return df.withColumn("np", normalize_name(col(prov))).withColumn("nn", normalize_name(col(name))) \
                 .withColumn("cn", canonical_name(col(name)))

    lay = keyed(layer.filter(col("KABKOT").isNotNull() & col("KABKOT_ID").isNotNull()), "PROVINSI", "KABKOT")
    lay = lay.withColumn("code", col("KABKOT_ID"))
    tr = keyed(train, "Province", "District")
    both = tr.select("np", "nn", "cn", "code").unionByName(lay.select("np", "nn", "cn", "code"))
    exact_sheet = _lookup(tr, ["np", "nn"], "p_sheet")
    exact_layer = _lookup(lay, ["np", "nn"], "p_layer")
    canon = _lookup(both, ["np", "cn"], "p_canon")

    tg = keyed(targets, "Province", "District")
    names = tg.select("np", "nn", "cn").distinct()
    names = join_by(names, exact_sheet, ["np", "nn"], "left")
    names = join_by(names, exact_layer, ["np", "nn"], "left")
    names = join_by(names, canon, ["np", "cn"], "left")
    # Distinct target names with their lookups, computed once: the nearest-name
    # search below runs in rounds and would otherwise re-evaluate the lookups.
    names = reliable_checkpoint(names.withColumn("p_lookup", F.coalesce("p_sheet", "p_layer", "p_canon")))
    unresolved = names.filter(col("p_lookup").isNull()).select(
        "np", "nn", col("np").alias("block"), col("cn").alias("name")
    )
    cands = lay.select(col("np").alias("block"), col("cn").alias("cand_name"), "code")
    fuzzy = nearest(unresolved, cands, ["np", "nn"]).select("np", "nn", col("code").alias("p_near"))
    names = join_by(names, fuzzy, ["np", "nn"], "left")
    names = names.select("np", "nn", F.coalesce("p_lookup", "p_near").alias("predicted"))
    out = attach_small(tg, names, ["np", "nn"], salt_by=targets.columns)
    return out.drop("np", "nn", "cn")
