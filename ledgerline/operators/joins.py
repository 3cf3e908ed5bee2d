"""Key joins with the portfolio's conventions, and size-checked broadcasting.

Conventions (shared by every join in the library):

* Null keys match each other unless ``null_safe=False``.
* The output carries one column per key, under the left name. A right join
  keeps the right side's key values, a full join the first non-null one.
* Other columns present on both sides get the suffixes ``_x`` and ``_y``.
* Duplicate keys multiply rows, as in any relational join.

Broadcasting is always behind a size check. By default the choice is
Spark's: a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` is broadcast, and with adaptive
execution a shuffle join is turned into a broadcast join once the actual
size of the shuffled side is known; beyond that the join stays a
shuffle join, with skewed partitions split by adaptive execution. Where a
per-key summary meets a table that may hold a hot key
(``attach_small``), the summary is measured here instead, and a salted
shuffle join replaces the broadcast when it is larger than
``spark.ledgerline.broadcastMaxBytes`` (64 MiB by default), so that no
task receives a third of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from ledgerline.operators.columns import quoted
from ledgerline.session import reliable_checkpoint

BROADCAST_LIMIT_CONF = "spark.ledgerline.broadcastMaxBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
DEFAULT_SALT_BUCKETS = 32
_FIXED_WIDTH = 8
_ROW_OVERHEAD = 16


def broadcast_limit(spark) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT)))


def measured_bytes(df: DataFrame) -> int:
    """Size of ``df`` in bytes, measured by one aggregation pass.

    Variable-width columns count their actual lengths, fixed-width ones
    eight bytes, plus a per-row overhead; close to Spark's in-memory size.
    """
    fields = df.schema.fields
    parts: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        if isinstance(f.dataType, (StringType, BinaryType)):
            parts.append(F.sum(F.octet_length(F.col(quoted(f.name)))).alias(f"v{i}"))
    row = df.agg(*parts).first()
    rows = row["rows"] or 0
    variable = sum((row[k] or 0) for k in row.asDict() if k != "rows")
    fixed = sum(1 for f in fields if not isinstance(f.dataType, (StringType, BinaryType)))
    return rows * (_ROW_OVERHEAD + _FIXED_WIDTH * (fixed + 1)) + variable


def fits_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    limit = broadcast_limit(df.sparkSession) if limit is None else limit
    return measured_bytes(df) <= limit


def _key_pairs(on) -> list[tuple[str, str]]:
    pairs = []
    for k in on:
        pairs.append((k, k) if isinstance(k, str) else (k[0], k[1]))
    return pairs


def join_by(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str | tuple[str, str]],
    how: str = "left",
    null_safe: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
    broadcast: str | bool | None = None,
) -> DataFrame:
    """Join on key columns with the library's conventions (see module doc).

    ``on`` lists key names shared by both sides, or ``(left_name,
    right_name)`` pairs. ``how`` is one of ``left``, ``inner``, ``right``,
    ``full``, ``left_anti`` or ``left_semi``. ``broadcast``: ``None`` leaves
    the choice to Spark's size checks, ``"measure"`` measures the side that
    can be broadcast for this join type and hints it when small, ``True``
    hints it for a side already measured by the caller, ``False`` never
    hints.
    """
    pairs = _key_pairs(on)
    lkeys = [a for a, _ in pairs]
    rkeys = [b for _, b in pairs]
    lname = {c: f"__l{i}" for i, c in enumerate(left.columns)}
    rname = {c: f"__r{i}" for i, c in enumerate(right.columns)}
    l = left.select(*[F.col(quoted(c)).alias(lname[c]) for c in left.columns])
    r = right.select(*[F.col(quoted(c)).alias(rname[c]) for c in right.columns])
    if how in ("left_anti", "left_semi"):
        r = r.select(*[rname[k] for k in rkeys])
    clash = (set(left.columns) - set(lkeys)) & (set(right.columns) - set(rkeys))

    conds = []
    for a, b in pairs:
        lc, rc = F.col(lname[a]), F.col(rname[b])
        conds.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c

    small_side = None
    if how in ("left", "inner", "left_anti", "left_semi"):
        small_side = "right"
    elif how == "right":
        small_side = "left"
    if broadcast == "measure" and small_side is not None:
        broadcast = fits_broadcast(right if small_side == "right" else left)
    if broadcast is True and small_side == "right":
        r = F.broadcast(r)
    elif broadcast is True and small_side == "left":
        l = F.broadcast(l)

    joined = l.join(r, cond, how)
    if how in ("left_anti", "left_semi"):
        return joined.select(*[F.col(lname[c]).alias(c) for c in left.columns])

    out: list[Column] = []
    for c in left.columns:
        if c in lkeys:
            rk = F.col(rname[rkeys[lkeys.index(c)]])
            if how == "right":
                out.append(rk.alias(c))
            elif how == "full":
                out.append(F.coalesce(F.col(lname[c]), rk).alias(c))
            else:
                out.append(F.col(lname[c]).alias(c))
        elif c in clash:
            out.append(F.col(lname[c]).alias(c + suffixes[0]))
        else:
            out.append(F.col(lname[c]).alias(c))
    for c in right.columns:
        if c in rkeys:
            continue
        out.append(F.col(rname[c]).alias(c + suffixes[1] if c in clash else c))
    return joined.select(*out)


def attach_small(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    null_safe: bool = True,
    buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Left-join a per-key summary ``small`` onto a large table ``big``.

    ``small`` is checkpointed to the shared folder (computed once, kept off
    executor memory, safe from executor loss) and measured. When it fits the
    broadcast limit
    it is broadcast, so ``big`` never shuffles. Otherwise ``big`` is salted
    by a deterministic hash of ``salt_by`` (columns that tell its rows
    apart) and ``small`` is replicated once per salt value, so a key
    holding a large share of ``big`` spreads over ``buckets`` tasks.
    Deterministic salts keep retried tasks consistent after executor loss.
    """
    small = reliable_checkpoint(small)
    if fits_broadcast(small):
        return join_by(big, small, list(keys), "left", null_safe=null_safe, broadcast=True)
    salt = "__salt"
    salted_big = big.withColumn(salt, F.pmod(F.xxhash64(*[F.col(quoted(c)) for c in salt_by]), F.lit(buckets)))
    salted_small = small.withColumn(salt, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))))
    joined = join_by(
        salted_big, salted_small, list(keys) + [salt], "left", null_safe=null_safe, broadcast=False
    )
    return joined.drop(salt)
