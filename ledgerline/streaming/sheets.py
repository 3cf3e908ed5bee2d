"""Streaming jobs over sheet rows as they are loaded.

Sheet rows arrive as files in a folder, in any order and batching; a row
may arrive years after the rest of its file, and a repeated load delivers
exact copies. Rows equal in ``(source_file, sheet_row, loaded_at)`` are
copies, so the de-duplication state holds only those three columns.
Because late rows must never be dropped, no watermark bounds that state;
on a cluster, run these jobs with the RocksDB state store provider so the
state lives on executor disks rather than in memory.

Every job checkpoints to a folder it is given, so it can be stopped at
any point and restarted without loss or double counting, and each writes
through a sink that is idempotent per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.values import level_flags, sentinel_to_null
from ledgerline.operators.columns import col
from ledgerline.operators.joins import join_by
from ledgerline.operators.reshape import long_rows, row_amount_sum

ROW_ID = ["source_file", "sheet_row", "loaded_at"]
LATE_AFTER_SECONDS = 30 * 86400
LONG_COLUMNS = [
    "IM", "amount", "TEC", "Mechanism_Name", "Partner", "Sector", "Province", "District", "KABKOT_ID",
    "Granularity", "StartDate", "Activity_Description", "source_file", "sheet_row", "loaded_at",
    "Fiscal_year", "prov", "dist", "national",
]


def sheet_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sheet rows read as a stream from ``source`` (a folder or a glob of Parquet files)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run(query, once: bool):
    if once:
        query.awaitTermination()
    return query


def start_long_append(rows: DataFrame, output: str, checkpoint: str, once: bool = True):
    """Append one long row per distinct sheet row and non-empty yearly amount to ``output``.

    Stateful de-duplication drops copies, also across restarts; the file
    sink commits each micro-batch exactly once through its own log.
    """
    distinct = rows.dropDuplicates(ROW_ID)
    repaired = distinct.withColumn("District", sentinel_to_null(col("District")))
    long = long_rows(repaired).withColumns(level_flags(col("Granularity"))).select(*LONG_COLUMNS)
    writer = long.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if once else writer
    return _run(writer.start(output), once)


def mechanism_totals_stream(rows: DataFrame) -> DataFrame:
    """Running per-mechanism row counts, summed amounts and declared-total range."""
    distinct = rows.dropDuplicates(ROW_ID).filter(col("IM").isNotNull())
    per_row = distinct.select("IM", "TEC", row_amount_sum(distinct, exact_scale=6).alias("row_total"))
    return per_row.groupBy("IM").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("row_total").alias("total_exact"),
        F.min("TEC").alias("tec_min"),
        F.max("TEC").alias("tec_max"),
    )


COMPACT_EVERY = 100


def _write_batch(folder: str, keys: list[str], compact_every: int):
    def write(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            snapshot = latest_by_key(batch.sparkSession, folder, keys)
            snapshot.write.mode("overwrite").parquet(f"{folder}/_snapshot/batch={batch_id}")

    return write


def start_mechanism_totals(rows: DataFrame, output: str, checkpoint: str, once: bool = True,
                           compact_every: int = COMPACT_EVERY):
    """Keep running totals; each micro-batch's changed mechanisms go to ``output/batch=<id>``.

    Rewriting a batch's folder on replay makes the sink idempotent; the
    current value of a mechanism is its row in the latest batch. Every
    ``compact_every`` batches the current values are also written as a
    snapshot, so readers skip the update folders it covers.
    """
    totals = mechanism_totals_stream(rows)
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_write_batch(output, ["IM"], compact_every)))
    writer = writer.trigger(availableNow=True) if once else writer
    return _run(writer.start(), once)


def latest_by_key(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """Rows of the latest micro-batch per key: the newest snapshot plus the updates after it."""
    updates = spark.read.parquet(folder)
    base, last = _latest_snapshot(spark, folder)
    if last is not None:
        base = base.withColumn("batch", F.lit(last).cast("int"))
        updates = base.unionByName(updates.filter(F.col("batch") > last).withColumn("batch", F.col("batch").cast("int")))
    newest = updates.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return updates.join(newest, keys + ["batch"], "left_semi").drop("batch")


def mechanism_totals_table(spark: SparkSession, folder: str) -> DataFrame:
    """Current per-mechanism totals with the agreement of both declared extremes."""
    current = latest_by_key(spark, folder, ["IM"])
    total = col("total_exact").cast("double")
    agrees = (F.abs(col("tec_min") - total) < 2) & (F.abs(col("tec_max") - total) < 2)
    return current.select("IM", "n_rows", total.alias("total_amt"), "tec_min", "tec_max", agrees.alias("agrees"))


def start_load_volume(rows: DataFrame, output: str, checkpoint: str, once: bool = True,
                      compact_every: int = COMPACT_EVERY):
    """Record load counts per (file, load time) for every micro-batch, idempotently.

    Lateness is relative to the earliest load of the same file, which a
    late-arriving early row can still move, so months are summarised from
    these counts when read (``load_volume_table``) rather than frozen.
    Every ``compact_every`` batches the counts so far are summed into a
    snapshot that readers start from.
    """
    counts = rows.select("source_file", "loaded_at")

    def write(batch: DataFrame, batch_id: int):
        agg = batch.groupBy("source_file", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
        agg.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            load_counts(batch.sparkSession, output).write.mode("overwrite").parquet(
                f"{output}/_snapshot/batch={batch_id}")

    writer = counts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if once else writer
    return _run(writer.start(), once)


def _latest_snapshot(spark: SparkSession, folder: str):
    """(snapshot rows, batch id) of the newest snapshot under ``folder``, or (None, None)."""
    try:
        snapshots = spark.read.parquet(f"{folder}/_snapshot")
        last = snapshots.agg(F.max("batch")).first()[0]
    except Exception as e:  # no snapshot has been written yet
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e).lower():
            raise
        return None, None
    if last is None:
        return None, None
    return snapshots.filter(F.col("batch") == last).drop("batch"), last


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (file, load time) over all micro-batches: the newest snapshot plus later batches."""
    updates = spark.read.parquet(folder)
    base, last = _latest_snapshot(spark, folder)
    if last is not None:
        updates = base.unionByName(updates.filter(F.col("batch") > last).drop("batch"))
    else:
        updates = updates.drop("batch")
    return updates.groupBy("source_file", "loaded_at").agg(F.sum("n").alias("n"))


def load_volume_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of load time: rows, distinct files and rows loaded late for their file."""
    loads = load_counts(spark, folder)
    first = loads.groupBy("source_file").agg(F.min("loaded_at").alias("first_loaded"))
    loads = join_by(loads, first, ["source_file"], "inner", null_safe=False)
    late = col("loaded_at") > col("first_loaded") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(LATE_AFTER_SECONDS))
    month = F.trunc(col("loaded_at").cast("date"), "month").alias("month")
    return loads.groupBy(month).agg(
        F.sum("n").alias("n_rows"),
        F.count_distinct("source_file").alias("n_files"),
        F.coalesce(F.sum(F.when(late, col("n"))), F.lit(0)).alias("n_late"),
    )
