"""Incremental ingestion of workbook deliveries as a restartable stream.

The store is append-only: each micro-batch decodes the versions that no
earlier batch has, readable or not and in whatever order they arrive, and
writes what they hold to a folder of its own. A batch replayed after a
failure replaces only that folder, so a restart neither loses nor
duplicates anything, and no batch rewrites what others wrote. Which
version of a path is current is decided when the table is read, by the
same rules as for a listing decoded at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.operators.joins import join_by
from ledgerline.sources.workbooks import (
    DECODED_SCHEMA, VERSION, current_rows, decode_workbooks, workbook_inventory, workbook_rows,
)

STORE_SCHEMA = StructType([*DECODED_SCHEMA, StructField("batch", LongType())])


def decoded_versions(spark: SparkSession, store: str) -> DataFrame:
    """Everything decoded so far: inventory records and long rows, with their ``batch``."""
    try:
        return spark.read.schema(STORE_SCHEMA).parquet(f"{store}/decoded")
    except Exception as e:  # the folder does not exist before the first batch
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e).lower():
            return spark.createDataFrame([], STORE_SCHEMA)
        raise


def process_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Decode the listed versions that no other batch has and add them to the store."""
    listing = batch.withColumn("modificationTime", F.col("modificationTime").cast("timestamp_ntz"))
    earlier = decoded_versions(batch.sparkSession, store).filter((F.col("kind") == "file") & (F.col("batch") != batch_id))
    # At most the versions of this batch, so the files themselves need not move to be compared.
    known = join_by(listing.select(*VERSION).distinct(), earlier, VERSION, "left_semi", null_safe=False)
    fresh = join_by(listing, known, VERSION, "left_anti", null_safe=False, broadcast="measure")
    decode_workbooks(fresh).write.mode("overwrite").partitionBy("kind").parquet(f"{store}/decoded/batch={batch_id}")


def start_incremental_ingest(listing_stream: DataFrame, store: str, checkpoint: str, once: bool = True):
    writer = listing_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: process_batch(df, bid, store)
    )
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def current_table(spark: SparkSession, store: str) -> DataFrame:
    """Rows of each path's newest readable version."""
    decoded = decoded_versions(spark, store)
    return current_rows(workbook_rows(decoded), workbook_inventory(decoded))


def quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Versions that could not be read: corrupt files and files without the target sheet."""
    inventory = workbook_inventory(decoded_versions(spark, store))
    return inventory.filter(F.col("status") != "ok").select(*VERSION, "status", "error")
