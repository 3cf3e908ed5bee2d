"""Distributed decoding of shapefile sets from a binary file listing.

Sidecar files group into a set by their path without extension. The
``.shp`` and ``.dbf`` files of a set are decoded in separate tasks, where
their bytes already are, and their records are joined by record number;
only the small ``.shx``, ``.cpg`` and ``.prj`` files travel, broadcast after
a size check, so no set is ever gathered into a single group. A damaged
file keeps the records that can still be read.
"""

from __future__ import annotations

import struct
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from ledgerline.operators.joins import attach_small, join_by
from ledgerline.operators.spatial import tag_geometry
from ledgerline.sources import shapefile

cloudpickle.register_pickle_by_value(shapefile)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIDECARS = ("shp", "shx", "dbf", "prj", "cpg")
DBF_SCHEMA = StructType([
    StructField("layer", StringType()), StructField("record", LongType()), StructField("deleted", BooleanType()),
    StructField("attributes", MapType(StringType(), StringType())), StructField("n_records", LongType()),
    StructField("kind", StringType()),
])
SHP_SCHEMA = StructType([
    StructField("layer", StringType()), StructField("record", LongType()), StructField("shape_type", IntegerType()),
    StructField("geometry", BinaryType()), StructField("kind", StringType()),
])


def sidecar_files(listing: DataFrame) -> DataFrame:
    """Listing rows with the set they belong to (``layer``) and their lower-case extension."""
    ext = F.lower(F.regexp_extract("path", r"\.([^./]*)$", 1))
    layer = F.regexp_replace("path", r"\.[^./]*$", "")
    return listing.select(layer.alias("layer"), ext.alias("ext"), "path", "content")


def _texts(files: DataFrame, ext: str, name: str) -> DataFrame:
    """Text of each ``ext`` file: UTF-8, or Latin-1 where its bytes are not valid UTF-8."""
    text = F.col("content").cast("string")
    tolerant = F.when(F.is_valid_utf8(text), text).otherwise(F.decode("content", "ISO-8859-1"))
    return files.filter(F.col("ext") == ext).select("layer", tolerant.alias(name))


def _dbf_decoder():
    schema = pa.schema([("layer", pa.string()), ("record", pa.int64()), ("deleted", pa.bool_()),
                        ("attributes", pa.map_(pa.string(), pa.string())), ("n_records", pa.int64()),
                        ("kind", pa.string())])

    def decode(batches):
        for batch in batches:
            layers = batch.column("layer").to_pylist()
            cpgs = batch.column("cpg").to_pylist()
            contents = batch.column("content")
            for i in range(batch.num_rows):
                content = contents[i].as_py()
                cols = {k: [] for k in schema.names}
                try:
                    n = shapefile.dbf_header(content)[0]
                    recs = list(shapefile.dbf_records(content, shapefile.encoding_of(cpgs[i])))
                except (struct.error, IndexError, ValueError):
                    n, recs = None, []
                rows = [(layers[i], None, None, None, n, "file")]
                rows += [(layers[i], num, dele, list(vals.items()), None, "record") for num, dele, vals in recs]
                for row in rows:
                    for k, v in zip(schema.names, row):
                        cols[k].append(v)
                yield pa.RecordBatch.from_pydict(cols, schema=schema)

    return decode


def _shp_decoder():
    schema = pa.schema([("layer", pa.string()), ("record", pa.int64()), ("shape_type", pa.int32()),
                        ("geometry", pa.binary()), ("kind", pa.string())])

    def decode(batches):
        for batch in batches:
            layers = batch.column("layer").to_pylist()
            contents, indexes = batch.column("content"), batch.column("shx")
            for i in range(batch.num_rows):
                rows = [(layers[i], None, None, None, "file")]
                for number, readable, kind, wkb in shapefile.shp_records(contents[i].as_py(), indexes[i].as_py()):
                    rows.append((layers[i], number, kind, wkb, "record" if readable else "unreadable"))
                yield pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*rows))), schema=schema)

    return decode


def dbf_records(files: DataFrame) -> DataFrame:
    """Decoded ``.dbf`` records (and one ``kind='file'`` row per file with its header count)."""
    cpg = _texts(files, "cpg", "cpg")
    dbf = files.filter(F.col("ext") == "dbf").select("layer", "content")
    dbf = join_by(dbf, cpg, ["layer"], "left", null_safe=False)
    return dbf.mapInArrow(_dbf_decoder(), DBF_SCHEMA)


def shp_records(files: DataFrame) -> DataFrame:
    """Decoded ``.shp`` records, one ``kind='file'`` row per file, and ``'unreadable'`` rows for lost records."""
    shp = files.filter(F.col("ext") == "shp").select("layer", "content")
    index = files.filter(F.col("ext") == "shx").select("layer", F.col("content").alias("shx"))
    shp = attach_small(shp, index, ["layer"], salt_by=["layer"], null_safe=False)
    return shp.mapInArrow(_shp_decoder(), SHP_SCHEMA)


def set_inventory(files: DataFrame, dbf: DataFrame, shp: DataFrame) -> DataFrame:
    """One validation row per set: sidecars present, record counts, deletions and status."""
    present = files.groupBy("layer").agg(
        *[F.max(F.col("ext") == e).alias(f"has_{e}") for e in SIDECARS]
    )
    enc = _texts(files, "cpg", "cpg").select("layer", F.regexp_replace("cpg", r"^\s+|\s+$", "").alias("encoding"))
    dbf_stats = dbf.groupBy("layer").agg(
        F.max("n_records").alias("n_records"),
        F.count_if((F.col("kind") == "record") & F.col("deleted")).alias("n_deleted"),
    )
    shp_stats = shp.groupBy("layer").agg(
        F.count_if(F.col("kind") == "record").alias("n_shapes"),
        F.count_if((F.col("kind") == "record") & F.col("geometry").isNull()).alias("n_null_shapes"),
    )
    inv = join_by(present, enc, ["layer"], "left", null_safe=False)
    inv = join_by(inv, dbf_stats, ["layer"], "left", null_safe=False)
    inv = join_by(inv, shp_stats, ["layer"], "left", null_safe=False)
    ok = F.col("has_shp") & F.col("has_shx") & F.col("has_dbf") & F.coalesce(
        F.col("n_records") == F.col("n_shapes"), F.lit(False)
    )
    return inv.select(
        "layer", *[f"has_{e}" for e in SIDECARS], "encoding",
        F.when(F.col("has_dbf"), F.col("n_records")).alias("n_records"),
        F.when(F.col("has_dbf"), F.col("n_deleted")).alias("n_deleted"),
        F.when(F.col("has_shp"), F.col("n_shapes")).alias("n_shapes"),
        F.when(F.col("has_shp"), F.col("n_null_shapes")).alias("n_null_shapes"),
        F.when(ok, "ok").otherwise("incomplete").alias("status"),
    )


def damaged_sets(dbf: DataFrame, shp: DataFrame) -> DataFrame:
    """Sets with both parts where records are lost: counts by header, read and unreadable on each side."""
    table = dbf.groupBy("layer").agg(
        F.max("n_records").alias("n_records"), F.count_if(F.col("kind") == "record").alias("n_attributes")
    )
    shapes = shp.groupBy("layer").agg(
        F.count_if(F.col("kind") == "record").alias("n_shapes"),
        F.count_if(F.col("kind") == "unreadable").alias("n_unreadable"),
    )
    both = join_by(table, shapes, ["layer"], "inner", null_safe=False)
    whole = (F.col("n_records") == F.col("n_attributes")) & (F.col("n_records") == F.col("n_shapes"))
    return both.filter(~F.coalesce(whole, F.lit(False)) | (F.col("n_unreadable") > 0))


def live_records(files: DataFrame, dbf: DataFrame) -> DataFrame:
    """Attributes of the records not marked deleted, of every set with both ``.shp`` and ``.dbf``."""
    live = dbf.filter((F.col("kind") == "record") & ~F.col("deleted")).select("layer", "record", "attributes")
    with_shp = files.filter(F.col("ext") == "shp").select("layer").distinct()
    return join_by(live, with_shp, ["layer"], "left_semi", null_safe=False)


def features(files: DataFrame, dbf: DataFrame, shp: DataFrame) -> DataFrame:
    """Features of every set with both ``.shp`` and ``.dbf``: live records with shape and projection.

    A record whose shape can't be read keeps its attributes and has no geometry.
    """
    shapes = shp.filter(F.col("kind") == "record").select("layer", "record", "geometry")
    joined = join_by(live_records(files, dbf), shapes, ["layer", "record"], "left", null_safe=False)
    prj = _texts(files, "prj", "prj")
    out = join_by(joined, prj, ["layer"], "left", null_safe=False)
    return tag_geometry(out.select("layer", "record", "attributes", "geometry", "prj"), "geometry")
