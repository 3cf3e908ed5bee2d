"""CSV datasets in the portfolio's text conventions.

Reporting tools downstream read these files, so the text rules are fixed:
a header line on every part file, missing values as ``NA``, empty text as
an empty quoted field, fields with commas, quotes or line breaks quoted
with quotes doubled, text never trimmed, and timestamps in ISO 8601 with
a ``Z`` suffix. Each dataset is a folder of part files written in parallel
and replaced as a whole. The long tables repeat a sheet row's text for every
year, so their part files are compressed (``LONG_COMPRESSION``).
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Text tools and Spark alike read it, and it makes the long tables several times smaller.
LONG_COMPRESSION = "gzip"

# Writer and reader options that implement the conventions above.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def export_csv(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as a CSV dataset at ``path``, replacing it, and return ``df`` unchanged.

    Returning the input lets the write sit in the middle of a job. An empty
    table still gets a file with the header line. With a ``compression``
    such as ``gzip`` the part files are compressed; their text is the same,
    and readers tell by the file names.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path, compression=compression)
    return df


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset written by ``export_csv`` back with the same conventions."""
    opts = dict(CSV_OPTIONS)
    opts["emptyValue"] = ""
    opts["multiLine"] = "true"
    opts["mode"] = "FAILFAST"
    return spark.read.options(**opts).schema(schema).csv(path)


def export_named(tables: Mapping[str, DataFrame], folder: str, compression: str | None = None) -> dict[str, str]:
    """Write each table to ``<folder>/<name>.csv`` as ``export_csv`` does; returns the paths by name.

    The writes are submitted together as concurrent Spark jobs, so the
    scheduler can fill the cores left idle by one dataset with tasks of
    another.
    """
    paths = {name: f"{folder.rstrip('/')}/{name}.csv" for name in tables}
    with ThreadPoolExecutor(max_workers=max(1, len(paths))) as pool:
        for done in [pool.submit(export_csv, df, paths[name], compression) for name, df in tables.items()]:
            done.result()
    return paths
