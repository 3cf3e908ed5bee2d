"""Distributed ingestion of workbook deliveries from a binary file listing.

The input is a listing with ``path``, ``modificationTime``, ``length`` and
``content`` (the shape ``spark.read.format("binaryFile")`` returns, or a
table of the same shape). Workbooks are decoded where their bytes already
are: ``mapInArrow`` runs the decoder inside the scan's tasks, one file at
a time, so the raw bytes are never shuffled. Each file yields one
inventory record and its long rows; duplicate listings of the same
version are decoded alike and removed afterwards by key.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from ledgerline.operators.joins import join_by
from ledgerline.sources import xlsx

# The decoder runs in Python workers, which may not have this package on
# their path; ship these modules with the task closures instead.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TARGET_SHEET = "Location Coded"
YEAR_PREFIX = "fy"
# Sheet headers that differ from the column names they fill.
HEADER_ALIASES = {"Mechanism Name": "Mechanism_Name", "Activity Description": "Activity_Description"}
# Other headers seen for the same columns.
RESPELLED_HEADERS = {
    "IM Number": "IM", "Name of Mechanism": "Mechanism_Name", "Implementing Partner": "Partner",
    "Sector Name": "Sector", "Provinsi": "Province", "Kabupaten/Kota": "District", "District Code": "KABKOT_ID",
    "Level": "Granularity", "Total Estimated Cost": "TEC", "Description of Activity": "Activity_Description",
}
ROW_FIELDS = [
    ("IM", StringType()), ("Mechanism_Name", StringType()), ("Partner", StringType()),
    ("Sector", StringType()), ("Province", StringType()), ("District", StringType()),
    ("KABKOT_ID", LongType()), ("Granularity", StringType()), ("TEC", DoubleType()),
    ("StartDate", TimestampNTZType()), ("Activity_Description", StringType()),
]
ROW_SCHEMA = StructType(
    [StructField("path", StringType()), StructField("modificationTime", TimestampNTZType()),
     StructField("sheet_row", LongType())]
    + [StructField(n, t) for n, t in ROW_FIELDS]
    + [StructField("Fiscal_year", StringType()), StructField("amount", DoubleType())]
)
DECODED_SCHEMA = StructType(
    [StructField("kind", StringType())]
    + list(ROW_SCHEMA.fields)
    + [StructField("status", StringType()), StructField("date1904", BooleanType()),
       StructField("headers", ArrayType(StringType())), StructField("fy_headers", ArrayType(StringType())),
       StructField("n_rows", LongType()), StructField("error", StringType())]
)
VERSION = ["path", "modificationTime"]
ROW_KEY = [*VERSION, "sheet_row", "Fiscal_year"]


def is_year_header(header: str) -> bool:
    """Whether the header begins like a fiscal year's, case ignored."""
    return header.lower().startswith(YEAR_PREFIX)


def _letters_and_digits(header: str) -> str:
    return "".join(c for c in header.lower() if c.isalnum())


STANDARD_COLUMNS = {_letters_and_digits(n): n for n, _ in ROW_FIELDS} | {
    _letters_and_digits(h): n for h, n in RESPELLED_HEADERS.items()
}


def standard_column(header: str) -> str | None:
    """The column that a header means in any known spelling (``fy 16`` is ``FY16``), if any."""
    name = _letters_and_digits(header)
    return name.upper() if re.fullmatch(r"fy[0-9][0-9]", name) else STANDARD_COLUMNS.get(name)


def _first_value(cells, places, read):
    return next((v for v in (read(cells.get(i)) for i in places) if v is not None), None)


def _decode_file(path, mtime, content, sheet_name, fields, is_year, column_of):
    """Inventory record and long rows of one workbook version, as column lists."""
    cols = {f.name: [] for f in DECODED_SCHEMA.fields}

    def emit(**values):
        for name in cols:
            cols[name].append(values.get(name))

    try:
        date1904, sheet = xlsx.read_sheet(content, sheet_name)
    except xlsx.CorruptWorkbook as e:
        emit(kind="file", path=path, modificationTime=mtime, status="corrupt", error=str(e))
        return cols
    if sheet is None:
        emit(kind="file", path=path, modificationTime=mtime, status="no_sheet", date1904=date1904)
        return cols
    header = sheet.header()
    if column_of is not None:
        header = [(i, column_of(h)) for i, h in header if column_of(h) is not None]
    names = [h for _, h in header]
    fy = [h for h in names if is_year(h)]
    data = sheet.data_rows()
    emit(kind="file", path=path, modificationTime=mtime, status="ok", date1904=date1904,
         headers=names, fy_headers=fy, n_rows=len(data))
    if fields is not None and not fields:
        return cols
    field_at = {}
    year_at = []
    for idx, h in header:
        target = HEADER_ALIASES.get(h, h)
        if is_year(h):
            same = [places for places, name in year_at if name == h and column_of is not None]
            if same:
                same[0].append(idx)
            else:
                year_at.append(([idx], h))
        elif target in dict(ROW_FIELDS) and (fields is None or target in fields):
            field_at[target] = [*(field_at.get(target, []) if column_of is not None else []), idx]

    def as_timestamp(value):
        return xlsx.as_timestamp(value, sheet.epoch)

    for number, cells in data:
        base = {}
        for name, _ in ROW_FIELDS:
            if name == "KABKOT_ID":
                read = xlsx.as_int
            elif name == "TEC":
                read = xlsx.as_float
            elif name == "StartDate":
                read = as_timestamp
            else:
                read = xlsx.as_text
            base[name] = _first_value(cells, field_at.get(name, []), read)
        for places, h in year_at:
            emit(kind="row", path=path, modificationTime=mtime, sheet_row=number, Fiscal_year=h,
                 amount=_first_value(cells, places, xlsx.as_float), **base)
    return cols


def _decoder(sheet_name, fields, is_year, column_of):
    arrow_schema = pa.schema([
        pa.field(f.name, {
            "string": pa.string(), "bigint": pa.int64(), "double": pa.float64(),
            "timestamp_ntz": pa.timestamp("us"), "boolean": pa.bool_(),
            "array<string>": pa.list_(pa.string()),
        }[f.dataType.simpleString()]) for f in DECODED_SCHEMA.fields
    ])

    def decode(batches):
        for batch in batches:
            paths = batch.column("path").to_pylist()
            mtimes = batch.column("modificationTime").to_pylist()
            contents = batch.column("content")
            for i in range(batch.num_rows):
                cols = _decode_file(paths[i], mtimes[i], contents[i].as_py(), sheet_name, fields, is_year, column_of)
                yield pa.RecordBatch.from_pydict(cols, schema=arrow_schema)

    return decode


def decode_workbooks(
    listing: DataFrame,
    sheet_name: str = TARGET_SHEET,
    fields: Sequence[str] | None = None,
    is_year: Callable[[str], bool] = is_year_header,
    column_of: Callable[[str], str | None] | None = None,
) -> DataFrame:
    """Decode every listed workbook: ``kind='file'`` inventory records and ``kind='row'`` long rows.

    ``fields`` limits the row fields that are filled; with an empty list
    only the inventory is read. ``is_year`` tells which headers are amount
    columns. With ``column_of`` a header stands for the column that this
    returns, or for none; of several headers for one column, a row takes the
    leftmost value.
    """
    files = listing.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modificationTime"), "content")
    return files.mapInArrow(_decoder(sheet_name, fields, is_year, column_of), DECODED_SCHEMA)


def workbook_inventory(decoded: DataFrame) -> DataFrame:
    """One validation record per distinct (path, modificationTime), with how often it was listed."""
    files = decoded.filter(F.col("kind") == "file")
    return files.groupBy("path", "modificationTime").agg(
        F.first("status").alias("status"), F.first("date1904").alias("date1904"),
        F.first("headers").alias("headers"), F.first("fy_headers").alias("fy_headers"),
        F.first("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("listings"),
        F.first("error").alias("error"),
    )


def workbook_rows(decoded: DataFrame) -> DataFrame:
    """Long rows of every decoded version, a repeated listing counted once."""
    rows = decoded.filter(F.col("kind") == "row").select(*[f.name for f in ROW_SCHEMA.fields])
    files = decoded.filter(F.col("kind") == "file").groupBy(*VERSION).count()
    repeated = files.filter("count > 1").select(*VERSION)
    # Few versions are listed again; only their rows need to meet.
    once = join_by(rows, repeated, VERSION, "left_anti", broadcast="measure")
    again = join_by(rows, repeated, VERSION, "left_semi", broadcast="measure")
    return once.unionByName(again.dropDuplicates(ROW_KEY))


def start_date_kinds(rows: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add what a row's start date cell holds: ``start_date`` for a date, ``start_year`` for a bare year.

    Bare years (1990 to 2050) were read as that many days after the
    workbook's day zero, so its date system tells them from dates. Dates
    before 1950 are junk; such rows and empty cells get neither.
    """
    systems = inventory.select(*VERSION, "date1904")
    rows = join_by(rows, systems, VERSION, "left", null_safe=False)
    zero = F.when(F.col("date1904"), F.lit(xlsx.EPOCH_1904.date())).otherwise(F.lit(xlsx.EPOCH_1900.date()))
    day = F.col("StartDate").cast("date")
    whole = F.col("StartDate") == day.cast("timestamp_ntz")
    number = F.datediff(day, zero)
    is_year = F.coalesce(whole & number.between(1990, 2050), F.lit(False))
    is_date = ~is_year & (day >= F.lit("1950-01-01").cast("date"))
    return rows.withColumns({"start_year": F.when(is_year, number), "start_date": F.when(is_date, day)}).drop("date1904")


def newest_readable(inventory: DataFrame) -> DataFrame:
    """Per path, the newest version whose status is 'ok'."""
    ok = inventory.filter(F.col("status") == "ok")
    return ok.groupBy("path").agg(F.max("modificationTime").alias("modificationTime"))


def current_rows(rows: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rows of each path's newest readable version only; older deliveries are replaced."""
    chosen = newest_readable(inventory)
    return join_by(rows, chosen, ["path", "modificationTime"], "left_semi", null_safe=False)

