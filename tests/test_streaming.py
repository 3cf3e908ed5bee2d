"""Streaming jobs: results independent of batching, stops and restarts, and repeated loads."""

import datetime as dt
import os
import shutil

import pytest

from compare import diff_rows, duck
from files import listing_row, workbook_bytes
from ledgerline.plans import workbook_jobs
from ledgerline.streaming import reference_sql, sheets, workbooks


@pytest.fixture(scope="module")
def sheet_parts(spark, data_root, tmp_path_factory):
    """The sf0.001 sheet split into six files, with one file delivered twice."""
    src = f"{data_root}/sf0.001/funding_sheet.parquet"
    folder = str(tmp_path_factory.mktemp("parts"))
    df = spark.read.parquet(src)
    df.repartition(6, "sheet_row").write.mode("overwrite").parquet(f"{folder}/all")
    files = sorted(f for f in os.listdir(f"{folder}/all") if f.endswith(".parquet"))
    return src, folder, files, df.schema


def feed(folder, files, names):
    os.makedirs(f"{folder}/incoming", exist_ok=True)
    for n in names:
        shutil.copy(f"{folder}/all/{files[n]}", f"{folder}/incoming/{n:02d}-{files[n]}")


def run_in_two_stages(spark, folder, files, schema, start):
    """Stream the first files, stop, add the rest (and a repeated file), restart from the checkpoint."""
    out, ckpt = f"{folder}/out", f"{folder}/ckpt"
    feed(folder, files, [0, 1, 2])
    start(sheets.sheet_stream(spark, f"{folder}/incoming", schema, max_files_per_trigger=1), out, ckpt)
    feed(folder, files, [3, 4, 5])
    shutil.copy(f"{folder}/all/{files[1]}", f"{folder}/incoming/99-repeat.parquet")
    start(sheets.sheet_stream(spark, f"{folder}/incoming", schema, max_files_per_trigger=2), out, ckpt)
    return out


def fresh(folder, name):
    path = f"{folder}/{name}"
    os.makedirs(path)
    return path


def test_long_append_exactly_once(spark, sheet_parts):
    src, folder, files, schema = sheet_parts
    run = fresh(folder, "long")
    os.makedirs(f"{run}/all")
    for n in range(6):
        shutil.copy(f"{folder}/all/{files[n]}", f"{run}/all/{files[n]}")
    out = run_in_two_stages(spark, run, files, schema, sheets.start_long_append)
    got = spark.read.parquet(out).collect()
    want = duck(os.path.dirname(src)).execute(reference_sql("streaming_long_append")).fetchall()
    assert diff_rows(got, want) == []


def test_mechanism_totals_survive_restart(spark, sheet_parts):
    src, folder, files, schema = sheet_parts
    run = fresh(folder, "totals")
    os.makedirs(f"{run}/all")
    for n in range(6):
        shutil.copy(f"{folder}/all/{files[n]}", f"{run}/all/{files[n]}")
    out = run_in_two_stages(spark, run, files, schema, sheets.start_mechanism_totals)
    got = sheets.mechanism_totals_table(spark, out).collect()
    want = duck(os.path.dirname(src)).execute(reference_sql("streaming_mechanism_totals")).fetchall()
    assert diff_rows(got, want) == []


def test_load_volume_revises_months(spark, sheet_parts):
    src, folder, files, schema = sheet_parts
    run = fresh(folder, "volume")
    os.makedirs(f"{run}/all")
    for n in range(6):
        shutil.copy(f"{folder}/all/{files[n]}", f"{run}/all/{files[n]}")
    out, ckpt = f"{run}/out", f"{run}/ckpt"
    feed(run, files, [0, 1, 2, 3, 4, 5])
    sheets.start_load_volume(sheets.sheet_stream(spark, f"{run}/incoming", schema, 1), out, ckpt)
    got = sheets.load_volume_table(spark, out).collect()
    want = duck(os.path.dirname(src)).execute(reference_sql("load_volume_by_month")).fetchall()
    assert diff_rows(got, want) == []


def stored_files(store):
    """Data files of the version store with their modification times."""
    found = [os.path.join(d, f) for d, _, names in os.walk(store) for f in names if f.endswith(".parquet")]
    return {f: os.stat(f).st_mtime_ns for f in found}


def test_incremental_workbooks_match_batch_merge(spark, data_root, tmp_path_factory):
    """Listings arrive in several batches, out of order, with a restart; the end state equals the batch merge."""
    folder = str(tmp_path_factory.mktemp("wbstream"))
    listing = spark.read.parquet(f"{data_root}/sf0.01/workbook_files.parquet")
    extra = workbook_bytes({"Location Coded": [["IM", "FY15"], ["MX-late", 1.0]]})
    rows = listing.collect()
    path, when = rows[0]["path"], rows[0]["modificationTime"]
    # Older deliveries that arrive late: one can be read, one is cut off.
    older = [(path, when.replace(year=y), len(c), c) for y, c in ((2000, extra), (2001, extra[:50]))]
    schema = listing.schema
    batches = [rows[3:], rows[:3], older, rows[:1]]
    incoming = f"{folder}/incoming"
    store, ckpt = f"{folder}/store", f"{folder}/ckpt"
    before = {}
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/b{i}")
        src = [f for f in os.listdir(f"{folder}/b{i}") if f.endswith(".parquet")][0]
        os.makedirs(incoming, exist_ok=True)
        shutil.copy(f"{folder}/b{i}/{src}", f"{incoming}/{i:02d}.parquet")
        if i in (1, 3):
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(incoming)
            workbooks.start_incremental_ingest(stream, store, ckpt)
            after = stored_files(store)
            assert before.items() <= after.items() and len(after) > len(before)
            before = after
    got = workbooks.current_table(spark, store).collect()
    want = workbook_jobs.workbook_version_merge(spark, f"{data_root}/sf0.01").collect()
    assert diff_rows(got, want) == []
    unreadable = {(r["path"], r["modificationTime"].year) for r in workbooks.quarantine(spark, store).collect()}
    assert (path, 2001) in unreadable and (path, 2000) not in unreadable


def test_replayed_batch_changes_nothing(spark, scratch):
    """A batch that failed after writing is run again, with a version of it listed twice."""
    content = workbook_bytes({"Location Coded": [["IM", "FY15"], ["A", 1.0]]})
    day = dt.datetime(2020, 1, 1)
    rows = [listing_row("a.xlsx", day, content)] * 2 + [listing_row("b.xlsx", day, content)]
    batch = spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")
    for batch_id in (0, 0, 1, 1):
        workbooks.process_batch(batch, batch_id, scratch)
        assert sorted(r["path"] for r in workbooks.current_table(spark, scratch).collect()) == ["a.xlsx", "b.xlsx"]


def test_mechanism_totals_with_snapshots(spark, sheet_parts):
    """Compacting every two batches leaves the current totals unchanged."""
    src, folder, files, schema = sheet_parts
    run = fresh(folder, "snapshots")
    os.makedirs(f"{run}/all")
    for n in range(6):
        shutil.copy(f"{folder}/all/{files[n]}", f"{run}/all/{files[n]}")

    def start(rows, out, ckpt):
        return sheets.start_mechanism_totals(rows, out, ckpt, compact_every=2)

    out = run_in_two_stages(spark, run, files, schema, start)
    assert os.path.isdir(f"{out}/_snapshot")
    got = sheets.mechanism_totals_table(spark, out).collect()
    want = duck(os.path.dirname(src)).execute(reference_sql("streaming_mechanism_totals")).fetchall()
    assert diff_rows(got, want) == []


def test_load_volume_with_snapshots(spark, sheet_parts):
    src, folder, files, schema = sheet_parts
    run = fresh(folder, "volume_snapshots")
    os.makedirs(f"{run}/all")
    for n in range(6):
        shutil.copy(f"{folder}/all/{files[n]}", f"{run}/all/{files[n]}")
    out, ckpt = f"{run}/out", f"{run}/ckpt"
    feed(run, files, [0, 1, 2, 3, 4, 5])
    sheets.start_load_volume(sheets.sheet_stream(spark, f"{run}/incoming", schema, 1), out, ckpt, compact_every=2)
    assert os.path.isdir(f"{out}/_snapshot")
    got = sheets.load_volume_table(spark, out).collect()
    want = duck(os.path.dirname(src)).execute(reference_sql("load_volume_by_month")).fetchall()
    assert diff_rows(got, want) == []
