"""Physical plans: JVM-only core, pruned and filtered scans, no single-task windows or joins on hot keys."""

import contextlib
import datetime as dt
import glob
import gzip
import io

import pytest

from ledgerline import tables
from ledgerline.operators.reconcile import key_totals
from ledgerline.plans import analytics, portfolio, summaries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_long_table_stays_in_the_jvm(spark, folder):
    plan = plan_of(portfolio.build_long_table(tables.load(spark, folder, tables.FUNDING_SHEET)))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "Expand" in plan


def test_mechanism_totals_are_partial_aggregates_not_windows(spark, folder):
    sheet = tables.load(spark, folder, tables.FUNDING_SHEET)
    totals = plan_of(key_totals(portfolio.long_amounts(sheet)))
    assert "partial_sum" in totals and "Window" not in totals
    plan = plan_of(portfolio.build_long_table(sheet))
    assert "Window" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_summary_scans_read_only_their_columns(spark, folder):
    plan = plan_of(summaries.sector_year_funding(spark, folder))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("Activity_Description" not in line and "Partner" not in line for line in read)


def test_filters_reach_the_scan(spark, folder):
    plan = plan_of(summaries.start_date_frequency(spark, folder))
    assert any("PushedFilters" in line and "IsNotNull(IM)" in line for line in plan.splitlines())


def test_no_single_partition_exchange_on_data(spark, folder):
    for job in (summaries.province_year_funding, summaries.mechanism_reconciliation, portfolio.discrepancy_report):
        assert "SinglePartition" not in plan_of(job(spark, folder))


def test_models_and_peer_summaries_do_not_move_the_rows(spark, folder):
    """Only de-duplication and grouping shuffle sheet rows; what was learned is broadcast to them."""
    inferred = plan_of(analytics.granularity_inference(spark, folder))
    codes = plan_of(analytics.district_code_inference(spark, folder))
    scores = plan_of(analytics.amount_anomaly_scoring(spark, folder))
    assert all("SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan for plan in (inferred, codes, scores))
    assert "Exchange hashpartitioning" not in scores and "Activity_Description" not in codes


def test_totals_reports_scan_the_sheet_once(spark, folder):
    """Both uses of the grouped rows read one shuffle, and no totals are stored on the way."""
    for job in (portfolio.discrepancy_report, summaries.mechanism_reconciliation):
        df = job(spark, folder)
        df.collect()
        final = plan_of(df).split("== Initial Plan ==")[0]
        assert "ReusedExchange" in final and "ExistingRDD" not in final


def exported_parts(folder):
    """Sizes of the part files below ``folder``, as written and as text, by dataset."""
    sizes = {}
    for path in glob.glob(f"{folder}/*.csv/part-*"):
        with open(path, "rb") as file:
            stored = file.read()
        text = gzip.decompress(stored) if path.endswith(".gz") else stored
        written, long = sizes.get(path.split("/")[-2], (0, 0))
        sizes[path.split("/")[-2]] = written + len(stored), long + len(text)
    return sizes


@pytest.mark.parametrize(("job", "datasets"), [
    ("geography_cuts", {f"investments_{cut}.csv" for cut in ("dist", "prov", "natl", "all")}),
    ("funding_long", {"funding_long.csv"}),
    ("legacy_funding_long", {"legacy_funding_long.csv"}),
])
def test_long_exports_take_a_fraction_of_their_text(spark, scratch, monkeypatch, job, datasets):
    row = ("M1", "Care " * 30, "Partner", "Health", "ACEH", "PIDIE", 1107, "District", 90.0, None, *[10.0] * 9,
           "Text " * 40, "a.xlsx")
    loaded = dt.datetime(2018, 7, 1)
    schema = ("IM string, Mechanism_Name string, Partner string, Sector string, Province string, District string, "
              "KABKOT_ID long, Granularity string, TEC double, StartDate timestamp_ntz, "
              + "".join(f"FY{y} double, " for y in range(13, 21)) + "fy21 double, Activity_Description string, "
              "source_file string, sheet_row long, loaded_at timestamp_ntz")
    sheet = spark.createDataFrame([(*row, i, loaded) for i in range(200)], schema)
    sheet.write.parquet(f"{scratch}/funding_sheet.parquet")
    monkeypatch.setattr(portfolio, "run_folder", lambda _, purpose: f"{scratch}/out")
    getattr(portfolio, job)(spark, scratch)
    sizes = exported_parts(f"{scratch}/out")
    assert set(sizes) == datasets
    written, text = map(sum, zip(*sizes.values()))
    assert text > 1800 * 350 and written < text / 3
