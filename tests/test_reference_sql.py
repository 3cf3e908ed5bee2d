"""Every job that has reference SQL returns what its SQL returns, on two table folders."""

import pytest

from compare import diff_rows, duck
from ledgerline.plans import (
    analytics, boundary_jobs, geography, place_repair, portfolio, profiling, quality, reference_sql,
    reference_sql_names, summaries, workbook_jobs,
)
from ledgerline.streaming import jobs as streaming_jobs
from ledgerline.streaming import reference_sql as stream_sql

MODULES = [portfolio, summaries, geography, quality, profiling, analytics, workbook_jobs, boundary_jobs, place_repair]
RENAMED = {"year_columns": quality.year_columns_job, "export_csv": quality.export_sheet_csv}
STREAMED = ["streaming_long_append", "streaming_mechanism_totals", "load_volume_by_month"]


def job(name):
    if name in RENAMED:
        return RENAMED[name]
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    got = job(name)(spark, tables).collect()
    want = duck(tables).execute(reference_sql(name)).fetchall()
    assert diff_rows(got, want) == []


@pytest.mark.parametrize("name", STREAMED)
def test_streamed_job_matches_sql(spark, data_root, name):
    tables = f"{data_root}/odd"
    got = getattr(streaming_jobs, name)(spark, tables).collect()
    want = duck(tables).execute(stream_sql(name)).fetchall()
    assert diff_rows(got, want) == []
