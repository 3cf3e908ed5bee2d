"""The command-line runner writes a job's result where asked."""

import pytest

from ledgerline.__main__ import main
from ledgerline.catalog import JOBS


def test_runs_a_job_to_parquet(spark, data_root, scratch):
    out = f"{scratch}/report.parquet"
    main(["discrepancy_report", f"{data_root}/sf0.001", "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["IM", "TEC", "FY_amount", "diff"] and written.count() > 0


def test_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
    assert "funding_long" in JOBS
