"""The command-line runner resolves jobs and writes their result."""

from __future__ import annotations

import pytest

from bidlake import __main__ as cli
from bidlake.plans import ingest, reports
from bidlake.sources.tables import read_table


def test_resolve():
    assert cli.resolve("reports.location_report") is reports.location_report
    with pytest.raises(SystemExit):
        cli.resolve("reports.no_such_job")
    with pytest.raises(SystemExit):
        cli.resolve("location_report")


def test_runs_a_job(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    cli.main(["reports.region_counts", sf001, out])
    assert spark.read.parquet(out).count() == reports.region_counts(spark, sf001).count()


def test_ingests_raw_text(spark, sf001, tmp_path):
    text = str(tmp_path / "raw")
    read_table(spark, sf001, "ad_log_lines").write.text(text)
    out = str(tmp_path / "ingested")
    cli.main(["ingest", text, out])
    typed = ingest.read_ingested_log(spark, out + "/lines")
    assert typed.count() == ingest.ingest_log(spark, sf001).count()
    assert spark.read.parquet(out + "/region_counts").count() > 0
