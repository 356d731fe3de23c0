"""Ingest of raw lines: arity and length rules, Java typing, rejects, duplicates."""

from __future__ import annotations

from pyspark.sql import functions as F

from bidlake.operators import quality
from bidlake.plans import ingest as ingest_plans
from bidlake.sources import ingest
from tests.oracle import spark_rows

# Made-up log lines for the tests.
FULL = "a" + "," * 84


def _line(**fields) -> str:
    values = [""] * 85
    values[0] = "s1"
    for index, value in fields.items():
        values[int(index[1:])] = value
    return ",".join(values)


def test_arity_and_length(spark):
    lines = ["x," * 83 + "x",            # 84 fields
             "",                          # empty line: one field
             "," * 84,                    # 85 fields but only 84 characters
             FULL,                        # kept: sessionid 'a'
             FULL + ",extra",             # 86 fields: kept, last ignored
             '"a,b"' + "," * 83]          # quotes are ordinary: 85 fields
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    typed = ingest.typed_log(df).collect()
    assert [r.sessionid for r in typed] == ["a", "a", '"a']
    rejected = {r.value: (r.field_count, r.reason) for r in ingest.rejected_lines(df).collect()}
    assert rejected["x," * 83 + "x"] == (84, "too_few_fields")
    assert rejected[""] == (1, "too_few_fields")
    assert rejected["," * 84] == (85, "too_short")


def test_java_typing_of_fields(spark):
    # Field 8 is requestmode (int) and field 41 winprice (double).
    cases = [("+12", "1e3", 12, 1000.0), ("-3", "1d", -3, 1.0), (" 12", "abc", 0, 0.0),
             ("1.5", "inf", 0, 0.0), ("2147483648", "", 0, 0.0), ("abc", "Infinity", 0, float("inf"))]
    df = spark.createDataFrame([(_line(f8=i, f41=d),) for i, d, _, _ in cases], "value string")
    got = [(r.requestmode, r.winprice) for r in ingest.typed_log(df).collect()]
    assert got == [(i, d) for _, _, i, d in cases]


def test_rejects_and_kept_cover_the_input(spark, sf01):
    lines = ingest_plans.read_table(spark, sf01, "ad_log_lines")
    kept = ingest.typed_log(lines).count()
    dropped = ingest.rejected_lines(lines).count()
    assert kept + dropped == lines.count()


def test_region_counts_file_is_single(spark, sf01, tmp_path):
    paths = ingest_plans.ingest_lines(spark, ingest_plans.read_table(spark, sf01, "ad_log_lines"),
                                      str(tmp_path / "out"))
    files = [p for p in (tmp_path / "out" / "region_counts").iterdir() if p.name.endswith(".parquet")]
    assert len(files) == 1
    counts = spark.read.parquet(paths["region_counts"]).agg(F.sum("count")).first()[0]
    assert counts == ingest_plans.read_ingested_log(spark, paths["lines"]).count()


def test_one_pass_ingest_matches_separate_jobs(spark, odd, tmp_path):
    lines = ingest_plans.read_table(spark, odd, "ad_log_lines")
    paths = ingest_plans.ingest_lines(spark, lines, str(tmp_path / "out"))
    typed = ingest_plans.read_ingested_log(spark, paths["lines"])
    rejected = ingest_plans.read_rejected(spark, paths["lines"])
    assert typed.columns == ingest.typed_log(lines).columns
    assert sorted(spark_rows(typed), key=repr) == sorted(spark_rows(ingest.typed_log(lines)), key=repr)
    assert sorted(spark_rows(rejected)) == sorted(spark_rows(ingest.rejected_lines(lines)))
    assert rejected.count() > 0


def test_ingest_with_nothing_rejected(spark, tmp_path):
    lines = spark.createDataFrame([(FULL,), (FULL,)], "value string")
    paths = ingest_plans.ingest_lines(spark, lines, str(tmp_path / "out"))
    assert ingest_plans.read_ingested_log(spark, paths["lines"]).count() == 2
    assert ingest_plans.read_rejected(spark, paths["lines"]).count() == 0


def test_duplicates_use_all_columns(spark):
    rows = [(1, "a", 1.0), (1, "a", 1.0), (1, "a", 2.0), (None, "b", float("nan")),
            (None, "b", float("nan")), (2, "c", -0.0), (2, "c", 0.0)]
    df = spark.createDataFrame(rows, "k int, s string, d double")
    got = {(r.k, r.s, r.copies) for r in quality.duplicate_rows(df, ["k", "s"]).collect()}
    assert got == {(1, "a", 2), (2, "c", 2), (None, "b", 2)}


def test_partitioned_write_round_trip(spark, sf001, tmp_path):
    from bidlake.sources import sinks
    from bidlake.sources.tables import ad_log

    log = ad_log(spark, sf001)
    path = str(tmp_path / "by_region")
    sinks.write_partitioned(log, path, ["provincename", "cityname"], spread=["sessionid"])
    back = ingest_plans.read_partitioned_log(spark, path).select(*log.columns)
    assert back.exceptAll(log).count() == 0 and log.exceptAll(back).count() == 0
