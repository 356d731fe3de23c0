"""Erased devices are in neither table afterwards, and every other row stays as it was."""

from __future__ import annotations

import datetime
from collections import Counter

from bidlake.operators.identity import user_ids
from bidlake.plans.erasure import erase_devices
from bidlake.schema import AD_LOG_COLUMNS, AD_LOG_SCHEMA, PROFILE_STORE_SCHEMA
from bidlake.sources.tables import read_table


def rows_of(df) -> Counter:
    return Counter(repr(tuple(row)) for row in df.select(*sorted(df.columns)).collect())


def write_tables(spark, path, log: list[dict], store: list[tuple]) -> str:
    """A table folder with made-up rows."""
    spark.createDataFrame([tuple(row.get(c) for c in AD_LOG_COLUMNS) for row in log], AD_LOG_SCHEMA).write.parquet(f"{path}/ad_log.parquet")
    spark.createDataFrame(store, PROFILE_STORE_SCHEMA).write.parquet(f"{path}/profile_store.parquet")
    return str(path)


def test_erases_exact_ids_and_keeps_the_rest(spark, tmp_path):
    first, second = datetime.date(2026, 1, 1), datetime.date(2026, 1, 2)
    base = write_tables(spark, tmp_path / "tables", [
        {"sessionid": "a", "imei": "1", "mac": "m"}, {"sessionid": "a", "imei": "1", "mac": "m"},  # repeated, and with two requested ids
        {"sessionid": "b", "mac": "m"}, {"sessionid": "c", "imei": "2"}, {"sessionid": "c", "imei": "2"},
        {"sessionid": "d", "imei": "1 "}, {"sessionid": "e", "mac": "M"}, {"sessionid": "f", "mac": "1"}, {"sessionid": "g"}, {"sessionid": "g"},
    ], [("IM: 1", first, [("t", 1)], "t,1"), ("IM: 1", second, None, None), ("IM: 2", first, [], ""), ("IM: 2", first, [], ""), ("IDF: x", second, [], "")])
    requests = spark.createDataFrame([("IM: 1",), ("IM: 1",), ("MC: m",), ("IDF: x",), ("IM: 404",), (None,)], "user_id string")
    output = str(tmp_path / "after")
    record = erase_devices(spark, base, requests, output)
    assert {tuple(r) for r in record.collect()} == {("IM: 1", 2, 2), ("MC: m", 3, 0), ("IDF: x", 0, 1), ("IM: 404", 0, 0)}
    kept = read_table(spark, output, "ad_log")
    assert sorted(r.sessionid for r in kept.collect()) == ["c", "c", "d", "e", "f", "g", "g"]
    assert rows_of(kept) == rows_of(read_table(spark, base, "ad_log").where("sessionid > 'b'"))
    assert rows_of(read_table(spark, output, "profile_store")) == rows_of(read_table(spark, base, "profile_store").where("user_key = 'IM: 2'"))
    # Erasing the same devices again finds nothing.
    again = erase_devices(spark, output, requests, str(tmp_path / "again"))
    assert {(r.log_rows, r.profile_days) for r in again.collect()} == {(0, 0)}
    assert rows_of(read_table(spark, str(tmp_path / "again"), "ad_log")) == rows_of(kept)


def test_odd_tables_and_no_requests(spark, odd, tmp_path):
    log, store = read_table(spark, odd, "ad_log"), read_table(spark, odd, "profile_store")
    nobody = spark.createDataFrame([], "user_id string")
    assert erase_devices(spark, odd, nobody, str(tmp_path / "same")).count() == 0
    assert rows_of(read_table(spark, str(tmp_path / "same"), "ad_log")) == rows_of(log)
    assert rows_of(read_table(spark, str(tmp_path / "same"), "profile_store")) == rows_of(store)

    ids = {i for row in log.select(user_ids().alias("ids")).collect() for i in row.ids}
    asked = {i for i in ids if i.endswith("3")}
    erase_devices(spark, odd, spark.createDataFrame([(i,) for i in asked], "user_id string"), str(tmp_path / "after"))
    expected = Counter(repr(tuple(r)[1:]) for r in log.select(user_ids(), *sorted(log.columns)).collect() if not asked & set(r[0]))
    assert rows_of(read_table(spark, str(tmp_path / "after"), "ad_log")) == expected
