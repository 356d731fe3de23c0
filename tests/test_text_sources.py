"""Raw text files read into the tables the jobs take: exact round trips and line order."""

from __future__ import annotations

import pytest

from bidlake.operators import geocode
from bidlake.operators.lookups import load_app_dict, load_stopwords
from bidlake.sources import ingest, text
from bidlake.sources.tables import read_table
from tests.oracle import spark_rows


def _rows(df):
    return sorted(spark_rows(df), key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_log_lines_round_trip_through_text(spark, tmp_path, request, folder):
    base = request.getfixturevalue(folder)
    lines = read_table(spark, base, "ad_log_lines")
    path = str(tmp_path / "log")
    lines.write.text(path)
    back = text.read_log_lines(spark, path)
    assert _rows(back) == _rows(lines)
    assert _rows(ingest.typed_log(back)) == _rows(ingest.typed_log(lines))


def test_dictionary_lines_keep_file_order_across_partitions(spark, tmp_path):
    # A made-up dictionary: 3,000 lines, where every app id appears three times.
    path = tmp_path / "app_dict.txt"
    lines = [f"{i}\tname-{i}\tx\ty\tapp{i % 1000}" for i in range(3000)]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = text.read_app_dict_lines(spark, str(path))
        assert df.rdd.getNumPartitions() > 4
        ordered = [r.value for r in df.orderBy("line_no").collect()]
        names = {r.appid: r.dict_name for r in load_app_dict(df).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert ordered == lines
    assert names == {f"app{k}": f"name-{2000 + k}" for k in range(1000)}


def test_stop_word_files(spark, tmp_path):
    folder = tmp_path / "stop"
    folder.mkdir()
    (folder / "stop_base.txt").write_text("the\n of\nthe\n", encoding="utf-8")
    (folder / "stop_more.txt").write_text("and\n\n", encoding="utf-8")
    df = text.read_stop_words(spark, str(folder))
    got = sorted((r.word, r.file) for r in df.collect())
    assert got == [("", "stop_more.txt"), (" of", "stop_base.txt"), ("and", "stop_more.txt"),
                   ("the", "stop_base.txt"), ("the", "stop_base.txt")]
    assert sorted(r.word for r in load_stopwords(df).collect()) == ["", " of", "and", "the"]


def test_geocoder_answers_round_trip_through_text(spark, sf01, tmp_path):
    stored = read_table(spark, sf01, "geocode_responses")
    path = str(tmp_path / "answers")
    stored.select("body").write.text(path)
    back = text.read_geocode_responses(spark, path)
    assert back.select("response_id").distinct().count() == stored.count()
    assert back.where("location IS NOT NULL").count() == 0
    assert back.where("fetched_at IS NULL").count() == 0

    def pois(df):
        return sorted(spark_rows(geocode.pois(df).drop("response_id")), key=repr)

    def areas(df):
        return sorted(spark_rows(geocode.response_areas(df).select("valid", "areas")), key=repr)

    assert pois(back) == pois(stored)
    assert areas(back) == areas(stored)


def test_geocoder_answer_lines(spark, tmp_path):
    # Made-up answers: one with a POI and an area, one failed, one not JSON at all.
    path = tmp_path / "answers.json"
    path.write_text(
        '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]},'
        '"pois":[{"id":"p1","businessarea":"A","type":"x;y"}]}}\n'
        '{"status":"0"}\n'
        'not json\n', encoding="utf-8")
    answers = text.read_geocode_responses(spark, str(path))
    assert [(r.businessarea, r.type) for r in geocode.pois(answers).collect()] == [("A", "x;y")]
    assert sorted(len(r.areas) for r in geocode.response_areas(answers).collect()) == [0, 0, 1]
