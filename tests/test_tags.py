"""Tag strings of every family, stop words, and the counting of weights and rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from bidlake.operators import tags as tg
from bidlake.operators.lookups import load_app_dict, repair_app_name
from bidlake.plans import tags as plans
from tests.builders import log_rows


def _counts(spark, rows, families, **lookups):
    log = log_rows(spark, rows)
    stops = lookups.pop("stop_words", None)
    rows_ = tg.row_tags(log, families, **lookups)
    entries = tg.entry_weights(rows_, tg.tag_entries(F.col("plain"), F.col("words")), [], stops)
    return {r.tag: (r.weight, r.rows) for r in tg.tag_counts(entries).collect()}


def test_ad_slot(spark):
    rows = [{"adspacetype": 3, "adspacetypename": "banner"}, {"adspacetype": 123, "adspacetypename": " "},
            {"adspacetype": 0, "adspacetypename": "banner"}, {"adspacetype": 12, "adspacetypename": "　"}]
    assert _counts(spark, rows, ["ad_slot"]) == {
        "LC03": (1, 1), "LN banner": (2, 2), "LC123": (1, 1), "LC12": (1, 1)}


def test_simple_families(spark):
    rows = [{"adplatformproviderid": 100001, "client": 9, "networkmannerid": 3, "networkmannername": "Wifi",
             "ispid": 1, "ispname": "isp1", "provincename": "P1", "cityname": ""}]
    got = _counts(spark, rows, ["channel", "os", "network", "carrier", "location"])
    assert set(got) == {"CN 100001", "_ 其 他 D00010004", "Wifi D00020003", "isp1 D00030001", "ZPP1", "ZC"}


def test_keywords_and_stop_words(spark):
    rows = [{"keywords": "ab|abc|abc|eightchr|ninechars|stop"}, {"keywords": "abc|😀😀"}]
    stops = spark.createDataFrame([("stop",), ("Abc",)], "word string")
    got = _counts(spark, rows, ["keyword"], stop_words=stops)
    assert got == {"Kabc": (3, 2), "Keightchr": (1, 1), "K😀😀": (1, 1)}


def test_same_text_from_two_families_is_one_tag(spark):
    # A business area named like a keyword tag, in the same row, made up for the test.
    cache = spark.createDataFrame([("wtw3sznz", ["Kfoo"], None)], "geohash string, areas array<string>, updated_at timestamp")
    rows = [{"long": "121.507412", "lat": "31.240955", "keywords": "foo"}]
    got = _counts(spark, rows, ["keyword", "business_area"], geo_cache=cache,
                  stop_words=spark.createDataFrame([("bar",)], "word string"))
    assert got == {"Kfoo": (2, 1)}
    stopped = _counts(spark, rows, ["keyword", "business_area"], geo_cache=cache,
                      stop_words=spark.createDataFrame([("foo",)], "word string"))
    assert stopped == {"Kfoo": (1, 1)}


def test_app_tags_and_repair(spark):
    lines = spark.createDataFrame([(1, "0\tVideo\tx\ty\ta1"), (2, "short\tline")], "line_no bigint, value string")
    app_dict = load_app_dict(lines)
    rows = [{"appid": "a1", "appname": "其他"}, {"appid": "a1", "appname": "Logged"},
            {"appid": "a2", "appname": "其他"}]
    assert _counts(spark, rows, ["app"], app_dict=app_dict) == {"APP Video": (2, 2), "APP 其他": (1, 1)}
    assert _counts(spark, rows, ["app"], app_dict=app_dict, app_fallback="appid") == {
        "APP Video": (2, 2), "APP a2": (1, 1)}
    repaired = [r.appname for r in repair_app_name(log_rows(spark, rows), app_dict).orderBy("appname").collect()]
    assert sorted(repaired) == sorted(["Video", "Logged", "其他"])


def test_dictionary_last_line_wins(spark):
    lines = spark.createDataFrame([(1, "0\tOld\tx\ty\ta1"), (3, "0\tNew\tx\ty\ta1"), (2, "0\tMid\tx\ty\ta1"),
                                   (4, "0\tEmpty id\tx\ty\t")], "line_no bigint, value string")
    got = {r.appid: r.dict_name for r in load_app_dict(lines).collect()}
    assert got == {"a1": "New", "": "Empty id"}


def test_keyword_counts_per_day(spark):
    rows = [{"requestdate": "2016-10-01 06:19:17", "keywords": "abc|abc|stop"},
            {"requestdate": "2016-10-01 23:00:00", "keywords": "abc|wxyz"},
            {"requestdate": "2016-10-02 00:00:01", "keywords": "abc"},
            {"requestdate": None, "keywords": None},
            {"requestdate": "", "keywords": "wxyz"}]
    log = log_rows(spark, rows).withColumn("request_day", F.substring("requestdate", 1, 10))
    stops = spark.createDataFrame([("stop",)], "word string")
    tagged = tg.row_tags(log, ["keyword"])
    entries = tg.entry_weights(tagged, tg.tag_entries(F.col("plain"), F.col("words")), ["request_day"], stops)
    got = {(r.request_day, r.tag): (r.weight, r.rows)
           for r in tg.tag_counts(entries, ["request_day"]).collect()}
    assert got == {("2016-10-01", "Kabc"): (3, 2), ("2016-10-01", "Kwxyz"): (1, 1),
                   ("2016-10-02", "Kabc"): (1, 1), ("", "Kwxyz"): (1, 1)}


def test_keyword_trend_adds_up_to_keyword_counts(spark, sf01):
    total = {r.tag: (r.weight, r.rows) for r in plans.tag_keyword_counts(spark, sf01).collect()}
    summed = {}
    for r in plans.keyword_tag_trend(spark, sf01).collect():
        w, n = summed.get(r.tag, (0, 0))
        summed[r.tag] = (w + r.weight, n + r.rows)
    assert summed == total


def _weighted_family():
    # Made-up weighted family: the slot type weighs its bid floor, the slot name 2; odd pairs included.
    def pair(tag, weight):
        return F.struct(tag.cast("string").alias("tag"), weight.cast("int").alias("weight"))
    return F.array(
        pair(F.concat(F.lit("T"), F.col("adspacetype").cast("string")), F.col("bidfloor")),
        F.when(F.col("adspacetypename") != "", pair(F.col("adspacetypename"), F.lit(2))),
        pair(F.lit(None), F.lit(5)),
    )


def test_weighted_caller_family_counts(spark):
    rows = [{"adspacetype": 1, "bidfloor": 3.0, "adspacetypename": "banner"},
            {"adspacetype": 1, "bidfloor": 4.0, "adspacetypename": ""},
            {"adspacetype": 2, "bidfloor": 0.0, "adspacetypename": "T2"}]
    tagged = tg.row_tags(log_rows(spark, rows), ["ad_slot"], extra=[_weighted_family()])
    entries = tg.entry_weights(tagged, tg.tag_entries(F.col("plain"), F.col("words"),
                                                       weighted=F.col("weighted")), [], None)
    got = {r.tag: (r.weight, r.rows) for r in tg.tag_counts(entries).collect()}
    # 'T2' comes as a zero-weight pair and as a slot name of weight 2 in the same row: one row.
    assert got == {"LC01": (2, 2), "LC02": (1, 1), "LN banner": (1, 1), "LN T2": (1, 1),
                   "T1": (7, 2), "banner": (2, 1), "T2": (2, 1)}


def test_weighted_caller_family_profiles(spark):
    from bidlake.operators import profiles as pr
    rows = [{"imei": "1", "adspacetype": 1, "bidfloor": 3.0, "adspacetypename": ""},
            {"imei": "1", "adspacetype": 1, "bidfloor": 4.0, "adspacetypename": ""},
            {"imei": "2", "adspacetype": 0, "bidfloor": 1.0, "adspacetypename": "x"}]
    tagged = pr.with_families(log_rows(spark, rows), ["channel"], extra=[_weighted_family()])
    got = {(tuple(r.user_ids), r.tag): r.weight for r in pr.id_list_profiles(tagged, None).collect()}
    assert got == {(("IM: 1",), "CN 0"): 2, (("IM: 1",), "T1"): 7,
                   (("IM: 2",), "CN 0"): 1, (("IM: 2",), "T0"): 1, (("IM: 2",), "x"): 2}


def test_null_weighted_family_emits_nothing(spark):
    tagged = tg.row_tags(log_rows(spark, [{"adspacetype": 1}]), ["ad_slot"],
                         extra=[F.lit(None).cast("array<struct<tag:string,weight:int>>")])
    assert tagged.select("weighted").first()[0] == []
