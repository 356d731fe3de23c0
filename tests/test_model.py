"""The click-propensity model learns something and scores every impression."""

from __future__ import annotations

from pyspark.sql import functions as F

from bidlake.operators import model as cm
from bidlake.plans.model import click_propensity_model
from bidlake.sources.tables import ad_log


def test_scores_every_effective_impression(spark, sf01):
    scored = click_propensity_model(spark, sf01)
    impressions = ad_log(spark, sf01).where("iseffective = 1 AND requestmode = 2").count()
    assert scored.count() == impressions
    stats = scored.agg(F.min("click_probability"), F.max("click_probability"), F.first("holdout_auc")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert 0.0 <= stats[2] <= 1.0


def test_labels_follow_sessions(spark):
    # Made-up sessions: s1 has an impression and a click, s2 only an impression.
    from tests.builders import log_rows

    log = log_rows(spark, [{"sessionid": "s1", "requestmode": 2, "iseffective": 1},
                           {"sessionid": "s1", "requestmode": 3, "iseffective": 1},
                           {"sessionid": "s2", "requestmode": 2, "iseffective": 1}])
    got = {r.sessionid: r.clicked for r in cm.labelled_impressions(log).collect()}
    assert got == {"s1": 1.0, "s2": 0.0}


def test_finds_a_planted_habit(spark):
    # Made-up sessions: impressions of one app are clicked four times in five, those of the others once in five.
    from tests.builders import log_rows

    rows = []
    for i in range(1500):
        app = f"app{i % 3}"
        shown = {"sessionid": f"s{i}", "appid": app, "iseffective": 1, "requestmode": 2}
        clicked = (i // 3) % 5 < (4 if app == "app0" else 1)
        rows += [shown, shown | {"requestmode": 3}] if clicked else [shown]
    impressions = cm.labelled_impressions(log_rows(spark, rows))
    fitted = cm.fit(impressions)
    assert fitted.holdout_auc > 0.7
    chance = {r[0]: r[1] for r in cm.score(fitted.model, impressions).groupBy("appid").agg(F.avg("click_probability")).collect()}
    assert chance["app0"] > 0.6 and max(chance["app1"], chance["app2"]) < 0.4
