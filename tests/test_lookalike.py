"""People are ranked by how much they resemble those who clicked."""

from __future__ import annotations

from collections import defaultdict

import pytest

from bidlake.operators import lookalike
from bidlake.plans import audience, identity
from bidlake.sources.tables import ad_log
from tests.test_audience import write_log


def ranked_right(rows) -> float:
    """The share of pairs of a seed and another person where the seed scores higher, ties by half."""
    seeds, others = [r.score for r in rows if r.seed], [r.score for r in rows if not r.seed]
    return sum((s > o) + (s == o) / 2 for s in seeds for o in others) / (len(seeds) * len(others))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_scores_every_person(spark, tables, request):
    base = request.getfixturevalue(tables)
    rows = audience.lookalike_audience(spark, base).collect()
    people = {r.id: r.component for r in identity.identity_components(spark, base).collect()}
    assert sorted(r.person for r in rows) == sorted(set(people.values()))
    clicks = identity.ids.with_user_ids(ad_log(spark, base).where("iseffective = 1 AND requestmode = 3")).collect()
    assert {r.person for r in rows if r.seed} == {people[r.user_ids[0]] for r in clicks if r.user_ids}
    assert all(0 <= r.score <= 1 for r in rows)
    assert ranked_right(rows) >= 0.6


def test_finds_a_planted_habit_and_measures_it(spark, tmp_path):
    # Made-up people: those who see slot "a" click four times in five, the others once in five.
    rows = []
    for i in range(600):
        person, habit = {"imei": str(i), "iseffective": 1}, i % 2
        rows.append(person | {"requestmode": 2, "adspacetypename": "ab"[habit]})
        if (i // 2) % 5 < (1 if habit else 4):
            rows.append(person | {"requestmode": 3, "adspacetypename": "click"})
    base, run = write_log(spark, tmp_path / "tables", rows), str(tmp_path / "run")
    found = audience.lookalike_audience(spark, base, run_path=run).collect()
    assert len(found) == 600 and sum(r.seed for r in found) == 300
    by_habit = defaultdict(set)
    for r in found:
        by_habit[int(r.person.removeprefix("IM: ")) % 2].add(r.score)
    assert len(by_habit[0]) == len(by_habit[1]) == 1  # equal profiles score the same, whether clicked or not
    assert min(by_habit[0]) > 0.6 and max(by_habit[1]) < 0.4
    assert spark.read.parquet(f"{run}/ranking/*").first().ranked_right > 0.7


def test_without_seeds_or_people(spark, tmp_path):
    base = write_log(spark, tmp_path / "one", [{"imei": "1"}, {"imei": "2"}, {"requestmode": 3, "iseffective": 1}])
    assert {tuple(r) for r in audience.lookalike_audience(spark, base).collect()} == {("IM: 1", False, 0.5), ("IM: 2", False, 0.5)}
    only_clicks = write_log(spark, tmp_path / "two", [{"imei": "1", "requestmode": 3, "iseffective": 1}])
    assert [tuple(r) for r in audience.lookalike_audience(spark, only_clicks).collect()] == [("IM: 1", True, 0.5)]
    assert audience.lookalike_audience(spark, write_log(spark, tmp_path / "none", [])).count() == 0


def test_terms_follow_the_weight(spark):
    profiles = spark.createDataFrame([([("a", 1), ("b", 7), ("c", -2)],), ([],)], "tags array<struct<tag:string,weight:bigint>>")
    assert [r.terms for r in lookalike.with_terms(profiles).collect()] == [["a", "b", "b", "b", "", "", ""], []]
