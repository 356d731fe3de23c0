"""Plan checks: no Python evaluation, pruned log scans, broadcast dimensions."""

from __future__ import annotations

import re

import pytest

from bidlake.plans import identity, profiles, reports, tags
from tests.test_oracles import CASES

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _log_scans(plan: str) -> list[list[str]]:
    """The columns read by every scan of the ad log in ``plan``."""
    scans = []
    for line in plan.splitlines():
        m = re.search(r"FileScan parquet \[([^\]]*)\]", line)
        if m and "/ad_log.parquet" in line:
            scans.append([c.split("#")[0] for c in m.group(1).split(",")])
    return scans


@pytest.mark.parametrize("name", sorted(CASES))
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(CASES[name][0](spark, sf001))
    assert not [node for node in PYTHON_NODES if node in plan]


@pytest.mark.parametrize("job,columns", [
    (reports.location_report, 11),
    (reports.funnel_by_hour, 10),
    (tags.all_tag_counts, 15),
    (tags.keyword_tag_trend, 2),
    (profiles.profile_by_primary_id, 17),
    (identity.identity_edges, 15),
])
def test_log_scans_read_only_needed_columns(spark, sf001, job, columns):
    scans = _log_scans(_plan(job(spark, sf001)))
    assert scans
    for read in scans:
        assert "title" not in read
        assert len(read) <= columns


def test_tag_dimensions_are_broadcast(spark, sf001):
    plan = _plan(tags.all_tag_counts(spark, sf001))
    assert plan.count("BroadcastExchange") >= 3  # app dictionary, geo cache, stop words
    assert "SortMergeJoin" not in plan


def test_components_do_not_rescan_the_log(spark, sf001):
    # The rounds and the vertex set both start from the links written once.
    assert _log_scans(_plan(identity.identity_components(spark, sf001))) == []


def test_tag_entries_of_full_profiles_are_shuffled_once(spark, sf001):
    plan = _plan(profiles.tag_profiles_by_id_list(spark, sf001)).split("Initial Plan")[0]
    assert "Window" not in plan
    assert len(re.findall(r"Exchange hashpartitioning\(user_ids", plan)) == 1
