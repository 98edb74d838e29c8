"""Tests for point-in-time blocklist matching of captures. All URLs and entries are synthetic."""

import random
import re

import pytest

from staycourse.llm import url_filter
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    table,
    sorted_tuples,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, run_concurrently

ENTRIES = [
    ("Bad.example", "block", "spam", 10, None),
    ("bad.example", "remove", None, 20, None),
    ("bad.example", "block", "malware", 30, 40),
    ("ok.bad.example", "allow", None, 0, None),
    ("https://shop.example/ads/", "block", "ads", 0, None),
    ("shop.example/ads/own", "allow", None, 5, None),
    ("tie.example", "allow", None, 1, None),
    ("tie.example", "block", "spam", 1, None),
    ("tie.example", "block", "spam", 1, None),
    ("late.example", "block", None, 9, 3),
    ("[::1]", "block", None, 0, None),
    (None, "block", None, 0, None),
    ("", "block", None, 0, None),
    ("shop.example", "frown", None, 0, None),
    ("shop.example", None, None, 0, None),
    ("shop.example", "block", None, None, None),
]
CAPTURES = [
    *(
        ("http://bad.example/", ts, ts in (10, 19, 30))
        for ts in (9, 10, 19, 20, 30, 40)
    ),
    *[("HTTPS://me:secret@WWW.Bad.Example.:8080?x=1", 15, True)] * 2,
    ("bad.example/" + "deep/" * 3_000, 15, True),
    ("http://" + "sub." * 3_000 + "bad.example", 15, True),
    ("http://notbad.example", 15, False),
    ("http://bad.example.org", 15, False),
    ("http://a.ok.bad.example/x", 15, False),
    ("http://good.example/?next=http://bad.example/@bad.example", 15, False),
    ("http://shop.example//ads#top", 1, True),
    ("http://shop.example/adsl", 1, False),
    ("http://shop.example/ads/own/1", 4, True),
    ("http://shop.example/ads/own/1", 5, False),
    ("http://tie.example", 1, True),
    ("http://late.example", 9, False),
    ("http://[::1]:80/", 1, True),
    ("http://bad.example/", None, False),
    ("", 15, False),
    (None, 15, False),
]


def make_skewed_history():
    """Generate captures and entries skewed toward one host, so that it spans several ranges."""
    rng = random.Random(10)
    hosts = ["hot.example"] * 8 + ["a.example", "z.example"]
    actions = url_filter.ACTIONS
    entries = [
        (
            rng.choice(hosts),
            rng.choice(actions),
            None,
            listed_at,
            listed_at + rng.randint(1, 60),
        )
        for listed_at in rng.sample(range(1000), 150)
    ] + [("hot.example", "block", None, 1000, 9999)]

    def is_blocked(host, fetched_at):
        prior_entries = [
            entry for entry in entries if entry[0] == host and entry[3] <= fetched_at
        ]
        latest = max(prior_entries, key=lambda entry: entry[3], default=None)
        return latest is not None and latest[1] == "block" and fetched_at < latest[4]

    captures = [(rng.choice(hosts), rng.randrange(3000)) for _ in range(3000)]
    return [(*capture, is_blocked(*capture)) for capture in captures], entries


@pytest.fixture(scope="module")
def runs(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 9)
    cases = {
        "by hand": (url_filter.judge_captures, CAPTURES, ENTRIES),
        "busy": (url_filter.judge_captures, *make_skewed_history()),
        "dropping": (url_filter.drop_blocked, CAPTURES, ENTRIES),
        "no entries": (url_filter.drop_blocked, CAPTURES, []),
        "no captures": (url_filter.judge_captures, [], ENTRIES),
    }

    def run_case(case):
        operator, captures, entries = cases[case]
        entry_schema = "pattern string, action string, category string, listed_at int, expires_at int"
        captures_df = table(
            session, captures, "url string, fetched_at int, wanted boolean"
        )
        result_df = operator(
            with_conflicting_columns(captures_df), table(session, entries, entry_schema)
        )
        assert not re.search(
            "Python|Pandas|InArrow|Cartesian|NestedLoop", get_physical_plan(result_df)
        )
        return result_df.collect()

    return run_concurrently(run_case, cases)


@pytest.mark.parametrize(
    "case, captures", [("by hand", CAPTURES), ("busy", make_skewed_history()[0])]
)
def test_applies_blocklist_as_of_fetch_time(runs, case, captures):
    actual = ((row.url, row.fetched_at, row.blocked) for row in runs[case].result())
    assert sorted_tuples(actual) == sorted_tuples(captures)


def test_result_includes_matched_entry_and_validity_interval(runs):
    (row,) = (row for row in runs["by hand"].result() if row.fetched_at == 19)
    assert (row.pattern, row.category) == ("bad.example", "spam")
    assert (row.valid_from.timestamp(), row.valid_to.timestamp()) == (10, 20)


def test_drop_blocked_leaves_allowed_captures_unchanged(runs):
    expected = [
        (*capture, *CONFLICTING_COLUMN_NAMES) for capture in CAPTURES if not capture[2]
    ]
    assert sorted_tuples(runs["dropping"].result()) == sorted_tuples(expected)
    assert len(runs["no entries"].result()) == len(CAPTURES)
    assert runs["no captures"].result() == []
