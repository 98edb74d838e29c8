"""Test that the cascade orders rules by rejections per unit cost and matches applying all rules.

The low-quality texts are synthetic.
"""

import random

import pytest

from staycourse.llm import quality
from staycourse.llm.quality_rules import RULES, TextMetrics
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_documents,
    edge_case_rows,
    random_words,
    sorted_tuples,
)
from tests.support import get_physical_plan

WORDS = random_words(random.Random(3), 60)
CLEAN_TEXT = " ".join(WORDS)
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:9]),
    "repeated_phrases": " ".join(WORDS + WORDS[:7]),
    "odd_word_length": " ".join(word * 6 for word in WORDS),
    "many_symbols": "## ".join(WORDS),
    "repeated_lines": "\nmenu\n".join(
        " ".join(WORDS[n : n + 10]) for n in range(0, 60, 10)
    ),
    "few_letter_words": " ".join(f"{word} {i}" for i, word in enumerate(WORDS)),
    "stuttering": " ".join(f"{word} {word}" for word in WORDS),
    "one_word_dominates": " buy ".join(WORDS),
    "bullet_list": "".join(
        f"- {' '.join(WORDS[n : n + 6])}\n" for n in range(0, 60, 6)
    ),
    "cut_off_lines": "...\n".join(WORDS),
}


def failed_rules(text):
    return [
        name for name, rule in RULES.items() if rule(TextMetrics((text or "").encode()))
    ]


@pytest.mark.parametrize("name", RULES)
def test_each_low_quality_text_fails_only_its_rule(name):
    assert failed_rules(LOW_QUALITY_TEXTS[name]) == [name]
    assert failed_rules(CLEAN_TEXT) == []


def test_text_metrics_match_hand_computed_values():
    metrics = TextMetrics(
        "a b c d e f\n \n \n<é>\xa0|\na b c d e f\n<é>\xa0|\r\nb c d e x".encode()
    )
    assert (metrics.n_words, metrics.word_chars, metrics.n_symbols) == (19, 27, 6)
    assert (metrics.n_dup_lines, metrics.n_repeat_words) == (1, 14)
    assert [TextMetrics(b"a " * count).n_repeat_words for count in (4, 5, 6)] == [
        0,
        0,
        6,
    ]


def test_rule_ranking_ignores_already_rejected_texts():
    profile = quality.RuleProfile(
        {"idle": 0.1, "best": 1, "shadowed": 1.1, "slow": 9},
        {frozenset({"best", "shadowed"}): 50, frozenset({"slow"}): 20, frozenset(): 30},
    )
    assert profile.order() == ["best", "slow", "idle", "shadowed"]


def test_cascade_orders_equally_selective_rules_by_cost(spark):
    rules = {
        "slow": lambda m: sum(range(200_000)) > 0 and m.n_words < 10,
        "quick": lambda m: m.n_words < 10,
    }
    docs = make_documents(spark, list(enumerate([CLEAN_TEXT, "short"] * 50)))
    assert list(quality.plan_cascade(docs, rules, sample_rows=30)) == ["quick", "slow"]


def test_cascade_short_circuits_on_first_rejection(spark):
    cascade = {
        "empty": lambda m: m.n_words == 0,
        "long": lambda m: m.word_chars / m.n_words > 9,
    }
    results = quality.evaluate_rules(
        make_documents(spark, [(1, None), (2, CLEAN_TEXT), (3, "x" * 10)]), cascade
    )
    assert sorted_tuples(results.collect()) == [(1, "empty"), (2, None), (3, "long")]


def test_filter_keeps_exactly_the_rows_passing_all_rules(spark):
    rows = [
        *edge_case_rows(200_000),
        *enumerate(LOW_QUALITY_TEXTS.values()),
        (None, CLEAN_TEXT),
        (7, CLEAN_TEXT),
        (7, CLEAN_TEXT),
    ]
    docs = make_documents(spark, rows)
    filtered = quality.filter_by_rules(docs, quality.plan_cascade(docs))
    assert filtered.columns == docs.columns
    assert sorted_tuples(filtered.collect()) == sorted_tuples(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in rows if not failed_rules(row[1])
    )
    assert "Exchange" not in get_physical_plan(filtered)


def test_cascade_includes_all_rules_for_empty_input(spark):
    docs = make_documents(spark, [])
    cascade = quality.plan_cascade(docs)
    assert cascade == RULES
    assert (
        quality.filter_by_rules(docs, cascade).count()
        == quality.evaluate_rules(docs, cascade).count()
        == 0
    )
