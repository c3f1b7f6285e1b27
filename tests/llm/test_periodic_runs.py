"""Tests for periodic run detection against a brute-force reference implementation. All texts are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgersift.llm.periodic_runs import (
    collapse_periodic_runs,
    cut_periodic_runs,
    periodic_runs,
    repeat_cuts,
)
from ledgersift.llm.synchronizing import find_runs, build_synchronizing_set
from ledgersift.llm.texts import splitmix64
from tests.comparing import assert_rows_equal
from tests.llm.corpora import make_df, get_executed_plan, random_text


def reference_runs(words, min_words=6, min_repeats=4):
    """Find runs by trying every period at every position. Periods ascend, so each run gets its smallest period."""
    word_ids, period_by_span = {}, {}
    symbols = np.array([word_ids.setdefault(word, len(word_ids)) for word in words])
    for period in range(1, len(words) // min_repeats + 1):
        breaks = np.r_[
            -1,
            np.flatnonzero(symbols[period:] != symbols[:-period]),
            len(words) - period,
        ]
        lengths = np.diff(breaks) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            period_by_span.setdefault((int(breaks[i] + 1), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(words, runs):
    dropped = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(word for index, word in enumerate(words) if index not in dropped)


def words_of(text):
    return [word.decode() for word in (text or "").encode().split()]


def make_nested_repeats(rng, depth):
    """Generate nested, overlapping runs by recursively repeating and truncating blocks over a small alphabet."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 4))
    block = [
        symbol
        for _ in range(rng.randint(1, 2))
        for symbol in make_nested_repeats(rng, depth - 1)
    ]
    return (block * 7)[: rng.randint(len(block), 6 * len(block))] + rng.choices(
        range(4), k=rng.randint(0, 1)
    )


def assert_finds_all_runs(symbols):
    actual = find_runs(np.array(symbols, np.int64), len(symbols))
    assert list(map(tuple, actual.tolist())) == reference_runs(symbols, min_words=0)


@settings(max_examples=300, deadline=None)
@given(st.integers(), st.integers(1, 4))
def test_finds_all_nested_and_overlapping_runs(seed, depth):
    assert_finds_all_runs(make_nested_repeats(random.Random(seed), depth))


@pytest.mark.parametrize("extra", [-1, 0, 1])
def test_four_repeat_threshold_is_exact_for_every_period(extra):
    rng = random.Random(extra)
    for period in [*range(1, 140), 255, 256, 257, 1024, 1025]:
        for block in (rng.choices(range(50), k=period), [0] * (period - 1) + [1]):
            assert_finds_all_runs((block * 5)[: 4 * period + extra])
            assert_finds_all_runs(
                [99] * rng.randint(1, 3)
                + (block * 6)[period // 2 :][: 4 * period + extra]
                + [98]
            )


def test_synchronizing_set_has_bounded_density_and_is_locally_consistent():
    scale, shift = 32, 5_000
    window_hashes = np.tile(splitmix64(np.arange(1, shift + 1, dtype=np.uint64)), 2)
    positions = build_synchronizing_set(
        window_hashes, np.zeros(len(window_hashes), bool), scale
    )
    assert len(positions) < 3 * len(window_hashes) / scale
    assert np.diff(positions).max() <= scale
    assert np.array_equal(
        positions[positions < shift - scale] + shift, positions[positions >= shift]
    )


@pytest.mark.parametrize("limits", [(6, 4), (20, 5)])
def test_periodic_runs_match_reference(spark, limits):
    rng = random.Random(5)
    repetitive_texts = [
        " ".join(map("wörd{}".format, make_nested_repeats(rng, 3))) for _ in range(30)
    ]
    edge_cases = [
        None,
        "",
        " \t\r\n",
        "a a a",
        "a a a",
        "a\ta\na\x0ba\x0ca\r a ",
        "a A a A a a a",
        "\0 " * 7,
        "a\xa0" * 9,
    ]
    texts = [
        *edge_cases,
        *repetitive_texts,
        repetitive_texts[0],
        "x" * 300_000,
        random_text(rng, 500),
    ]
    result = make_df(spark, enumerate(texts)).select(
        "doc_id", periodic_runs(col("text"), *limits)
    )
    assert "Exchange" not in get_executed_plan(result)
    actual = dict(result.collect())
    for doc_id, words in enumerate(map(words_of, texts)):
        runs = reference_runs(words, *limits)
        assert tuple(actual[doc_id]) == (
            len(words),
            runs,
            reference_collapse(words, runs),
        )


def test_finds_runs_at_end_of_very_long_text(spark):
    prefix = [f"a{n}" for n in range(300_000)]
    passage = [f"b{n}" for n in range(50_001)]
    text = " ".join(prefix + passage * 4 + ["z"] * 100_000)
    ((actual,),) = (
        make_df(spark, [(1, text)]).select(periodic_runs(col("text"))).collect()
    )
    assert actual.runs == [(300_000, 200_004, 50_001), (500_004, 100_000, 1)]
    assert actual.collapsed == " ".join([*prefix, *passage, "z"])


def test_collapse_only_changes_texts_with_periodic_runs(spark):
    rows = [
        (1, "so\nit goes " * 5 + "on"),
        (None, "two\n lines"),
        (None, "two\n lines"),
        (3, None),
        (4, ""),
    ]
    documents = make_df(spark, rows).selectExpr("*", "1 AS runs", "2 AS collapsed")
    collapsed_df = collapse_periodic_runs(documents)
    assert collapsed_df.columns == documents.columns
    assert_rows_equal(
        collapsed_df.select("doc_id", "text"), [(1, "so it goes on"), *rows[1:]]
    )
    assert collapse_periodic_runs(make_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="fewer than 4"):
        collapse_periodic_runs(documents, min_repeats=3)


def reference_removed_spans(text):
    """Return the character spans of repeated words, including leading whitespace, and the remaining text."""
    tokens = list(re.finditer(r"[ \t-\r]*[^ \t-\r]+", text))
    mask = [" "] * len(text)
    for start, length, period in reference_runs(words_of(text)):
        for token in tokens[start + period : start + length]:
            mask[token.start() : token.end()] = "x" * len(token[0])
    remaining = "".join(character for character, flag in zip(text, mask) if flag == " ")
    return [match.span() for match in re.finditer("x+", "".join(mask))], remaining


def test_removed_spans_match_reference_for_unicode_and_mixed_whitespace(spark):
    rng = random.Random(6)
    words = ["a", "wörd", "猫\xa0", "\U0001f600"]
    separators = [" ", " ", "\n\n", "\t ", "\r\n"]
    repetitive_texts = [
        "".join(
            rng.choice(separators) + words[symbol]
            for symbol in make_nested_repeats(rng, 3)
        )
        for _ in range(40)
    ]
    texts = [
        None,
        "",
        " \n",
        "a " * 6,
        *repetitive_texts,
        repetitive_texts[0],
        "é" * 600_000 + " b" * 6,
        random_text(rng, 300),
    ]
    actual = dict(
        make_df(spark, enumerate(texts))
        .select("doc_id", repeat_cuts(col("text")))
        .collect()
    )
    for doc_id, text in enumerate(texts):
        assert tuple(actual[doc_id]) == reference_removed_spans(text or "")


def test_cut_preserves_formatting_and_evaluates_udf_once(spark):
    rows = [
        (1, "Title\n\n" + "    buy now\n" * 5 + "\nThe end.\n"),
        (None, " a\n b"),
        (None, " a\n b"),
        (3, None),
        (4, ""),
    ]
    documents = make_df(spark, rows).selectExpr("*", "1 AS spans")
    cleaned_df = cut_periodic_runs(documents)
    assert cleaned_df.columns == documents.columns
    assert get_executed_plan(cleaned_df).count("cut_repeats") == 1
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        [(1, "Title\n\n    buy now\n\nThe end.\n"), *rows[1:]],
    )
    assert cut_periodic_runs(make_df(spark, [])).collect() == []
