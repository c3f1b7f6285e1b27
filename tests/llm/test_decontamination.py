import random
import re
from collections import Counter, defaultdict

import pytest

from ledgersift.llm import decontamination, queries
from ledgersift.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.comparing import collect_rows, run_sql
from tests.llm.corpora import make_df, random_text

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_matches(documents, items):
    """Return every (doc_id, item_id, offset) alignment with enough matching words in some window."""
    inverted_index = defaultdict(list)
    min_matches = {}
    for item_id, text in items:
        words = re.findall(r"[^\W_]+", text.lower())
        min_matches[item_id] = SpacedSeeds().needed(len(words))
        for item_position, word in enumerate(words if min_matches[item_id] else []):
            inverted_index[word].append((item_id, item_position))
    match_positions = defaultdict(list)
    for doc_id, text in documents:
        for position, word in enumerate(re.findall(r"[^\W_]+", text.lower())):
            for item_id, item_position in inverted_index[word]:
                match_positions[doc_id, item_id, position - item_position].append(
                    position
                )
    return {
        alignment
        for alignment, positions in match_positions.items()
        if any(
            last - first < 16
            for first, last in zip(
                positions, positions[min_matches[alignment[1]] - 1 :]
            )
        )
    }


def test_rejects_masks_that_would_miss_overlaps():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("######",))
    assert [
        SpacedSeeds().needed(n_words) for n_words in (7, 8, 10, 13, 15, 16, 99)
    ] == [7, 8, 9, 11, 13, 13, 13]


@pytest.mark.parametrize("filter_bits", [64, 1 << 28])
def test_edited_passages_match_brute_force(
    spark, large_plans, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_BITS", filter_bits)
    rng = random.Random(4)
    items = [(item_id, random_text(rng, 5 + item_id)) for item_id in range(30)]
    documents = []
    for doc_id in range(500):
        edit_rate, words = (
            rng.choice([0, 0.1, 0.2, 0.3]),
            rng.choice(items)[1].split()[rng.choice([0, 0, 4]) :],
        )
        passage = " ".join(
            "other" if rng.random() < edit_rate else word for word in words
        )
        documents.append(
            (
                doc_id,
                f"{random_text(rng, rng.choice([0, 30]))} {passage} {random_text(rng, rng.choice([0, 30]))}",
            )
        )
    overlaps = find_benchmark_overlaps(
        make_df(spark, documents), make_df(spark, items, ITEMS_SCHEMA)
    ).rows
    expected = brute_force_matches(documents, items)
    assert 150 < len(expected) < 400
    assert sorted(
        collect_rows(
            overlaps.selectExpr("doc_id", "item_id", "first_word - item_first_word")
        )
    ) == sorted(expected)


@pytest.mark.parametrize("crowded_places", [0, 16])
def test_finds_all_contaminated_documents_when_many_items_share_phrases(
    spark, large_plans, monkeypatch, crowded_places
):
    monkeypatch.setattr(decontamination, "_CROWDED_PLACES", crowded_places)
    rng = random.Random(6)
    phrases = [random_text(rng, n_words, "north") for n_words in (7, 9, 11, 12)]
    items = [
        (i, f"{random_text(rng, i % 7)} {phrases[i % 4]} {random_text(rng, i % 9)}")
        for i in range(160)
    ]
    documents = [
        (
            doc_id,
            " ".join(
                "other" if rng.random() < 0.25 else word
                for word in rng.choice(items)[1].split()
            ),
        )
        for doc_id in range(600)
    ]
    overlaps = find_benchmark_overlaps(
        make_df(spark, documents), make_df(spark, items, ITEMS_SCHEMA)
    ).rows
    actual = set(
        collect_rows(
            overlaps.selectExpr("doc_id", "item_id", "first_word - item_first_word")
        )
    )
    expected = brute_force_matches(documents, items)
    contaminated_ids = {doc_id for doc_id, _, _ in expected}
    assert 100 < len(contaminated_ids) < 500
    assert (
        actual <= expected and {doc_id for doc_id, _, _ in actual} == contaminated_ids
    )


def test_pairs_and_totals_include_every_item_sharing_a_passage(spark):
    rng = random.Random(8)
    phrases = [random_text(rng, n_words, "north") for n_words in (12, 18)]
    items = [
        (item_id, f"{phrases[item_id % 2]} {random_text(rng, 10)}")
        for item_id in range(80)
    ]
    documents = [
        (0, phrases[1]),
        (1, f"{items[79][1]} {phrases[1]}"),
        (2, " ".join(items[77][1].split()[:19])),
    ]
    for doc_id in range(3, 150):
        documents.append(
            (
                doc_id,
                " ".join(
                    "other" if rng.random() < 0.15 else w
                    for w in rng.choice(items)[1].split()
                ),
            )
        )
    overlaps = find_benchmark_overlaps(
        make_df(spark, documents), make_df(spark, items, ITEMS_SCHEMA)
    )
    expected = brute_force_matches(documents, items)
    pairs = overlaps.pairs().selectExpr(
        "doc_id", "item_id", "first_word - item_first_word"
    )
    assert sorted(collect_rows(pairs)) == sorted(expected)
    totals = {
        doc_id: (count, longest)
        for doc_id, _, count, longest, _ in collect_rows(overlaps.totals())
    }
    assert {doc_id: count for doc_id, (count, _) in totals.items()} == Counter(
        doc_id for doc_id, _, _ in expected
    )
    assert [totals[doc_id] for doc_id in range(3)] == [(40, 18), (80, 28), (40, 19)]


def test_common_instructions_do_not_cause_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(7)
    comparison_counts = []
    original_compare = decontamination._compared

    def compare_spy(hits, window):
        comparison_counts.append(hits.count())
        return original_compare(hits, window)

    monkeypatch.setattr(decontamination, "_compared", compare_spy)
    phrases = [random_text(rng, 9, "north"), random_text(rng, 18, "north")]
    items = [
        (item_id, f"{phrases[item_id % 2]} {random_text(rng, 10, 'east')}")
        for item_id in range(400)
    ]
    documents = [
        (doc_id, f"{random_text(rng, 10)} {phrases[doc_id % 2]} {random_text(rng, 10)}")
        for doc_id in range(1000)
    ]
    overlaps = find_benchmark_overlaps(
        make_df(spark, documents), make_df(spark, items, ITEMS_SCHEMA)
    ).rows
    spans = collect_rows(overlaps.select("doc_id", "item_id", "first_word", "end_word"))
    assert sorted(spans) == [(doc_id, 1, 10, 28) for doc_id in range(1, 1000, 2)]
    assert sum(comparison_counts) < 20 * len(documents)


def test_finds_span_at_end_of_very_long_text(spark):
    rng = random.Random(1)
    words = random_text(rng, 40, "north").split()
    text = f"{random_text(rng, 300_000)} {', '.join(words[5:30]).upper()}"
    items = make_df(spark, [(8, " ".join(words)), (3, " ".join(words))], ITEMS_SCHEMA)
    overlaps = find_benchmark_overlaps(make_df(spark, [(1, text)]), items).rows
    assert collect_rows(overlaps.drop("text_hash")) == [(1, 3, 40, 300_000, 300_025, 5)]


def test_matches_short_items_and_unspaced_scripts(spark):
    # These questions are synthetic test data.
    question = "小明有三个苹果又买了五个请问他现在一共有多少个苹果"
    items = [
        (1, question),
        (2, "Who built the blue mill?"),
        (3, "one two three four five six seven"),
        (4, "?!"),
    ]
    texts = [
        f"今天的题目是{question}请回答",
        question.replace("五", "七"),
        "So WHO built the blue mill, then?",
    ]
    texts += [
        items[2][1],
        "who built the red mill",
        "one two three other five six seven",
        "他现在有苹果",
    ]
    overlaps = find_benchmark_overlaps(
        make_df(spark, enumerate(texts)),
        make_df(spark, [*items, (5, None)], ITEMS_SCHEMA),
    )
    spans = collect_rows(
        overlaps.rows.select("doc_id", "item_id", "first_word", "end_word")
    )
    assert sorted(spans) == [
        (0, 1, 6, 6 + len(question)),
        (1, 1, 0, len(question)),
        (2, 2, 1, 6),
        (3, 3, 0, 7),
    ]
    assert overlaps.unmatchable_items == 2


def test_reports_short_answers_without_dropping_documents(spark, medium_dir):
    documents, benchmark = (
        queries.table(spark, medium_dir, name) for name in ("documents", "benchmark")
    )
    answers = make_df(
        spark, [(-1, "The"), (-2, "yes"), (-3, "42"), (-4, "of the")], ITEMS_SCHEMA
    )
    with_answers = benchmark.union(answers.select(benchmark.columns))
    assert (
        drop_contaminated(documents, with_answers).count()
        == drop_contaminated(documents, benchmark).count()
    )
    assert (
        flag_contaminated(documents, with_answers).filter("n_short_matches > 0").count()
        > documents.count() / 3
    )


def test_flags_copied_questions_but_not_shared_names_or_common_phrases(spark):
    # These sentences are synthetic test data. They mention Bangkok and China's parliament.
    thai = "ประชากรของกรุงเทพมหานครมีจำนวนเท่าใดในปีที่แล้ว"
    chinese = "请问中华人民共和国全国人民代表大会每届任期是多少年"
    items = [
        (1, thai),
        (2, chinese),
        (3, "none of the above is correct"),
        (4, "Who built the blue mill?"),
    ]
    clean = [
        "ฉันชอบไปเที่ยวกรุงเทพมหานครกับเพื่อน",
        "昨天中华人民共和国全国人民代表大会在北京开幕",
    ]
    clean += [
        f"Thus none of the above is correct, says reader {number}."
        for number in range(9)
    ]
    contaminated = [
        f"คำถาม {thai}",
        f"第三题{chinese}请回答",
        "So who built the blue mill?",
    ]
    flags = flag_contaminated(
        make_df(spark, enumerate(clean + contaminated)),
        make_df(spark, items, ITEMS_SCHEMA),
    ).orderBy("doc_id")
    assert (
        collect_rows(flags.select("contaminated", "n_short_matches"))
        == [(False, 1)] * len(clean) + [(True, 0)] * 3
    )


def test_handles_nulls_duplicates_and_empty_inputs(spark):
    item_text = random_text(random.Random(1), 20)
    clean_text = random_text(random.Random(2), 50)
    clean_rows = [
        (1, clean_text),
        (None, clean_text),
        (2, None),
        (3, ""),
        (4, clean_text),
        (4, clean_text),
    ]
    documents = make_df(
        spark,
        [
            (1, item_text),
            (None, item_text),
            (5, item_text),
            (5, item_text),
            *clean_rows,
        ],
    )
    benchmark = make_df(
        spark, [(None, item_text), (2, None), (3, ""), (4, "la la")], ITEMS_SCHEMA
    )
    expected = [(doc_id, True, 1, 20, 0) for doc_id in (1, None, 5, 5)] + [
        (doc_id, False, 0, 0, 0) for doc_id, _ in clean_rows
    ]
    assert sorted(
        collect_rows(flag_contaminated(documents, benchmark)), key=repr
    ) == sorted(expected, key=repr)
    clean_df = drop_contaminated(documents, benchmark)
    assert clean_df.dtypes == documents.dtypes
    assert sorted(collect_rows(clean_df.select("doc_id", "text")), key=repr) == sorted(
        clean_rows, key=repr
    )
    assert drop_contaminated(documents, make_df(spark, [], ITEMS_SCHEMA)).count() == 10
    assert flag_contaminated(make_df(spark, []), benchmark).count() == 0


def test_query_matches_brute_force(spark, small_dir):
    documents = run_sql(small_dir, "SELECT doc_id, text FROM documents")
    contaminated_ids = {
        doc_id
        for doc_id, _, _ in brute_force_matches(
            documents, run_sql(small_dir, "FROM benchmark")
        )
    }
    result = queries.contaminated_documents(spark, small_dir).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids and sorted(collect_rows(result)) == sorted(
        (doc_id, doc_id in contaminated_ids) for doc_id, _ in documents
    )
