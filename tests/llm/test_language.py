import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgersift.llm import entropy_scoring, queries
from ledgersift.llm.entropy_scoring import CrossEntropyScorer
from ledgersift.llm.kneser_ney import (
    NgramBatch,
    count_ngrams,
    estimate_models,
    lookup_ngrams,
)
from ledgersift.llm.language import LanguageIdentifier, fit_language_identifier
from ledgersift.sources import scratch
from tests.comparing import index_by_key, run_sql
from tests.llm.corpora import make_df, random_text

EXAMPLES_SCHEMA = "lang string, text string"
KNOWN_LANGUAGES = ("north", "south", "east")


def char_ngrams(text):
    padded = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def reference_cross_entropy(training, text):
    counts_by_order = [
        Counter(ngram for example in training for ngram in char_ngrams(example))
    ]
    for _ in range(3):
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))

    def probability(ngram):
        if not ngram:
            return 2**-16
        ngram_counts = counts_by_order[len(ngram) - 1]
        n1, n2 = (list(ngram_counts.values()).count(count) for count in (1, 2))
        discount = (n1 + 1) / (n1 + 2 * n2 + 2)
        successor_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return np.mean([-math.log2(probability(ngram)) for ngram in char_ngrams(text)])


def predict_languages(spark, identifier, texts):
    predictions = identifier.identify(
        make_df(spark, enumerate(texts)), "result"
    ).select("doc_id", "result")
    return [row.result for row in sorted(predictions.collect())]


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(0)
    rows = [
        (language, random_text(rng, rng.randint(20, 200), language))
        for language in KNOWN_LANGUAGES
        for _ in range(300)
    ]
    mislabelled = [("north", random_text(rng, 50, "south")) for _ in range(10)]
    invalid = [
        (None, random_text(rng, 50, "west")),
        ("north", None),
        ("digits", "12 34"),
        ("south", ""),
    ]
    return fit_language_identifier(
        make_df(spark, rows + mislabelled + invalid, EXAMPLES_SCHEMA)
    )


@pytest.fixture(scope="module")
def training():
    return [
        random_text(random.Random(seed), 40).title() + ". 12, -" for seed in range(12)
    ]


@pytest.fixture(scope="module")
def counts(spark, training):
    examples = make_df(spark, [("south", text) for text in training], EXAMPLES_SCHEMA)
    return count_ngrams(examples.selectExpr("lang", "text", "0L AS fold"))


def test_cross_entropy_matches_reference_kneser_ney_and_probabilities_sum_to_one(
    training, counts
):
    texts = [training[0], random_text(random.Random(99), 10), "Zzz... qué?!  la", "a"]
    shard = estimate_models(counts, 10_000).shards.rows.toArrow()
    batch = NgramBatch(texts)
    entropies = batch.cross_entropies(lookup_ngrams(shard, ["south"], *batch.wanted))
    assert entropies[:, 0] == pytest.approx(
        [reference_cross_entropy(training, text) for text in texts], rel=1e-5
    )
    assert batch.symbols.tolist() == [len(char_ngrams(text)) for text in texts]
    context = ord(" ") | ord("l") << 16 | ord("a") << 32
    ngrams = np.arange(1, 1 << 16, dtype=np.uint64) << 48 | context
    probabilities = 2**-16
    for context_length in range(4):
        suffixes = ngrams >> 16 * (3 - context_length)
        discounted_probs, backoffs = lookup_ngrams(
            shard, ["south"], suffixes, suffixes & (1 << 16 * context_length) - 1
        )
        probabilities = discounted_probs.astype(float) + backoffs * probabilities
    assert probabilities.sum() == pytest.approx(1)


def test_join_scoring_matches_broadcast_scoring_on_hadoop_only_filesystem(
    spark, training, counts, tmp_path, monkeypatch
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./shared", tmp_path.as_uri()
    )
    monkeypatch.setattr(scratch, "shared_root", lambda spark: "viewfs://models/shared")
    monkeypatch.setattr(entropy_scoring, "_CHUNK_BYTES", 300)
    monkeypatch.setattr(entropy_scoring, "_ANSWERS_AT_ONCE", 1)
    texts = [
        *training,
        training[0],
        random_text(random.Random(99), 10),
        "文字 qué",
        None,
        "",
    ]
    multi_shard = estimate_models(counts, 200)
    single_shard = estimate_models(counts, 10_000)
    assert multi_shard.shard_count > 3
    scorers = (
        CrossEntropyScorer(multi_shard, broadcast_ngrams=0),
        CrossEntropyScorer(multi_shard, 10_000),
        CrossEntropyScorer(single_shard, 10_000),
    )
    joined, sharded, unsharded = (
        predict_languages(spark, LanguageIdentifier(scorer, {}), texts)
        for scorer in scorers
    )
    assert joined == sharded == unsharded


def test_prediction_rejection_and_score_match_reference(spark):
    rng = random.Random(8)
    training = {
        language: [random_text(rng, 25, language) for _ in range(35)]
        for language in ("north", "south")
    }
    rows = [(language, text) for language, texts in training.items() for text in texts]
    identifier = fit_language_identifier(make_df(spark, rows, EXAMPLES_SCHEMA))
    texts = [
        f"{random_text(rng, 8 - n_words, lang)} {random_text(rng, n_words, 'west')}"
        for lang in training
        for n_words in range(9)
    ]
    results = predict_languages(spark, identifier, texts)
    for text, result in zip(texts, results):
        entropies = {
            language: reference_cross_entropy(examples, text)
            for language, examples in training.items()
        }
        best = min(entropies, key=entropies.get)
        std_error = identifier.calibrations[best].spread / math.sqrt(
            len(char_ngrams(text))
        )
        threshold = identifier.calibrations[best].limit + 3 * std_error
        score = 1 / sum(
            math.exp((entropies[best] - entropy) / std_error)
            for entropy in [*entropies.values(), threshold]
        )
        assert tuple(result) == pytest.approx(
            (best, score, entropies[best], entropies[best] > threshold), abs=1e-4
        )
    assert {result.rejected for result in results} == {True, False}


def test_known_languages_are_identified_and_accepted(spark, identifier):
    rng = random.Random(1)
    cases = [
        (language, random_text(rng, n_words, language))
        for language in KNOWN_LANGUAGES
        for n_words in [3, 10, 400] * 30
    ]
    results = predict_languages(spark, identifier, [text for _, text in cases])
    assert identifier.languages == sorted(KNOWN_LANGUAGES)
    assert [result.lang_pred for result in results] == [
        language for language, _ in cases
    ]
    assert all(0.5 < result.score <= 1 and not result.rejected for result in results)


def test_unknown_languages_are_rejected_but_still_get_a_prediction(spark, identifier):
    texts = [
        random_text(random.Random(2), 40, "west"),
        "this is a plain sentence of ordinary words",
        "文字" * 20,
        "𠀀" * 9,
    ]
    for result in predict_languages(spark, identifier, texts):
        assert (
            result.rejected
            and result.lang_pred in KNOWN_LANGUAGES
            and 0 <= result.score < 0.5
        )


def test_rare_labels_do_not_disable_rejection(spark):
    rng = random.Random(4)
    common = [
        (language, random_text(rng, 60, language))
        for language in ("north", "south")
        for _ in range(100)
    ]
    # The rare labels and their texts are synthetic test data.
    rare = [
        ("single", "jag xiv qud zep " * 5),
        *(("west", random_text(rng, n_words, "west")) for n_words in (20, 80, 400)),
    ]
    identifier = fit_language_identifier(
        make_df(spark, common + rare, EXAMPLES_SCHEMA), 0.001, 2000
    )
    unknown = [random_text(rng, 40, "east"), "文字" * 20, "αβγ δεζη θικ " * 9]
    results = predict_languages(
        spark, identifier, [*unknown, rare[0][1], random_text(rng, 40, "west")]
    )
    assert [result.rejected for result in results] == [True, True, True, False, False]
    assert [result.lang_pred for result in results[3:]] == ["single", "west"]
    thresholds = {
        language: calibration.limit
        for language, calibration in identifier.calibrations.items()
    }
    assert thresholds["single"] == pytest.approx(
        (thresholds["north"] + thresholds["south"]) / 2
    )
    assert (
        math.isfinite(thresholds["west"]) and thresholds["west"] != thresholds["single"]
    )


def test_handles_blank_long_and_duplicate_texts(spark, identifier):
    rng = random.Random(3)
    mostly_north = f"{random_text(rng, 20_000)} {random_text(rng, 200_000, 'north')}"
    *blank, long, first, duplicate = predict_languages(
        spark, identifier, [None, "", "12 ?! 😀", "́", mostly_north, "la", "la"]
    )
    assert {tuple(result) for result in blank} == {("und", 0.0, None, True)}
    assert long.lang_pred == "north" and first == duplicate


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    tied = fit_language_identifier(
        make_df(spark, [("b", "la mi"), ("a", "la mi")], EXAMPLES_SCHEMA)
    )
    assert predict_languages(spark, tied, ["la"])[0][:2] == ("a", 0.5)
    untrained = fit_language_identifier(make_df(spark, [], EXAMPLES_SCHEMA))
    assert predict_languages(spark, untrained, ["la", None]) == [
        ("und", 0.0, None, False),
        ("und", 0.0, None, True),
    ]


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    languages = dict(run_sql(medium_dir, "SELECT doc_id, lang FROM documents"))
    results = index_by_key(queries.document_languages(spark, medium_dir), "doc_id")
    held_out = [
        doc_id for doc_id in languages if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert results.keys() == languages.keys() and {
        doc_id for doc_id in results if results[doc_id].held_out
    } == set(held_out)
    assert (
        np.mean([results[doc_id].lang_pred == languages[doc_id] for doc_id in held_out])
        >= 0.99
    )
    assert np.mean([results[doc_id].rejected for doc_id in held_out]) <= 0.01
