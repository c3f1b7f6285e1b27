"""Tests for all built-in corpus queries on empty tables and on tables with edge-case rows and conflicting columns.

All texts are synthetic, and some are deliberately malformed.
"""

import random
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from ledgersift.llm import queries
from ledgersift.llm.licenses import scan_licenses
from tests.comparing import collect_rows
from tests.llm.corpora import make_df, random_text
from tests.running import run_concurrently

SCHEMAS = {
    "documents": "doc_id long, text string, lang string",
    "labels": "doc_id long, toxic int, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
RESULT_COLUMNS = (
    "component_id contaminated fingerprint held_out ids kept lang_pred n_chars offset predicted prediction size "
    "slot start text"
).split()


def document_licenses(spark, folder):
    documents = queries.table(spark, folder, "documents")
    return scan_licenses(
        documents.selectExpr("*", "lang AS repo", "left(text, 20) AS path")
    )


ROW_PRESERVING_QUERIES = {
    document_licenses: "documents",
    queries.document_languages: "documents",
    queries.archived_pages: "pages",
    queries.embedding_duplicates: "embeddings",
    queries.document_shards: "documents",
    queries.simhash_duplicates: "documents",
    queries.contaminated_documents: "documents",
    queries.page_texts: "pages",
    queries.document_toxicity: "documents",
    queries.document_quality: "documents",
}
ALL_QUERIES = [*ROW_PRESERVING_QUERIES, queries.packed_documents]

LEAKED_TEXT = random_text(random.Random(1), 30)
LONG_TEXT = f"{random_text(random.Random(2), 200_000)} {LEAKED_TEXT}"
TEXTS = [
    None,
    "",
    " \t\r\n",
    "\0",
    "123 !!!",
    "\U0001f600 \ufeff",
    "İßǅ e\u0301",
    "a" * 300_000,
    LEAKED_TEXT,
    LONG_TEXT,
]
IDS = [None, -(2**63), 2**63 - 1, 0, 0]
TEXT_ROWS = [
    *enumerate(TEXTS * 2, 1),
    *((key, LEAKED_TEXT) for key in IDS),
    (None, None),
]
EDGE_CASE_TABLES = {
    "documents": [
        (key, text, None if key is None else "south") for key, text in TEXT_ROWS
    ],
    "labels": [
        (None, 1, 0),
        (1, 1, 0),
        (1, 0, 1),
        (2, None, None),
        (9, 0, 1),
        (10, 1, 0),
        (999, 1, 1),
    ],
    "benchmark": [
        (None, None),
        (1, ""),
        (2, "short"),
        (None, LEAKED_TEXT),
        (3, LEAKED_TEXT),
        (3, LEAKED_TEXT),
    ],
    "pages": [(key, text and text[:20], text) for key, text in TEXT_ROWS],
    "embeddings": [
        (1, None, None),
        (2, [], 1),
        (3, [None, 1.0], 1),
        *((key, [1.0, 2.0], 1) for key in IDS),
    ],
}


def run_all_queries(spark, folder, tables):
    for name, schema in SCHEMAS.items():
        df = make_df(spark, tables.get(name, []), schema)
        conflicting_columns = [
            f"'other' AS {column}"
            for column in RESULT_COLUMNS
            if column not in df.columns
        ]
        df.selectExpr("*", *conflicting_columns).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return run_concurrently(spark, ALL_QUERIES, str(folder), {})


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return run_all_queries(
        spark, tmp_path_factory.mktemp("odd_corpus"), EDGE_CASE_TABLES
    )


def test_empty_tables_return_no_rows_with_same_schema(spark, tmp_path, odd):
    get_empty_result = run_all_queries(spark, tmp_path, {})
    for query in ALL_QUERIES:
        assert (
            collect_rows(get_empty_result(query)),
            get_empty_result(query).dtypes,
        ) == ([], odd(query).dtypes)


@pytest.mark.parametrize(
    "query", ROW_PRESERVING_QUERIES, ids=lambda query: query.__name__
)
def test_returns_one_row_per_input_row(odd, query):
    assert Counter(row[0] for row in collect_rows(odd(query))) == Counter(
        row[0] for row in EDGE_CASE_TABLES[ROW_PRESERVING_QUERIES[query]]
    )


def test_archives_and_shards_preserve_content(odd):
    contents = [(key, (text or "").encode()) for key, text in TEXT_ROWS]
    archived = collect_rows(
        odd(queries.archived_pages).select("page_id", "payload_digest", "problem")
    )
    assert Counter(archived) == Counter(
        (key, sha256(data).hexdigest(), None) for key, data in contents
    )
    sharded = collect_rows(
        odd(queries.document_shards).select("doc_id", "size", "text_crc32")
    )
    assert Counter(sharded) == Counter(
        (key, len(data) + 1, zlib.crc32(data)) for key, data in contents
    )


def test_detects_contamination_for_any_id_and_at_end_of_long_text(odd):
    flags = collect_rows(
        odd(queries.contaminated_documents).select("doc_id", "contaminated")
    )
    assert Counter(flags) == Counter(
        (key, LEAKED_TEXT in (text or "")) for key, text in TEXT_ROWS
    )


@pytest.mark.parametrize(
    "query",
    [queries.document_languages, queries.document_toxicity, queries.document_quality],
)
def test_scores_are_probabilities(odd, query):
    assert all(0 <= score <= 1 for (score,) in collect_rows(odd(query).select("score")))


def test_packed_segments_cover_all_tokens_without_gaps(odd):
    segments = odd(queries.packed_documents).orderBy("sequence_id", "offset").collect()
    sequence_lengths = Counter()
    for segment in segments:
        assert (
            segment.offset
            == sequence_lengths[segment.sequence_id]
            <= queries.CONTEXT_LENGTH - segment.length
        )
        sequence_lengths[segment.sequence_id] += segment.length
    first_segments = [segment for segment in segments if segment.start == 0]
    assert Counter(segment.doc_id for segment in first_segments) == Counter(
        key for key, _ in TEXT_ROWS
    )
    assert sequence_lengths.total() == sum(
        segment.doc_tokens for segment in first_segments
    )
