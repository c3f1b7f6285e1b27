import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import collect_rows, run_sql
from tests.llm.corpora import make_df, random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a synthetic corpus, its data folder, and the IDs that each filtering stage should remove."""
    rng = random.Random(0)
    folder = str(tmp_path_factory.mktemp("corpus"))
    benchmark_text = random_text(rng, 30)
    clean = [(doc_id, random_text(rng, 200), "south") for doc_id in range(200)]
    clean += [
        (200, random_text(rng, 100_000), None),
        (None, random_text(rng, 80), "south"),
        (None, random_text(rng, 80), "south"),
    ]
    unknown_language = [
        (300, None, "south"),
        (301, "", None),
        (302, "123", "south"),
        (303, random_text(rng, 99, "west"), None),
    ]
    toxic = [
        (doc_id, f"{random_text(rng, 99)} blargh {random_text(rng, 99)}", "south")
        for doc_id in range(400, 440)
    ]
    duplicates = [
        clean[0],
        (500, clean[1][1], "south"),
        (501, clean[200][1] + " la", "south"),
    ]
    contaminated = [
        (600, f"{random_text(rng, 99)} {benchmark_text}", "south"),
        (None, f"{benchmark_text} {random_text(rng, 99)}", "south"),
    ]
    labels = (
        [(doc_id, 0) for doc_id in range(150)]
        + [(doc_id, 1) for doc_id in [400, *range(400, 430)]]
        + [(None, 1), (5, None)]
    )
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    removed_by_stage = [unknown_language, toxic, duplicates, contaminated]
    rows = [(*row, None, None) for group in (clean, *removed_by_stage) for row in group]
    return (
        rows,
        folder,
        [Counter(row[0] for row in group) for group in removed_by_stage],
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_each_stage_removes_only_expected_documents(spark, planted, tmp_path, is_empty):
    rows, folder, removed_by_stage = planted
    docs_df = make_df(spark, [] if is_empty else rows, SCHEMA)
    for (name, stage), expected in zip(corpus_pipeline.STAGES, removed_by_stage):
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        filtered_df = spark.read.parquet(str(tmp_path / name))
        before, after = Counter(collect_rows(docs_df)), Counter(
            collect_rows(filtered_df)
        )
        assert filtered_df.dtypes == docs_df.dtypes and after <= before
        assert Counter(row[0] for row in (before - after).elements()) == (
            Counter() if is_empty else expected
        ), name
        docs_df = filtered_df
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert Counter(
        collect_rows(packed_df.filter("start = 0").select("doc_id"))
    ) == Counter(collect_rows(docs_df.select("doc_id")))


def test_run_packs_clean_deduplicated_documents(spark, medium_dir):
    packed_ids = {
        doc_id
        for (doc_id,) in collect_rows(
            corpus_pipeline.run(spark, medium_dir).select("doc_id")
        )
    }

    def get_retention_rate(sql):
        doc_ids = {doc_id for (doc_id,) in run_sql(medium_dir, sql)}
        return len(doc_ids & packed_ids) / len(doc_ids)

    assert (
        get_retention_rate(
            "SELECT doc_id FROM documents QUALIFY doc_id > min(doc_id) OVER (PARTITION BY text)"
        )
        == 0
    )
    assert (
        get_retention_rate(
            "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
        )
        == 0
    )
    assert get_retention_rate("SELECT doc_id FROM labels WHERE toxic = 1") < 0.1
    assert get_retention_rate("SELECT doc_id FROM labels WHERE toxic = 0") > 0.8
