import math
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgersift.llm import queries
from ledgersift.llm.hypergeometric import (
    sample_communication_matrix,
    sample_hypergeometric,
)
from ledgersift.llm.sharding import shuffle_into_shards, write_shards
from tests.comparing import collect_rows, run_sql
from tests.llm.corpora import make_df, get_executed_plan


def expected_shard_positions(num_rows, num_shards):
    return sorted(
        (index % num_shards, index // num_shards) for index in range(num_rows)
    )


@pytest.mark.parametrize(
    "good, total, draws", [(7, 20, 9), (18, 20, 15), (0, 5, 3), (0, 0, 0), (5, 5, 5)]
)
def test_samples_follow_hypergeometric_distribution(spark, good, total, draws):
    samples_df = spark.range(20_000).selectExpr(
        sample_hypergeometric(f"{good}L", f"{total}L", f"{draws}L", "id")
    )
    counts = Counter(value for (value,) in collect_rows(samples_df))
    for k in range(draws + 1):
        expected = (
            20_000
            * math.comb(good, k)
            * math.comb(total - good, draws - k)
            / math.comb(total, draws)
        )
        assert abs(counts[k] - expected) <= 4.5 * math.sqrt(expected)


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    sql = sample_hypergeometric(f"{10**11}L", f"{8 * 10**11}L", "80000L", "id")
    samples = np.array(collect_rows(spark.range(600).selectExpr(sql)))
    assert samples.mean() == pytest.approx(10_000, abs=15)
    assert samples.std() == pytest.approx(math.sqrt(80_000 / 8 * 7 / 8), rel=0.12)


def test_matrix_has_exact_margins_and_the_variance_of_a_uniform_shuffle(spark):
    block_sizes = spark.range(150).selectExpr(
        "id * 3 AS block", "if(id = 7, 403L, 400L) AS n"
    )
    matrix = dict(
        collect_rows(sample_communication_matrix(block_sizes, 150, 8, seed=1))
    )
    counts = np.diff([matrix[block * 3] for block in range(150)])
    assert counts.sum(axis=1).tolist() == [
        403 if block == 7 else 400 for block in range(150)
    ]
    assert counts.sum(axis=0).tolist() == [7501] * 3 + [7500] * 5
    assert counts.var() == pytest.approx(400 / 8 * 7 / 8 * 149 / 150, rel=0.15)


def test_shuffle_is_balanced_uniform_and_deterministic(spark):
    df = spark.range(0, 6001, 1, 5)
    result = np.array(sorted(collect_rows(shuffle_into_shards(df, 6, seed=3))))
    assert sorted(map(tuple, result[:, 1:])) == expected_shard_positions(6001, 6)
    assert np.abs(np.corrcoef(result.T) - np.eye(3)).max() < 0.05
    assert np.mean(np.diff(result[:, 1]) == 0) == pytest.approx(1 / 6, abs=0.02)
    assert np.array_equal(
        result, sorted(collect_rows(shuffle_into_shards(df, 6, seed=3)))
    )
    assert not np.array_equal(
        result, sorted(collect_rows(shuffle_into_shards(df, 6, seed=4)))
    )


@pytest.mark.parametrize("count, shards", [(0, 3), (2, 5), (40, 1), (43, 4)])
def test_shuffle_preserves_edge_case_rows(spark, large_plans, count, shards):
    df = make_df(
        spark,
        [(None, None), (1, ""), (2, "long " * 300_000), *[(3, "same")] * 40][:count],
    )
    result = shuffle_into_shards(df, shards)
    assert result.columns == [*df.drop("shard").columns, "shard", "slot"]
    sharded_rows = collect_rows(result)
    assert Counter(row[:-2] for row in sharded_rows) == Counter(
        collect_rows(df.drop("shard"))
    )
    assert sorted(row[-2:] for row in sharded_rows) == expected_shard_positions(
        count, shards
    )


def test_written_shards_contain_all_rows(spark, tmp_path):
    sharded_df = shuffle_into_shards(spark.range(50), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        *sharded_df.columns
    )
    assert sorted(collect_rows(written_df)) == sorted(collect_rows(sharded_df))


def test_query_checksums_all_documents_without_python_udfs(spark, small_dir):
    result = queries.document_shards(spark, small_dir)
    assert not any(
        operator in get_executed_plan(result)
        for operator in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
    texts = {
        doc_id: text.encode()
        for doc_id, text in run_sql(small_dir, "SELECT doc_id, text FROM documents")
    }
    rows = sorted(collect_rows(result))
    assert [row[:4] for row in rows] == [
        (k, len(texts[k]) + 1, zlib.crc32(texts[k]), "rows") for k in sorted(texts)
    ]
    assert sorted(row[4:] for row in rows) == [
        (*position, None) for position in expected_shard_positions(len(texts), 8)
    ]
