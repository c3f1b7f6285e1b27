import numpy as np
import pytest

from ledgersift.llm import queries
from ledgersift.llm.embeddings import (
    PrincipalAxes,
    find_similar_pairs,
    near_duplicate_vectors,
)
from tests.comparing import collect_rows, run_sql
from tests.llm.corpora import make_df, reference_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_clusters(rows, threshold=0.93):
    keys, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(keys), dtype=bool)
    )
    component_ids = reference_components(keys, keys[np.argwhere(adjacency)])
    return sorted(
        (key, degree, component_ids[key], component_ids[key] == key)
        for key, degree in zip(keys, adjacency.sum(axis=1))
    )


def make_clusters(rng, count, dim):
    """Generate anisotropic clusters with intra-cluster cosine similarities near the threshold."""
    transform = rng.normal(size=(dim, dim)) * np.geomspace(1, 0.1, dim)[:, None]
    centres = rng.normal(size=(12, dim))
    return (
        centres[rng.integers(12, size=count)] + 0.3 * rng.normal(size=(count, dim))
    ) @ transform


@pytest.mark.parametrize("step", [1, 3, 16, 99])
def test_early_stopping_finds_all_similar_pairs(step):
    vectors = make_clusters(np.random.default_rng(step), 400, 24)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = np.column_stack(
        find_similar_pairs(unit_vectors[:150], unit_vectors[150:], 0.93, step)
    )
    assert len(pairs) and np.array_equal(
        pairs, np.argwhere(unit_vectors[:150] @ unit_vectors[150:].T >= 0.93)
    )


def test_axes_are_ordered_by_variance(spark):
    vectors = np.random.default_rng(0).normal(size=(500, 4)) * [0.1, 5, 0.5, 2]
    axes = PrincipalAxes.fit(
        make_df(
            spark, [(vector,) for vector in vectors.tolist()], "vector array<double>"
        )
    )
    assert np.abs(axes.axes).argmax(axis=0).tolist() == [1, 3, 2, 0]


@pytest.mark.parametrize("tile_rows", [40, 700])
def test_skewed_labels_with_duplicates_match_brute_force(spark, large_plans, tile_rows):
    rng = np.random.default_rng(5)
    vectors = make_clusters(rng, 1800, 16)
    vectors[:300] = vectors[0]
    labels = rng.choice([1, 1, 1, 1, 1, 1, 2, 3], 1800).tolist()
    rows = list(zip(rng.permutation(1800).tolist(), vectors.tolist(), labels))
    assert sorted(
        collect_rows(
            near_duplicate_vectors(make_df(spark, rows, SCHEMA), 0.93, tile_rows)
        )
    ) == brute_force_clusters(rows)


def test_handles_invalid_vectors_nulls_and_extreme_values(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (120, [1.0, 0.0], None),
        (121, [1.0, 0.0], None),
        (122, [1.0, 0.0], 2),
        (123, [-1.0, 0.0], 1),
    ]
    singletons = [(key, 0, key, True) for key, _, _ in rows]
    rows += [
        (2, [1e300, 0.0], 1),
        (2, [1e300, 0.0], 1),
        (1, [4e-300, 3e-300], 1),
        (None, [3.0, 4.0], 1),
    ]
    rows += [(8, [1.0, 0.0, 0.0], 1), (7, [1.0, 0.1, 0.0], 1)]
    clustered = [(2, 2, 1, False)] * 2 + [
        (1, 3, 1, True),
        (None, 1, 1, False),
        (8, 1, 7, False),
        (7, 1, 7, True),
    ]
    result = collect_rows(near_duplicate_vectors(make_df(spark, rows, SCHEMA), 0.8))
    assert sorted(result, key=repr) == sorted(singletons + clustered, key=repr)


def test_empty_input(spark):
    assert collect_rows(near_duplicate_vectors(make_df(spark, [], SCHEMA), 0.93)) == []


def test_query_matches_brute_force(spark, small_dir):
    result = queries.embedding_duplicates(spark, small_dir)
    assert result.dtypes == [
        (name, "bigint") for name in ("vec_id", "n_links", "component_id")
    ] + [("kept", "boolean")]
    assert sorted(collect_rows(result)) == brute_force_clusters(
        run_sql(small_dir, "FROM embeddings")
    )
