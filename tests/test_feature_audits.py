"""Test feature profiles and lookalike (nearest-neighbor) search against direct computation."""

import math

import numpy as np
import pytest

from ledgersift import basic_account_features, full_account_features
from ledgersift.functions.currency_columns import exact_names
from ledgersift.models import lookalikes as search
from ledgersift.models.lookalikes import find_lookalikes
from ledgersift.plans.feature_tables import BASIC_FEATURES
from ledgersift.queries import diagnostics, jobs, models, get_reference_sql
from ledgersift.sources.dataset import Dataset
from tests.comparing import index_by_key, run_sql
from tests.ledgers import EXAMPLE_ALERTS, EXAMPLE_TRANSFERS, write_dataset


def test_profile_matches_numpy_for_all_full_table_features(spark, odd_dir, configure):
    data = Dataset(spark, odd_dir)
    features_df = full_account_features(data.transfers, data.alerts, data.rates)
    table = features_df.toArrow().rename_columns(exact_names(features_df.schema))
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    profile = index_by_key(diagnostics.full_feature_profile(spark, odd_dir), "feature")
    assert set(profile) == set(table.column_names[1:-1])
    for name, row in profile.items():
        values = np.sort(table[name].to_numpy())
        quantiles = (
            values[math.ceil(percentile * len(values) / 100) - 1]
            for percentile in (50, 99)
        )
        expected = [
            (abs(values) > 1e-6).sum(),
            values[0],
            *quantiles,
            values[-1],
            values.mean(),
            values.std(ddof=1),
        ]
        assert list(row[1:]) == pytest.approx(expected, rel=1e-9, abs=1e-9), name


def assert_nearest(actual_df, dataset_dir):
    accounts = run_sql(dataset_dir, get_reference_sql(jobs.basic_account_features))
    values = np.array([row[1:-1] for row in accounts], float)
    values = np.sign(values) * np.log1p(abs(values))
    values = values[:, values.std(axis=0) > 0]
    vectors = dict(zip((row[0] for row in accounts), values / values.std(axis=0)))
    alerted, candidates = (
        {row[0] for row in accounts if row[-1] == label} for label in (1, 0)
    )
    rows = index_by_key(actual_df, "acct", "lookalike")
    assert len({(row.acct, row.lookalike_rank) for row in rows.values()}) == len(rows)
    assert len(rows) == len(alerted) * min(10, len(candidates)) > 0
    for (acct, lookalike), row in rows.items():
        distances = {
            candidate: math.dist(vectors[acct], vectors[candidate])
            for candidate in candidates
        }
        assert acct in alerted and row.distance == pytest.approx(distances[lookalike])
        assert row.distance == pytest.approx(
            sorted(distances.values())[:10][row.lookalike_rank - 1]
        )


def test_lookalikes_are_exact_across_tiles(spark, small_dir):
    data = Dataset(spark, small_dir)
    labelled_df = basic_account_features(data.transfers, data.alerts, data.rates)
    assert_nearest(
        find_lookalikes(labelled_df, BASIC_FEATURES, tile_rows=12), small_dir
    )


def test_lookalikes_with_fewer_than_ten_candidates(spark, tmp_path):
    dataset_dir = write_dataset(
        tmp_path, transfers=EXAMPLE_TRANSFERS, alerts=EXAMPLE_ALERTS
    )
    assert_nearest(models.alerted_account_lookalikes(spark, dataset_dir), dataset_dir)


def test_tile_visits_are_deduplicated_for_alerted_accounts_with_identical_features(
    spark, monkeypatch
):
    visits, plan_visits = [], search._visits

    def record_visits(*args):
        visits_df = plan_visits(*args)
        visits.extend(visits_df.select("acct", "tile").collect())
        return visits_df

    monkeypatch.setattr(search, "_visits", record_visits)
    feature_exprs = [
        f"IF(id < 0, 0, pmod(hash(id, {axis}), 2001) - 1000) AS x{axis}"
        for axis in range(2)
    ]
    accounts = spark.range(-4_000, 4_000).selectExpr(
        "string(id) AS acct", "int(id < 0) AS is_alert", *feature_exprs
    )
    assert find_lookalikes(accounts, ["x0", "x1"], tile_rows=40).count() == 10 * 4_000
    assert (
        len({acct for acct, _ in visits}) == 1 and len(visits) == len(set(visits)) < 100
    )
