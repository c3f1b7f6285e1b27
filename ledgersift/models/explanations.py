"""Per-feature explanations of account risk scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgersift.functions.formulas import (
    aggregate,
    extend,
    or_zero,
    quoted,
    real_number,
)
from ledgersift.models.classifiers import fit_alert_model
from ledgersift.models.linear import LinearModel, compressed
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import save
from ledgersift.sources.tables import Table


def with_contributions(accounts: DataFrame, model: LinearModel) -> DataFrame:
    """Add a `contributions` array with each feature's effect on the log-odds relative to the average account.

    For a linear model these are the exact Shapley values, and they sum to the total difference in log-odds.
    """
    means = accounts.selectExpr(
        *(or_zero(f"avg({compressed(name)})") for name in model.weights)
    ).first()
    contribution_exprs = (
        f"{real_number(weight)} * ({compressed(name)} - {real_number(mean)})"
        for (name, weight), mean in zip(model.weights.items(), means)
    )
    return extend(
        accounts, {"contributions": f"array({', '.join(contribution_exprs)})"}
    )


def feature_importance(explained: DataFrame, model: LinearModel) -> DataFrame:
    """Return one row per feature, ranked by mean absolute contribution."""
    exploded = explained.selectExpr(
        "posexplode(contributions) AS (position, contribution)"
    )
    means = aggregate(
        exploded, ["position"], {"overall_importance": "avg(abs(contribution))"}
    )
    ranked = extend(
        means,
        {
            "overall_rank": "row_number() OVER (ORDER BY overall_importance DESC, position)"
        },
    )
    return ranked.withColumn("feature", lit(list(model.weights))[col("position")])


def explain_scores(labelled: DataFrame, output: str, num_reasons: int = 5) -> DataFrame:
    """Fit an alert model and return each account's top `num_reasons` features by absolute contribution.

    A positive `contribution` increases the risk. Each row also includes the feature's global importance.
    The model and importance ranking are written to `<output>/model` and `<output>/feature_importance`.
    """
    spark = labelled.sparkSession
    accounts = save(labelled).rows
    model = fit_alert_model(accounts)
    model.save(spark, f"{output}/model")
    explained = with_contributions(model.apply(accounts), model)
    importance_table = Table(spark, f"{output}/feature_importance")
    importance_table.replace(feature_importance(explained, model))

    sorted_by_magnitude = "sort_array(transform(contributions, (value, at) -> struct(-abs(value), at AS position)))"
    top_features = explained.selectExpr(
        "acct",
        "is_alert",
        "score",
        "contributions",
        f"array({', '.join(f'double({quoted(name)})' for name in model.weights)}) AS feature_values",
        f"posexplode(slice({sorted_by_magnitude}.position, 1, {num_reasons})) AS (place, position)",
    )
    with_importance = lookup_join(
        top_features, importance_table.read(), ["position"], "inner", len(model.weights)
    )
    return with_importance.selectExpr(
        "acct",
        "is_alert",
        "score",
        "place + 1 AS reason_rank",
        "feature",
        "feature_values[position] AS feature_value",
        "contributions[position] AS contribution",
        "overall_importance",
        "overall_rank",
    )
