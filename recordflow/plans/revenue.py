"""Impute revenue values that are missing from both sources."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from recordflow.functions.sql import is_finite, literal
from recordflow.plans.movies import fill_measures, sound_pairs
from recordflow.workspace import checkpoint

HOLDOUT_START_DATE = date(2013, 1, 1)

# The catalog uses 0 for "unknown". ln(0) is null, so those values are treated as missing.
_FEATURE_EXPRS = {
    "budget": "ln(budget_kaggle)",
    "votes": "ln(vote_count)",
    "popularity": "ln(1 + popularity)",
    "vote_average": "if(vote_average > 0 AND vote_average <= 10, vote_average, NULL)",
    "runtime": "ln(runtime)",
}


def impute_revenue(
    pairs: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict revenue for the 'unknown' split and for a 'test' holdout of recent films.

    The model is a ridge regression of log revenue, trained on the older films. Interaction terms
    give films without a budget separate slopes, since the other features must act as its proxy.
    """
    features = {}
    has_budget = f"coalesce({is_finite(_FEATURE_EXPRS['budget'])}, FALSE)"
    for name, expr in _FEATURE_EXPRS.items():
        features[f"{name}_value"] = f"if({is_finite(expr)}, {expr}, 0D)"
        features[f"{name}_missing"] = f"if({is_finite(expr)}, 0D, 1D)"
        if name != "budget":
            features[f"{name}_alone"] = (
                f"if({is_finite(expr)} AND NOT {has_budget}, {expr}, 0D)"
            )
    split_expr = f"""CASE WHEN (revenue > 0) IS NOT TRUE THEN 'unknown'
        WHEN release_date_kaggle >= {literal(holdout_start)} THEN 'test' ELSE 'train' END"""
    films = checkpoint(
        fill_measures(sound_pairs(pairs)).selectExpr(
            "catalog_pos",
            f"{split_expr} AS split",
            "if(revenue > 0, revenue, NULL) AS actual",
            "ln(revenue) AS label",
            *(f"{expr} AS {name}" for name, expr in features.items()),
        )
    )
    log_revenue_expr = _fit_revenue_model(
        films.filter(f"split = 'train' AND {is_finite('label')}"), list(features)
    )
    return films.filter("split <> 'train'").selectExpr(
        "catalog_pos", "split", "actual", f"exp({log_revenue_expr}) AS predicted"
    )


def _fit_revenue_model(training: DataFrame, feature_columns: list[str]) -> str:
    """Fit the model and return a SQL expression for log revenue, clamped to the training range."""
    min_label, max_label = training.selectExpr("min(label)", "max(label)").first()
    if min_label is None:
        return "budget_value"
    if min_label == max_label:
        return literal(min_label)
    vectors = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(training)
    model = LinearRegression(solver="normal", regParam=1e-4).fit(vectors)
    weights = zip(model.coefficients.toArray().tolist(), feature_columns, strict=True)
    terms = (f"{literal(weight)} * {name}" for weight, name in weights)
    prediction_expr = " + ".join([literal(model.intercept), *terms])
    return f"least(greatest({prediction_expr}, {literal(min_label)}), {literal(max_label)})"
