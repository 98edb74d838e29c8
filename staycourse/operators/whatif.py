"""What-if analysis for partial student profiles and intervention scenarios."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staycourse.functions.sql import array_of, literal, nan_to_null, quoted
from staycourse.model import Feature, Model
from staycourse.operators.explain import explain_predicted_class
from staycourse.operators.features import assemble_features
from staycourse.operators.scoring import with_predictions

# Feature overrides for each financial support intervention that a school can offer.
FINANCIAL_SUPPORT_SCENARIOS = {
    "clear_debt": {"debtor": 0.0},
    "pay_tuition": {"tuition_paid": 1.0},
    "grant_scholarship": {"scholarship": 1.0},
    "all_three": {"debtor": 0.0, "tuition_paid": 1.0, "scholarship": 1.0},
}


def _default_value(feature: Feature, use_typical: bool) -> float:
    """Return a feature's imputation value. Categorical features always get an allowed code."""
    value = (
        feature.default_value
        if use_typical and feature.default_value is not None
        else 0.0
    )
    if feature.allowed_codes and value not in feature.allowed_codes:
        return float(min(feature.allowed_codes))
    return value


def impute_profiles(
    profiles_df: DataFrame, features: Sequence[Feature], keep_cols: Sequence[str]
) -> DataFrame:
    """Impute missing values and columns with typical values, or 0 where ``use_typical`` is false.

    Provided values are preserved, including outliers.
    """
    existing_cols = set(profiles_df.columns)
    use_typical = (
        "coalesce(use_typical, true)" if "use_typical" in existing_cols else "true"
    )

    def impute_feature(feature: Feature) -> str:
        input_value = (
            nan_to_null(quoted(feature.name))
            if feature.name in existing_cols
            else "NULL"
        )
        typical = literal(_default_value(feature, True))
        fallback = literal(_default_value(feature, False))
        fill_value = f"if({use_typical}, {typical}, {fallback})"
        return f"coalesce({input_value}, {fill_value}) AS {quoted(feature.name)}"

    return profiles_df.selectExpr(*keep_cols, *map(impute_feature, features))


def score_and_explain_profiles(
    profiles_df: DataFrame, model: Model, keep_cols: Sequence[str]
) -> DataFrame:
    """Impute and score profiles, and add feature attributions for each predicted outcome."""
    imputed_df = impute_profiles(profiles_df, model.features, keep_cols)
    return explain_predicted_class(
        assemble_features(imputed_df, keep_cols, model.feature_names), model
    )


def compare_scenarios(
    vectors_df: DataFrame,
    model: Model,
    keep_cols: Sequence[str],
    scenarios: Mapping[str, Mapping[str, float]],
) -> DataFrame:
    """Return each row's risk before and after applying each scenario's feature overrides."""
    unknown = {name for overrides in scenarios.values() for name in overrides} - set(
        model.feature_names
    )
    if unknown:
        raise ValueError(
            f"The model has no such features: {', '.join(sorted(unknown))}"
        )

    def override_feature(position: int, name: str) -> str:
        cases = " ".join(
            f"WHEN {literal(scenario)} THEN {literal(float(overrides[name]))}"
            for scenario, overrides in scenarios.items()
            if name in overrides
        )
        original_value = f"get(features, {position})"
        return (
            f"CASE scenario {cases} ELSE {original_value} END"
            if cases
            else original_value
        )

    baseline_df = with_predictions(vectors_df, model).selectExpr(
        *keep_cols,
        "features",
        "p_dropout AS p_dropout_before",
        "risk_flag AS flagged_before",
        f"explode({literal(scenarios)}) AS scenario",
    )
    scenario_vector = array_of(
        override_feature(*feature) for feature in enumerate(model.feature_names)
    )
    return with_predictions(
        baseline_df.withColumn("features", expr(scenario_vector)), model
    ).selectExpr(
        *keep_cols,
        "scenario",
        "p_dropout_before",
        "p_dropout AS p_dropout_after",
        "predicted_outcome AS outcome_after",
        "flagged_before AND NOT risk_flag AS leaves_risk",
    )
