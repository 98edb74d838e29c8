"""Jobs that profile the raw columns and features of the historical ``students`` table."""

from pyspark.sql import DataFrame, SparkSession

from staycourse.columns import FEATURES, INTEGER_COLUMNS, RAW_COLUMNS
from staycourse.functions.features import assemble_vector
from staycourse.functions.sql import array_of, element_at_index
from staycourse.operators import frequencies, metadata, profile
from staycourse.operators.features import labelled_vectors
from staycourse.sources.tables import read_repartitioned, read_table

_FEATURE = f"{element_at_index(FEATURES, 'position')} AS feature"


def _feature_counts(
    spark: SparkSession, data_dir: str, by: tuple[str, ...] = ()
) -> DataFrame:
    """Return per-feature value counts for the trainable students."""
    vectors = labelled_vectors(read_repartitioned(spark, data_dir, "students"), by)
    return frequencies.value_counts(vectors, "features", by)


def outcome_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature means per class to compare dropouts with other students."""
    vectors = labelled_vectors(
        read_repartitioned(spark, data_dir, "students"), ["target"]
    )
    return profile.feature_means(vectors, FEATURES, "target")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values per column and in total, and rank columns by missing count."""
    students = read_table(spark, data_dir, "students")
    return profile.column_profile(students, [*RAW_COLUMNS, "target"]).drop("data_type")


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each integer column, ranked by descending frequency."""
    students = read_repartitioned(spark, data_dir, "students")
    ranked = frequencies.rank_by_frequency(
        frequencies.value_counts(students, array_of(INTEGER_COLUMNS))
    )
    return ranked.selectExpr(
        f"{element_at_index(INTEGER_COLUMNS, 'position')} AS column_name",
        "value AS code",
        "row_count",
        "int(rank_no) AS rank_no",
    )


def column_modes_and_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count, mode and median of each raw column."""
    students = read_repartitioned(spark, data_dir, "students")
    distribution = frequencies.cumulative_distribution(
        frequencies.value_counts(students, assemble_vector(RAW_COLUMNS))
    )
    column_stats = profile.attach_names_by_position(
        frequencies.modes_and_medians(distribution), RAW_COLUMNS, "column_name"
    )
    return column_stats.fillna(0, ["distinct_count", "mode_count"]).select(
        "column_name", "distinct_count", "mode_value", "mode_count", "median_value"
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's distinct count from sketches to avoid shuffling the values."""
    return profile.estimated_distinct_counts(
        read_repartitioned(spark, data_dir, "students"), RAW_COLUMNS
    )


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's 5th, 50th and 95th percentiles from sketches."""
    students = read_repartitioned(spark, data_dir, "students")
    return profile.estimated_quantiles(students, RAW_COLUMNS, [5, 50, 95])


def detect_categorical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect categorical features: integer type, no missing values, at most 50 distinct values."""
    return metadata.categorical_report(_feature_counts(spark, data_dir))


def category_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each categorical feature's codes in ascending order, for use as input form options."""
    options = metadata.categorical_options(_feature_counts(spark, data_dir))
    codes = options.selectExpr(_FEATURE, "posexplode(options) AS (place, code)")
    return codes.selectExpr("feature", "code", "place + 1 AS option_no")


def feature_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's default value: the mode if categorical, otherwise the median."""
    feature_metadata = metadata.feature_table(
        frequencies.cumulative_distribution(_feature_counts(spark, data_dir))
    )
    return feature_metadata.select("feature", "is_categorical", "default_value")


def typical_student_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature defaults per course as a baseline for what-if profiles."""
    group_cols = ("course",)
    distribution = frequencies.cumulative_distribution(
        _feature_counts(spark, data_dir, group_cols), group_cols
    )
    defaults = metadata.typical_values(distribution, group_cols).filter(
        f"position != {FEATURES.index('course')}"
    )
    return defaults.selectExpr("course", _FEATURE, "known_count", "default_value")
