"""Input loaders shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staycourse.model import Model
from staycourse.operators import exports
from staycourse.operators.features import assemble_features
from staycourse.sources.bundle import load_model
from staycourse.sources.lines import read_export_lines
from staycourse.sources.outputs import JobOutputs
from staycourse.sources.tables import read_repartitioned


def load_export(
    spark: SparkSession,
    location: str,
    outputs: JobOutputs,
    missing_texts: Sequence[str],
    extra_reason_expr: str = "NULL",
) -> DataFrame:
    """Standardize the export's column layout, parse its lines once and return the valid records.

    Lines go to the ``quarantine`` table if they cannot be parsed or if the SQL expression
    ``extra_reason_expr`` returns a non-null rejection reason.
    """
    lines = exports.standardize_layout(read_export_lines(spark, location))
    parsed = outputs.save("parsed_lines", exports.parse_lines(lines, missing_texts))
    validated = parsed.withColumn(
        "reason", expr(f"coalesce(reason, {extra_reason_expr})")
    )
    outputs.save("quarantine", validated.filter("reason IS NOT NULL"))
    return validated.filter("reason IS NULL").drop("reason", "line")


def load_prepared_rows(
    spark: SparkSession, data_dir: str, bundle_dir: str | None
) -> tuple[DataFrame, Model]:
    """Return unmodified ``prepared_rows`` as vectors in model feature order, and the model."""
    model = load_model(spark, bundle_dir or data_dir)
    prepared = read_repartitioned(spark, data_dir, "prepared_rows")
    return assemble_features(prepared, ["row_id"], model.feature_names), model
