"""Jobs that ingest and profile the training export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staycourse.columns import FEATURES
from staycourse.functions.cells import ALL_NA_VALUES, NA_VALUES
from staycourse.functions.classes import class_code
from staycourse.functions.features import UNSCORABLE_REASON
from staycourse.operators import exports, merging
from staycourse.operators.exports import LINE_KEY
from staycourse.operators.features import derive_features
from staycourse.operators.labels import label_index, with_label_codes
from staycourse.operators.profile import table_shape
from staycourse.plans.inputs import load_export
from staycourse.sources.lines import read_export_lines, read_inbox
from staycourse.sources.outputs import JobOutputs
from staycourse.storage import checkpoint_rows


def read_training_export(
    spark: SparkSession,
    location: str,
    *,
    output_dir: str | None = None,
    missing_texts: Sequence[str] = NA_VALUES,
) -> DataFrame:
    """Read the export into a typed table of raw values and quarantine unparseable lines."""
    outputs = JobOutputs(spark, "read_training_export", output_dir)
    return load_export(spark, location, outputs, missing_texts)


def infer_export_schema(
    spark: SparkSession, location: str, *, missing_texts: Sequence[str] = NA_VALUES
) -> DataFrame:
    """Infer column types per file to detect schema drift."""
    lines = exports.standardize_layout(read_export_lines(spark, location))
    return exports.infer_column_types(lines, missing_texts)


def profile_training_export(
    spark: SparkSession,
    location: str,
    *,
    output_dir: str | None = None,
    missing_texts: Sequence[str] = NA_VALUES,
) -> DataFrame:
    """Report the export's shape, label counts, top missing-value counts, first columns and types.

    Lines with too many fields are excluded from all counts and written to ``quarantine``. The
    first three rows are saved as ``preview``.
    """
    lines = exports.standardize_layout(read_export_lines(spark, location))
    outputs = JobOutputs(spark, "profile_training_export", output_dir)
    outputs.save_all(
        quarantine=exports.find_malformed_lines(lines),
        preview=exports.preview_rows(lines, 3, missing_texts),
    )
    return exports.build_profile_report(
        checkpoint_rows(exports.profile_cells(lines, missing_texts))
    )


def build_model_table(
    spark: SparkSession,
    location: str,
    *,
    output_dir: str | None = None,
    missing_texts: Sequence[str] = NA_VALUES,
) -> DataFrame:
    """Derive the 36 features from the export and label-encode the observed target values.

    Also saves ``quarantine``, ``label_mapping``, ``shape`` and a five-row ``preview``.
    """
    outputs = JobOutputs(spark, "build_model_table", output_dir)
    records = load_export(spark, location, outputs, missing_texts, UNSCORABLE_REASON)
    mapping = outputs.save("label_mapping", label_index(records))
    encoded = with_label_codes(
        derive_features(records, [*LINE_KEY, "target"]), mapping, LINE_KEY
    )
    outputs.save_all(
        shape=table_shape(encoded, [*FEATURES, "target_code"]),
        preview=encoded.orderBy(*LINE_KEY).limit(5),
    )
    return encoded


def merge_training_files(
    spark: SparkSession,
    location: str,
    *,
    output_dir: str | None = None,
    missing_texts: Sequence[str] = ALL_NA_VALUES,
) -> DataFrame:
    """Merge labelled files of any layout into a ``merged`` table of features and encoded labels.

    Files that are truncated or have missing or duplicate columns go to ``skipped_files``.
    Unparseable or untrainable records in the remaining files go to ``quarantine``. ``files``
    lists every input file.
    """
    outputs = JobOutputs(spark, "merge_training_files", output_dir)
    files, records = read_inbox(spark, location)
    validated = checkpoint_rows(merging.validate_files(files, records))
    parsed = merging.parse_records(validated, records, missing_texts)
    parsed = outputs.save(
        "parsed_records", parsed.withColumnRenamed("file_id", "inbox_id")
    )
    skipped = validated.filter("reason IS NOT NULL").select(
        *files.columns, "reason", "absent_columns"
    )
    key_cols = ["inbox_id", "record_no"]
    outputs.save_all(
        files=files.withColumnRenamed("file_id", "inbox_id"),
        skipped_files=skipped.withColumnRenamed("file_id", "inbox_id"),
        quarantine=parsed.filter("reason IS NOT NULL").select(
            *key_cols, "reason", "line"
        ),
    )
    derived = derive_features(parsed.filter("reason IS NULL"), [*key_cols, "target"])
    target_code_expr = f"{class_code('target')} AS target_code"
    return outputs.save(
        "merged", derived.selectExpr(*key_cols, *FEATURES, target_code_expr)
    )
