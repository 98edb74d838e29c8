"""Jobs that parse, validate and score files uploaded by schools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staycourse.columns import PREDICTION_COLUMNS, RISK_THRESHOLD
from staycourse.functions.cells import NA_VALUES
from staycourse.operators import uploads
from staycourse.operators.features import expand_features
from staycourse.operators.ordering import top_per_group
from staycourse.operators.risk import outcome_counts
from staycourse.operators.scoring import score_batch
from staycourse.operators.uploads import UPLOAD_LINE_KEY
from staycourse.sources.bundle import load_features, load_model
from staycourse.sources.delimited import (
    read_delimited,
    write_delimited,
    write_scored_uploads,
)
from staycourse.sources.lines import read_upload_lines, read_uploads
from staycourse.sources.outputs import JobOutputs

PREVIEW_LINES = 5
PREVIEW_PREDICTIONS = 50


def detect_upload_layouts(spark: SparkSession, location: str) -> DataFrame:
    """Detect each upload's delimiter and column count; count total, long and short data lines."""
    return uploads.file_shapes(*read_uploads(spark, location))


def normalize_upload_headers(spark: SparkSession, location: str) -> DataFrame:
    """Normalise each upload's headers, map them to known columns and flag duplicates."""
    return uploads.header_columns(read_upload_lines(spark, location))


def read_upload_cells(spark: SparkSession, location: str) -> DataFrame:
    """Read uploads of any layout into a long-format table of cells and their headers."""
    return uploads.file_cells(read_upload_lines(spark, location))


def preview_uploads(spark: SparkSession, location: str) -> DataFrame:
    """Return the first five data lines of each upload, unparsed."""
    return uploads.preview_lines(read_upload_lines(spark, location), PREVIEW_LINES)


def missing_upload_columns(
    spark: SparkSession, location: str, *, file_kind: str = "raw"
) -> DataFrame:
    """List the required headers missing from each upload, based on its file kind."""
    return uploads.absent_columns(*read_uploads(spark, location, file_kind))


def validate_uploads(
    spark: SparkSession,
    location: str,
    *,
    file_kind: str = "raw",
    missing_texts: Sequence[str] = NA_VALUES,
) -> DataFrame:
    """Accept or reject each upload as a whole, reporting the reason and first invalid line."""
    validated = uploads.check_uploads(
        *read_uploads(spark, location, file_kind), missing_texts
    )
    return validated.select("upload_id", "status", "bad_lines", "first_bad_line")


def align_uploads_to_model(
    spark: SparkSession,
    location: str,
    *,
    bundle_dir: str | None = None,
    file_kind: str = "raw",
    missing_texts: Sequence[str] = NA_VALUES,
) -> DataFrame:
    """Combine all accepted uploads into one feature table, in the model's feature order."""
    features = load_features(spark, bundle_dir or location)
    files, lines = read_uploads(spark, location, file_kind)
    _, vectors = uploads.accept_uploads(files, lines, features, missing_texts)
    return expand_features(
        vectors, UPLOAD_LINE_KEY, [feature.name for feature in features]
    )


def score_uploads(
    spark: SparkSession,
    location: str,
    *,
    bundle_dir: str | None = None,
    output_dir: str | None = None,
    file_kind: str = "raw",
    risk_threshold: float = RISK_THRESHOLD,
    missing_texts: Sequence[str] = NA_VALUES,
) -> DataFrame:
    """Score every line of the accepted uploads, and write each upload back with its predictions.

    Saves the files and their manifest under ``files``, and the tables ``rejected``,
    ``predictions``, ``summary`` (file name, outcome counts and high-risk count per upload) and
    ``preview`` (first 50 rows per upload).
    """
    model = load_model(spark, bundle_dir or location)
    files, lines = read_uploads(spark, location, file_kind, risk_threshold)
    validated, accepted = uploads.accept_uploads(
        files, lines, model.features, missing_texts, with_inputs=True
    )
    outputs = JobOutputs(spark, "score_uploads", output_dir)
    scored = outputs.save("predictions", uploads.score_accepted(accepted, model))
    counts = scored.groupBy("upload_id").agg(*outcome_counts())
    outputs.save_all(
        rejected=uploads.rejections(validated),
        summary=files.select("upload_id", "file_name").join(counts, "upload_id"),
        preview=top_per_group(
            scored, ["upload_id"], ["line_no"], PREVIEW_PREDICTIONS, "row_no"
        ),
    )
    write_scored_uploads(scored, validated, outputs.path("files"))
    return scored.select(*UPLOAD_LINE_KEY, *PREDICTION_COLUMNS)


def summarize_upload_predictions(
    spark: SparkSession,
    location: str,
    *,
    bundle_dir: str | None = None,
    file_kind: str = "raw",
    risk_threshold: float = RISK_THRESHOLD,
    missing_texts: Sequence[str] = NA_VALUES,
) -> DataFrame:
    """Count total and high-risk lines per accepted upload and predicted outcome."""
    model = load_model(spark, bundle_dir or location)
    files, lines = read_uploads(spark, location, file_kind, risk_threshold)
    _, accepted = uploads.accept_uploads(files, lines, model.features, missing_texts)
    return uploads.outcome_summary(uploads.score_accepted(accepted, model))


def score_table_files(
    spark: SparkSession,
    location: str,
    *,
    bundle_dir: str,
    output_dir: str | None = None,
    file_kind: str = "raw",
    risk_threshold: float = RISK_THRESHOLD,
    missing_texts: Sequence[str] = NA_VALUES,
) -> DataFrame:
    """Score delimited files that share a schema as one table and write the result to ``files``.

    Only multiline records are shuffled. Any invalid input fails the whole job.
    """
    table = read_delimited(spark, location, missing_texts=missing_texts)
    scored = score_batch(
        table, load_model(spark, bundle_dir), file_kind, risk_threshold
    )
    return write_delimited(
        scored, JobOutputs(spark, "score_table_files", output_dir).path("files")
    )
