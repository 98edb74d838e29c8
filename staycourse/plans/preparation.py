"""Jobs that prepare the historical ``students`` table for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from staycourse.columns import FEATURES
from staycourse.operators import features, labels
from staycourse.operators.explain import SAMPLE_SIZE
from staycourse.operators.ordering import with_row_number
from staycourse.operators.sampling import sample_rows, with_split
from staycourse.operators.scaling import fit_scaler
from staycourse.sources.outputs import JobOutputs
from staycourse.sources.tables import read_repartitioned, read_table


def engineer_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Replace each student's unit counts with four ratio features and two trend features.

    Records with a missing flag go to ``quarantine``.
    """
    students = read_table(spark, data_dir, "students")
    derived = features.derive_features(
        features.filter_scorable(students), ["record_id", "target"]
    )
    JobOutputs(spark, "engineer_features", output_dir).save(
        "quarantine", features.filter_unscorable(students)
    )
    return derived.select("record_id", *FEATURES, "target")


def untrainable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing flags and missing or unknown labels so they can be corrected."""
    return features.find_invalid_cells(
        read_table(spark, data_dir, "students"), ["record_id"]
    )


def fit_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the observed labels alphabetically and rank them by frequency."""
    index = labels.label_index(read_table(spark, data_dir, "students"))
    ranked = with_row_number(
        index, [], [desc("row_count"), "target_code"], "count_rank"
    )
    return ranked.withColumn("count_rank", col("count_rank").cast("int"))


def labelled_feature_vectors(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return each trainable student's feature vector and label, using the fixed class encoding.

    Untrainable records go to ``quarantine``.
    """
    students = read_table(spark, data_dir, "students")
    outputs = JobOutputs(spark, "labelled_feature_vectors", output_dir)
    outputs.save("quarantine", features.filter_untrainable(students))
    return features.labelled_vectors(students, ["record_id"])


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign trainable students to an exact 80/20 train/test split, stratified by class."""
    vectors = features.labelled_vectors(
        read_table(spark, data_dir, "students"), ["record_id", "target"]
    )
    return with_split(vectors, ["record_id"]).select(
        "record_id", "target", "split_name"
    )


def sample_for_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducibly sample 600 trainable students; the first is used for a detailed explanation."""
    students = features.filter_trainable(read_table(spark, data_dir, "students"))
    sample = sample_rows(students, ["record_id"], SAMPLE_SIZE)
    return sample.select("record_id", "draw_no", "target")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize ``prepared_rows`` with the trainable students' means and standard deviations."""
    training = features.labelled_vectors(
        read_repartitioned(spark, data_dir, "students"), []
    )
    prepared = features.assemble_features(
        read_table(spark, data_dir, "prepared_rows"), ["row_id"]
    )
    scaled = fit_scaler(training, len(FEATURES)).transform(prepared)
    return features.expand_features(scaled, ["row_id"])


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight trainable students by inverse class frequency to balance the classes."""
    vectors = features.labelled_vectors(
        read_table(spark, data_dir, "students"), ["record_id", "target"]
    )
    weighted = labels.with_balanced_weights(vectors, labels.class_sizes(vectors))
    return weighted.select("record_id", "target", "weight")
