"""Convert raw documents to token ids for training: filter, deduplicate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns.

The first stage drops null and empty texts, and the second drops duplicate rows. Rows with a null id
pass through both deduplication stages unchanged, a null source is treated as a separate source, and
empty input produces empty output. Mixing may upsample a document, so an id can appear up to three
times in the output.
"""

from pyspark.sql import DataFrame, SparkSession

from staycourse.llm import jobs, mixing, near_duplicates, quality, substrings
from staycourse.sources.outputs import JobOutputs
from staycourse.sources.tables import read_table
from staycourse.storage import releasing_stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return quality.filter_by_rules(docs, quality.plan_cascade(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% 5-word shingle similarity)."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of spans of 20 or more words, and update ``n_chars``."""
    return substrings.remove_repeated_spans(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights."""
    return mixing.apply_mix(docs, jobs.plan_source_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning token ids and digests of the ids and the decoded text."""
    return jobs.tokenize_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("mix_sources", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet under the stage name and read back by the next stage.
    """
    outputs = JobOutputs(spark, "corpus_pipeline", output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with releasing_stored(spark):
            docs = outputs.save(name, stage(spark, docs, sf_dir))
    return docs
