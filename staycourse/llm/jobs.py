"""Corpus jobs that run on the tables in a data directory with production settings."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
)

from staycourse.llm import (
    bpe,
    mixing,
    quality,
    substrings,
    token_counts,
    toxicity,
    warc,
)
from staycourse.llm.frames import (
    SALT_BUCKETS,
    WORD_PATTERN,
    select_exact,
    select_texts,
    word_count,
)
from staycourse.llm.near_duplicates import find_near_duplicates
from staycourse.llm.neighbours import nearest_neighbours
from staycourse.llm.quality_rules import BASE_RULES
from staycourse.llm.signatures import MinHash
from staycourse.llm.vocabulary import ByteBpe, WordPieces, resolve_tokenizer_path
from staycourse.operators.lookup import join_lookup
from staycourse.sources.outputs import JobOutputs
from staycourse.sources.tables import read_table
from staycourse.storage import ScratchDir

NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
NUM_FOLDS = 5
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
QUALITY_REPORT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def tokenize_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each document's token ids, token count, and SHA-256 hashes of the ids and decoded text."""
    tokenizer = ByteBpe.load(tokenizer_path or resolve_tokenizer_path())
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning hashes of both results."""
    return tokenize_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path
    ).drop("ids")


def count_word_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count the words and greedy longest-match subword tokens in every document."""
    pieces = WordPieces.load(tokenizer_path or resolve_tokenizer_path())
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), pieces)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, whether it fails a base rule and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = quality.evaluate_rules(
        docs, quality.plan_cascade(docs), QUALITY_REPORT_COLUMNS
    )
    # The base rules are plain arithmetic on the reported metrics, so they also work on Spark columns.
    base_failed = array_contains(
        array(*(rule(evaluated) for rule in BASE_RULES.values())), True
    )
    is_accepted = col("rejected_by").isNull()
    return evaluated.withColumns(
        {"base_failed": base_failed, "kept": is_accepted}
    ).drop("rejected_by")


def dedup_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans, returning each document's removed word count and remaining text hash."""
    docs = select_texts(read_table(spark, data_dir, "documents"))
    deduplicated = substrings.remove_repeated_spans(
        docs.withColumn("n_words", word_count("text"))
    )
    remaining_words = regexp_extract_all(
        coalesce("text", lit("")), lit(WORD_PATTERN), 0
    )
    return deduplicated.withColumn("kept", remaining_words).selectExpr(
        "doc_id",
        "n_words",
        "n_words - size(kept) AS n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def plan_source_mix(docs: DataFrame) -> DataFrame:
    """Plan a corpus-sized mix, assigning the weights 1, 2 and 3 to sources round-robin."""
    doc_stats = mixing.compute_document_stats(docs)
    targets = mixing.compute_source_targets(
        doc_stats, mixing.assign_cyclic_weights(doc_stats, SOURCE_WEIGHTS)
    )
    return mixing.plan_mix(doc_stats, targets)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the source mix across all its copies."""
    return plan_source_mix(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``archives``, then read back and report each record."""
    archive_dir = JobOutputs(spark, "archive_pages", output_dir).path("archives")
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    chunks = warc.chunk_pages(read_table(spark, data_dir, "pages"), now)
    warc.write_archives(chunks, archive_dir, in_order=True)
    return warc.verify_records(warc.read_archives(spark, archive_dir)).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id AS refers_to",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster using four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, MinHash(shingle_words=4)).drop("text_hash")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every fiftieth ``vec_id``."""
    is_query = col("vec_id") % QUERY_STRIDE == 0
    return nearest_neighbours(
        read_table(spark, data_dir, "embeddings"), is_query, NUM_NEIGHBOURS
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents, holding out one of five folds, and score every document."""
    docs = select_texts(read_table(spark, data_dir, "documents"))
    labels = select_exact(
        read_table(spark, data_dir, "labels"), "doc_id", "toxic"
    ).filter(~_is_held_out())
    with ScratchDir(spark) as scratch:
        train_labels = scratch.table(
            labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
        )
        model = toxicity.fit(
            join_lookup(
                docs, train_labels, "doc_id", f"pmod(xxhash64(text), {SALT_BUCKETS})"
            )
        )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    held_out = _is_held_out().alias("held_out")
    return toxicity.score(docs, model).select("doc_id", held_out, "score", predicted)
