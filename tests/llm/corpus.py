"""Helpers for building small test corpora with edge-case rows. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "  Two  WORDS  ",
    "it's we're I'LL 'd 3.14, 1,000! ¿qué? a.b..c,,d",
    "no\xa0break \xa0 and\x85next\N{LINE SEPARATOR} wide\N{IDEOGRAPHIC SPACE} \x1c \x1f end \xa0",
    "学生。卒業、\N{GRADUATION CAP}\N{ZERO WIDTH JOINER}é\N{COMBINING ACUTE ACCENT} İSTANBUL ß",
    "nul\0byte \N{ZERO WIDTH NO-BREAK SPACE}mark \N{REPLACEMENT CHARACTER}",
    "a\U0001e4d0b. a\U00011f04, \U0002ebf0\U0002ebf1's \N{MONGOLIAN VOWEL SEPARATOR} x",
    "lines\r\n\r\n\nand   runs \n \n of blanks\t\tgo\n",
    "stop<|endoftext|>go  <|endoftext|> <|endoftext|<|endoftext|>.",
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "TEXT",
        "Doc_Id",
        "_extra0",
        "_salt",
        "a.b `c`",
        "at",
        "copies",
        "copy",
        "entry",
        "head",
    ),
    *(
        "id",
        "kept",
        "labels",
        "node",
        "position",
        "row_key",
        "size",
        "spans",
        "text_hash",
        "word",
    ),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words varied enough to avoid accidentally repeated phrases."""
    letters = "abdeiklmnorstué"
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def table(
    spark: SparkSession, rows: list[tuple], schema: str, num_partitions: int = 3
) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow, so that scanning it needs no Python worker."""
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, plus one column per conflicting name."""
    return with_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))


def edge_case_rows(long_text_words: int) -> list[tuple]:
    """Return rows with edge-case and very long texts, a duplicate row, and duplicate and null IDs."""
    rng = random.Random(1)
    long_text = " ".join(rng.choices(random_words(rng, 500), k=long_text_words))
    rows = list(enumerate([*EDGE_CASE_TEXTS, long_text, "x" * 3_000]))
    return [*rows, rows[6], (6, "the same id"), (None, "no id at all")]


def sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
