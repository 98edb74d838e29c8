"""Validate, rename and select DataFrame columns. None of these functions triggers a Spark job."""

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from staycourse.functions.cells import normalize_name


class MissingColumnsError(ValueError):
    """Raised when required columns are missing; ``columns`` lists them all in required order."""

    def __init__(self, columns: list[str]):
        super().__init__(f"Required columns are absent: {', '.join(columns)}")
        self.columns = columns


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Validate that all ``columns`` exist (case-sensitive) and return the DataFrame unchanged."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(missing_cols)
    return df


def normalize_columns(df: DataFrame) -> DataFrame:
    """Strip BOMs and extra whitespace from column names, raising if the result has duplicates."""
    names = [normalize_name(name) for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(
            f"Columns are repeated once normalised: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def by_position(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Return the DataFrame with positional column aliases, and a name-to-alias mapping.

    Spark resolves names case-insensitively, but a file may have both ``Target`` and ``target``.
    """
    aliases = {name: f"_c{position}" for position, name in enumerate(df.columns)}
    return df.toDF(*aliases.values()), aliases


def align_columns(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Select columns by exact name. ``column_map`` maps output names, in order, to source names."""
    aliased_df, aliases = by_position(require_columns(df, column_map.values()))
    return aliased_df.selectExpr(*(aliases[name] for name in column_map.values())).toDF(
        *column_map
    )


def drop_columns(
    df: DataFrame, columns: Iterable[str], strict: bool = True
) -> DataFrame:
    """Drop columns by exact name. If ``strict``, raise an error when any of them is missing."""
    columns = list(columns)
    if strict:
        require_columns(df, columns)
    return align_columns(df, {name: name for name in df.columns if name not in columns})
