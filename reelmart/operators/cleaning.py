"""Clean loosely typed data and conform it to a declared schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from reelmart.errors import MissingInputError
from reelmart.functions.numbers import NUMERIC_TYPES, parse_number
from reelmart.functions.text import TITLE_ID, normalize_id
from reelmart.schemas import Schema, quoted


def require_columns(
    available: Sequence[str], required: Iterable[str], source: str
) -> None:
    """Raise :class:`MissingInputError` listing any required columns missing from ``source``."""
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingInputError(f"{source} lacks the columns {', '.join(missing)}")


def coerce_numeric(df: DataFrame, schema: Schema) -> DataFrame:
    """Parse the string columns that ``schema`` declares numeric, leaving all others unchanged."""
    parsed = {
        name: parse_number(name, schema[name])
        for name, dtype in df.dtypes
        if dtype == "string" and schema.get(name) in NUMERIC_TYPES
    }
    return df.withColumns(parsed)


def conform_columns(
    df: DataFrame, schema: Schema, missing: Sequence[str] = ("",)
) -> DataFrame:
    """Select, order and cast columns to match ``schema`` exactly.

    Absent columns are added as null, extra ones are dropped, numbers are parsed leniently, and
    strings equal to one of the ``missing`` markers become null.
    """
    available = set(df.columns)
    typed_df = coerce_numeric(df, schema).selectExpr(
        *(
            f"CAST({quoted(name) if name in available else 'NULL'} AS {dtype}) AS {quoted(name)}"
            for name, dtype in schema.items()
        )
    )
    return typed_df.replace(list(missing), None) if missing else typed_df


def filter_valid_ids(
    df: DataFrame, column: str = "tconst", pattern: str = TITLE_ID
) -> DataFrame:
    """Trim the id column and keep rows whose id fully matches ``pattern``."""
    return df.withColumn(column, normalize_id(column, pattern)).filter(
        f"{quoted(column)} != ''"
    )


def count_missing_fields(columns: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns))


def filter_max_missing(
    df: DataFrame, max_missing: int, columns: Iterable[str]
) -> DataFrame:
    """Keep rows with at most ``max_missing`` nulls among ``columns``; 0 disables the filter."""
    return (
        df.filter(count_missing_fields(columns) <= max_missing)
        if max_missing > 0
        else df
    )
