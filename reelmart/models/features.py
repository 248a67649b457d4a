"""Feature extraction and the train/test split for the title models.

Features are tokens such as ``type=movie``. Missing values get their own token and tokens unseen in
training are ignored, so no title is ever dropped.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    transform,
    when,
)

from reelmart.functions.text import parse_known_genre_tags

_RUNTIME_STEP = "floor(2 * log2(1 + greatest(runtime_minutes, -1)))"
_ATTRIBUTES = {
    "type": "title_type",
    "adult": "is_adult",
    "decade": "floor(start_year / 10)",
    "ended": "end_year IS NOT NULL",
    "runtime": _RUNTIME_STEP,
    "type_runtime": f"concat_ws('/', title_type, string({_RUNTIME_STEP}))",
}


def data_role(is_labeled: Column) -> Column:
    """Assign labeled rows to ``test`` (id ends in 0 or 5) or ``train``, others to ``unlabeled``."""
    is_test = expr("right(tconst, 1) IN ('0', '5')")
    return when(is_labeled, when(is_test, "test").otherwise("train")).otherwise(
        "unlabeled"
    )


def attribute_tokens(names: Iterable[str] = tuple(_ATTRIBUTES)) -> Column:
    """Return tokens for the named attributes (by default type, adult flag, years and runtime)."""
    tokens = (
        f"concat_ws('=', '{name}', string({_ATTRIBUTES[name]}))" for name in names
    )
    return expr(f"array({', '.join(tokens)})")


def genre_tokens() -> Column:
    """Return one token for each of a title's distinct genres."""
    genres = sort_array(
        array_distinct(parse_known_genre_tags(coalesce("genres", lit(""))))
    )
    return transform(genres, lambda genre: concat(lit("genre="), genre))


def word_tokens() -> Column:
    """Return the distinct lower-case words in the primary and original titles."""
    names = lower(concat_ws(" ", "primary_title", "original_title"))
    return array_distinct(regexp_extract_all(names, lit(r"\p{L}+"), 0))
