"""Column expressions for text, title ids and genre tags."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
)

# The characters with the Unicode White_Space property, and the same set as a regex class.
WHITE_SPACE_CHARACTERS = (
    "\t\n\x0b\x0c\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)
WHITE_SPACE = r"\p{IsWhite_Space}"

TITLE_ID = "tt[0-9]+"
TITLE_URL_TEMPLATE = "https://titles.example/title/%s/"
UNKNOWN_GENRE = "Unknown"

_TAG = f"[^,{WHITE_SPACE}](?:[^,]*[^,{WHITE_SPACE}])?"


def normalize_text(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace and replace null with an empty string."""
    return coalesce(btrim(text, lit(WHITE_SPACE_CHARACTERS)), lit(""))


def normalize_id(text: Column | str, pattern: str = TITLE_ID) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, otherwise an empty string."""
    return regexp_extract(text, rf"\A{WHITE_SPACE}*+({pattern}){WHITE_SPACE}*+\z", 1)


def build_title_url(
    title_id: Column | str, template: str = TITLE_URL_TEMPLATE
) -> Column:
    """Build the URL of a title's page."""
    return format_string(template, title_id)


def parse_genre_tags(genres: Column | str) -> Column:
    """Split on commas into trimmed, non-empty tags, keeping duplicates and ``Unknown``."""
    return regexp_extract_all(genres, lit(_TAG), 0)


def parse_known_genre_tags(genres: Column | str) -> Column:
    """Parse tags with :func:`parse_genre_tags` and remove the ``Unknown`` placeholder."""
    return array_remove(parse_genre_tags(genres), UNKNOWN_GENRE)


def join_genre_names(names: Column | str) -> Column:
    """Join an array of names with commas, skipping nulls; an empty array yields an empty string."""
    return concat_ws(",", names)
