"""Parse CSV content stored in a string column.

``from_csv`` requires one record per value and a single schema for all values. These expressions
require neither, so each value can be an entire file with its own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_QUOTED_RUN = '"[^"]*+"'
_RECORD = rf'(?:{_QUOTED_RUN}|[^"\r\n]++|\r(?!\n)|")++'
_FIELD = rf'((?:{_QUOTED_RUN}|[^",]++|")*+),'


def split_csv_records(text: Column | str) -> Column:
    """Split CSV text into records on unquoted LF or CRLF, skipping empty lines."""
    return regexp_extract_all(
        regexp_replace(text, _BYTE_ORDER_MARK, ""), lit(_RECORD), 0
    )


def csv_fields(record: Column | str) -> Column:
    """Split a record into unquoted fields. Quotes inside a quoted field must be doubled."""

    def unquote(field: Column) -> Column:
        unquoted = replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
        return when(field.startswith('"'), unquoted).otherwise(field)

    fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD), 1)
    return transform(fields, unquote)
