"""Lenient number parsing and numeric helper expressions. Arguments are column names."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from reelmart.functions.text import WHITE_SPACE
from reelmart.schemas import quoted

_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_PADDED_DECIMAL = rf"\A{WHITE_SPACE}*+({_DECIMAL}){WHITE_SPACE}*+\z"
# Beyond this magnitude, doubles cannot represent every integer exactly.
_MAGNITUDE_LIMIT = 2**53

# Fast path: nearly all real values match these patterns and need no trimming or range checks.
_SIMPLE_NUMBER_PATTERNS = {
    "bigint": r"\A[0-9]{1,15}\z",
    "double": r"\A[0-9]{1,15}\.[0-9]+\z",
}
NUMERIC_TYPES = tuple(_SIMPLE_NUMBER_PATTERNS)


def parse_number(column: str, kind: str = "double") -> Column:
    """Parse a string column as ``double`` or ``bigint``, returning null for invalid values.

    A valid value is an ASCII decimal with magnitude below 2^53 and optional surrounding whitespace,
    sign, fraction and exponent. Spark's built-in casts would also accept ``NaN``, ``inf`` and
    ``1d``. A ``bigint`` must be an integer: ``90.0`` parses to 90 and ``12.5`` to null.
    """
    col_sql = quoted(column)
    value = f"try_cast(regexp_extract({col_sql}, r'{_PADDED_DECIMAL}', 1) AS double)"
    is_valid = f"abs({value}) < {_MAGNITUDE_LIMIT}"
    if kind == "bigint":
        is_valid += f" AND {_is_integer(col_sql)}"
    return expr(f"""CASE
            WHEN {col_sql} RLIKE r'{_SIMPLE_NUMBER_PATTERNS[kind]}' THEN try_cast({col_sql} AS {kind})
            WHEN {col_sql} RLIKE r'{_PADDED_DECIMAL}' AND {is_valid} THEN try_cast({value} AS {kind})
        END""")


def _is_integer(col_sql: str) -> str:
    """Build a SQL predicate that checks whether a valid decimal string is an integer.

    The check uses the digits rather than the parsed value, which may have been rounded.
    """
    fraction = rf"regexp_extract({col_sql}, r'\.([0-9]*)', 1)"
    digits = rf"(regexp_extract({col_sql}, r'\A[^0-9.]*([0-9]*)', 1) || {fraction})"
    significant_length = f"length(trim(TRAILING '0' FROM {digits}))"
    exponent = f"zeroifnull(try_cast(regexp_extract({col_sql}, '[eE]([+-]?[0-9]+)', 1) AS double))"
    decimal_point_pos = f"length({digits}) - length({fraction}) + {exponent}"
    return f"{significant_length} <= greatest({decimal_point_pos}, 0)"


def decade_of(year: str) -> Column:
    """Round a year down to a multiple of ten; -5 belongs to the decade -10."""
    return expr(f"{quoted(year)} - pmod({quoted(year)}, 10)")


def seconds_to_minutes(seconds: str) -> Column:
    """Convert seconds to minutes, rounding half to even; return null on ``bigint`` overflow."""
    minutes = f"rint({quoted(seconds)} / 60)"
    return expr(
        f"IF(abs({minutes}) < power(2, 63), try_cast({minutes} AS bigint), NULL)"
    )


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns, returning null instead of raising an error or producing NaN."""
    return expr(f"nanvl(try_divide({quoted(numerator)}, {quoted(denominator)}), NULL)")
