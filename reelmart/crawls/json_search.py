"""JSON document search helpers that run in Arrow UDFs on the executors.

These are implemented in Python because they depend on object key order and traverse to arbitrary
depth. Spark's variant type sorts keys, and its JSON paths do not support recursive search.
"""

import json
import re
import sys
from collections.abc import Callable, Iterator
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Results use far more memory as Python objects than in Arrow, so limit how many are buffered.
_MAX_BUFFERED_RESULTS = 64
_MAX_BIGINT_LENGTH = len(str(-(2**63)))
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def configure_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches to 8 MB in the DataFrame's session, unless a limit is already set.

    Spark defaults to 64 MB, and a worker holds several copies of a batch while reading the next.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, "8m")
    return df


def map_documents(
    json_col: Column | str, func: Callable[[dict | None], Any], result_type: str
) -> Column:
    """Apply ``func`` to each parsed JSON object, passing None if it is not a strictly valid one."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        results = (func(parse_object(item.as_py())) for item in batch)
        chunks = [
            pa.array(chunk, arrow_type)
            for chunk in batched(results, _MAX_BUFFERED_RESULTS)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(process_batch, spark_type)(json_col)


def parse_object(text: str | None) -> dict | None:
    """Parse a strictly valid JSON object, or return None (for example, if it contains ``NaN``)."""
    try:
        document = json.loads(text or "", parse_constant=_reject_constant)
    except json.JSONDecodeError:
        return None
    except (RecursionError, ValueError):
        document = _parse_without_limits(text)
    return document if isinstance(document, dict) else None


def _reject_constant(constant: str) -> None:
    raise json.JSONDecodeError("not a JSON value", constant, 0)


def _parse_without_limits(text: str) -> Any:
    """Parse JSON that exceeds the nesting or integer size limits of the stdlib C scanner.

    The pure-Python scanner does not use the native stack, so it can recurse to any depth.
    """

    def parse_int(digits: str) -> int | float:
        # Python rejects very long integer strings, and no integer column could hold them anyway.
        return int(digits) if len(digits) <= _MAX_BIGINT_LENGTH else float(digits)

    decoder = json.JSONDecoder(parse_constant=_reject_constant, parse_int=parse_int)
    decoder.scan_once = json.scanner.py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + 2 * (text.count("[") + text.count("{")))
    try:
        return decoder.decode(text)
    except json.JSONDecodeError:
        return None
    finally:
        sys.setrecursionlimit(original_limit)


def walk_json(
    root: Any, last_first: bool = False
) -> Iterator[tuple[str, str | int | None, Any]]:
    """Yield ``(path, key, value)`` for every node in ``root``, in depth-first pre-order.

    Siblings are visited in document order, or in reverse if ``last_first`` is set. Paths look like
    ``.data.sections[1].list``.
    """
    stack = [("", None, root)]
    while stack:
        path, _, value = entry = stack.pop()
        yield entry
        if type(value) is dict:
            children = [(f"{path}.{key}", key, child) for key, child in value.items()]
        elif type(value) is list:
            children = [
                (f"{path}[{index}]", index, child) for index, child in enumerate(value)
            ]
        else:
            continue
        stack.extend(children if last_first else reversed(children))


def get_nested_value(value: Any, expected_types: tuple[type, ...], *keys: str) -> Any:
    """Return the value at the path ``keys``, or None if it is missing or has an unexpected type."""
    try:
        for key in keys:
            value = value[key]
    except (KeyError, TypeError):
        return None
    return value if type(value) in expected_types else None


def replace_lone_surrogates(text: str | None) -> str | None:
    """Replace unpaired surrogates, which JSON can escape but UTF-8 cannot encode."""
    if text is None or text.isascii():
        return text
    return _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", text)


def find_matching_strings(root: Any, pattern: re.Pattern) -> Iterator[str]:
    """Yield the string values that fully match ``pattern``, in document order."""
    stack = [root]
    while stack:
        value = stack.pop()
        if type(value) is dict:
            stack.extend(reversed(value.values()))
        elif type(value) is list:
            stack.extend(reversed(value))
        elif type(value) is str and pattern.fullmatch(value):
            yield value


def key_paths(root: dict, max_items: int) -> set[str]:
    """Return the path of every object key, visiting only the first ``max_items`` of each array."""
    paths = set()
    containers = [("", root)]
    for prefix, container in containers:
        is_object = type(container) is dict
        for key, child in (
            container.items() if is_object else enumerate(container[:max_items])
        ):
            path = f"{prefix}.{key}" if is_object else f"{prefix}[{key}]"
            if is_object:
                paths.add(path)
            if type(child) is dict or type(child) is list:
                containers.append((path, child))
    return paths
