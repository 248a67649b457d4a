"""Reference DuckDB SQL definitions that the queries are tested against.

Each file in ``sql/`` defines one result in terms of the raw tables and other files. A directive such
as ``-- read cohorts as cohort_enrich`` overrides one definition with another throughout that file's
dependencies. ``$name(column)`` expands to one of the SQL macros below.
"""

import re
from functools import cache
from importlib.resources import files

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_STRIP_SQL = (
    f"regexp_replace(@, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
)
_TO_DOUBLE_SQL = f"try_cast({_STRIP_SQL} AS DOUBLE)"
_IS_NUMERIC_SQL = (
    rf"regexp_full_match({_STRIP_SQL}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    f" AND abs({_TO_DOUBLE_SQL}) < 9007199254740992"
)
_SPLIT_SQL = f"list_transform(string_split(@, ','), lambda piece: {_STRIP_SQL.replace('@', 'piece')})"
_SQL_MACROS = {
    "text": r"nullif(nullif(@, ''), '\N')",
    "strip": _STRIP_SQL,
    "number": f"CASE WHEN {_IS_NUMERIC_SQL} THEN {_TO_DOUBLE_SQL} END",
    "whole": f"CASE WHEN {_IS_NUMERIC_SQL} AND {_TO_DOUBLE_SQL} % 1 = 0 THEN {_TO_DOUBLE_SQL}::BIGINT END",
    "decade": "(floor(@ / 10) * 10)::BIGINT",
    "tags": f"list_filter({_SPLIT_SQL}, lambda tag: tag <> '')",
    "known_tags": f"list_filter({_SPLIT_SQL}, lambda tag: tag NOT IN ('', 'Unknown'))",
    "mean": "(sum(round(@ * 1e6)::HUGEINT)::DOUBLE / nullif(count(@) * 1e6, 0))",
}


@cache
def _load_definitions() -> dict[str, str]:
    sql_dir = files(__package__) / "sql"
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8")
        for path in sql_dir.iterdir()
    }


def has_sql(name: str) -> bool:
    """Return whether a SQL definition with the given name exists."""
    return name in _load_definitions()


def build_sql(name: str) -> str:
    """Return a definition as a single statement that depends only on the raw tables."""
    return with_dependencies(_load_definitions()[name])


def with_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as CTEs and expand the SQL macros."""
    overrides = re.findall(r"^-- read (\w+) as (\w+)$", statement, re.MULTILINE)
    definitions = _load_definitions() | {
        name: f"SELECT * FROM {target}" for name, target in overrides
    }
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in definitions and name not in ctes:
                collect_dependencies(definitions[name])
                ctes[name] = definitions[name]

    collect_dependencies(statement)
    ctes["answer"] = statement
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return re.sub(
        r"\$(\w+)\(([\w.]+)\)",
        lambda match: _SQL_MACROS[match[1]].replace("@", match[2]),
        f"WITH {cte_sql}\nSELECT * FROM answer",
    )
