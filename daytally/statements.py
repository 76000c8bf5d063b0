"""Reference SQL, in DuckDB's dialect, that defines the expected result of each query.

The statements live in the ``sql`` directories next to the code. They favor simplicity over
performance, so they serve as both a specification and an independent check. A statement may select
from any other by its file name, and may use the macros below.
"""

import re
from functools import cache
from pathlib import Path

_SQL_MACROS = {
    "read_time": r"""CASE WHEN regexp_full_match(
        $, '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?'
    ) AND NOT contains($, '0000')
    THEN try_cast(regexp_replace($, '^(\d\d)/(\d\d)/(\d{4})', '\3-\1-\2') AS TIMESTAMP) END""",
    "read_amount": r"""CASE WHEN regexp_full_match($, '-?\d{1,12}(\.\d{1,4})?')
    THEN try_cast($ AS DECIMAL(18, 4)) END""",
    "cents": "(CASE WHEN abs($) % 0.02 = 0.005 THEN trunc($, 2) ELSE round($, 2) END)",
}


def names() -> set[str]:
    """Return the names of all available SQL statements."""
    return set(_list_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained statement that expects the source tables as views of the same name."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _list_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _load_sql(name: str) -> str:
    macro_pattern = rf"\b({'|'.join(_SQL_MACROS)})\(([^()]*)\)"
    sql = _list_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        macro_pattern, lambda match: _SQL_MACROS[match[1]].replace("$", match[2]), sql
    )


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        ref
        for ref in re.findall(r"(?:FROM|JOIN) (\w+)", _load_sql(name))
        if ref in _list_sql_files()
    ]
    return [
        *dict.fromkeys(
            dep for ref in direct_deps for dep in _resolve_dependencies(ref)
        ),
        name,
    ]
