"""Reference implementations of the jobs in DuckDB SQL, not optimized for scale.

Each statement is in the `sql` directory next to its job and reads the source tables by name. Tests
compare each job's output with its reference query. A statement can select from another by file
name, and can call `ratio(a, b)` to divide and round half away from zero to two decimal places.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

_ARGUMENT_PATTERN = r"((?:[^(),]|\([^()]*\))+)"
# Use integer division: DuckDB divides decimals as doubles, which can round ties incorrectly.
_RATIO_TEMPLATE = (
    r"CAST(CAST(sign(\1) * sign(\2) * ((200 * abs(CAST((\1) * 100 AS HUGEINT))"
    r" // nullif(abs(CAST((\2) * 100 AS HUGEINT)), 0) + 1) // 2) AS DECIMAL(20, 0)) * 0.01"
    r" AS DECIMAL(20, 2))"
)


def has_statement(name: str) -> bool:
    """Return whether the job `name` has a reference SQL statement."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build a single query for the statement `name`, including its dependencies as CTEs."""
    ctes = [
        f"{dep} AS (\n{_SQL_FILES[dep].read_text()})"
        for dep in _resolve_dependencies(name)
    ]
    query = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return re.sub(
        rf"\bratio\({_ARGUMENT_PATTERN},{_ARGUMENT_PATTERN}\)", _RATIO_TEMPLATE, query
    )


def _resolve_dependencies(name: str) -> list[str]:
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _SQL_FILES[name].read_text())
    deps = [
        dep
        for table in tables
        if table in _SQL_FILES
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*deps, name]))
