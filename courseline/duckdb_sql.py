"""Reference SQL that defines each query's expected result, run by DuckDB on the input tables.

Each package keeps its statements in its `sql` folder. They are written for clarity rather than
scale, and the tests validate the Spark jobs against them. A statement declares its dependencies
with a line `-- uses: first, second`.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_statement_names() -> list[str]:
    """Return the names of all statements, including shared dependencies."""
    return list(_load_statements())


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    all_deps = [
        cte_name for dep in direct_deps for cte_name in _resolve_dependencies(dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))


def build_statement(name: str) -> str:
    """Build a self-contained SELECT with all of its dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
