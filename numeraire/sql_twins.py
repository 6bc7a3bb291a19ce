"""Load the DuckDB reference queries that define each exact job's expected output independently of Spark.

Each ``sql/<name>.sql`` file in the package contains one SELECT. A ``-- uses: a, b`` line declares the
other files it reads as tables. The tests compare every job with its SQL equivalent.

The queries detect NaN with ``isfinite`` because DuckDB evaluates ``isnan`` from Parquet statistics,
which exclude NaN.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of the query and its transitive dependencies in topological order."""
    uses_match = _USES_PATTERN.search(_load_sql_files()[name])
    dependencies = uses_match.group(1).split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            [
                cte_name
                for dependency in dependencies
                for cte_name in _resolve_dependencies(dependency)
            ]
            + [name]
        )
    )


def has_sql_equivalent(name: str) -> bool:
    return name in _load_sql_files()


def build_sql_equivalent(name: str) -> str:
    """Build one query with its dependencies as CTEs. The input tables must be registered under their names."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
