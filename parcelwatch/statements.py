"""Reference implementations of the jobs in DuckDB SQL, used to validate Spark results on sample data.

Each query lives in a ``.sql`` file next to the corresponding code and references the input tables by name. A
``-- uses: a, b`` directive includes ``a.sql`` and ``b.sql`` as CTEs with those names.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement from ``name.sql``, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_steps(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def _steps(name: str) -> list[str]:
    dependencies = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return [cte_name for dep in dependencies for cte_name in _steps(dep)] + [name]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
