"""Reference SQL implementations (DuckDB dialect) that the tests compare query results against.

A SQL file declares its dependencies in leading comments: `-- uses: dim_cliente, fact_ventas`.
`a as b` substitutes file `a` for the file or input table `b` in all subsequent dependencies.
`{{a}}` expands to the full statement of file `a`, which lets one file run another over different inputs.
"""

import re
from functools import cache
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)
PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def has_sql(query_name: str) -> bool:
    return query_name in _load_sql_files()


def _add_sql_block(reference: str, ctes: dict[str, str]) -> None:
    """Add a SQL file to `ctes` after its dependencies, unless a CTE with that name already exists."""
    file_stem, _, alias = reference.partition(" as ")
    if (alias or file_stem) not in ctes:
        for line in USES_PATTERN.findall(_load_sql_files()[file_stem]):
            for dependency in line.split(", "):
                _add_sql_block(dependency, ctes)
        ctes[alias or file_stem] = _load_sql_files()[file_stem]


def build_sql(query_name: str) -> str:
    """Build a self-contained SQL statement for `query_name`, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _add_sql_block(query_name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return PLACEHOLDER_PATTERN.sub(
        lambda match: build_sql(match[1]),
        f"WITH {definitions}\nSELECT * FROM {query_name}",
    )
