"""Reference implementations of each query in plain, single-node DuckDB SQL.

The statements live in each package's `sql` directory and share no code with the Spark jobs, so
the tests can compare the two. A SQL file can select from another by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_statement(name: str) -> bool:
    return name in _load_statements()


def get_statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies inlined as CTEs.

    The dataset's tables must be registered under their own names.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _load_statements()[cte_name]
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if has_statement(dependency) and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
