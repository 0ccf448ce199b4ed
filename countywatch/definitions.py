"""Load the DuckDB SQL reference implementations of the queries.

Each package keeps these statements in its ``sql`` folder. They are written for clarity rather than
scale, and the tests compare the Spark jobs against them. In a statement, ``{{name}}`` references
another statement and ``$white_space`` expands to a string of all Unicode whitespace characters.
"""

from __future__ import annotations

import re
from pathlib import Path

from countywatch.functions.text import WHITESPACE

PACKAGE_DIR = Path(__file__).parent
INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql_definition(name: str, *extra_dirs: Path) -> str:
    """Return the query in ``<name>.sql`` with its dependencies prepended as CTEs."""
    search_dirs = (PACKAGE_DIR, *extra_dirs)
    sql_files = {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> str:
        if cte_name not in ctes:
            sql = sql_files[cte_name].read_text(encoding="utf-8")
            ctes[cte_name] = INCLUDE_PATTERN.sub(lambda match: add_cte(match[1]), sql)
        return cte_name

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    whitespace_sql = " || ".join(f"chr({ord(char)})" for char in WHITESPACE)
    return f"WITH {cte_sql}\nSELECT * FROM {name}".replace(
        "$white_space", whitespace_sql
    )
