"""Reference SQL that defines each query's expected result.

Each package has a ``sql`` folder next to its queries, written in DuckDB's dialect against views named after the
input tables. The jobs never run this SQL; the tests compare job output with it. A ``-- uses: a, b`` directive
includes the named files as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_FOLDER = Path(__file__).parent


def load_sql_definition(name: str, *extra_folders: Path) -> str:
    """Load the named SQL file as a self-contained statement, with its dependencies included as CTEs."""
    files = {
        file.stem: file
        for folder in (_PACKAGE_FOLDER, *extra_folders)
        for file in folder.glob("*/sql/*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte: str) -> None:
        sql = files[cte].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
        ):
            add_cte(dependency)
        ctes.setdefault(cte, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{sql})" for cte, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
