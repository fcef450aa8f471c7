"""Reference DuckDB SQL queries that define each job's output.

Each query is stored in the ``sql`` directory next to its job and reads tables through views of the
same names. The queries serve as readable specifications and as an independent check of the Spark
code. A first line such as ``-- uses: a, b as c`` includes other queries as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load a SQL definition, inlining its dependencies as CTEs."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    uses_match = re.match(r"-- uses: (.*)\n", sql)
    if not uses_match:
        return sql
    ctes = []
    for dependency in uses_match[1].split(", "):
        dependency_name, _, alias = dependency.partition(" as ")
        ctes.append(
            f"{alias or dependency_name} AS MATERIALIZED (\n{load_definition(dependency_name)})"
        )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql[uses_match.end():]})\n"
