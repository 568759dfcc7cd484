"""Independent reference implementations of the jobs in DuckDB SQL.

Each `.sql` file is named after its job and stored next to the job's module. It reads the raw tables
as views and can reference other `.sql` files as tables by listing them in a `-- uses:` line.
"""

import functools
import re
from pathlib import Path


@functools.cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a reference SQL query exists for `name`."""
    return name in _find_sql_files()


def get_sql(name: str) -> str:
    """Return a self-contained query for `name`, with its dependencies inlined as CTEs."""
    query = _find_sql_files()[name].read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", query, re.MULTILINE)
    if not uses_match:
        return query
    ctes = ",\n".join(
        f"{dep} AS (\n{get_sql(dep)})" for dep in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
