"""Reference SQL queries that the tests use to verify job results.

Each job's query is ``sql/<job>.sql`` in its package, written in DuckDB SQL over the input tables.
It uses the job's default parameters and the dates from its worked example. A leading line such as
``-- uses: counted, city_weather`` includes shared definitions from ``plans/sql/shared`` as CTEs.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "plans" / "sql" / "shared"


def load_sql_spec(job: str) -> str | None:
    """Return the job's self-contained reference query, or None if it has no SQL equivalent."""
    sql_file = next(_PACKAGE_DIR.glob(f"*/sql/{job}.sql"), None)
    return sql_file and prepend_shared_definitions(sql_file.read_text())


def prepend_shared_definitions(query: str) -> str:
    """Prepend the shared CTEs listed in the query's ``-- uses:`` directive."""
    uses_match = re.match(r"\s*-- uses: (.+)", query)
    if not uses_match:
        return query
    ctes = [
        f"{name} AS (\n{prepend_shared_definitions((_SHARED_SQL_DIR / f'{name}.sql').read_text())})"
        for name in uses_match[1].split(", ")
    ]
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM ({query[uses_match.end() :]}\n)"
    )
