"""Load the reference SQL for each query, written in DuckDB's dialect.

Each package's ``sql`` folder has one statement per query that defines the expected result as simply as possible,
without regard for scale. Jobs never run these statements; tests use them to verify job output.
"""

from __future__ import annotations

import re
from importlib import resources

_SUBQUERY_PATTERN = re.compile(r"\$\{(\w+)\.(\w+)\}")


def load_sql(package: str, name: str) -> str:
    """Load a package's SQL statement ``name``, inlining references like ``${sources.export_records}`` as subqueries."""
    sql = (resources.files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return _SUBQUERY_PATTERN.sub(
        lambda match: f"({load_sql(f'{__package__}.{match[1]}', match[2])})", sql
    )
