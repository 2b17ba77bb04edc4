"""Plain SQL reference implementations that independently specify each query's result.

Each SQL file is named after its query and stored next to the query's module. It targets DuckDB in a UTC session,
reads from views named after the input tables, and favours clear correctness over performance.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_plain_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if the query has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
