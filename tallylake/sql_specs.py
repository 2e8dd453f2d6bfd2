"""Reference SQL implementations of the queries, in DuckDB's dialect.

They favour clarity over speed and serve as an independent check. A query's SQL is stored in
``sql/<function name>.sql`` next to its module, and may use the relations in ``sql/shared_relations.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_RELATIONS_PATH = Path(__file__).parent / "sql" / "shared_relations.sql"


def sql_spec(query: Callable) -> str | None:
    """Return the complete SQL statement for a query function, or ``None`` if it has no SQL equivalent."""
    statement = read_query_sql(query)
    return statement and with_shared_relations(statement)


def read_query_sql(query: Callable) -> str | None:
    """Read a query's SQL file, if any. The statement is self-contained only if it uses no shared relations."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None


def with_shared_relations(statement: str) -> str:
    """Prepend the shared relation definitions to a statement."""
    return f"{SHARED_RELATIONS_PATH.read_text(encoding='utf-8')}\nSELECT * FROM (\n{statement}\n)"
