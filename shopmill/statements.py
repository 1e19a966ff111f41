"""Reference SQL implementations (DuckDB dialect) of the queries.

Each statement is in the `sql` directory next to its query. They favor clarity over speed and
serve as test oracles. A `{{name}}` placeholder expands to the statement with that name.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

PACKAGES = ("plans", "reports", "streaming")


def _find_sql_file(name: str) -> Traversable | None:
    paths = (
        files("shopmill") / package / "sql" / f"{name}.sql" for package in PACKAGES
    )
    return next((path for path in paths if path.is_file()), None)


def has_statement(name: str) -> bool:
    """Return whether the query `name` has a reference SQL statement."""
    return _find_sql_file(name) is not None


def load_statement(name: str) -> str:
    """Load the SQL statement `name`, recursively expanding placeholders into subqueries."""
    if (path := _find_sql_file(name)) is None:
        raise KeyError(f"no SQL statement is called {name!r}")
    sql = path.read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"({load_statement(match[1])})", sql)
