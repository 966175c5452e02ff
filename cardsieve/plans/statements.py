"""Load the reference SQL statement for a query.

The statements are independent implementations of the queries, for tests and for readers who
prefer SQL. They expect the tables to be registered as views. ``{{name}}`` includes another
statement, and ``{{name argument}}`` includes an expression with ``@`` replaced by the argument.
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+) ?([^{}]*)\}\}")


def load_statement(name: str, argument: str = "") -> str:
    """Load ``<name>.sql`` and recursively expand its includes."""
    (path,) = _SQL_FOLDER.glob(f"*/{name}.sql")
    sql = path.read_text(encoding="utf-8").replace("@", argument)
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_statement(*match.groups())})", sql
    )


def has_statement(name: str) -> bool:
    """Return whether a query has reference SQL. Models, random samples and estimates have none."""
    return any(_SQL_FOLDER.glob(f"*/{name}.sql"))
