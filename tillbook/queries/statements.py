"""Reference SQL implementations of the queries (DuckDB dialect), over views named after the source tables.

The statements use decimals for monetary values and favour clarity over performance. They share no code with
the Spark queries, which are tested against them.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_statements(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Load each ``<name>.sql`` in a folder as a fully expanded statement, keyed by name."""
    return {path.stem: _read_statement(path) for path in sorted(folder.glob("*.sql"))}


def expand_subqueries(statement: str) -> str:
    """Replace each ``$name`` placeholder with the subquery in ``sql/shared/<name>.sql``."""
    return re.sub(
        r"\$(\w+)",
        lambda match: f"(\n{_read_statement(SQL_FOLDER / 'shared' / (match[1] + '.sql'))})",
        statement,
    )


def _read_statement(path: Path) -> str:
    return expand_subqueries(path.read_text(encoding="utf-8"))
