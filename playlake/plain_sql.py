"""Reference DuckDB SQL for each query, stored in `sql/` next to the query's code.

The statements are written for clarity rather than scale, and the tests compare the Spark jobs against them.
`$name` inside a statement expands to the statement in `name.sql`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load the named statement with all references expanded."""
    return expand_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Replace every `$name` in `sql` with the referenced statement."""
    return re.sub(r"\$([a-z_]+)", lambda match: load_statement(match[1]), sql)
