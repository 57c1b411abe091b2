"""Load the reference SQL statements that define the named queries' expected results.

Each package keeps them in its ``sql`` folder, in DuckDB's dialect. They are written for clarity,
not for scale, and the tests compare every query with its statement. A ``-- include: NAME``
directive inlines another file, so that statements can share common table expressions.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: load_statement(match[1]),
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
