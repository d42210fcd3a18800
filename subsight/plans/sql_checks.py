"""Reference SQL for validating query results with DuckDB.

Each ``<name>.sql`` is stored next to the query it validates and is written for clarity, not speed.
It reads the input tables by name, and ``$other`` expands to the statement in ``other.sql``.
"""

from functools import cache
from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent.parent


@cache
def check_sql(name: str) -> str:
    """Load ``<name>.sql`` and recursively inline the statements it references."""
    (sql_path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    template = Template(sql_path.read_text(encoding="utf-8"))
    return template.substitute(
        {ref: check_sql(ref) for ref in template.get_identifiers()}
    )
