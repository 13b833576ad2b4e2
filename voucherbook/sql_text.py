"""Load the DuckDB SQL that serves as a Spark-independent reference implementation of each query.

Each ``NAME.sql`` is stored next to the code for the query ``NAME``. A statement can include another
as a subquery with the placeholder ``${other_name}``.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def expand_sql(sql: str) -> str:
    """Replace each ``${name}`` placeholder in ``sql`` with the named statement as a subquery."""
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{load_sql(name)})" for name in template.get_identifiers()}
    )


def load_sql(name: str) -> str:
    """Return the SQL for the query ``name`` with all placeholders expanded."""
    return expand_sql(SQL_FILES[name].read_text(encoding="utf-8"))
