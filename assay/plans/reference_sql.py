"""Reference SQL for reports whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes the same rows as the report of that
name, written independently in portable SQL over the raw tables (DuckDB
dialect: views named after the tables).  The tests compare each report with
its reference statement on small tables.  ``{query}`` stands for the rows of
another statement.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_statements() -> dict[str, str]:
    """Query name -> reference SQL text."""
    texts = {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}

    def whole(name: str) -> str:
        return re.sub(r"\{([a-z]{2}\w+)\}", lambda other: f"({whole(other[1])})", texts[name])

    return {name: whole(name) for name in texts}
