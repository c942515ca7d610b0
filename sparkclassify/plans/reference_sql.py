"""Reference SQL for the jobs in this package, one ``.sql`` file per query in ``sql/``.

Each file states in DuckDB SQL what its query returns, over the input tables
registered as views under their names; tests run both and compare. Shared
steps live in ``sql/_<name>.sql`` and are spliced in where a file says
``{{_<name>}}`` (for example the parsed holdout lines or the valid comments).
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{\{(_\w+)\}\}", lambda m: load_sql(m.group(1)), text)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
