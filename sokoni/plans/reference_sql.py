"""Reference SQL for the models, in DuckDB's dialect.

Each ``sql/<model>.sql`` file states what one model returns over the raw
exports, registered as views under their table names.  The tests run them
with DuckDB and compare the answers with the Spark models.  A
``{{other_model}}`` placeholder stands for another model's SQL as a
subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of model ``name`` with placeholders expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _PLACEHOLDER.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", text)
