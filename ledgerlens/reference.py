"""Reference SQL of the queries, for checking them against an independent
engine (DuckDB dialect) over the same tables registered as views.

Each query's SQL is a ``.sql`` file beside the operator code that computes
it. ``{{name}}`` in a file is replaced by the common table expressions of
``name.sql`` (shared decodings of the exports).
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent / "operators"


def reference_sql(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: (HERE / f"{m.group(1)}.sql").read_text().strip(), text)


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))
