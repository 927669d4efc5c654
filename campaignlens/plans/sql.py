"""Plain-SQL statements of what the jobs compute, kept beside each job as
``<name>.sql`` (DuckDB dialect over views named like the input tables).

They restate the jobs for tests, where a short statement can; other jobs are
tested on rows with results worked out by hand. A
placeholder ``{other}`` stands for the full text of ``other.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def statement(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text(encoding="utf-8")
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip().rstrip(";")
    return _PLACEHOLDER.sub(lambda m: statement(m.group(1)), body)
