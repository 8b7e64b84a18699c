"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each ``sql/<job>.sql`` file computes one job's result directly over the
stored tables, registered as views under their table names.  The files
share two fragments of common table expressions (the cleaning rules and
the current partner scores).  They serve as an independent statement of
the jobs' results for tests; the jobs themselves never run them.
"""

from __future__ import annotations

from pathlib import Path

from ..functions.categories import UNICODE_WHITESPACE

SQL_DIR = Path(__file__).with_name("sql")
_FRAGMENTS = ("clean_accounts_cte", "current_scores_cte")


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    for frag in _FRAGMENTS:
        marker = "{{" + frag + "}}"
        if marker in text:
            body = (SQL_DIR / f"{frag}.sql").read_text().strip()
            text = text.replace(marker, body)
    return text.replace("{{WS}}", UNICODE_WHITESPACE)


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _FRAGMENTS)
