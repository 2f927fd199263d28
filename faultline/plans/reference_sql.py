"""DuckDB statements that state what some jobs return, used to test the Spark plans.

Each statement is a file `sql/<job>.sql` over views named after the raw tables. A statement that
begins with WITH stands alone. Otherwise it continues a shared prefix: the one named on a first
line `-- after <prefix>`, else `sql/cleaned_alerts.sql` (cleaned and paired alerts, service days
and the calendar grid). `sql/claims_parsed.sql` holds the distinct parsed claims, service days,
vehicle sides and matched claims; `sql/vehicles_dedup.sql` the deduplicated vehicles and
their options in long form.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PREFIXES = ("cleaned_alerts", "claims_parsed", "vehicles_dedup")
AFTER = "-- after "


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in PREFIXES)


def _strip_comments(text: str) -> str:
    return "\n".join(ln for ln in text.splitlines() if not ln.startswith("--"))


def reference_sql(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    if body.lstrip().upper().startswith("WITH"):
        return body
    prefix = "cleaned_alerts"
    first = body.splitlines()[0] if body else ""
    if first.startswith(AFTER):
        prefix = first[len(AFTER):].strip()
    return _strip_comments((SQL_DIR / f"{prefix}.sql").read_text()) + "\n" + _strip_comments(body)


def after_prefix(body: str, prefix: str = "cleaned_alerts") -> str:
    """A statement made of a shared prefix and a body continuing it (for ad-hoc checks)."""
    return _strip_comments((SQL_DIR / f"{prefix}.sql").read_text()) + "\n" + body
