"""Access to the plain-SQL statements stored beside the run modules.

Each ``<name>.sql`` file states what ``run_<name>`` returns, in standard SQL
over the source tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def statement(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    """Names of every stored statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
