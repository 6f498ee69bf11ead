"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``<job>.sql`` file beside this module is written for DuckDB over the
inventory tables registered as views under their own names. Tests run it next to
the Spark job and compare the two results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_reference_sql() -> dict[str, str]:
    """Job name to reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
