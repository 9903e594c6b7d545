"""Check SQL for DuckDB, one file per view, stating what each view returns.

Each file computes the same result as the Spark job of the same name, with its default
parameters, over the stored tables registered as views under their table names. The
tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def check_sql() -> dict[str, str]:
    """``{view name: SQL}`` for every ``.sql`` file of this package."""
    folder = resources.files(__name__)
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in sorted(folder.iterdir(), key=lambda e: e.name) if entry.name.endswith(".sql")}
