"""Reference queries in plain DuckDB SQL, used to test the output of each job.

A job's query is in the `<job>.sql` file next to its code. It may reference the input tables and
the tables that `model.sql` derives from them.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def with_model_ctes(query: str) -> str:
    """Prepend the CTEs that define the model's tables to a query."""
    model_ctes = (PACKAGE_DIR / "model.sql").read_text(encoding="utf-8")
    return f"{model_ctes}\nSELECT * FROM (\n{query})"


def load() -> dict[str, str]:
    """Load all reference queries, including the model CTEs, keyed by job name."""
    paths = sorted(PACKAGE_DIR.glob("*/**/*.sql"))
    return {
        path.stem: with_model_ctes(path.read_text(encoding="utf-8")) for path in paths
    }
