"""DuckDB statements that state what the site_models jobs return.

Each file is named after the job it checks and reads a view named
`site_models` over the same Parquet table. They restate the results from the
definitions, sharing no code with the Spark plans, and serve as the test
suite's independent oracle.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
