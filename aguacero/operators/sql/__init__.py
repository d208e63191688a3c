"""Reference SQL (DuckDB dialect) stating what some operators return.

Each ``<name>.sql`` file computes the result of the operator query of the same
name over the landed tables, registered as views under their table names. The
tests run these statements with DuckDB and compare them with the Spark results.
"""

from __future__ import annotations

from importlib import resources


def reference_statements() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
