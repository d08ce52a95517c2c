"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them.

Each file is one statement over the input tables registered as views under
their names; files marked as needing ``rule_table`` also expect the valid rule
table as a view.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
