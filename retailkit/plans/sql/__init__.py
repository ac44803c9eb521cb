"""DuckDB SQL that states what each query returns, used to test the Spark plans.

Each ``<query>.sql`` file is one statement over the tables registered as
views under their own names.  A file may name a shared fragment as
``@fragment_name``; ``load`` replaces it by that fragment's SQL in parentheses.
"""

from __future__ import annotations

import re
from importlib import resources

_FRAGMENT = re.compile(r"@([a-z_]+)")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text().strip().rstrip(";")


def load(name: str) -> str:
    """The SQL of ``name`` with its fragments expanded."""
    sql = _read(name)
    while _FRAGMENT.search(sql):
        sql = _FRAGMENT.sub(lambda m: f"({_read('_' + m.group(1))})", sql)
    return sql


def available() -> list[str]:
    """Names of all queries that have SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
