"""Plain SQL of what the jobs return, for DuckDB over the same tables.

Each ``<job>.sql`` states what the job of that name returns, written the
plain way (outer joins with OR filters, correlated EXISTS, window ranking,
integer arithmetic in cents), so the tests can hold the Spark plans, which
are written for scale, against an independent formulation.  The queries
read views named after the tables and use the jobs' default parameters.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
