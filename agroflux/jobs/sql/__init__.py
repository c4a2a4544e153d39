"""DuckDB SQL statements of what some jobs compute, used to check them.

Each ``<job>.sql`` file beside this module states the result of the job of
the same name over the stored tables (registered as views under their table
names). They are written independently of the Spark code.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
