"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file beside this module computes one query's result over
the input tables registered as views under their own names; tests compare the
Spark jobs with them. ``$name`` stands for the text of ``shared/<name>.sql``.
"""

from __future__ import annotations

from importlib import resources
from string import Template


def _texts(folder) -> dict[str, str]:
    return {item.name[:-4]: item.read_text() for item in folder.iterdir() if item.name.endswith(".sql")}


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query stated beside this module."""
    here = resources.files(__name__)
    shared = {name: text.rstrip() for name, text in _texts(here / "shared").items()}
    return {name: Template(text).safe_substitute(shared) for name, text in _texts(here).items()}
