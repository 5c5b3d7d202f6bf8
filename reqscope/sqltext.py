"""Loading the DuckDB SQL kept beside each operator module.

Each ``NAME.sql`` file states, independently of the Spark code, what the
operator of the same name returns, over views named like the stored tables.
Parameters are written ``$name`` and filled with :class:`string.Template`.
The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path
from string import Template


def sql_text(module_file: str, name: str, **params) -> str:
    """The SQL of ``name`` stored beside ``module_file``, with parameters filled."""
    path = Path(module_file).with_name(f"{name}.sql")
    return Template(path.read_text()).safe_substitute(**params)


def sql_names(module_file: str) -> list[str]:
    """Names of all SQL files stored beside ``module_file``."""
    return sorted(p.stem for p in Path(module_file).parent.glob("*.sql"))
