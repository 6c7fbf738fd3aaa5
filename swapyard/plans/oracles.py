"""Reference SQL kept beside the operators.

Some queries have a plain-SQL statement of their result, written for DuckDB
over the tables registered as views under their names.  They live as
upper-case constants in the ``*_sql`` modules next to each operator module
(``STATION_HISTORY`` states ``station_history``).  They are the tests'
independent statement of what each query returns; the Spark operators are
not built from them.
"""

from __future__ import annotations

import importlib
import pkgutil

import swapyard.operators as _ops


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    out = {}
    for mod in pkgutil.iter_modules(_ops.__path__):
        if not mod.name.endswith("_sql"):
            continue
        m = importlib.import_module(f"swapyard.operators.{mod.name}")
        for attr, value in vars(m).items():
            if attr.isupper() and not attr.startswith("_") and isinstance(value, str) and value.lstrip().upper().startswith(("SELECT", "WITH")):
                out[attr.lower()] = value
    return dict(sorted(out.items()))
