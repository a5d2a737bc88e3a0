"""DuckDB SQL stating the expected result of the relational jobs.

Each ``<job>.sql`` file beside this module computes, over the catalogue tables
registered as views under their names, what the job of the same name returns.
The tests compare each job with its SQL.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def oracle() -> dict[str, str]:
    """Job name -> SQL text, for every SQL file of this folder."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
