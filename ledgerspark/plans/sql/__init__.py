"""DuckDB SQL that states what a query returns, one ``NAME.sql`` file per query.

Each file reads the workload tables as views of the same names; tests run
it next to the Spark job and compare the results.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))

# Jobs that return what another job returns; streams do once their input is drained.
SAME_RESULT = {
    "vector_topk_by_cells": "vector_topk",
}


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text for every ``.sql`` file beside this module, and for the jobs above."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    for job, other in SAME_RESULT.items():
        out[job] = out[other]
    return out
