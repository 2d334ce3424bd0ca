"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement reads the tables as views named after them and uses the
dashboard defaults of `examlens.plans.defaults`. The statements live in
`.sql` files beside the code they describe.
"""

from __future__ import annotations

import os

_PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_SQL_DIRS = [os.path.join(_PACKAGE, sub, "sql") for sub in ("operators", "sources", "plans")]


def _load() -> dict[str, str]:
    out = {}
    for d in _SQL_DIRS:
        if os.path.isdir(d):
            for f in sorted(os.listdir(d)):
                if f.endswith(".sql"):
                    with open(os.path.join(d, f), encoding="utf-8") as fh:
                        out[f[:-4]] = fh.read()
    return out


ORACLE_SQL = _load()
