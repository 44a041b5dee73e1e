"""Plain SQL statements of what the ledger queries return, for cross-checking.

Each `<name>.sql` file in an `sql/` folder of the package states one query
over the source tables (registered as views under their own names) in the
DuckDB dialect.  A first line `-- uses: a, b` makes other statements
available as common table expressions, so shared pieces are written once.
Tests run these statements in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

_PACKAGE_DIR = os.path.dirname(__file__)
_SQL_DIRS = (
    os.path.join(_PACKAGE_DIR, "operators", "sql"),
    os.path.join(_PACKAGE_DIR, "plans", "sql"),
)
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


@lru_cache(maxsize=None)
def _files() -> dict[str, str]:
    found: dict[str, str] = {}
    for d in _SQL_DIRS:
        if not os.path.isdir(d):
            continue
        for f in sorted(os.listdir(d)):
            if f.endswith(".sql"):
                found[f[:-4]] = os.path.join(d, f)
    return found


def _raw(name: str) -> str:
    with open(_files()[name], encoding="utf-8") as fh:
        return fh.read()


def _uses(text: str) -> list[str]:
    m = _USES.search(text)
    return [u.strip() for u in m.group(1).split(",")] if m else []


def _ordered_dependencies(name: str) -> list[str]:
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_raw(n)):
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    return order[:-1]


def statement(name: str) -> str:
    """The self-contained SQL of `name`, with its dependencies inlined as CTEs."""
    deps = _ordered_dependencies(name)
    body = _raw(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_raw(d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS {name}_result"


def statements() -> dict[str, str]:
    return {name: statement(name) for name in _files()}
