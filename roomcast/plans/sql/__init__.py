"""DuckDB statements that state what each query returns, used to test the Spark jobs.

Each `<name>.sql` file is one SELECT over the input tables registered as views
under their own names. A first line `-- needs: a, b` names other statements it
reads; `statement(name)` puts those in front as common table expressions.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)
_NEEDS = re.compile(r"^--\s*needs:\s*(.*)$", re.MULTILINE)


def _raw(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def _needs(text: str) -> list[str]:
    m = _NEEDS.search(text)
    return [n.strip() for n in m.group(1).split(",") if n.strip()] if m else []


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in _needs(_raw(name)):
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def statement(name: str) -> str:
    """The full DuckDB SELECT for `name`, with the statements it needs as CTEs."""
    chain = _order(name, [])
    deps = chain[:-1]
    body = _raw(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_raw(d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
