"""DuckDB statements stating what the jobs return, used to test them.

Each ``<name>.sql`` is one query over the source tables, registered as views
under their table names. A first line ``-- uses: a, b`` names other
statements in this folder that the query reads as relations; they are added
as common table expressions, in dependency order.
"""

from __future__ import annotations

import os
import re

HERE = os.path.dirname(os.path.abspath(__file__))
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql"))


def _read(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def _uses(text: str) -> list[str]:
    m = _USES.search(text)
    return [u.strip() for u in m.group(1).split(",")] if m else []


def statement(name: str) -> str:
    """The complete statement for ``name``, with its dependencies inlined."""
    order: list[str] = []

    def visit(n: str):
        for dep in _uses(_read(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _read(name)
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_read(dep).strip()}\n)" for dep in order)
    lines = body.strip().splitlines()
    code = [ln for ln in lines if not ln.lstrip().startswith("--")]
    text = "\n".join(code).lstrip()
    if re.match(r"(?i)with\s", text):
        return f"WITH {ctes},\n{text[4:].lstrip()}"
    return f"WITH {ctes}\n{text}"
