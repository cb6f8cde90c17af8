"""Independent reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each query's SQL is a ``.sql`` file beside the code that computes it, named after the
query. A file's second line lists the queries it reads (``-- needs: a, b``). The
composer chains a query with everything it needs into one ``WITH`` statement over the
landed tables, registered as views under their table names. Used to test the Spark
jobs against a second, plainly written implementation.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = ("sources", "operators", "plans")


@cache
def _files() -> dict[str, Path]:
    out = {}
    for folder in _FOLDERS:
        for path in sorted((_ROOT / folder).glob("*.sql")):
            out[path.stem] = path
    return out


def _parse(name: str) -> tuple[list[str], str]:
    text = _files()[name].read_text()
    needs: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            needs = [n.strip() for n in line[len("-- needs:") :].split(",") if n.strip()]
        elif line.startswith("--"):
            continue
        else:
            body.append(line)
    return needs, "\n".join(body).strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    needs, _ = _parse(name)
    for dep in needs:
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def reference_sql(name: str) -> str:
    """One self-contained statement computing query ``name``."""
    chain: list[str] = []
    _order(name, chain)
    ctes = ",\n".join(f"{n} AS (\n{_parse(n)[1]}\n)" for n in chain)
    return f"WITH {ctes}\nSELECT * FROM {name}"


def oracle_queries() -> dict[str, str]:
    """Reference SQL for every query that has a file."""
    return {name: reference_sql(name) for name in _files()}
