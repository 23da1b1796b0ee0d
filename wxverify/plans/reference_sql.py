"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<name>.sql`` file beside the plan modules is one query over the
stored tables registered as views under their table names.  A file may start
with a ``-- with: a, b`` line naming shared definitions (``_a.sql``,
``_b.sql``) that are placed in front of it as common table expressions, in
order.  Tests run these in DuckDB and compare them with the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _deps(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- with:"):
        return [d.strip() for d in first[len("-- with:"):].split(",") if d.strip()]
    return []


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def compose(name: str) -> str:
    """The full SQL text of ``name`` with its shared definitions inlined as CTEs."""
    order: list[str] = []

    def visit(dep: str) -> None:
        if dep in order:
            return
        for d in _deps(_read(f"_{dep}")):
            visit(d)
        order.append(dep)

    text = _read(name)
    for d in _deps(text):
        visit(d)
    body = _body(text)
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(_read('_' + d))}\n)" for d in order)
    if body.lower().startswith("with "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
