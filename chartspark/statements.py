"""Load the reference SQL that defines each query's expected result.

Each query has a ``.sql`` file of the same name next to it, written in DuckDB's dialect against the
source tables. It favors clarity over scalability, and the tests compare the Spark job with it. A
leading ``-- uses: a, b`` directive makes other files available as CTEs under their names.
"""

from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_statement(name: str, folder: Path | None = None) -> str:
    """Build a self-contained statement from the named SQL file in this package or ``folder``."""
    sql_by_name = _read_sql_files(Path(__file__).parent) | (
        _read_sql_files(folder) if folder else {}
    )
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = _parse_dependencies(sql_by_name[current])
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = [
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _read_sql_files(folder: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8") for path in folder.rglob("*.sql")
    }


def _parse_dependencies(sql: str) -> list[str]:
    directives = [
        line.removeprefix(_USES_DIRECTIVE)
        for line in sql.splitlines()
        if line.startswith(_USES_DIRECTIVE)
    ]
    return [name.strip() for directive in directives for name in directive.split(",")]
