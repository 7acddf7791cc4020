"""DuckDB reference SQL that computes a named query's expected result independently of Spark.

The statements are stored next to the queries, in ``sql/<name>.sql``, and read input tables by name.
A leading directive like ``-- uses: stg_sales, loaded_sales as sales_transactions`` includes other
statements as CTEs, under their own name or an alias that shadows a table. A ``{name}`` placeholder
inlines another statement, whose CTEs and aliases are scoped to that statement.
"""

import re
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_cross_check(name: str) -> bool:
    """Return whether the query has reference SQL. Approximate queries and ML models have none."""
    return name in _SQL_FILES


def cross_check_sql(name: str) -> str:
    """Return the query's reference SQL with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, "expected", ctes)
    definitions = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM expected"


def _collect_ctes(name: str, alias: str, ctes: dict[str, str]) -> None:
    if alias in ctes:
        return
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    while sql.startswith(_USES_DIRECTIVE):
        dependencies, _, sql = sql.removeprefix(_USES_DIRECTIVE).partition("\n")
        for dependency in dependencies.split(","):
            tokens = dependency.split()
            _collect_ctes(tokens[0], tokens[-1], ctes)
    ctes[alias] = re.sub(r"\{([a-z_]+)\}", lambda match: cross_check_sql(match[1]), sql)
