"""DuckDB reference queries that define each job's result independently of the Spark code.

Each statement is stored as ``sql/<name>.sql`` in its job's package. A ``-- uses: a, b`` line
declares dependencies on other statements, which are included as CTEs.
"""

import re
from importlib.resources import files

_SQL_DIRS = ("plans/sql", "streaming/sql")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_statements() -> dict[str, str]:
    """Return the SQL text of every statement file, keyed by name."""
    paths = (
        path
        for sql_dir in _SQL_DIRS
        for path in (files("casecast") / sql_dir).iterdir()
    )
    return {path.name.removesuffix(".sql"): path.read_text("utf-8") for path in paths}


def statement(name: str) -> str:
    """Combine the named statement and its dependencies into one query over the input tables."""
    sql_by_name, ctes = load_sql_statements(), {}

    def add_cte(cte_name: str) -> None:
        for dependencies in _USES_PATTERN.findall(sql_by_name[cte_name]):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql_by_name[cte_name]})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
