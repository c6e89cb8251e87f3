"""Reference implementations of the queries in plain DuckDB SQL, used to cross-check results.

Each file in ``sql/`` selects from the input tables and from the results of its dependencies, which
are listed on its first line after ``-- uses:``.
"""

import re
from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"


def has_plain_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_plain_sql(name: str) -> str:
    """Return a self-contained statement, with dependencies as CTEs, over views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        if uses_match := re.match(r"-- uses: (.*)", sql):
            for dependency in uses_match[1].split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
