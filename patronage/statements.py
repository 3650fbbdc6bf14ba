"""Reference implementations of the queries in plain DuckDB SQL.

Each statement is stored in a ``sql`` directory next to the code it mirrors, and the tests compare
the Spark results against it. A statement declares its dependencies in ``-- with:`` lines.
``-- with: alias = name`` substitutes another statement for ``alias`` in all subsequent references.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
DEPENDENCY_PATTERN = re.compile(r"^-- with: (\w+)(?: = (\w+))?$", re.MULTILINE)


def sql_for(name: str) -> str:
    """Build a self-contained query over the input tables, with dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def load_statement(statement_name: str) -> str:
        sql = SQL_FILES[statement_name].read_text(encoding="utf-8")
        for alias, replacement in DEPENDENCY_PATTERN.findall(sql):
            if alias not in ctes:
                ctes[alias] = load_statement(replacement or alias)
        return sql

    ctes[f"{name}_result"] = load_statement(name)
    definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}_result"
