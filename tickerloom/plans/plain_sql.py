"""Reference implementations of the queries in DuckDB SQL, used as readable definitions and as test oracles.

Each file in ``sql/`` is one statement over the raw tables. A ``-- uses: a, b`` line declares the other files
that it reads as tables.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_sql(name: str, *search_dirs: Path) -> str:
    """Load the statement ``name`` as a self-contained query, with its dependencies inlined as CTEs."""
    statements: dict[str, str] = {}

    def add_statement(statement_name: str) -> None:
        candidate_paths = [
            directory / f"{statement_name}.sql" for directory in search_dirs
        ]
        sql = next(
            filter(Path.exists, candidate_paths), SQL_FOLDER / f"{statement_name}.sql"
        ).read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_statement(dependency)
        statements.setdefault(statement_name, sql)

    add_statement(name)
    ctes = ",\n".join(f"{table} AS (\n{sql})" for table, sql in statements.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
