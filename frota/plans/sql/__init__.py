"""DuckDB SQL reference implementations of the jobs, used by the tests to verify Spark results.

Each file reads the input tables, or references another file's result by its file name. Timestamps
are timezone-naive UTC. Nothing here runs on Spark.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent

# SQL fragments that are too long to repeat in every statement.
_PLACEHOLDERS = {
    "{space}": r"[\s\v\pZ\x{85}]",
    "{accents}": (
        "'áàâãäéèêëíìîïóòôõöúùûüçÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ',"
        " 'aaaaaeeeeiiiiooooouuuucAAAAAEEEEIIIIOOOOOUUUUC'"
    ),
}


def build_statement(name: str, folder: Path = _SQL_DIR) -> str:
    """Build one statement from the named SQL file, including the files it depends on as CTEs."""
    ctes: dict[str, str] = {}

    def read_with_dependencies(path: Path) -> str:
        sql = path.read_text(encoding="utf-8")
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if table not in ctes and (_SQL_DIR / f"{table}.sql").exists():
                ctes[table] = read_with_dependencies(_SQL_DIR / f"{table}.sql")
        return sql

    ctes["result"] = read_with_dependencies(folder / f"{name}.sql")
    sql = ",\n".join(f"{table} AS (\n{body})" for table, body in ctes.items())
    for placeholder, value in _PLACEHOLDERS.items():
        sql = sql.replace(placeholder, value)
    return f"WITH {sql}\nSELECT * FROM result"
