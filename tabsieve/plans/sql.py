"""Shared pieces of the DuckDB SQL stating the expected results that the tests compare the jobs with."""

from __future__ import annotations

from ..functions.text import CELL_SPACES

# The cell space characters as a DuckDB expression.
SPACES_SQL = " || ".join(f"chr({ord(c)})" for c in CELL_SPACES)


def zt(expr: str) -> str:
    """Trim of the cell space characters."""
    return f"trim({expr}, {SPACES_SQL})"


def cleaned_list(table: str, width: int, name: str) -> str:
    """CTEs ``{name}_all`` (trimmed, non-blank, repeats kept) and ``{name}`` (first of identical rows)."""
    cols = [f"c{i}" for i in range(width)]
    fields = ", ".join(f"coalesce({zt(f'p[{i + 1}]')}, '') AS c{i}" for i in range(width))
    nonblank = " OR ".join(f"{c} <> ''" for c in cols)
    return (
        f"{name}_all AS (SELECT file_path, line_no, {fields} "
        f"FROM (SELECT file_path, line_no, string_split(line, '&&') AS p FROM {table}) WHERE {nonblank}), "
        f"{name} AS (SELECT * FROM {name}_all QUALIFY row_number() OVER "
        f"(PARTITION BY {', '.join(cols)} ORDER BY file_path, line_no) = 1)"
    )


def cleaned_lines(table: str, name: str) -> str:
    """CTE ``{name}``: whole lines trimmed, blank dropped, first of equal lines kept."""
    return (
        f"{name} AS (SELECT file_path, line_no, line FROM (SELECT file_path, line_no, {zt('line')} AS line "
        f"FROM {table}) WHERE line <> '' QUALIFY row_number() OVER (PARTITION BY line ORDER BY file_path, line_no) = 1)"
    )
