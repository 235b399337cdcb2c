"""DuckDB SQL stating the expected results for the comparisons between workbooks."""

from __future__ import annotations

from .sql import zt
from .workbooks_sql import BASE, cleaned_rows


def without_blank_end(cells: str) -> str:
    return f"{cells}[1:coalesce(list_max(list_filter(range(1, len({cells}) + 1), lambda i: {cells}[i] <> '')), 0)]"


WORKBOOK_VERSION_DIFF = f"""
WITH {BASE},
versions AS (SELECT file_path, lag(file_path) OVER (PARTITION BY regexp_extract(file_path, '[^/]*$') ORDER BY modified_at, file_path)
             AS previous_path FROM workbook_files JOIN fs USING (file_path) WHERE status = 'ok'),
sheets AS (SELECT file_path, sheet_name, min(sheet_idx) AS sheet_idx FROM workbook_sheets GROUP BY ALL),
texts AS (SELECT file_path, sheet_name, list_transform(cells, lambda x: coalesce({zt('x')}, '')) AS cells
          FROM sheet_rows JOIN sheets USING (file_path, sheet_idx)),
held AS (SELECT DISTINCT file_path, sheet_name, {without_blank_end('cells')} AS cells FROM texts WHERE len(list_filter(cells, lambda x: x <> '')) > 0),
newer AS (SELECT v.file_path, previous_path, sheet_name, cells FROM versions v JOIN held h ON h.file_path = v.file_path
          WHERE previous_path IS NOT NULL),
older AS (SELECT v.file_path, previous_path, sheet_name, cells FROM versions v JOIN held h ON h.file_path = v.previous_path)
SELECT file_path, previous_path, sheet_name, 'added' AS change, cells FROM (SELECT * FROM newer EXCEPT SELECT * FROM older)
UNION ALL SELECT file_path, previous_path, sheet_name, 'removed', cells FROM (SELECT * FROM older EXCEPT SELECT * FROM newer)
"""

SHEET_COPIES = f"""
WITH {BASE}, {cleaned_rows('ur')},
contents AS (SELECT file_path, sheet_idx, count(*) AS rows, list({without_blank_end('cells')} ORDER BY row_idx) AS content FROM cleaned GROUP BY ALL),
placed AS (SELECT c.*, modified_at FROM contents c JOIN workbook_files USING (file_path))
SELECT file_path, sheet_idx, rows, count(*) OVER (PARTITION BY content) AS copies,
       first_value(file_path) OVER age AS original_path, first_value(sheet_idx) OVER age AS original_idx
FROM placed WINDOW age AS (PARTITION BY content ORDER BY modified_at, file_path, sheet_idx)
"""

EXPECTED_SQL = {
    "workbook_version_diff": WORKBOOK_VERSION_DIFF,
    "sheet_copies": SHEET_COPIES,
}
