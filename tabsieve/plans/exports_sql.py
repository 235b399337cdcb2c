"""DuckDB SQL stating the expected results for the export jobs."""

from __future__ import annotations

from .sql import cleaned_list

LIST_EXPORT_DELIMITED = f"""
WITH {cleaned_list("member_lines", 5, "a")}
SELECT 1 AS line_idx, 'key|name|town|phone|tier' AS text
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY file_path, line_no), concat_ws('|', c0, c1, c2, c3, c4) FROM a
"""

EXPECTED_SQL = {"list_export_delimited": LIST_EXPORT_DELIMITED}
