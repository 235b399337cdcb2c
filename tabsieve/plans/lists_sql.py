"""DuckDB SQL stating the expected results for the list jobs, over tables registered under their names.

Each constant states what the job of the same name returns, by window
functions and set operations rather than the jobs' own method.
"""

from __future__ import annotations

from .sql import cleaned_lines, cleaned_list, zt

A = cleaned_list("member_lines", 5, "a")
B_WATCH = cleaned_list("watch_lines", 2, "b")
B_PRIOR = cleaned_list("prior_lines", 5, "b")
LINES = cleaned_lines("member_lines", "l")
COLS = "file_path, line_no, c0, c1, c2, c3, c4"

SCAN_LINES = f"WITH {LINES} SELECT file_path, line_no, line FROM l"

LOAD_STATS = f"""
SELECT file_path, count(*) AS raw_lines,
       count(DISTINCT CASE WHEN {zt('line')} <> '' THEN {zt('line')} END) AS kept_lines,
       count(*) - count(DISTINCT CASE WHEN {zt('line')} <> '' THEN {zt('line')} END) AS removed_lines
FROM member_lines GROUP BY file_path
"""

COUNT_SUBSTRING = f"""
WITH {LINES}, n(needle) AS (VALUES ('ka'), ('Ka'), ('&&'), ('aa'), ('云'))
SELECT needle, CAST(coalesce(sum((length(line) - length(replace(line, needle, ''))) // length(needle)), 0) AS BIGINT)
       AS occurrences
FROM n LEFT JOIN l ON true GROUP BY needle
"""

FILTER_LINES = f"WITH {LINES} SELECT file_path, line_no, line FROM l WHERE contains(line, 'Larkmoor&&')"

REPLACE_TEXT = f"WITH {LINES} SELECT file_path, line_no, replace(line, '&&', ', ') AS line FROM l"

TO_UPPER = f"WITH {LINES} SELECT file_path, line_no, upper(line) AS line FROM l"

TO_LOWER = f"WITH {LINES} SELECT file_path, line_no, lower(line) AS line FROM l"

ADD_AFFIXES = f"WITH {LINES} SELECT file_path, line_no, '[' || line || ']' AS line FROM l"

ADD_SERIAL = f"""
WITH {LINES} SELECT file_path, line_no,
  CAST(999 + row_number() OVER (ORDER BY file_path, line_no) AS VARCHAR) || line AS line FROM l
"""

LINE_EDIT_EXPORT = f"""
WITH {LINES} SELECT file_path, line_no,
  CAST(row_number() OVER (ORDER BY file_path, line_no) AS VARCHAR) || '<' || upper(replace(line, '&&', '|')) || '>'
  AS line FROM l
"""

PREVIEW_ROWS = f"""
WITH {LINES} SELECT * FROM (SELECT row_number() OVER (ORDER BY file_path, line_no) AS pos, file_path, line_no, line
FROM l) WHERE pos <= 100
"""

SLICE_ROWS = f"""
WITH {LINES} SELECT * FROM (SELECT row_number() OVER (ORDER BY file_path, line_no) AS pos, file_path, line_no, line
FROM l) WHERE pos BETWEEN 201 AND 500
"""

PEEK_FIRST_ROW = f"""
SELECT f.file_path, CAST(coalesce(len(string_split(x.line, '&&')), 0) AS INTEGER) AS width,
       coalesce(string_split(x.line, '&&'), []) AS first_values
FROM (SELECT DISTINCT file_path FROM member_lines) f
LEFT JOIN (SELECT file_path, line FROM member_lines WHERE {zt('line')} <> ''
           QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) = 1) x USING (file_path)
"""

CLEAN_ROWS = f"WITH {A} SELECT {COLS} FROM a"

SCAN_DELIMITED = """
SELECT file_path, line_no, p[1] AS c0, p[2] AS c1, p[3] AS c2, p[4] AS c3, p[5] AS c4
FROM (SELECT file_path, line_no, string_split(line, '&&') AS p FROM member_lines)
"""

ROW_ORDINAL = f"WITH {A} SELECT file_path, line_no, row_number() OVER (ORDER BY file_path, line_no) AS row_no FROM a_all"

DEDUP_BY_KEY = f"""
WITH {A} SELECT {COLS} FROM a WHERE c0 <> '' QUALIFY row_number() OVER (PARTITION BY c0 ORDER BY file_path, line_no) = 1
"""


def _parts(n: str) -> str:
    return f"""
WITH {A}, k AS (SELECT *, row_number() OVER (ORDER BY file_path, line_no) AS k FROM a),
n AS (SELECT {n} AS n FROM (SELECT count(*) AS total FROM a))
SELECT CAST((k - 1) // n + 1 AS INTEGER) AS part, k - ((k - 1) // n) * n AS part_row, file_path, line_no,
       concat_ws('&&', c0, c1, c2, c3, c4) AS text
FROM k, n
"""


LIST_SPLIT_BY_ROWS = _parts("1000")
LIST_SPLIT_INTO_PARTS = _parts("greatest(1, CAST(ceil(total / 7) AS BIGINT))")

LIST_FIND = f"WITH {A}, {B_WATCH} SELECT {COLS} FROM a WHERE c0 IN (SELECT c0 FROM b WHERE c0 <> '')"
LIST_REMOVE = f"WITH {A}, {B_WATCH} SELECT {COLS} FROM a WHERE c0 NOT IN (SELECT c0 FROM b WHERE c0 <> '')"

LIST_INNER = f"""
WITH {A}, {B_WATCH}
SELECT a.file_path, a.line_no, a.c0, a.c1, a.c2, a.c3, a.c4,
       b.file_path AS b_file_path, b.line_no AS b_line_no, b.c0 AS b_c0, b.c1 AS b_c1
FROM a JOIN b ON a.c0 = b.c0 WHERE b.c0 <> ''
"""

LIST_LEFT = f"""
WITH {A}, {B_WATCH}, bf AS (SELECT * FROM b WHERE c0 <> ''
  QUALIFY row_number() OVER (PARTITION BY c0 ORDER BY file_path, line_no) = 1)
SELECT a.file_path, a.line_no, a.c0, a.c1, a.c2, a.c3, a.c4, coalesce(bf.c0, '') AS b_c0, coalesce(bf.c1, '') AS b_c1
FROM a LEFT JOIN bf ON a.c0 = bf.c0
"""

_PAIRS = "pairs AS (SELECT a.*, b.file_path AS bf, b.line_no AS bl, b.c0 AS bc0, b.c1 AS bc1 " \
         "FROM a JOIN b ON b.c0 <> '' AND contains(a.c0, b.c0))"

CONTAINS_FIND = f"WITH {A}, {B_WATCH}, {_PAIRS} SELECT {COLS} FROM a WHERE line_no IN " \
                "(SELECT line_no FROM pairs p WHERE p.file_path = a.file_path)"
CONTAINS_REMOVE = f"WITH {A}, {B_WATCH}, {_PAIRS} SELECT {COLS} FROM a WHERE NOT EXISTS " \
                  "(SELECT 1 FROM pairs p WHERE p.file_path = a.file_path AND p.line_no = a.line_no)"
CONTAINS_INNER = f"""WITH {A}, {B_WATCH}, {_PAIRS}
SELECT {COLS}, bf AS b_file_path, bl AS b_line_no, bc0 AS b_c0, bc1 AS b_c1 FROM pairs"""
CONTAINS_LEFT = f"""WITH {A}, {B_WATCH}, {_PAIRS}
SELECT {COLS}, bf AS b_file_path, bl AS b_line_no, bc0 AS b_c0, bc1 AS b_c1 FROM pairs
UNION ALL
SELECT {COLS}, NULL, NULL, '', '' FROM a WHERE NOT EXISTS
  (SELECT 1 FROM pairs p WHERE p.file_path = a.file_path AND p.line_no = a.line_no)"""


def _compare(keys: list[str], drop_blank: bool) -> str:
    part = ", ".join(keys)
    blank = f"WHERE {keys[0]} <> ''" if drop_blank else ""
    on = " AND ".join(f"x.{k} = y.{k}" for k in keys)
    return f"""
WITH {A}, {B_PRIOR},
a1 AS (SELECT * FROM a {blank} QUALIFY row_number() OVER (PARTITION BY {part} ORDER BY file_path, line_no) = 1),
b1 AS (SELECT * FROM b {blank} QUALIFY row_number() OVER (PARTITION BY {part} ORDER BY file_path, line_no) = 1)
SELECT CASE WHEN EXISTS (SELECT 1 FROM b1 y WHERE {on}) THEN 'both' ELSE 'a_only' END AS status, {COLS} FROM a1 x
UNION ALL
SELECT 'b_only', {COLS} FROM b1 y WHERE NOT EXISTS (SELECT 1 FROM a1 x WHERE {on})
"""


LIST_COMPARE_SINGLE_KEY = _compare(["c0"], True)
LIST_COMPARE_MULTI_KEY = _compare(["c0", "c3"], False)
LIST_COMPARE_WHOLE_ROW = _compare(["c0", "c1", "c2", "c3", "c4"], False)
LIST_COMPARE_IGNORE_COLUMNS = _compare(["c0", "c1", "c2", "c3"], False)

COMPARE_SUMMARY = " UNION ALL ".join(
    f"SELECT '{mode}' AS mode, s.status, CAST(count(r.status) AS BIGINT) AS rows FROM "
    f"(VALUES ('a_only'), ('both'), ('b_only')) s(status) LEFT JOIN ({sql}) r ON r.status = s.status GROUP BY s.status"
    for mode, sql in [("single_key", LIST_COMPARE_SINGLE_KEY), ("multi_key", LIST_COMPARE_MULTI_KEY),
                      ("whole_row", LIST_COMPARE_WHOLE_ROW), ("ignore_columns", LIST_COMPARE_IGNORE_COLUMNS)]
)

LIST_UNION = f"""
WITH {A}, {B_PRIOR}, u AS (SELECT 'a' AS side, * FROM a UNION ALL SELECT 'b', * FROM b)
SELECT side, {COLS} FROM u QUALIFY row_number() OVER (PARTITION BY c0, c1, c2, c3, c4 ORDER BY side, file_path, line_no) = 1
"""

LIST_FIELD_CHANGES = f"""
WITH {A}, {B_PRIOR},
n AS (SELECT * FROM a WHERE c0 <> '' QUALIFY row_number() OVER (PARTITION BY c0 ORDER BY file_path, line_no) = 1),
o AS (SELECT * FROM b WHERE c0 <> '' QUALIFY row_number() OVER (PARTITION BY c0 ORDER BY file_path, line_no) = 1),
f AS (SELECT o.c0, unnest(['name', 'town', 'phone', 'tier']) AS field, unnest([o.c1, o.c2, o.c3, o.c4]) AS old_value,
             unnest([n.c1, n.c2, n.c3, n.c4]) AS new_value FROM o JOIN n USING (c0))
SELECT * FROM f WHERE old_value <> new_value
"""

EXPECTED_SQL = {
    "scan_lines": SCAN_LINES,
    "load_stats": LOAD_STATS,
    "count_substring": COUNT_SUBSTRING,
    "filter_lines": FILTER_LINES,
    "replace_text": REPLACE_TEXT,
    "add_affixes": ADD_AFFIXES,
    "to_upper": TO_UPPER,
    "to_lower": TO_LOWER,
    "add_serial": ADD_SERIAL,
    "line_edit_export": LINE_EDIT_EXPORT,
    "preview_rows": PREVIEW_ROWS,
    "slice_rows": SLICE_ROWS,
    "peek_first_row": PEEK_FIRST_ROW,
    "clean_rows": CLEAN_ROWS,
    "scan_delimited": SCAN_DELIMITED,
    "row_ordinal": ROW_ORDINAL,
    "dedup_by_key": DEDUP_BY_KEY,
    "list_split_by_rows": LIST_SPLIT_BY_ROWS,
    "list_split_into_parts": LIST_SPLIT_INTO_PARTS,
    "list_find": LIST_FIND,
    "list_remove": LIST_REMOVE,
    "list_inner": LIST_INNER,
    "list_left": LIST_LEFT,
    "contains_find": CONTAINS_FIND,
    "contains_remove": CONTAINS_REMOVE,
    "contains_inner": CONTAINS_INNER,
    "contains_left": CONTAINS_LEFT,
    "list_compare_single_key": LIST_COMPARE_SINGLE_KEY,
    "list_compare_multi_key": LIST_COMPARE_MULTI_KEY,
    "list_compare_whole_row": LIST_COMPARE_WHOLE_ROW,
    "list_compare_ignore_columns": LIST_COMPARE_IGNORE_COLUMNS,
    "compare_summary": COMPARE_SUMMARY,
    "list_union": LIST_UNION,
    "list_field_changes": LIST_FIELD_CHANGES,
}
