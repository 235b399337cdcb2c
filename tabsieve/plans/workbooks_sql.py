"""DuckDB SQL stating the expected results for the workbook jobs."""

from __future__ import annotations

from .sql import zt

BASE = """
fs AS (SELECT file_path, CASE WHEN size_bytes IS NULL THEN 'missing' WHEN size_bytes = 0 THEN 'empty'
         WHEN NOT (lower(file_path) LIKE '%.xlsx' OR lower(file_path) LIKE '%.xlsm') THEN 'unsupported'
         WHEN members IS NULL OR NOT list_contains(members, 'xl/workbook.xml')
              OR len(list_filter(members, lambda m: starts_with(m, 'xl/worksheets/sheet'))) = 0 THEN 'corrupt'
         ELSE 'ok' END AS status FROM workbook_files),
stored AS (SELECT DISTINCT file_path, sheet_idx FROM sheet_rows),
cat AS (SELECT s.file_path, f.status, s.sheet_idx, s.sheet_name,
               (st.file_path IS NOT NULL) AS non_empty, coalesce(len(s.merged), 0) > 0 AS has_merged
        FROM workbook_sheets s JOIN fs f USING (file_path) LEFT JOIN stored st USING (file_path, sheet_idx)
        WHERE f.status = 'ok'),
usable AS (SELECT file_path, sheet_idx, sheet_name FROM cat WHERE non_empty AND NOT has_merged),
ur AS (SELECT r.* FROM sheet_rows r JOIN usable USING (file_path, sheet_idx)),
hdr AS (SELECT file_path, sheet_idx, row_idx AS header_row, cells AS header FROM ur
        QUALIFY row_number() OVER (PARTITION BY file_path, sheet_idx ORDER BY row_idx) = 1),
data AS (SELECT ur.file_path, ur.sheet_idx, ur.row_idx, ur.cells, hdr.header FROM ur JOIN hdr USING (file_path, sheet_idx)
         WHERE ur.row_idx > hdr.header_row)
"""

NUM = r"'[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def pos(name: str) -> str:
    return f"coalesce(list_position(header, '{name}'), 0)"


def cell(name: str) -> str:
    return f"cells[{pos(name)}]"


def t(name: str) -> str:
    return zt(cell(name))


def num_cmp(name: str, op: str, v: float) -> str:
    return f"coalesce(CASE WHEN regexp_full_match({t(name)}, {NUM}) THEN CAST({t(name)} AS DOUBLE) {op} {v} END, false)"


def txt(expr: str) -> str:
    return f"coalesce({expr}, false)"


KEY = "file_path, sheet_idx, row_idx"

WORKBOOK_CATALOG = f"""
WITH {BASE}
SELECT file_path, status, sheet_idx, sheet_name, non_empty, has_merged, non_empty AND NOT has_merged AS usable FROM cat
UNION ALL
SELECT file_path, status, NULL, NULL, NULL, NULL, NULL FROM fs WHERE file_path NOT IN (SELECT file_path FROM cat)
"""

CATALOG_SUMMARY = f"""
WITH {BASE}
SELECT count(*) AS total_files, count(*) FILTER (WHERE status = 'ok') AS valid_files,
       count(*) FILTER (WHERE status <> 'ok') AS invalid_files, (SELECT count(*) FROM usable) AS usable_sheets
FROM fs
"""

FILTER_SHEET_NAMES = """
SELECT file_path, sheet_idx, coalesce(sheet_name = 'data', false) AS is_data, coalesce(sheet_name <> 'data', false) AS not_data,
       coalesce(contains(sheet_name, 'data'), false) AS has_data, coalesce(NOT contains(sheet_name, 'data'), false) AS lacks_data,
       coalesce(starts_with(sheet_name, 'Sheet'), false) AS starts_sheet, coalesce(ends_with(sheet_name, '2'), false) AS ends_2
FROM workbook_sheets
"""

AUTO_COLUMN_NAMES = """
WITH w AS (SELECT file_path, sheet_idx, max(len(cells)) AS width FROM sheet_rows GROUP BY ALL),
l AS (SELECT *, CASE WHEN sheet_idx < 26 THEN chr(97 + sheet_idx)
                     WHEN sheet_idx < 702 THEN chr(96 + sheet_idx // 26) || chr(97 + sheet_idx % 26) END AS letters FROM w)
SELECT file_path, sheet_idx, CAST(p AS INTEGER) AS position, letters || CAST(p AS VARCHAR) AS name
FROM l, range(1, width + 1) r(p)
"""

SCAN_COLUMN_DISTINCT = f"""
WITH {BASE}
SELECT file_path, sheet_idx, {t('city')} AS value, min(row_idx) AS first_row_idx FROM data
WHERE {pos('city')} > 0 AND {t('city')} <> '' GROUP BY ALL
"""

SCAN_FILTERED_ROWS = f"""
WITH {BASE}, n AS (SELECT *, row_number() OVER (PARTITION BY file_path, sheet_idx ORDER BY row_idx) AS row_no FROM data
                   WHERE {pos('name')} > 0 AND {pos('age')} > 0)
SELECT file_path, sheet_idx, row_no, {cell('name')} AS name, {cell('age')} AS age FROM n WHERE {num_cmp('age', '>=', 30)}
"""

PROJECT_USED_COLUMNS = f"""
WITH {BASE}
SELECT file_path, sheet_idx, CASE WHEN len(list_filter(header, lambda h: h IN ('id', 'age'))) > 0
       THEN list_filter(header, lambda h: h IN ('id', 'age')) ELSE header END AS columns FROM hdr
"""

FILL_PLACEHOLDER = f"""
WITH {BASE}
SELECT {KEY}, list_transform(range(1, greatest(len(header), len(cells)) + 1), lambda i: coalesce(cells[i], '-')) AS cells FROM data
"""

FILTER_COMPARE = f"""
WITH {BASE}
SELECT {KEY}, {num_cmp('age', '=', 7)} AS eq_7, {num_cmp('age', '<>', 30)} AS ne_30, {txt(t('age') + " > 'm'")} AS gt_m,
       {num_cmp('age', '>=', 45)} AS gte_45, {num_cmp('age', '<', 18)} AS lt_18, {num_cmp('age', '<=', 30)} AS lte_30
FROM data WHERE {pos('age')} > 0
"""

FILTER_SUBSTRING = f"""
WITH {BASE}
SELECT {KEY}, {txt(f"contains({t('name')}, 'a')")} AS has_a, {txt(f"NOT contains({t('name')}, 'A')")} AS lacks_A,
       {txt(f"starts_with({t('name')}, 'Ka')")} AS starts_Ka, {txt(f"ends_with({t('name')}, 'ren')")} AS ends_ren
FROM data WHERE {pos('name')} > 0
"""

FILTER_EMPTY = f"""
WITH {BASE}
SELECT {KEY}, {txt(t('age') + " = ''")} AS is_empty, {txt(t('age') + " <> ''")} AS not_empty FROM data WHERE {pos('age')} > 0
"""

FILTER_LENGTH = f"""
WITH {BASE}
SELECT {KEY}, {txt(f"length({t('name')}) = 5")} AS len_eq_5, {txt(f"length({t('name')}) > 10")} AS len_gt_10,
       {txt(f"length({t('name')}) < 3")} AS len_lt_3
FROM data WHERE {pos('name')} > 0
"""

FILTER_IN_LIST = f"""
WITH {BASE}
SELECT {KEY}, {txt(t('age') + " IN ('7', '30', '45')")} AS in_list, {txt(t('age') + " NOT IN ('7', '30', '45')")} AS not_in_list
FROM data WHERE {pos('age')} > 0
"""

FILTER_BETWEEN = f"""
WITH {BASE}
SELECT {KEY}, coalesce(CASE WHEN regexp_full_match({t('age')}, {NUM}) THEN CAST({t('age')} AS DOUBLE) BETWEEN 18 AND 30 END,
                       false) AS age_18_30,
       {txt(t('name') + " BETWEEN 'A' AND 'M'")} AS name_A_M
FROM data WHERE {pos('age')} > 0 AND {pos('name')} > 0
"""

FILTER_GROUPS = f"""
WITH {BASE}
SELECT {KEY} FROM data WHERE {pos('age')} > 0 AND {pos('city')} > 0 AND {pos('name')} > 0
  AND (({num_cmp('age', '>=', 30)} AND {txt(f"contains({t('city')}, 'moor')")}) OR {txt(f"starts_with({t('name')}, 'Ka')")})
"""

SHEET_FILTER_EXPORT = f"""
WITH {BASE}
SELECT {KEY}, list_transform(range(1, greatest(len(header), len(cells)) + 1), lambda i: coalesce(cells[i], '-')) AS cells
FROM data WHERE {pos('age')} = 0 OR {num_cmp('age', '>=', 7)}
"""

def cleaned_rows(src: str) -> str:
    return f"""
w AS (SELECT file_path, sheet_idx, max(len(cells)) AS width FROM {src} GROUP BY ALL),
padded AS (SELECT u.file_path, u.sheet_idx, u.row_idx,
                  list_transform(range(1, w.width + 1), lambda i: coalesce({zt('u.cells[i]')}, '')) AS cells
           FROM {src} u JOIN w USING (file_path, sheet_idx)),
cleaned AS (SELECT * FROM padded WHERE len(list_filter(cells, lambda x: x <> '')) > 0
            QUALIFY row_number() OVER (PARTITION BY file_path, sheet_idx, cells ORDER BY row_idx) = 1)
"""

SCAN_SHEET = f"""
WITH {BASE}, firsts AS (SELECT file_path, min(sheet_idx) AS sheet_idx FROM usable GROUP BY ALL),
ur2 AS (SELECT * FROM ur JOIN firsts USING (file_path, sheet_idx)),
{cleaned_rows('ur2')}
SELECT {KEY}, cells FROM cleaned QUALIFY row_number() OVER (PARTITION BY file_path, sheet_idx ORDER BY row_idx) > 1
"""

PROMOTE_HEADER = f"""
WITH {BASE}, {cleaned_rows('ur')},
h AS (SELECT file_path, sheet_idx, cells FROM cleaned
      QUALIFY row_number() OVER (PARTITION BY file_path, sheet_idx ORDER BY row_idx) = 1),
e AS (SELECT file_path, sheet_idx, CAST(p AS INTEGER) AS position,
             CASE WHEN cells[p] = '' THEN 'col_' || CAST(p AS VARCHAR) ELSE cells[p] END AS n
      FROM h, range(1, len(cells) + 1) r(p)),
k AS (SELECT *, row_number() OVER (PARTITION BY file_path, sheet_idx, n ORDER BY position) - 1 AS k FROM e)
SELECT file_path, sheet_idx, position, CASE WHEN k > 0 THEN n || '_' || CAST(k AS VARCHAR) ELSE n END AS name FROM k
"""

_MULTI = """
multi AS (SELECT file_path FROM usable GROUP BY ALL HAVING count(*) >= 2),
mh AS (SELECT * FROM hdr WHERE file_path IN (SELECT file_path FROM multi)),
md AS (SELECT * FROM data WHERE file_path IN (SELECT file_path FROM multi))
"""

SHEETS_CONCAT_ALL = f"""
WITH {BASE}, {_MULTI},
e AS (SELECT file_path, sheet_idx, p, header[p] AS n FROM mh, range(1, len(header) + 1) r(p) WHERE header[p] IS NOT NULL),
f AS (SELECT file_path, n, min((sheet_idx, p)) AS fa FROM e GROUP BY ALL),
names AS (SELECT file_path, list(n ORDER BY fa) AS names FROM f GROUP BY ALL),
dd AS (SELECT * FROM md QUALIFY row_number() OVER (PARTITION BY file_path, sheet_idx,
       list_transform(range(1, greatest(len(header), len(cells)) + 1), lambda i: cells[i]) ORDER BY row_idx) = 1)
SELECT dd.file_path, s.sheet_name AS source_sheet, dd.sheet_idx, dd.row_idx, names.names,
       list_transform(names.names, lambda x: CASE WHEN coalesce(list_position(dd.header, x), 0) > 0
                                             THEN dd.cells[list_position(dd.header, x)] ELSE '-' END) AS cells
FROM dd JOIN names USING (file_path) JOIN workbook_sheets s USING (file_path, sheet_idx)
"""

SHEETS_CONCAT_COMMON = f"""
WITH {BASE}, {_MULTI},
ns AS (SELECT file_path, count(*) AS n FROM mh GROUP BY ALL),
e AS (SELECT file_path, sheet_idx, p, header[p] AS n FROM mh, range(1, len(header) + 1) r(p) WHERE header[p] IS NOT NULL),
first AS (SELECT file_path, min(sheet_idx) AS s0 FROM mh GROUP BY ALL),
c AS (SELECT e.file_path, e.n, min(e.p) FILTER (WHERE e.sheet_idx = first.s0) AS p0, count(DISTINCT e.sheet_idx) AS cnt
      FROM e JOIN first USING (file_path) GROUP BY ALL),
names AS (SELECT c.file_path, list(c.n ORDER BY c.p0) AS names FROM c JOIN ns USING (file_path)
          WHERE c.cnt = ns.n AND c.p0 IS NOT NULL GROUP BY ALL),
rows AS (SELECT md.file_path, md.sheet_idx, md.row_idx, names.names,
                list_transform(names.names, lambda x: coalesce({zt('md.cells[list_position(md.header, x)]')}, '')) AS cells
         FROM md JOIN names USING (file_path))
SELECT file_path, sheet_idx, row_idx, names, cells FROM rows WHERE len(list_filter(cells, lambda x: x <> '')) > 0
QUALIFY row_number() OVER (PARTITION BY file_path, cells ORDER BY sheet_idx, row_idx) = 1
"""

SHEET_SHAPE_CHECK = """
WITH fs AS (SELECT file_path FROM workbook_files WHERE size_bytes > 0
              AND (lower(file_path) LIKE '%.xlsx' OR lower(file_path) LIKE '%.xlsm') AND members IS NOT NULL
              AND list_contains(members, 'xl/workbook.xml')
              AND len(list_filter(members, lambda m: starts_with(m, 'xl/worksheets/sheet'))) > 0),
s AS (SELECT * FROM workbook_sheets WHERE file_path IN (SELECT file_path FROM fs)),
r AS (SELECT r.* FROM sheet_rows r JOIN s USING (file_path, sheet_idx)),
m AS (SELECT file_path, sheet_idx, max(row_idx) AS m FROM r GROUP BY ALL),
sc AS (SELECT file_path, sheet_idx, row_idx, len(list_filter(cells, lambda c: c IS NOT NULL)) AS filled FROM r WHERE row_idx <= 200),
ne AS (SELECT *, row_idx - lag(row_idx) OVER (PARTITION BY file_path, sheet_idx ORDER BY row_idx) AS gap FROM sc WHERE filled > 0),
st AS (SELECT file_path, sheet_idx, max(filled) AS mx, min(filled) AS mn, coalesce(bool_or(gap > 2), false) AS warn_gap
       FROM ne GROUP BY ALL),
r1 AS (SELECT file_path, sheet_idx, filled AS row1 FROM sc WHERE row_idx = 1),
per AS (SELECT m.file_path, m.sheet_idx, coalesce(len(s.merged), 0) > 0 AS reject_merged,
               coalesce(st.mx - st.mn >= 3, false) AS reject_irregular,
               coalesce(len(s.merged), 0) > 0 AND least(m.m, 200) >= 5 AND coalesce(r1.row1, 0) < coalesce(st.mx, 0) // 2
                 AS reject_stacked,
               coalesce(st.warn_gap, false) AS warn_gap, m.m > 200 AS warn_truncated
        FROM m JOIN s USING (file_path, sheet_idx) LEFT JOIN st USING (file_path, sheet_idx)
        LEFT JOIN r1 USING (file_path, sheet_idx)),
p2 AS (SELECT *, NOT (reject_merged OR reject_irregular OR reject_stacked) AS standard FROM per)
SELECT file_path, sheet_idx, standard, reject_merged, reject_irregular, reject_stacked, warn_gap, warn_truncated,
       bool_or(NOT standard) OVER (PARTITION BY file_path) AS any_nonstandard,
       bool_and(NOT standard) OVER (PARTITION BY file_path) AS all_nonstandard
FROM p2
"""

SPLIT_SHEETS = f"""
WITH {BASE}, {cleaned_rows('ur')},
h AS (SELECT file_path, sheet_idx, cells FROM cleaned
      QUALIFY row_number() OVER (PARTITION BY file_path, sheet_idx ORDER BY row_idx) = 1),
e AS (SELECT file_path, sheet_idx, p,
             CASE WHEN cells[p] = '' THEN 'col_' || CAST(p AS VARCHAR) ELSE cells[p] END AS n
      FROM h, range(1, len(cells) + 1) r(p)),
k AS (SELECT *, row_number() OVER (PARTITION BY file_path, sheet_idx, n ORDER BY p) - 1 AS k FROM e),
names AS (SELECT file_path, sheet_idx, list(CASE WHEN k > 0 THEN n || '_' || CAST(k AS VARCHAR) ELSE n END ORDER BY p)
                 AS header FROM k GROUP BY ALL),
counts AS (SELECT file_path, sheet_idx, count(*) - 1 AS data_rows FROM cleaned GROUP BY ALL)
SELECT u.file_path, u.sheet_idx,
       regexp_replace(regexp_extract(u.file_path, '([^/]*)$', 1), '\\.[^.]*$', '') || '-' || u.sheet_name || '.xlsx'
         AS out_name,
       coalesce(names.header, []) AS header, coalesce(counts.data_rows, 0) AS data_rows
FROM usable u LEFT JOIN names USING (file_path, sheet_idx) LEFT JOIN counts USING (file_path, sheet_idx)
"""

STACK_SHEETS_ACROSS_WORKBOOKS = f"""
WITH {BASE},
dh AS (SELECT h.* FROM hdr h JOIN usable u USING (file_path, sheet_idx) WHERE u.sheet_name = 'data'),
dd AS (SELECT d.* FROM data d JOIN usable u USING (file_path, sheet_idx) WHERE u.sheet_name = 'data'),
e AS (SELECT file_path, sheet_idx, p, header[p] AS n FROM dh, range(1, len(header) + 1) r(p) WHERE header[p] IS NOT NULL),
f AS (SELECT n, min((file_path, sheet_idx, p)) AS fa FROM e GROUP BY ALL),
names AS (SELECT coalesce(list(n ORDER BY fa), []) AS names FROM f),
k AS (SELECT * FROM dd QUALIFY row_number() OVER (PARTITION BY file_path, sheet_idx,
      list_transform(range(1, greatest(len(header), len(cells)) + 1), lambda i: cells[i]) ORDER BY row_idx) = 1)
SELECT k.file_path, k.sheet_idx, k.row_idx, names.names,
       list_transform(names.names, lambda x: CASE WHEN coalesce(list_position(k.header, x), 0) > 0
                                             THEN k.cells[list_position(k.header, x)] ELSE '-' END) AS cells
FROM k, names
"""

_WS = r"[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]"
_STRIPPED = f"regexp_replace(sheet_name, '^{_WS}+|{_WS}+$', '', 'g')"
_CLEANED = f"regexp_replace(translate({_STRIPPED}, '\\/:*?[]', '________'), '^''+|''+$', '', 'g')"

SANITIZE_SHEET_NAMES = f"""
WITH s AS (SELECT file_path, sheet_idx, sheet_name, {_CLEANED} AS c FROM workbook_sheets),
r AS (SELECT *, CASE WHEN c = '历史记录' OR lower(c) = 'history' THEN '_' || c ELSE c END AS c2 FROM s)
SELECT file_path, sheet_idx,
       CASE WHEN sheet_name IS NULL OR {_STRIPPED} = '' OR substr(c2, 1, 31) = '' THEN 'Sheet'
            ELSE substr(c2, 1, 31) END AS safe_name
FROM r
"""

SHEETS_SHARING_NO_COLUMN = f"""
WITH {BASE}, {_MULTI},
ns AS (SELECT file_path, count(*) AS n FROM mh GROUP BY ALL),
e AS (SELECT DISTINCT file_path, sheet_idx, header[p] AS n FROM mh, range(1, len(header) + 1) r(p)
      WHERE header[p] IS NOT NULL),
c AS (SELECT file_path, n, count(*) AS cnt FROM e GROUP BY ALL)
SELECT file_path FROM ns WHERE file_path NOT IN (SELECT c.file_path FROM c JOIN ns USING (file_path) WHERE c.cnt = ns.n)
"""

_LETTERS = """CASE WHEN sheet_idx < 26 THEN chr(97 + sheet_idx)
     WHEN sheet_idx < 702 THEN chr(96 + sheet_idx // 26) || chr(97 + sheet_idx % 26) END"""


def _auto_names(width: str) -> str:
    return f"list_transform(range(1, {width} + 1), lambda i: {_LETTERS} || CAST(i AS VARCHAR))"


SHEET_PREVIEW = f"""
WITH {BASE},
s AS (SELECT r.*, max(len(cells)) OVER (PARTITION BY file_path, sheet_idx) AS width,
             row_number() OVER (PARTITION BY file_path, sheet_idx ORDER BY row_idx) AS pos
      FROM sheet_rows r JOIN (SELECT file_path FROM fs WHERE status = 'ok') USING (file_path))
SELECT {KEY}, pos, {_auto_names('width')} AS names, list_transform(range(1, width + 1), lambda i: coalesce(cells[i], '')) AS cells
FROM s WHERE pos <= 100
"""

_WANTED = "list_filter(range(1, len(header) + 1), lambda i: coalesce(header[i] IN ('id', 'age', 'city', 'name'), false))"
_GROUP_1 = f"""(({pos('age')} > 0 OR {pos('city')} > 0) AND ({pos('age')} = 0 OR {num_cmp('age', '>=', 30)})
                AND ({pos('city')} = 0 OR {txt(f"contains({t('city')}, 'moor')")}))"""
_GROUP_2 = f"""(({pos('age')} > 0 OR {pos('name')} > 0) AND ({pos('age')} = 0 OR {num_cmp('age', '<', 30)})
                AND ({pos('name')} = 0 OR {txt(f"starts_with({t('name')}, 'Ka')")}))"""

SHEET_FILTER_EXPORT_GROUPS = f"""
WITH {BASE}, w AS (SELECT *, {_WANTED} AS wanted FROM data),
p AS (SELECT *, CASE WHEN len(wanted) > 0 THEN wanted ELSE range(1, len(header) + 1) END AS places FROM w)
SELECT {KEY}, list_transform(places, lambda i: header[i]) AS names, list_transform(places, lambda i: coalesce(cells[i], '-')) AS cells
FROM p WHERE {_GROUP_1} OR {_GROUP_2} OR ({pos('age')} = 0 AND {pos('city')} = 0 AND {pos('name')} = 0)
"""

SPLIT_SELECTED_SHEETS = f"""
WITH {BASE}, chosen AS (SELECT ur.* FROM ur JOIN usable u USING (file_path, sheet_idx) WHERE u.sheet_name IN ('members', 'bills')),
{cleaned_rows('chosen')}
SELECT {KEY}, row_number() OVER (PARTITION BY file_path, sheet_idx ORDER BY row_idx) AS row_no,
       {_auto_names('len(cells)')} AS names, cells FROM cleaned
"""

EXPECTED_SQL = {
    "workbook_catalog": WORKBOOK_CATALOG,
    "catalog_summary": CATALOG_SUMMARY,
    "filter_sheet_names": FILTER_SHEET_NAMES,
    "auto_column_names": AUTO_COLUMN_NAMES,
    "scan_column_distinct": SCAN_COLUMN_DISTINCT,
    "scan_filtered_rows": SCAN_FILTERED_ROWS,
    "project_used_columns": PROJECT_USED_COLUMNS,
    "fill_placeholder": FILL_PLACEHOLDER,
    "filter_compare": FILTER_COMPARE,
    "filter_substring": FILTER_SUBSTRING,
    "filter_empty": FILTER_EMPTY,
    "filter_length": FILTER_LENGTH,
    "filter_in_list": FILTER_IN_LIST,
    "filter_between": FILTER_BETWEEN,
    "filter_groups": FILTER_GROUPS,
    "sheet_filter_export": SHEET_FILTER_EXPORT,
    "scan_sheet": SCAN_SHEET,
    "promote_header": PROMOTE_HEADER,
    "sheets_concat_all": SHEETS_CONCAT_ALL,
    "sheets_concat_common": SHEETS_CONCAT_COMMON,
    "sheet_shape_check": SHEET_SHAPE_CHECK,
    "split_sheets": SPLIT_SHEETS,
    "split_selected_sheets": SPLIT_SELECTED_SHEETS,
    "sheet_preview": SHEET_PREVIEW,
    "sheet_filter_export_groups": SHEET_FILTER_EXPORT_GROUPS,
    "stack_sheets_across_workbooks": STACK_SHEETS_ACROSS_WORKBOOKS,
    "sanitize_sheet_names": SANITIZE_SHEET_NAMES,
    "sheets_sharing_no_column": SHEETS_SHARING_NO_COLUMN,
}
