"""DuckDB SQL stating the expected results for the number lookup jobs."""

from __future__ import annotations

from ..functions.tokens import TOKEN_ALPHABET
from .sql import cleaned_list

_WS = r"[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _hex3(g: str) -> str:
    digit = "(instr('0123456789abcdef', substr({g}, {i}, 1)) - 1)"
    return " + ".join(f"{digit.format(g=g, i=i)} * {16 ** (3 - i)}" for i in (1, 2, 3))


def token(expr: str) -> str:
    parts = [
        f"substr('{TOKEN_ALPHABET}', ({_hex3(f'substr(md5({expr} || ' + chr(39) + 'demo-salt' + chr(39) + f'), {3 * i + 1}, 3)')}) % 62 + 1, 1)"
        for i in range(10)
    ]
    return " || ".join(parts)


NUMBER = r"CASE WHEN regexp_full_match(regexp_replace(line, '[^\p{Nd}]', '', 'g'), '1[0-9]{10}') " \
         r"THEN regexp_replace(line, '[^\p{Nd}]', '', 'g') END"

UNESCAPED = ("replace(replace(replace(replace(replace(replace(replace(replace(replace(body, "
             "'&quot;', '\"'), '&#34;', '\"'), '&#x22;', '\"'), '&apos;', ''''), '&#39;', ''''), '&#x27;', ''''), "
             "'&lt;', '<'), '&gt;', '>'), '&amp;', '&')")

PAGES = f"""
good AS (SELECT *, {UNESCAPED} AS ub FROM snapshot_replies WHERE status = 200 AND body IS NOT NULL),
valid AS (SELECT * FROM good WHERE json_valid(ub) AND json_type(ub, '$.result.items') = 'ARRAY'),
best AS (SELECT * FROM valid QUALIFY row_number() OVER
         (PARTITION BY day, partition, page ORDER BY fetched_at DESC, reply_id DESC) = 1),
pages AS (SELECT p.day, p.partition, p.page, b.ub, b.reply_id IS NULL AS failed
          FROM (SELECT DISTINCT day, partition, page FROM snapshot_replies) p
          LEFT JOIN best b USING (day, partition, page)),
items AS (SELECT day, partition, page, unnest(CAST(json_extract(ub, '$.result.items') AS JSON[])) AS item
          FROM pages WHERE NOT failed),
pieces AS (SELECT day, partition, page, {strip("unnest(string_split(json_extract_string(item, '$.packed'), '|'))")} AS piece
           FROM items),
fields AS (SELECT day, partition, page, string_split(piece, ',') AS f FROM pieces WHERE piece <> ''),
records AS (SELECT day, partition, page, {strip('f[1]')} AS area, {strip('f[2]')} AS token,
                   upper({strip('f[3]')}) AS flag
            FROM fields WHERE len(f) = 3)
"""

RECORDS = f"""{PAGES},
ok_records AS (SELECT * FROM records WHERE length(token) = 10 AND flag IN ('Y', 'N')
               AND area IN (SELECT code FROM area_codes))"""

NORMALIZE_NUMBERS = f"SELECT file_path, line_no, {NUMBER} AS number FROM number_lines"

_DISTINCT = f"""nums AS (SELECT DISTINCT {NUMBER.replace('line', 't')} AS number
  FROM (SELECT {strip('line')} AS t FROM number_lines) WHERE t <> '' AND {NUMBER.replace('line', 't')} IS NOT NULL)"""

SALTED_TOKENS = f"WITH {_DISTINCT} SELECT number, {token('number')} AS token FROM nums"

UNPACK_RECORDS = f"WITH {RECORDS} SELECT day, partition, page, area, token, flag FROM ok_records"

SNAPSHOT_DAY_STATUS = f"""
WITH {RECORDS},
grid AS (SELECT d.day, 'P' || CAST(p AS VARCHAR) AS partition FROM (SELECT DISTINCT day FROM snapshot_replies) d,
         range(1, 9) t(p)),
pp AS (SELECT day, partition, count(*) AS pages, count(*) FILTER (WHERE failed) AS failed_pages FROM pages GROUP BY ALL),
rc AS (SELECT day, partition, count(*) AS records FROM ok_records GROUP BY ALL),
s AS (SELECT g.day, g.partition, coalesce(pages, 0) AS pages, coalesce(failed_pages, 0) AS failed_pages,
             coalesce(records, 0) AS records, coalesce(pages, 0) > 0 AND coalesce(failed_pages, 0) = 0 AS partition_ok
      FROM grid g LEFT JOIN pp USING (day, partition) LEFT JOIN rc USING (day, partition))
SELECT *, bool_and(partition_ok) OVER (PARTITION BY day) AS day_ok FROM s
"""

SNAPSHOT_LOAD = f"WITH {RECORDS} SELECT day, partition, area, token, flag FROM ok_records WHERE day = '20261231'"

NUMBER_LOOKUP = f"""
WITH {RECORDS}, {_DISTINCT},
t AS (SELECT number, {token('number')} AS token FROM nums),
r AS (SELECT o.token, a.area_name, o.flag FROM ok_records o JOIN area_codes a ON a.code = o.area WHERE o.day = '20261231')
SELECT number AS mobile, coalesce(r.area_name, 'unmatched') AS region, coalesce(r.flag, 'N') AS flag,
       r.flag IS NOT NULL AS matched
FROM t LEFT JOIN r USING (token)
"""

LOOKUP_SUMMARY = f"""
WITH lk AS ({NUMBER_LOOKUP}),
lines AS (SELECT DISTINCT t, {NUMBER.replace('line', 't')} AS number FROM (SELECT {strip('line')} AS t FROM number_lines)
          WHERE t <> '')
SELECT count(*) AS input_lines, count(number) AS valid_numbers, count(number) - count(DISTINCT number) AS duplicates,
       count(DISTINCT number) AS distinct_numbers,
       (SELECT count(DISTINCT mobile) FROM lk WHERE matched) AS matched
FROM lines
"""

MEMBER_PHONE_FLAGS = f"""
WITH {RECORDS}, {cleaned_list("member_lines", 5, "a")},
m AS (SELECT file_path, line_no, c0, {NUMBER.replace('line', 'c3')} AS mobile FROM a),
f AS (SELECT token, max(flag) AS flag FROM ok_records WHERE day = '20261231' GROUP BY token)
SELECT m.*, coalesce(f.flag, 'N') AS flag, f.flag IS NOT NULL AS matched FROM m LEFT JOIN f ON f.token = {token('mobile')}
"""

NUMBER_FLAG_CHANGES = f"""
WITH {RECORDS}, {_DISTINCT},
t AS (SELECT number AS mobile, {token('number')} AS token FROM nums),
f AS (SELECT day, token, max(flag) AS flag FROM ok_records GROUP BY day, token),
c AS (SELECT mobile, coalesce(o.flag, 'absent') AS old_flag, coalesce(n.flag, 'absent') AS new_flag FROM t
      LEFT JOIN (SELECT * FROM f WHERE day = '20261229') o USING (token)
      LEFT JOIN (SELECT * FROM f WHERE day = '20261231') n USING (token))
SELECT * FROM c WHERE old_flag <> new_flag
"""

EXPECTED_SQL = {
}
