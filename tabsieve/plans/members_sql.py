"""DuckDB SQL stating the expected results for the jobs that reconcile the member list."""

from __future__ import annotations

from .lookup_sql import NUMBER
from .sql import cleaned_list

MEMBERS = cleaned_list("member_lines", 5, "a")
PRIOR = cleaned_list("prior_lines", 5, "p")
WATCH = cleaned_list("watch_lines", 2, "b")
PHONE = NUMBER.replace("line", "c3")

PHONE_RECONCILIATION = f"""
WITH {MEMBERS},
m AS (SELECT {PHONE} AS mobile, count(DISTINCT nullif(c0, '')) AS members FROM a WHERE mobile IS NOT NULL GROUP BY 1),
n AS (SELECT {NUMBER} AS mobile, count(*) AS lines FROM number_lines WHERE mobile IS NOT NULL GROUP BY 1)
SELECT mobile, CASE WHEN n.lines IS NULL THEN 'members_only' WHEN m.members IS NULL THEN 'numbers_only' ELSE 'both' END AS status,
       coalesce(members, 0) AS members, coalesce(lines, 0) AS lines
FROM m FULL JOIN n USING (mobile)
"""

# Every place of every watched key is tried: a character out, or any member key that fits around it.
UNMATCHED_KEY_SUGGESTIONS = f"""
WITH {MEMBERS}, {WATCH},
m AS (SELECT DISTINCT c0 AS k FROM a WHERE c0 <> ''),
w AS (SELECT DISTINCT c0 AS k FROM b WHERE c0 <> '' AND c0 NOT IN (SELECT k FROM m)),
wp AS (SELECT k, unnest(range(1, length(k) + 1)) AS i FROM w),
mp AS (SELECT k, unnest(range(1, length(k) + 1)) AS i FROM m),
wd AS (SELECT k, i, substr(k, 1, i - 1) AS l, substr(k, i + 1) AS r FROM wp),
md AS (SELECT k, i, substr(k, 1, i - 1) AS l, substr(k, i + 1) AS r FROM mp)
SELECT DISTINCT wd.k AS watch_key, m.k AS member_key, 'remove' AS edit FROM wd JOIN m ON m.k = wd.l || wd.r
UNION ALL SELECT DISTINCT w.k, md.k, 'insert' FROM w JOIN md ON w.k = md.l || md.r
UNION ALL SELECT DISTINCT wd.k, md.k, 'replace' FROM wd JOIN md ON wd.l = md.l AND wd.r = md.r
"""

LINKED_MEMBERS = f"""
WITH RECURSIVE {MEMBERS}, {PRIOR},
held AS (SELECT DISTINCT c0, {PHONE} AS mobile FROM (SELECT c0, c3 FROM a UNION ALL SELECT c0, c3 FROM p) WHERE c0 <> ''),
least AS (SELECT mobile, min(c0) AS c0 FROM held WHERE mobile IS NOT NULL GROUP BY mobile),
links AS (SELECT h.c0 AS x, l.c0 AS y FROM held h JOIN least l USING (mobile)
          UNION SELECT l.c0, h.c0 FROM held h JOIN least l USING (mobile)),
reached(start, x) AS (SELECT DISTINCT c0, c0 FROM held UNION SELECT r.start, l.y FROM reached r JOIN links l USING (x)),
grouped AS (SELECT start AS c0, min(x) AS group_key, count(*) AS members FROM reached GROUP BY start)
SELECT c0, group_key, members FROM grouped
"""

EXPECTED_SQL = {
    "phone_reconciliation": PHONE_RECONCILIATION,
    "unmatched_key_suggestions": UNMATCHED_KEY_SUGGESTIONS,
    "linked_members": LINKED_MEMBERS,
}
