"""DuckDB SQL stating the expected result for the join of each workbook's sheets on its own key."""

from __future__ import annotations

from .sql import zt
from .workbooks_sql import BASE

SHEETS_JOIN_OWN_KEY = f"""
WITH RECURSIVE {BASE},
own AS (SELECT file_path, header[1] AS k, header[2] AS f FROM hdr QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY sheet_idx) = 1),
keyed AS (SELECT file_path, sheet_idx, k, f, coalesce(list_position(header, k), 0) AS kp, coalesce(list_position(header, f), 0) AS fp,
                 row_number() OVER (PARTITION BY file_path ORDER BY sheet_idx) AS place
          FROM hdr JOIN own USING (file_path) WHERE k <> '' AND f <> '' AND k <> f AND list_contains(header, k)),
named AS (SELECT file_path, max(place) AS depth, any_value(k) AS k, any_value(f) AS f,
                 coalesce(list(sheet_name || '_' || f ORDER BY place) FILTER (WHERE place > 1 AND fp > 0), []) AS others
          FROM keyed JOIN workbook_sheets USING (file_path, sheet_idx) GROUP BY file_path),
sides AS (SELECT d.file_path, place, row_idx, {zt('cells[kp]')} AS key, coalesce(cells[kp], '-') AS kc,
                 CASE WHEN fp > 0 THEN [coalesce(cells[fp], '-')] ELSE [] END AS fc
          FROM data d JOIN keyed USING (file_path, sheet_idx) WHERE fp = 0 OR {zt('cells[fp]')} <> ''),
joined(file_path, place, key, row_idxs, cells) AS (
  SELECT file_path, place, key, [row_idx], [kc] || fc FROM sides WHERE place = 1
  UNION ALL
  SELECT j.file_path, s.place, j.key, j.row_idxs || [s.row_idx], j.cells || s.fc
  FROM joined j JOIN sides s ON s.file_path = j.file_path AND s.place = j.place + 1 AND s.key = j.key)
SELECT file_path, row_idxs, [k, f] || others AS names, cells FROM joined JOIN named USING (file_path) WHERE place = depth
"""

EXPECTED_SQL = {"sheets_join_own_key": SHEETS_JOIN_OWN_KEY}
