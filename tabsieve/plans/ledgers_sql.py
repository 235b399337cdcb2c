"""DuckDB SQL stating the expected results for the totals over workbook sheets."""

from __future__ import annotations

from .sql import cleaned_list
from .workbooks_sql import BASE, NUM, cleaned_rows

# Cleaned data rows, each with its sheet's column names: blank ones filled in, repeated ones numbered.
NAMED = f"""
{BASE}, {cleaned_rows('ur')},
heads AS (SELECT file_path, sheet_idx, row_idx AS first_row, cells AS head FROM cleaned
          QUALIFY row_number() OVER (PARTITION BY file_path, sheet_idx ORDER BY row_idx) = 1),
places AS (SELECT *, CASE WHEN head[p] = '' THEN 'col_' || p ELSE head[p] END AS n FROM heads, range(1, len(head) + 1) r(p)),
counted AS (SELECT *, row_number() OVER (PARTITION BY file_path, sheet_idx, n ORDER BY p) - 1 AS k FROM places),
names AS (SELECT file_path, sheet_idx, first_row, list(CASE WHEN k > 0 THEN n || '_' || k ELSE n END ORDER BY p) AS names
          FROM counted GROUP BY ALL),
named AS (SELECT c.*, names FROM cleaned c JOIN names USING (file_path, sheet_idx) WHERE row_idx > first_row)
"""


def under(name: str) -> str:
    return f"cells[list_position(names, '{name}')]"


def exact(text: str) -> str:
    """The value of a number text with at most 12 digits before and 4 after the point, else NULL."""
    return (f"CASE WHEN regexp_full_match({text}, {NUM}) AND TRY_CAST({text} AS DECIMAL(38,20)) = TRY_CAST({text} AS DECIMAL(16,4)) "
            f"THEN TRY_CAST({text} AS DECIMAL(16,4)) END")


STORE_MONTH_SALES = f"""
WITH {NAMED},
sales AS (SELECT {under('date')} AS day, {under('store')} AS store, {exact(under('qty'))} AS qty, {exact(under('amount'))} AS amount
          FROM named WHERE list_has_all(names, ['date', 'store', 'qty', 'amount']))
SELECT store, substr(day, 1, 7) AS month, count(*) AS sales, CAST(sum(qty) AS DECIMAL(38,4)) AS qty,
       CAST(sum(amount) AS DECIMAL(38,4)) AS amount
FROM sales WHERE store <> '' AND qty IS NOT NULL AND amount IS NOT NULL
  AND regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(day AS DATE) IS NOT NULL
GROUP BY ALL
"""

LEDGER_MEMBER_TOTALS = f"""
WITH {NAMED}, {cleaned_list('member_lines', 5, 'a')},
members AS (SELECT c0, c1 FROM a WHERE c0 <> '' QUALIFY row_number() OVER (PARTITION BY c0 ORDER BY file_path, line_no) = 1),
entries AS (SELECT {under('member_id')} AS member_id, {exact(under('amount'))} AS amount
            FROM named WHERE list_has_all(names, ['member_id', 'amount']))
SELECT member_id, any_value(c0) IS NOT NULL AS listed, any_value(c1) AS name, count(*) AS entries,
       count(*) FILTER (WHERE amount IS NULL) AS bad_amounts, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4)) AS total
FROM entries LEFT JOIN members ON c0 = member_id WHERE member_id <> '' GROUP BY member_id
"""

EXPECTED_SQL = {
    "store_month_sales": STORE_MONTH_SALES,
    "ledger_member_totals": LEDGER_MEMBER_TOTALS,
}
