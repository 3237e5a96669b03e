"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file reads the landed tables by their names
(``card_txn_staged``, ``label_fixes``, ``report_requests``) and the
latest-version relation ``f``; ``reference_sql(name)`` prefixes the
definition of ``f``.  The tests run these statements next to the Spark jobs
and compare the results row for row.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Latest version of each transaction among staged rows with a merchant, with
# the merchant name cleaned of its marker.
LATEST_VERSIONS_CTE = """f AS (
  SELECT * EXCLUDE (_v), replace(merchant, 'fraud_', '') AS merchant_name
  FROM (SELECT *, row_number() OVER (PARTITION BY trans_num
                                     ORDER BY arrived_at DESC, src_file DESC, row_id DESC) AS _v
        FROM card_txn_staged WHERE merchant IS NOT NULL)
  WHERE _v = 1)"""


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    body = (_HERE / f"{name}.sql").read_text().strip()
    if body[:4].upper() == "WITH":
        return f"WITH {LATEST_VERSIONS_CTE},\n{body[4:].lstrip()}"
    return f"WITH {LATEST_VERSIONS_CTE}\n{body}"
