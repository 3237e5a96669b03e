"""Reading staged transactions, raw CSV lines and files, corrections and report requests."""

from cardrisk.sources.staging import (
    FACT_COLUMNS, LAYOUT_COLUMNS, STAGED_SCHEMA, clean_merchant_name, fact_rows,
    latest_versions, read_label_fixes, read_report_requests, read_staged,
    read_table,
)

__all__ = [
    "FACT_COLUMNS", "LAYOUT_COLUMNS", "STAGED_SCHEMA", "clean_merchant_name",
    "fact_rows", "latest_versions", "read_label_fixes", "read_report_requests",
    "read_staged", "read_table",
]
