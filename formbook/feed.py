"""Change feed of inserts, updates and deletes, with last-write-wins conflict resolution."""

from pyspark.sql import DataFrame

from formbook.basketball import RECORD_FIELDS
from formbook.operators.nesting import flatten
from formbook.operators.ordering import get_last_rows

# The last version in this order wins. Records from the initial load have nulls in these columns,
# so any update supersedes them.
VERSION_ORDER = ["issued_at", "update_id"]

VERSION_FIELDS = ["record_id", *RECORD_FIELDS, "update_id", "issued_at", "is_delete"]


def updates_to_versions(updates: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten each update into a record version, followed by ``passthrough_cols``."""
    return flatten(updates, {"raw_stats": ""}).selectExpr(
        *VERSION_FIELDS, *passthrough_cols
    )


def records_to_versions(records: DataFrame) -> DataFrame:
    """Convert archive records to the output schema of :func:`updates_to_versions`."""
    return records.selectExpr(
        "record_id",
        *RECORD_FIELDS,
        "bigint(NULL) AS update_id",
        "timestamp(NULL) AS issued_at",
        "false AS is_delete",
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each record's latest version, regardless of duplicate or out-of-order delivery."""
    return get_last_rows(versions, ["record_id"], VERSION_ORDER)


def merge_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge existing and incoming versions, keeping the latest for each record."""
    return get_latest_versions(existing.unionByName(incoming))
