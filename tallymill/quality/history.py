"""SCD Type 2 history of each transaction's status and amount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.predicates import has_values
from tallymill.functions.text import strip_and_lower
from tallymill.operators import ordered

_KEY = "transaction_id"
_ORDER = ("received_at", "ingest_seq")


def build_status_history(raw: DataFrame) -> DataFrame:
    """Collapse each id's consecutive records with the same status and amount into one version.

    Unchanged records only increment ``row_count``. Records with a null id are excluded.
    """
    state = F.struct(strip_and_lower("status").alias("status"), "amount").alias("state")
    records = raw.filter(has_values(_KEY)).select(_KEY, *_ORDER, state)
    return ordered.apply_per_ordered_group(records, _KEY, _ORDER, _build_versions)


def _build_versions(records: DataFrame) -> DataFrame:
    numbered = ordered.with_measures(
        records,
        [_KEY],
        _ORDER,
        before=ordered.lag(F.struct(*_ORDER, "state")),
        position=ordered.running_count(),
        records=ordered.group_sum(F.lit(1)),
    )
    changes = ordered.with_measures(
        numbered.filter("NOT before.state <=> state"),
        [_KEY],
        _ORDER,
        version_no=ordered.running_count(),
        after=ordered.lead(F.struct("position", "received_at")),
    )
    next_position = F.coalesce("after.position", F.col("records") + 1)
    return changes.select(
        _KEY,
        F.col("version_no").cast("int"),
        "state.*",
        F.col("received_at").alias("valid_from"),
        F.col("after.received_at").alias("valid_to"),
        F.col("after").isNull().alias("is_current"),
        (next_position - F.col("position")).alias("row_count"),
    )
