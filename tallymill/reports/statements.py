"""Account statements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill import schemas
from tallymill.functions.predicates import has_values
from tallymill.operators.joins import skew_aware_join
from tallymill.operators.ordered import with_large_group_measures, running_sum
from tallymill.operators.skew import find_crowded

_ENTRY_KEYS = ("account_id", "date", "transaction_id")
_LINE_SCHEMA = schemas.subset(schemas.FACT, *_ENTRY_KEYS, "amount", "fee_amount")
STATEMENT_SCHEMA = schemas.layout(
    _LINE_SCHEMA,
    running_count=schemas.LONG,
    running_volume=schemas.MONEY_TOTAL,
    running_fees=schemas.MONEY_TOTAL,
)


def build_statement_lines(fact: DataFrame) -> DataFrame:
    """Build statement lines with each account's running count, volume and fees.

    Rows with a null account or date are excluded. Lines are ordered by date, then transaction ID.
    Lines that tie on both form one entry and share the same running totals.
    """
    lines = fact.filter(has_values("account_id", "date")).select(*_LINE_SCHEMA.names)
    order = ["date", F.asc_nulls_last("transaction_id")]
    measures = {
        "running_count": F.lit(1),
        "running_volume": F.col("amount"),
        "running_fees": F.coalesce("fee_amount", F.lit(0)),
    }
    is_skewed = find_crowded(lines, ["account_id"])
    non_skewed = lines if is_skewed is None else lines.filter(~is_skewed)
    running_window = Window.partitionBy("account_id").orderBy(*order)
    statement = non_skewed.withColumns(
        {n: F.sum(v).over(running_window) for n, v in measures.items()}
    )
    if is_skewed is not None:
        skewed_statement = _build_skewed_statement_lines(
            lines.filter(is_skewed), order, measures
        )
        statement = statement.unionByName(skewed_statement)
    return schemas.conform(statement, STATEMENT_SCHEMA)


def _build_skewed_statement_lines(
    lines: DataFrame, order: list, measures: dict[str, Column]
) -> DataFrame:
    """Build statement lines for skewed accounts that are too large for a single task.

    Aggregates by entry, computes running totals over the entries and joins them back to the lines.
    """
    entries = lines.groupBy(*_ENTRY_KEYS).agg(
        *(F.sum(v).alias(n) for n, v in measures.items())
    )
    running_measures = {name: running_sum(name) for name in measures}
    running_totals = with_large_group_measures(
        entries, ["account_id"], order, **running_measures
    )
    return skew_aware_join(lines, running_totals, _ENTRY_KEYS)
