"""Unsupervised anomaly detection that scores each payment against its account's baseline."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.learning import features
from tallymill.operators.joins import fits_broadcast, join_null_safe, skew_aware_join
from tallymill.operators.ordered import with_row_number
from tallymill.operators.skew import find_crowded
from tallymill.runtime.scratch import materialize

_SHOWN = (
    "transaction_id",
    "account_id",
    "date",
    "merchant",
    "category",
    "currency",
    "amount",
)

# Prior strength: each account is smoothed with this many pseudo-rows from the global distribution.
_PRIOR_ROWS = 5

# Categorical features other than merchant. "timing" is the day of the week.
_HABITS = ("category", "currency", "timing")
_TRAITS = ("merchant", *_HABITS)

# Number of most frequent merchants to broadcast when the full count table is too large.
_BUSY_MERCHANTS = 100_000

# Variance floor for an account's log amounts, so that a 10% increase is never anomalous.
_MIN_VARIANCE = 0.01


def score_anomalies(fact: DataFrame) -> DataFrame:
    """Return each fact row with its ``anomaly_score``, ``main_reason`` and 1-based rank ``place``.

    The score sums the excess surprisal of the row's amount, merchant, category, currency and
    weekday relative to the account's average. Leave-one-out account statistics keep an outlier
    from influencing its own baseline, and smoothing with a global prior keeps new accounts from
    looking anomalous on every feature. Rows with a null account id are treated as one account.
    """
    rows = fact.select(*_SHOWN, F.dayofweek("date").alias("timing"))
    total_rows, *log_amount_stats = rows.agg(
        F.count("*"), F.avg(_size()), F.var_pop(_size())
    ).first()
    count_tables = features.build_count_tables(rows, _TRAITS, F.count("*"))
    surprisals = {feature: _surprisal(feature, total_rows) for feature in _TRAITS}
    components = {"amount": _amount_surprisal(*log_amount_stats)}
    components |= {
        feature: surprisals[feature] - F.col(f"{feature}_usual") for feature in _TRAITS
    }
    output_cols = [
        *_SHOWN,
        F.struct(*(expr.alias(name) for name, expr in components.items())).alias(
            "parts"
        ),
    ]

    is_skewed = find_crowded(rows, ["account_id"])
    unskewed_df = rows if is_skewed is None else rows.filter(~is_skewed)
    components_df = _with_account_stats_by_window(
        _with_overall_counts(unskewed_df, count_tables), surprisals
    ).select(output_cols)
    if is_skewed is not None:
        skewed_df = materialize(
            _with_overall_counts(rows.filter(is_skewed), count_tables)
        )
        components_df = components_df.unionByName(
            _with_account_stats_by_join(skewed_df, surprisals).select(output_cols)
        )
    return _rank_by_score(materialize(components_df), list(components))


def _rank_by_score(rows: DataFrame, names: list[str]) -> DataFrame:
    """Sum the score components in ``parts``, identify the largest and rank rows by the sum.

    Components with a standard deviation above one nat are scaled to unit variance. Otherwise the
    high-cardinality merchant feature would dominate the score.
    """
    stddevs = rows.agg(*(F.stddev_pop(f"parts.{name}") for name in names)).first()
    components = {
        n: F.col(f"parts.{n}") / max(stddev or 0, 1)
        for n, stddev in zip(names, stddevs)
    }
    reasons = (
        F.struct(components[name].alias("part"), F.lit(name).alias("name"))
        for name in names
    )
    scored_df = rows.select(
        *_SHOWN,
        F.round(sum(components.values()), 6).alias("anomaly_score"),
        F.greatest(*reasons)["name"].alias("main_reason"),
    )
    return with_row_number(scored_df, [F.desc("anomaly_score"), *_SHOWN], "place")


def _with_overall_counts(
    rows: DataFrame, count_tables: dict[str, DataFrame]
) -> DataFrame:
    """Add ``<feature>_counts``, the frequency of the row's value across all accounts."""
    merchant_counts = count_tables["merchant"]
    join_keys = ["merchant"]
    rows = features.with_count_features(
        rows, {feature: count_tables[feature] for feature in _HABITS}
    )
    if fits_broadcast(merchant_counts):
        return join_null_safe(rows, F.broadcast(merchant_counts), join_keys)
    top_merchants = merchant_counts.orderBy(
        F.desc("merchant_counts"), "merchant"
    ).limit(_BUSY_MERCHANTS)
    broadcast_counts = F.broadcast(materialize(top_merchants))
    long_tail_df = skew_aware_join(
        join_null_safe(rows, broadcast_counts, join_keys, "left_anti"),
        merchant_counts,
        join_keys,
    )
    return join_null_safe(rows, broadcast_counts, join_keys).unionByName(long_tail_df)


def _with_account_stats_by_window(
    rows: DataFrame, surprisals: dict[str, Column]
) -> DataFrame:
    """Add per-account log-amount moments, value counts and mean surprisals.

    Counts are in ``<feature>_rows``, means in ``<feature>_usual``. All windows share one shuffle.
    """
    rows = rows.repartition("account_id")
    account_window = Window.partitionBy("account_id")
    for feature in _TRAITS:
        value_window = Window.partitionBy("account_id", feature).orderBy(feature)
        unbounded_window = value_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        count = F.count("*").over(unbounded_window)
        row_number = F.row_number().over(value_window)
        rows = rows.withColumns(
            {f"{feature}_rows": count, f"{feature}_turn": row_number}
        )
    rows = rows.withColumns(
        {
            name: expr.over(account_window)
            for name, expr in _log_amount_moments().items()
        }
    )

    def mean_surprisal(feature: str) -> Column:
        # Summing one term per distinct value accumulates less rounding error than one per row.
        term = F.when(
            F.col(f"{feature}_turn") == 1,
            surprisals[feature] * F.col(f"{feature}_rows"),
        )
        return F.sum(term).over(account_window) / F.col("account_rows")

    return rows.withColumns(
        {f"{feature}_usual": mean_surprisal(feature) for feature in _TRAITS}
    )


def _with_account_stats_by_join(
    rows: DataFrame, surprisals: dict[str, Column]
) -> DataFrame:
    """Add the same statistics as ``_with_account_stats_by_window`` using joins.

    Used for skewed accounts that are too large for one task. ``rows`` should be materialized.
    """

    def join_aggregates(
        left: DataFrame, source: DataFrame, keys: list[str], aggs: dict
    ) -> DataFrame:
        agg_df = source.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggs.items())
        )
        return skew_aware_join(
            left, materialize(agg_df), keys, crowded=partial(find_crowded, rows, keys)
        )

    stats_df = join_aggregates(rows, rows, ["account_id"], _log_amount_moments())
    for feature in _TRAITS:
        stats_df = join_aggregates(
            stats_df, rows, ["account_id", feature], {f"{feature}_rows": F.count("*")}
        )
    mean_surprisals = {
        f"{feature}_usual": F.avg(surprisals[feature]) for feature in _TRAITS
    }
    return join_aggregates(stats_df, stats_df, ["account_id"], mean_surprisals)


def _size() -> Column:
    return F.log1p(F.abs("amount"))


def _log_amount_moments() -> dict[str, Column]:
    return {
        "account_rows": F.count("*"),
        "account_sizes": F.sum(_size()),
        "account_squares": F.sum(_size() * _size()),
    }


def _surprisal(feature: str, total_rows: int) -> Column:
    """Return the value's smoothed, leave-one-out negative log probability within its account."""
    prior_prob = F.col(f"{feature}_counts") / total_rows
    smoothed_count = F.col(f"{feature}_rows") - 1 + _PRIOR_ROWS * prior_prob
    return -F.log(smoothed_count / (F.col("account_rows") - 1 + _PRIOR_ROWS))


def _amount_surprisal(prior_mean: float | None, prior_variance: float | None) -> Column:
    """Return the log amount's excess surprisal under a Gaussian fit to the account's other rows."""
    log_amount = _size()
    prior_mean = prior_mean or 0
    prior_variance = prior_variance or 0
    smoothed_count = F.col("account_rows") - 1 + _PRIOR_ROWS
    mean = (
        F.col("account_sizes") - log_amount + _PRIOR_ROWS * prior_mean
    ) / smoothed_count
    second_moment = (
        F.col("account_squares")
        - log_amount * log_amount
        + _PRIOR_ROWS * (prior_variance + prior_mean**2)
    ) / smoothed_count
    variance = F.greatest(second_moment - mean * mean, F.lit(_MIN_VARIANCE))
    return ((log_amount - mean) ** 2 / variance - 1) / 2
