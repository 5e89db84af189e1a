"""Graph-based risk analysis of transactions, accounts and merchants."""

from functools import cache, partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.predicates import has_named_merchant, has_values, is_flagged
from tallymill.operators.components import with_component
from tallymill.operators.joins import skew_aware_join
from tallymill.operators.skew import find_crowded
from tallymill.risk.alerts import with_streak_start
from tallymill.runtime.scratch import materialize


def build_cases(fact: DataFrame, max_days_apart: int = 3) -> DataFrame:
    """Group flagged transactions into cases using connected components.

    Transactions are linked if they share an account and are at most ``max_days_apart`` days apart,
    or if they share a merchant and date. Each ID gets an edge to the smallest ID in its linked
    group, which yields the same components with one edge per row instead of one per pair.
    """
    flagged = fact.filter(is_flagged() & has_values("transaction_id"))
    min_id = F.min("transaction_id").alias("anchor")

    account_day_keys = ["account_id", "date"]
    merchant_day_keys = ["merchant", "date"]
    account_days = (
        flagged.filter(has_values(*account_day_keys))
        .groupBy(*account_day_keys)
        .agg(min_id)
    )
    by_account = with_streak_start(
        account_days, ["account_id"], max_days_apart
    ).withColumn(
        "anchor", F.min("anchor").over(Window.partitionBy("account_id", "first_date"))
    )
    merchant_transactions = flagged.filter(has_named_merchant() & has_values("date"))
    by_merchant = merchant_transactions.groupBy(*merchant_day_keys).agg(min_id)

    def build_edges(anchors: DataFrame, keys: list[str]) -> DataFrame:
        return skew_aware_join(flagged, materialize(anchors), keys).select(
            "transaction_id", "anchor"
        )

    edges = build_edges(by_account, account_day_keys).unionByName(
        build_edges(by_merchant, merchant_day_keys)
    )
    nodes = flagged.select("transaction_id").distinct()
    members = materialize(with_component(nodes, "transaction_id", edges))
    cases = members.groupBy("component").agg(
        F.min("transaction_id").alias("case_id"), F.count("*").alias("case_size")
    )
    return skew_aware_join(members, materialize(cases), ["component"]).drop("component")


def propagate_risk(
    fact: DataFrame, reviews: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run personalized PageRank on the account-merchant graph, weighted by transaction count.

    The random walk restarts at seed accounts, those with a payment that any review marked
    suspicious. Scores sum to 1, or are all 0 if there are no seeds.

    A node's score is a weighted sum of the probabilities that a walk from the seeds is at that node
    after 0, 1, ..., ``steps`` steps. The graph is bipartite, so each step needs the edges in only
    one direction. Each step is materialized, so losing an executor recomputes only that step.
    """
    edges = materialize(_build_weighted_edges(fact, reviews))
    endpoints_expr = "stack(2, 'account', account, found, 'merchant', merchant, false) AS (kind, name, found)"
    nodes = materialize(
        edges.selectExpr(endpoints_expr, "weight")
        .groupBy("kind", "name")
        .agg(F.sum("weight").alias("degree"), F.bool_or("found").alias("is_seed"))
    )

    # One DataFrame per step, holding each reached node's probability mass divided by its degree.
    step_probs = [
        nodes.filter("is_seed").selectExpr("kind", "name", "1 / degree AS per_row")
    ]
    src, dst = "account", "merchant"
    skew_detectors = {
        kind: cache(partial(find_crowded, edges, [kind])) for kind in (src, dst)
    }
    for _ in range(steps):
        next_probs = (
            skew_aware_join(
                edges,
                step_probs[-1].withColumnRenamed("name", src),
                [src],
                "left",
                skew_detectors[src],
            )
            .groupBy(F.lit(dst).alias("kind"), F.col(dst).alias("name"))
            .agg(
                (F.sum(F.col("weight") * F.col("per_row")) / F.sum("weight")).alias(
                    "per_row"
                )
            )
        )
        step_probs.append(materialize(next_probs.filter(has_values("per_row"))))
        src, dst = dst, src

    step_weights = [(1 - damping) * damping**step for step in range(steps)] + [
        damping**steps
    ]
    terms = (
        df.withColumn("per_row", F.col("per_row") * w)
        for df, w in zip(step_probs, step_weights)
    )
    terms_by_node = reduce(DataFrame.unionByName, terms).groupBy("kind", "name")
    seed_count = nodes.agg(F.count_if("is_seed")).scalar()
    score = F.try_divide(F.col("per_row") * F.col("degree"), seed_count)
    totals = terms_by_node.agg(F.sum("per_row").alias("per_row"))
    return nodes.join(totals, ["kind", "name"], "left").select(
        F.col("kind").alias("node_kind"),
        F.col("name").alias("node_name"),
        "is_seed",
        F.coalesce(score, F.lit(0.0)).alias("risk_score"),
    )


def _build_weighted_edges(fact: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build account-merchant edges weighted by transaction count.

    ``found`` is true if a review marked any of the edge's transactions suspicious.
    """
    suspicious = (
        reviews.filter("suspicious = 1")
        .select("transaction_id", "suspicious")
        .distinct()
    )
    eligible = fact.filter(has_values("account_id") & has_named_merchant())
    return (
        skew_aware_join(eligible, materialize(suspicious), ["transaction_id"], "left")
        .groupBy(F.col("account_id").alias("account"), "merchant")
        .agg(F.count("*").alias("weight"), (F.count("suspicious") > 0).alias("found"))
    )
