"""Convert reply trees into formatted conversations, one per selected branch.

Ancestors are resolved by pointer jumping: each self-join doubles the distance covered towards the
root, so a path of n messages takes about log n joins. These joins carry only ids and sums. The
leaves are then ranked, the selected paths are expanded from the same ancestor tables, and the text
is joined in last. Each tree takes part in only as many joins as its own depth requires, so a few
deep trees add no cost for the others.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.chat_template import ChatTemplate
from tallymill.llm.documents import store, text_or_empty
from tallymill.operators.joins import join_null_safe, skew_aware_join

_MESSAGE_KEYS = ["tree_id", "message_id"]
_BRANCH_KEYS = ["tree_id", "branch", "leaf_id", "score"]


def format_reply_trees(
    messages: DataFrame,
    branches: int = 1,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree as conversations.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    Paths are ranked by highest mean score, then greatest length, then smallest leaf id. Returns
    ``tree_id``, ``branch`` (the 1-based rank), ``leaf_id``, ``score``, the ``formatted``
    conversation and its loss mask ``loss_spans``: the UTF-8 offsets (end exclusive) of the texts of
    ``trained_role``.

    A null role or text is treated as empty and a null or NaN score as 0. Null is a valid tree id. A
    message is a root if its parent is null or missing. Messages with a null id, or whose ancestors
    lead into a cycle, are excluded. Rows for the same message are deduplicated by highest score,
    with ties broken deterministically. Empty input returns no rows, and extra columns are ignored.
    Each conversation is stored as a single value, so it must stay below 2 GB.
    """
    role = F.coalesce("role", F.lit(""))
    messages = messages.filter(F.col("message_id").isNotNull()).select(
        *_MESSAGE_KEYS,
        F.col("parent_id").alias("ancestor"),
        F.nanvl(
            F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
        ).alias("total"),
        template.heading(role).alias("heading"),
        template.escape(text_or_empty()).alias("body"),
        (role == trained_role).alias("is_trained"),
        F.xxhash64(role, text_or_empty()).alias("version"),
    )
    best_row = F.max(F.struct("total", "ancestor", "version")).alias("best")
    nodes = store(
        messages.groupBy(*_MESSAGE_KEYS).agg(best_row).select(*_MESSAGE_KEYS, "best.*")
    )
    ancestor_tables = _build_ancestor_tables(nodes)
    paths = _expand_paths(
        store(_select_best_leaves(nodes, ancestor_tables, branches)), ancestor_tables
    )
    paths = join_null_safe(
        paths, nodes.select(*_MESSAGE_KEYS, "version"), _MESSAGE_KEYS
    )
    texts = messages.drop("ancestor", "total")
    return _format_branches(
        join_null_safe(paths, texts, [*_MESSAGE_KEYS, "version"]), template
    )


def thread_turns(conversations: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into single-branch reply trees.

    Each row, including duplicates, becomes a reply to the previous one. Rows are ordered by turn,
    then role, then text, with nulls last.
    """
    sort_cols = (F.asc_nulls_last(name) for name in ("turn", "role", "text"))
    position = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_cols))
    return store(
        conversations.select(
            F.col("conv_id").alias("tree_id"),
            position.alias("message_id"),
            F.when(position > 1, position - 1).alias("parent_id"),
            "role",
            "text",
            F.lit(0.0).alias("score"),
        )
    )


def _build_ancestor_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build the ancestor tables, where table k maps each message to its 2^k-th ``ancestor``.

    ``length`` and ``total`` are the message count and score sum of the path below that ancestor.
    Once the ancestor is null, they cover the full path from the root, and later tables omit the
    message.
    """
    ancestor_tables = [
        nodes.select(
            *_MESSAGE_KEYS, "ancestor", F.lit(1).cast("long").alias("length"), "total"
        )
    ]
    targets, previous_count = ancestor_tables[0], None
    while True:
        unresolved = ancestor_tables[-1].filter("ancestor IS NOT NULL")
        unresolved_count = unresolved.count()
        # If no message reaches its root in an iteration, only cycles remain.
        if unresolved_count in (0, previous_count):
            return ancestor_tables
        previous_count = unresolved_count
        target = F.struct("message_id", "ancestor", "length", "total").alias("above")
        ancestor_lookup = targets.select(
            "tree_id", F.col("message_id").alias("ancestor"), target
        )
        next_level = store(
            skew_aware_join(
                unresolved, ancestor_lookup, ["tree_id", "ancestor"], "left"
            ).selectExpr(
                *_MESSAGE_KEYS,
                "above.ancestor",
                "length + coalesce(above.length, 0) AS length",
                "total + coalesce(above.total, 0) AS total",
                "IF(above.ancestor IS NULL, above, NULL) AS rooted",
            )
        )
        ancestor_tables.append(next_level.drop("rooted"))
        # A longer jump ends where a shorter one did, so no other resolved message is needed again.
        resolved_targets = (
            next_level.filter("rooted IS NOT NULL")
            .select("tree_id", "rooted.*")
            .distinct()
        )
        targets = ancestor_tables[-1].unionByName(resolved_targets)


def _select_best_leaves(
    nodes: DataFrame, ancestor_tables: list[DataFrame], branches: int
) -> DataFrame:
    resolved = reduce(DataFrame.unionByName, ancestor_tables).filter("ancestor IS NULL")
    parents = nodes.selectExpr("tree_id", "ancestor AS message_id").distinct()
    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc("score"), F.desc("length"), "message_id"
    )
    return (
        join_null_safe(resolved, parents, _MESSAGE_KEYS, "left_anti")
        .withColumns(
            {"score": F.col("total") / F.col("length"), "leaf_id": F.col("message_id")}
        )
        .withColumn("branch", F.row_number().over(rank_window))
        .filter(F.col("branch") <= branches)
        .select(*_BRANCH_KEYS, "length")
    )


def _expand_paths(leaves: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Return one row per message on each leaf's path, with its ``height`` above the leaf."""

    def seed_paths(num_doublings: int) -> DataFrame:
        level_leaves = leaves.filter(
            F.col("length").between(2**num_doublings // 2 + 1, 2**num_doublings)
        )
        return level_leaves.selectExpr(
            *_BRANCH_KEYS, "leaf_id AS message_id", "0L AS height"
        )

    paths = seed_paths(len(ancestor_tables) - 1)
    for level in reversed(range(len(ancestor_tables) - 1)):
        ancestors = (
            ancestor_tables[level]
            .filter("ancestor IS NOT NULL")
            .select(*_MESSAGE_KEYS, "ancestor")
        )
        stack_expr = f"stack(2, message_id, height, ancestor, height + {2**level})"
        paths = (
            join_null_safe(paths, ancestors, _MESSAGE_KEYS, "left")
            .selectExpr(*_BRANCH_KEYS, f"{stack_expr} AS (message_id, height)")
            .filter("message_id IS NOT NULL")
            .unionByName(seed_paths(level))
        )
    return paths


def _format_branches(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    branch_window = Window.partitionBy("tree_id", "branch").orderBy(F.desc("height"))
    is_duplicate = F.lag("height").over(branch_window).eqNullSafe(F.col("height"))
    turn = F.concat("heading", "body", F.lit(template.turn_end))
    body_end = F.sum(F.octet_length(turn)).over(branch_window) - len(
        template.turn_end.encode()
    )
    span = F.struct((F.col("end") - F.octet_length("body")).alias("start"), "end")
    ordered_turns = F.sort_array(
        F.collect_list(F.struct("height", turn.alias("turn"))), asc=False
    )
    return (
        turns.withColumn("is_repeated_row", is_duplicate)
        .filter(~F.col("is_repeated_row"))
        .withColumn("end", body_end.cast("int"))
        .groupBy(*_BRANCH_KEYS)
        .agg(
            F.array_join(ordered_turns["turn"], "").alias("formatted"),
            F.sort_array(F.collect_list(F.when(F.col("is_trained"), span))).alias(
                "loss_spans"
            ),
        )
    )
