"""Classifiers for transaction category, suspicious activity and payment failure.

Each model is trained only on rows before a cut-off date, so its predictions for later rows serve
as an out-of-time evaluation.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill import rules
from tallymill.functions.money import fraction
from tallymill.functions.predicates import has_status, has_values
from tallymill.functions.text import strip_and_lower, normalize_currency_code
from tallymill.learning import features
from tallymill.operators.dedup import first_per_key
from tallymill.operators.joins import fits_broadcast, join_null_safe, skew_aware_join
from tallymill.operators.sieve import split_by_bloom_filter
from tallymill.runtime.scratch import materialize, release, scratch_scope

# The known categories, in the title case used by the warehouse.
CLASSES = tuple(name.title() for name in rules.CATEGORIES)

# Prior standard deviation of the log-odds effect of one merchant, account or other feature level.
_PRIOR_STDDEV = 0.4

# Target encoding is computed out of fold, so a row's own label never leaks into its features.
_FOLDS = 5

# Additive smoothing: the pseudocount for each combination of feature value and class.
_SMOOTHING = 0.1

# Bucket width for discretizing fee rates.
_FEE_RATE_STEP = 0.0002


def predict_categories(fact: DataFrame, cut_off: date) -> DataFrame:
    """Predict a known category and its probability for every row outside the training set.

    Fits Naive Bayes in a single pass on the merchant, amount bucket and fee rate bucket.
    """
    is_training = (
        (F.col("date") < cut_off) & F.col("category").isin(*CLASSES)
    ).eqNullSafe(True)
    class_counts = dict(fact.filter(is_training).groupBy("category").count().collect())
    classes = sorted(class_counts)
    if not classes:
        defaults = {
            "predicted_category": F.lit(CLASSES[0]),
            "confidence": F.lit(1 / len(CLASSES)),
        }
        return fact.withColumns(defaults)

    is_foreign = F.col("currency") != rules.HOME_CURRENCY
    rate_bucket = F.floor(fraction("fee_amount", "amount") / _FEE_RATE_STEP)
    feature_cols = {
        "_merchant": F.col("merchant"),
        "_size": features.amount_bucket(),
        "_tariff": F.struct(is_foreign.alias("is_foreign"), rate_bucket.alias("rate")),
    }
    df = fact.withColumns(feature_cols)
    count_expr = F.array(*(F.count_if(F.col("category") == name) for name in classes))
    count_tables = features.build_count_tables(
        df.filter(is_training), list(feature_cols), count_expr
    )
    cardinality = {feature: table.count() for feature, table in count_tables.items()}

    def class_score(index: int, count: int) -> Column:
        """Return the class count times the smoothed likelihood of each known feature value."""
        likelihoods = (
            (F.col(f"{feature}_counts")[index] + _SMOOTHING)
            / (count + _SMOOTHING * cardinality[feature])
            for feature in feature_cols
        )
        return math.prod(
            (F.coalesce(p, F.lit(1.0)) for p in likelihoods), start=F.lit(count)
        )

    scores = F.array(
        *(class_score(i, class_counts[name]) for i, name in enumerate(classes))
    )
    holdout_df = features.with_count_features(df.filter(~is_training), count_tables)
    best = F.array_max("_weights")
    total = sum(F.col("_weights")[i] for i in range(len(classes)))
    best_position = F.array_position("_weights", best).cast("int")
    return holdout_df.withColumn("_weights", scores).select(
        *fact.columns,
        F.element_at(F.lit(classes), best_position).alias("predicted_category"),
        (best / total).alias("confidence"),
    )


def score_suspicion(fact: DataFrame, reviews: DataFrame, cut_off: date) -> DataFrame:
    """Add the latest non-null ``review_label``, if any, and ``score``, the probability it is 1."""
    latest_first = [F.desc("reviewed_at"), F.desc("review_id")]
    latest_reviews = first_per_key(
        reviews.filter(has_values("suspicious")), order=latest_first
    )
    labels = materialize(
        latest_reviews.selectExpr("transaction_id", "suspicious AS review_label")
    )
    amount = F.col("amount")
    is_near_threshold = (amount / rules.LARGE_AMOUNT >= 0.8) & (
        amount < rules.LARGE_AMOUNT
    )
    label = F.when(F.col("date") < cut_off, F.col("review_label") == 1)
    joined_df = _with_labels(fact, labels)
    flags = [amount % 100 == 0, is_near_threshold]
    return _with_probability(
        joined_df, label, flags, {"_account": F.col("account_id")}, "score"
    )


def predict_failures(raw: DataFrame, cut_off: date) -> DataFrame:
    """Predict each payment's failure probability from its first record.

    ``failed`` holds the final outcome, if known.
    """
    input_cols = ("merchant", "category", "amount", "currency", "source_system")
    failed = F.when(has_status(rules.FAILED), 1).when(has_status(rules.COMPLETED), 0)
    by_transaction = raw.filter(has_values("transaction_id")).groupBy("transaction_id")
    outcomes = by_transaction.agg(
        F.min_by(F.struct("run_date", *input_cols), "ingest_seq").alias("first"),
        F.max_by(failed, "ingest_seq").alias("failed"),
    )
    payments = materialize(outcomes.select("transaction_id", "first.*", "failed"))
    categorical_cols = {"_sender": F.col("source_system")}
    label = F.when(F.col("run_date") < cut_off, F.col("failed") == 1)
    return _with_probability(
        payments, label, [], categorical_cols, "failure_probability"
    )


def _with_labels(fact: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join labels on transaction id, avoiding a shuffle of the unreviewed majority."""
    join_keys = ["transaction_id"]
    if fits_broadcast(labels):
        return join_null_safe(fact, F.broadcast(labels), join_keys, "left")
    candidate_df, unmatched_df = split_by_bloom_filter(fact, labels, join_keys)
    joined_df = materialize(skew_aware_join(candidate_df, labels, join_keys, "left"))
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def _with_probability(
    df: DataFrame,
    label: Column,
    flags: Sequence[Column],
    categorical_cols: Mapping[str, Column],
    output_col: str,
) -> DataFrame:
    """Fit a ridge logistic regression where the boolean ``label`` is not null; score all rows.

    The features are the amount bucket, category, currency, merchant, boolean ``flags`` and
    high-cardinality ``categorical_cols``. The merchant and each of ``categorical_cols`` are
    target-encoded as a single log-odds effect, shrunk towards 0 for rare values.
    """
    categorical_cols = {"_merchant": strip_and_lower("merchant"), **categorical_cols}
    base_cols = {
        "_category": strip_and_lower("category"),
        "_currency": normalize_currency_code(),
        "_label": label,
    }
    train_cols = ["amount", *base_cols, *categorical_cols]
    fold = F.when(
        F.col("_label").isNotNull(), F.pmod(F.xxhash64(*train_cols), F.lit(_FOLDS))
    )
    prepared_df = df.withColumns({**categorical_cols, **base_cols}).withColumn(
        "_fold", fold
    )
    labelled_df = prepared_df.filter("_label IS NOT NULL")
    unlabelled_df = prepared_df.filter("_label IS NULL")
    train_df = materialize(_assign_folds(labelled_df, train_cols))

    def count_payments(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_payments"))), F.lit(0))

    total, positives = train_df.agg(
        count_payments(F.lit(True)), count_payments(F.col("_label"))
    ).first()
    if positives in (0, total):
        return df.withColumn(output_col, F.lit((positives + 1) / (total + 2)))

    # Entry k holds the out-of-fold counts for fold k. The extra last entry covers all folds.
    fold_masks = (F.col("_fold") != k for k in range(_FOLDS + 1))
    count_expr = F.array(
        *(
            F.array(count_payments(m), count_payments(m & F.col("_label")))
            for m in fold_masks
        )
    )
    count_tables = features.build_count_tables(
        train_df, list(categorical_cols), count_expr
    )
    base_rate = positives / total

    def target_encode(feature: str, fold_index: Column | int) -> Column:
        counts = F.col(f"{feature}_counts")[fold_index]
        log_odds = (counts[1] - counts[0] * base_rate) / (
            counts[0] * base_rate * (1 - base_rate) + _PRIOR_STDDEV**-2
        )
        return F.coalesce(log_odds / _PRIOR_STDDEV, F.lit(0.0))

    base_features = [
        *features.encode_amount_ordinal(),
        *features.one_hot(
            F.col("_category"), [category.lower() for category in CLASSES]
        ),
        *features.one_hot(F.col("_currency"), rules.CURRENCIES),
        *map(features.indicator, flags),
    ]
    oof_encodings = [
        target_encode(feature, F.col("_fold").cast("int"))
        for feature in categorical_cols
    ]
    with scratch_scope(df.sparkSession):
        examples = features.with_count_features(train_df, count_tables).select(
            array_to_vector(F.array(*base_features, *oof_encodings)).alias("features"),
            F.col("_label").cast("int").alias("label"),
            "_payments",
        )
        model = LogisticRegression(
            family="binomial",
            weightCol="_payments",
            regParam=1 / (total * _PRIOR_STDDEV**2),
            standardization=False,
            maxIter=50,
            tol=1e-3,
        ).fit(materialize(examples))
    release(train_df)
    weights = model.coefficients.toArray()
    base_log_odds = sum(
        column * weight for column, weight in zip(base_features, weights)
    )

    def score(
        subset_df: DataFrame, tables: dict[str, DataFrame], encodings: list[Column]
    ) -> DataFrame:
        """Score rows, summing the base features before the joins so they shuffle as one value."""
        joined_df = features.with_count_features(
            subset_df.withColumn("_own_odds", base_log_odds), tables
        )
        terms = (
            column * weight
            for column, weight in zip(encodings, weights[len(base_features) :])
        )
        probability = 1 / (1 + F.exp(-model.intercept - sum(terms, F.col("_own_odds"))))
        return joined_df.select(*df.columns, probability.alias(output_col))

    # Unlabelled rows have no fold, so they need one encoding per value instead of per-fold counts.
    encoding_tables = {
        feature: table.select(
            feature, target_encode(feature, _FOLDS).alias(f"{feature}_leaning")
        )
        for feature, table in count_tables.items()
    }
    global_encodings = [
        F.coalesce(f"{feature}_leaning", F.lit(0.0)) for feature in categorical_cols
    ]
    return score(labelled_df, count_tables, oof_encodings).unionByName(
        score(unlabelled_df, encoding_tables, global_encodings)
    )


def _assign_folds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign payments with equal ``columns`` to folds round-robin, with counts in ``_payments``.

    Duplicates of a payment count once, to prevent label leakage between folds.
    """
    counts = df.groupBy(*columns, "_fold").agg(
        F.count_distinct("transaction_id").alias("n")
    )
    fold_offset_expr = f"explode(sequence(0, least(n, {_FOLDS}) - 1)) AS turn"
    return counts.selectExpr("*", fold_offset_expr).selectExpr(
        *columns,
        f"(_fold + turn) % {_FOLDS} AS _fold",
        f"(n - turn - 1) div {_FOLDS} + 1 AS _payments",
    )
