"""Resolve free-text merchant names to business entities."""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill import rules
from tallymill.functions.columns import with_pushdown_barrier
from tallymill.functions.text import strip_and_lower, strip, title_case
from tallymill.merchants.spelling import most_frequent
from tallymill.operators.components import with_component
from tallymill.operators.joins import skew_aware_join
from tallymill.runtime.scratch import materialize

# Keywords that start a payment remark after the merchant name, and optional legal form suffixes.
REMARK_WORDS = ("ref", "inv", "invoice")
LEGAL_FORMS = (
    "ag",
    "bv",
    "co",
    "corp",
    "gmbh",
    "inc",
    "limited",
    "llc",
    "ltd",
    "plc",
    "sa",
)

_REMARK = rf"(?isU)[\s,;]\b(?:{'|'.join(REMARK_WORDS)})[\s.:#].*|(?<=.)[#*]\s?\d.*"
_LEGAL_FORM = rf"(?iU)(?:[\s,]{{1,3}}(?:{'|'.join(LEGAL_FORMS)})\.?){{1,3}}\z"

_MAX_EDIT_DISTANCE = 2

# Number of segments each name is split into for blocking. Two edits affect at most two segments.
_SEGMENTS = 6

# A spelling remains a separate entity unless a similar one is this many times as frequent. Two
# edits within one word often produce another valid word, so they require a much higher ratio.
_DOMINANCE, _DOMINANCE_WITHIN_A_WORD = 3, 10


def resolve_entities(merchants: DataFrame, min_similarity: float = 0.83) -> DataFrame:
    """Return one row per distinct ``merchant`` value, with its resolved business entity.

    Values are first normalized to a lowercase key without remarks, legal forms, whitespace or
    punctuation. A key within two edits of a much more frequent one is then treated as its
    misspelling, and these matches are transitive. An edit is an insertion, deletion, substitution
    or adjacent transposition. Since similar short names are often different businesses,
    ``1 - edits / length`` of the longer key must be at least ``min_similarity``: the default allows
    one edit from 6 characters and two from 12. Only frequency ratios matter, so more data with the
    same distribution gives the same entities.

    ``match_kind`` is ``exact``, ``formatting`` (same key) or ``typo``. Values that identify no
    merchant, such as blanks and the unknown-merchant placeholder, are excluded.
    """
    spellings = materialize(_normalize_spellings(merchants))
    edges = _find_misspelling_edges(spellings, min_similarity)
    members = materialize(with_component(spellings, "key", edges))

    name_counts = members.groupBy("component", "name", "key").agg(
        F.sum("row_count").alias("rows"), F.count("*").alias("texts")
    )
    entities = (
        name_counts.withColumn("entity", F.struct("name", "key"))
        .groupBy("component")
        .agg(
            most_frequent("entity", "rows").alias("entity"),
            F.sum("texts").alias("entity_texts"),
            F.sum("rows").alias("entity_rows"),
        )
    )
    match_kind = (
        F.when(F.col("merchant") == F.col("entity.name"), "exact")
        .when(F.col("key") == F.col("entity.key"), "formatting")
        .otherwise("typo")
    )
    return skew_aware_join(members, materialize(entities), ["component"]).select(
        "merchant",
        "row_count",
        F.col("entity.name").alias("entity_name"),
        match_kind.alias("match_kind"),
        "entity_texts",
        "entity_rows",
    )


def _normalize_spellings(merchants: DataFrame) -> DataFrame:
    def to_match_key(text: Column) -> Column:
        return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", "")

    counts = merchants.groupBy("merchant").agg(F.count("*").alias("row_count"))
    name = title_case(strip(F.regexp_replace(strip("merchant"), _REMARK, "")))
    return (
        materialize(counts)
        .withColumn("name", with_pushdown_barrier(name))
        .withColumn(
            "key",
            with_pushdown_barrier(
                to_match_key(F.regexp_replace("name", _LEGAL_FORM, ""))
            ),
        )
        .withColumn("full_key", to_match_key(F.col("name")))
        .filter(
            (F.col("key") != "")
            & (strip_and_lower("name") != rules.UNKNOWN_MERCHANT.lower())
        )
    )


def _find_misspelling_edges(spellings: DataFrame, min_similarity: float) -> DataFrame:
    """Return an edge from each misspelled key to its most frequent fuzzy match.

    Keys are also compared with their legal form included, since the typo may be in that suffix.
    """
    words = F.split(
        F.lower(F.regexp_replace("name", _LEGAL_FORM, "")), r"[^\p{L}\p{M}\p{N}]+"
    )
    key_stats = spellings.groupBy("key").agg(
        F.sum("row_count").alias("rows"), F.min(words).alias("words")
    )
    variants = spellings.select(
        "key", F.explode(F.array("key", "full_key")).alias("form")
    ).distinct()
    num_partitions = int(
        spellings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    variants = materialize(
        variants.join(key_stats, "key").repartition(num_partitions, "form")
    )

    length_deltas = [
        pair for pair in product(range(-2, 3), repeat=2) if sum(map(abs, pair)) <= 2
    ]
    common = _with_blocking_keys(
        variants.filter(F.col("rows") >= _DOMINANCE), "common", [(0, 0)]
    )
    candidate_pairs = materialize(
        skew_aware_join(
            _with_blocking_keys(variants, "rare", length_deltas),
            materialize(common),
            ["rest"],
        )
        .filter(F.col("common.rows") >= _DOMINANCE * F.col("rare.rows"))
        .filter(F.levenshtein("rare.form", "common.form", 2 * _MAX_EDIT_DISTANCE) >= 0)
        .select("rare", "common")
        .distinct()
    )

    distance = F.col("errors")
    rare = F.col("rare")
    common = F.col("common")
    max_length = F.greatest(F.length(rare["form"]), F.length(common["form"]))
    is_multi_edit_word = (distance > 1) & (
        F.size(F.array_except(common["words"], rare["words"])) == 1
    )
    return (
        candidate_pairs.withColumn(
            "errors",
            with_pushdown_barrier(_edit_distance(rare["form"], common["form"])),
        )
        .filter(
            (distance <= _MAX_EDIT_DISTANCE)
            & (max_length - distance >= min_similarity * max_length)
        )
        .filter(
            ~is_multi_edit_word
            | (common["rows"] >= _DOMINANCE_WITHIN_A_WORD * rare["rows"])
        )
        .groupBy(rare["key"].alias("key"))
        .agg(F.max("common")["key"].alias("corrected"))
    )


def _with_blocking_keys(
    variants: DataFrame, alias: str, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Return each variant as the struct ``alias``, once per blocking key ``rest``.

    Each key hashes the variant with one pair of segments removed. Segment boundaries are those of
    the original spelling, assuming that edits changed the two segments' lengths by one of
    ``length_deltas``. The character after each removed segment is dropped too, to allow for a
    transposition across the boundary.
    """
    edit_patterns = product(combinations(range(_SEGMENTS), 2), length_deltas)
    pattern_structs = ", ".join(
        f"struct({i}, {j}, {delta_i}, {delta_j})"
        for (i, j), (delta_i, delta_j) in edit_patterns
    )

    def build_offset_expr(segment: str) -> str:
        return f"int(letters * ({segment}) div {_SEGMENTS})"

    blocking_key = f"""xxhash64(letters, i, j,
        left(form, {build_offset_expr("i")}),
        substr(form, {build_offset_expr("i + 1")} + grown + 2, {build_offset_expr("j")} - {build_offset_expr("i + 1")} - 1),
        right(form, letters - {build_offset_expr("j + 1")} - 1))"""
    return (
        variants.selectExpr(
            "*", f"inline(array({pattern_structs})) AS (i, j, grown, grown_later)"
        )
        .selectExpr("*", "length(form) - grown - grown_later AS letters")
        .selectExpr(
            f"struct(rows, key, form, words) AS {alias}", f"{blocking_key} AS rest"
        )
    )


def _edit_distance(source: Column, target: Column) -> Column:
    """Compute edit distance, counting a transposition at the first or last mismatch as one edit."""

    def transpose_first_mismatch(text: Column, reference: Column) -> Column:
        char_matches = F.zip_with(
            F.split(text, ""), F.split(reference, ""), lambda a, b: a.eqNullSafe(b)
        )
        position = F.greatest(
            F.array_position(char_matches, False).cast("int"), F.lit(1)
        )
        return F.overlay(
            text, F.reverse(F.substring(text, position, 2)), position, F.lit(2)
        )

    transposed = transpose_first_mismatch(source, target)
    reversed_target = F.reverse(target)
    return F.least(
        F.levenshtein(source, target),
        1 + F.levenshtein(transposed, target),
        1
        + F.levenshtein(
            transpose_first_mismatch(F.reverse(source), reversed_target),
            reversed_target,
        ),
        2
        + F.levenshtein(
            transpose_first_mismatch(F.reverse(transposed), reversed_target),
            reversed_target,
        ),
    )
