"""Finding benchmark items inside documents, by SimHash of windows of the items' own sizes.

Texts are compared as bags of word shingles, without case or punctuation. A shingle weighs its
length in characters, since long words say more. The similarity of two bags is the weight that they
share over the weight of their union. All of this is done with built-in functions:

1. A window cannot be similar enough to any item unless enough of its shingles occur in the
   benchmark. That rules out nearly all windows at the cost of one hash per word, and loses nothing.
2. The other windows get a weighted SimHash. Fingerprints within a radius r agree up to r // m bits
   in at least one of m blocks (Norouzi et al., CVPR 2012). Items are indexed under every such
   variant of each block, so a join on blocks finds every item within the radius.
3. The exact similarity decides on those candidates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.documents import (
    KEY,
    join_findings,
    join_sparse_findings,
    document_key,
    pack_rows,
    store,
    text_or_empty,
)
from tallymill.operators.joins import skew_aware_join
from tallymill.runtime.scratch import release

_WORD = r"[\p{L}\p{M}\p{N}]+"

# Up to this many benchmark shingles, three numbers each, are broadcast; more are shuffled.
_BROADCAST_SHINGLES = 4_000_000


@dataclass(frozen=True)
class MatchCriteria:
    """What counts as an occurrence of an item.

    At the similarity 0.8, fingerprints differ in about 10 bits, and in more than 15 for about one
    window in thirty; closer copies are missed far less often, and exact ones never. ``blocks``
    changes only the cost: fewer make a larger index that yields fewer false candidates.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15
    blocks: int = 8

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
            or self.radius < 0
        ):
            raise ValueError("shingle_words, min_similarity or radius is out of range")
        if self.blocks not in (4, 8, 16, 32):
            raise ValueError("blocks must be 4, 8, 16 or 32")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Every row's ``doc_id`` and its ``matches`` with the items (``item_id``, ``text``).

    There is one match for each item found, the most similar first. It gives the ``similarity`` of
    the best window, the earliest of equals, with its ``first_word`` (from 0) and bit ``distance``.
    A document that is shorter than an item is one window. Items with the same words count as one,
    under their smallest id.

    A text that is null or shorter than a shingle matches nothing, on either side, and a long one is
    searched whole. Null ids pass through, and repeated rows get the same matches. No documents give
    no rows, and no items no matches. Other columns are ignored.
    """
    flagged = join_findings(
        docs.select("doc_id", document_key()), _find_matches(docs, benchmark, criteria)
    )
    return flagged.select("doc_id", F.coalesce("matches", F.array()).alias("matches"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """The rows, with all their columns, in which ``flag_contaminated`` finds no item."""
    matches = _find_matches(docs, benchmark, criteria)
    return join_sparse_findings(pack_rows(docs), matches, "left_anti").select("row.*")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """The stored matches of each document that has any."""
    items = store(_prepare_benchmark_items(benchmark, criteria))
    windows = _find_candidate_windows(docs, items, criteria.shingle_words)

    # A passage that many documents share is fingerprinted and verified once.
    passage = ["size", "passage"]
    shingles = _shingles(F.split("passage", " "), criteria.shingle_words)
    distinct = windows.select(*passage).distinct().withColumn("shingles", shingles)
    passages = store(distinct.select(*passage, _fingerprint()))
    candidates = store(_join_within_radius(passages, items, criteria))
    wanted = F.struct("item_id", "shingles", "repeated", "weight").alias("wanted")
    verified = store(
        skew_aware_join(candidates, items.select("item", wanted), ["item"])
        .withColumn("shingles", shingles)
        .select(*passage, "item", "wanted.item_id", "distance", _weighted_jaccard())
    )

    similar = verified.filter(F.col("similarity") >= criteria.min_similarity)
    match = F.struct("item_id", "similarity", "first_word", "distance").alias("match")
    ranked = F.struct((-F.col("similarity")).alias("order"), "first_word", match)
    matches = store(
        skew_aware_join(windows, similar, passage)
        .groupBy(KEY, "item")
        .agg(F.min(ranked).alias("best"))
        .groupBy(KEY)
        .agg(F.sort_array(F.collect_list("best"))["match"].alias("matches"))
    )
    release(items, windows, passages, candidates, verified)
    return matches


def _prepare_benchmark_items(
    benchmark: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """The distinct items, and how many of their shingles a similar window has ``needed``."""
    # A similar window shares at least this weight, which the heaviest shingles reach soonest.
    least_shared = f"{criteria.min_similarity}D * weight - 1e-6"
    needed = f"""aggregate(
        sort_array(transform(shingles, s -> length(s)), false),
        named_struct('taken', 0, 'total', 0L),
        (so_far, next) -> IF(so_far.total >= {least_shared}, so_far,
            named_struct('taken', so_far.taken + 1, 'total', so_far.total + next)),
        so_far -> greatest(so_far.taken, 1))"""
    return (
        benchmark.groupBy(_words().alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .filter(F.size("words") >= criteria.shingle_words)
        .select(
            F.unhex(F.md5(F.array_join("words", " "))).alias("item"),
            "item_id",
            F.sort_array(_shingles(F.col("words"), criteria.shingle_words)).alias(
                "shingles"
            ),
        )
        .selectExpr(
            "*",
            "size(shingles) AS size",
            f"{_weight('shingles')} AS weight",
            "array_distinct(filter(shingles, (s, n) -> s = get(shingles, n + 1))) AS repeated",
        )
        .select("*", F.expr(needed).alias("needed"), _fingerprint())
    )


def _find_candidate_windows(
    docs: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """The stored windows in which enough shingles occur in items of the same size."""
    known = store(
        items.select("size", "needed", F.explode("shingles").alias("shingle"))
        .groupBy(F.xxhash64("shingle").alias("hash"), "size")
        .agg(F.min("needed").alias("needed"))
    )
    places = docs.select(document_key(), _words().alias("words")).select(
        KEY,
        (F.size("words") - (shingle_words - 1)).alias("places"),
        F.posexplode(_word_ngrams(F.col("words"), shingle_words)).alias(
            "place", "shingle"
        ),
    )
    hashed = places.withColumn(
        "hash", F.xxhash64(_join_shingle_words(F.col("shingle"), shingle_words))
    )
    if known.count() <= _BROADCAST_SHINGLES:
        hits = hashed.join(F.broadcast(known), "hash")
    else:
        hits = skew_aware_join(hashed.drop("shingle"), known, ["hash"])

    # Each hit is the first one of the windows that start after the hit before it.
    first_words = """flatten(transform(
        filter(
            transform(hits, (hit, n) -> named_struct(
                'low', greatest(get(hits, n - 1) + 1, get(hits, n + needed - 1) - size + 1, 0),
                'high', IF(n + needed <= size(hits), least(hit, greatest(places - size, 0)), -1))),
            starts -> starts.low <= starts.high),
        starts -> sequence(starts.low, starts.high)))"""
    starts = store(
        hits.groupBy(KEY, "size", "places")
        .agg(
            F.sort_array(F.collect_set("place")).alias("hits"),
            F.min("needed").alias("needed"),
        )
        .selectExpr(KEY, "size", f"explode({first_words}) AS first_word")
        .groupBy(KEY)
        .agg(F.collect_list(F.struct("size", "first_word")).alias("starts"))
    )

    def with_passage(start: Column) -> Column:
        words = F.slice(
            "words", start["first_word"] + 1, start["size"] + (shingle_words - 1)
        )
        return start.withField("passage", F.array_join(words, " "))

    windows = store(
        join_sparse_findings(docs.select(document_key(), "text"), starts, "inner")
        .withColumn("words", _words())
        .select(KEY, F.inline(F.transform("starts", with_passage)))
    )
    release(known, starts)
    return windows


def _join_within_radius(
    passages: DataFrame, items: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Each passage with every item of its size whose fingerprint is within the radius, once."""
    bits = 64 // criteria.blocks
    flips = criteria.radius // criteria.blocks

    def blocks(number: Column) -> Column:
        shifted = (F.shiftright(number, shift) for shift in range(0, 64, bits))
        return F.array(*(part.bitwiseAND(2**bits - 1) for part in shifted))

    by_block = F.posexplode(blocks(F.col("fingerprint"))).alias("block", "value")
    variants = F.lit([mask for mask in range(2**bits) if mask.bit_count() <= flips])
    index = store(
        items.select("item", "size", F.col("fingerprint").alias("indexed"), by_block)
        .withColumn("flipped", F.explode(variants))
        .selectExpr("item", "size", "indexed", "block", "value ^ flipped AS value")
    )
    met = skew_aware_join(
        passages.select("*", by_block), index, ["size", "block", "value"]
    )
    difference = F.col("fingerprint").bitwiseXOR(F.col("indexed"))
    are_close = F.transform(
        blocks(difference), lambda block: F.bit_count(block) <= flips
    )
    return (
        met.withColumn("distance", F.bit_count(difference))
        .filter(F.col("distance") <= criteria.radius)
        .filter(F.array_position(are_close, True) == F.col("block") + 1)
        .select("size", "passage", "item", "distance")
    )


def _words() -> Column:
    # Upper case also unites the letters that lower case would leave apart, such as ß and SS.
    return F.regexp_extract_all(F.upper(text_or_empty()), F.lit(_WORD), 0)


def _word_ngrams(words: Column, length: int) -> Column:
    """A struct of ``length`` consecutive words for each place at which that many are left."""
    places = F.greatest(F.size(words) - (length - 1), F.lit(0))
    return F.arrays_zip(*(F.slice(words, first + 1, places) for first in range(length)))


def _join_shingle_words(shingle: Column, length: int) -> Column:
    return F.concat_ws(" ", *(shingle[str(place)] for place in range(length)))


def _shingles(words: Column, length: int) -> Column:
    return F.transform(
        _word_ngrams(words, length),
        lambda shingle: _join_shingle_words(shingle, length),
    )


def _weight(shingles: str) -> str:
    return f"aggregate({shingles}, 0L, (total, s) -> total + length(s))"


def _fingerprint() -> Column:
    """The bits that are set in the hashes of over half of the weight of ``shingles``."""
    return F.expr("""aggregate(
        transform(shingles, s -> named_struct('hash', xxhash64(s), 'weight', bigint(length(s)))),
        array_repeat(0L, 64),
        (votes, s) -> transform(votes, (vote, bit) ->
            IF(getbit(s.hash, bit) = 1, vote + s.weight, vote - s.weight)),
        votes -> aggregate(reverse(votes), 0L, (bits, vote) -> bits << 1 | IF(vote > 0, 1L, 0L))
    ) AS fingerprint""")


def _weighted_jaccard() -> Column:
    """The weighted Jaccard similarity of the bags ``shingles`` and ``wanted.shingles``."""
    return F.expr(f"""aggregate(
        wanted.repeated,
        {_weight("array_intersect(shingles, wanted.shingles)")},
        (shared, s) -> shared + length(s) * greatest(0, -1 + least(
            size(shingles) - size(array_remove(shingles, s)),
            size(wanted.shingles) - size(array_remove(wanted.shingles, s)))),
        shared -> shared / ({_weight("shingles")} + wanted.weight - shared)
    ) AS similarity""")
