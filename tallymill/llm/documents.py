"""Shared helpers to key documents, materialize findings and join them back to the documents.

A document table has an integer ``doc_id`` and a ``text``. Either may be null or non-unique, so
findings use a composite key built from both. Rows that match on both are duplicates and get the
same findings. Other columns are ignored, regardless of their names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import skew_aware_join
from tallymill.runtime.scratch import materialize
from tallymill.runtime.session import overridden

KEY = "doc_key"

# Length of the key prefix that encodes the document id.
ID_BYTES = 9

# Maximum size of the bitmap filter in 64-bit words, regardless of corpus size.
_SIEVE_WORDS = 1 << 20

_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a binary key that sorts by ``doc_id`` (nulls last), then by a hash of the text."""
    unsigned_id = F.col("doc_id").cast("long").bitwiseXOR(F.lit(-(2**63)))
    id_prefix = F.coalesce(
        F.concat(_hex_digits(unsigned_id), F.lit("00")), F.lit("FF" * ID_BYTES)
    )
    return F.unhex(F.concat(id_prefix, _hex_digits(F.xxhash64(text_or_empty())))).alias(
        KEY
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return the key and a ``row`` struct of all input columns, to avoid column name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def join_findings(
    keyed_docs: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to materialized ``findings`` that have at most one row per key.

    Only duplicate rows share a key, so hot key detection is skipped to avoid rescanning the texts.
    """
    return skew_aware_join(keyed_docs, findings, [KEY], how, crowded=lambda: None)


def join_sparse_findings(
    keyed_docs: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Like ``join_findings``, but avoid shuffling most documents when few have findings.

    A broadcast bitmap of the findings' keys (a single-hash Bloom filter) identifies documents that
    cannot match. For left and anti joins, those bypass the shuffle in a separate scan. Falls back
    to ``join_findings`` when there are enough findings to saturate the bitmap.
    """
    if findings.count() > 32 * _SIEVE_WORDS:
        return join_findings(keyed_docs, findings, how)
    key_hash = F.xxhash64(KEY)
    word_index = F.pmod(key_hash, F.lit(_SIEVE_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key_hash, 58)
    )
    bitmap = F.broadcast(
        findings.groupBy(word_index.alias("word")).agg(F.bit_or(bit_mask).alias("bits"))
    )
    is_set = (word_index == F.col("word")) & (F.col("bits").bitwiseAND(bit_mask) != 0)

    joined = join_findings(keyed_docs.join(bitmap, is_set, "left_semi"), findings, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        keyed_docs.join(bitmap, is_set, "left_anti"), allowMissingColumns=True
    )


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and eagerly delete the shuffle files, which can be corpus-sized."""
    with overridden(rows.sparkSession, _DROP_SHUFFLE_FILES):
        return materialize(rows)


def _hex_digits(number: Column) -> Column:
    return F.lpad(F.hex(number), 16, "0")
