"""Queries that run the corpus operators on a data directory and reduce their outputs to digests.

Digests allow comparing two runs or auditing a result without storing a second copy of the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import bpe, quality
from tallymill.llm.chat_template import ChatTemplate
from tallymill.llm.credentials import scan_secrets
from tallymill.llm.crf import ChainField
from tallymill.llm.decontamination import flag_contaminated
from tallymill.llm.license_rules import RULES
from tallymill.llm.licenses import scan_licenses
from tallymill.llm.neighbours import nearest_neighbours
from tallymill.llm.recompression import remove_repeated_passages
from tallymill.llm.reply_trees import format_reply_trees, thread_turns
from tallymill.llm.simhash import group_near_duplicates
from tallymill.llm.suffix_arrays import remove_repeated_bytes
from tallymill.sources.tables import get_table_path

# License phrases that are counted wherever they occur, even inside a longer match.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

# The kinds of secrets that are counted individually.
BASE_SECRETS = ("assign", "access", "hex")

VOCABULARY = "byte_bpe_50k.tiktoken"


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, and the count and positions of base phrases."""
    base_rules = [
        i
        for i, rule in enumerate(RULES)
        if rule.pattern.replace("@", "") in BASE_PHRASES
    ]
    base_matches = F.filter("matches", lambda match: match["rule"].isin(base_rules))

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).cast("long").alias("first_word"),
        F.array_max(base_matches["first_word"]).cast("long").alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(F.concat(base_matches["label"], "detections.label")).alias(
            "labels"
        ),
        "score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)
    return neighbours.withColumnRenamed("distance", "score")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secrets and linked credential parts in each document, omitting their values."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scan_secrets(read(spark, data_dir, "documents"), whole=BASE_SECRETS).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRETS
        ),
        F.sha2(format_spans(filter_spans(*BASE_SECRETS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read(spark, data_dir, "documents"))
    fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    model = quality_model(spark, data_dir)
    return quality.score_documents(read(spark, data_dir, "documents"), model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and most similar item."""
    docs, benchmark = (
        read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "get(matches, 0).item_id AS item_id",
        "coalesce(get(matches, 0).similarity, 0D) AS similarity",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every copy of duplicate substrings of at least 400 bytes, and hash what remains."""
    docs = read(spark, data_dir, "documents")
    return remove_repeated_bytes(docs, min_bytes=400, keep_first=False).select(
        "doc_id",
        "n_bytes",
        _units_removed(),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words found in an earlier document, and hash what remains."""
    normalized_text = F.trim(F.regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    return remove_repeated_passages(
        read(spark, data_dir, "documents"), min_words=50
    ).select(
        "doc_id",
        "n_words",
        _units_removed(),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenize_documents(read(spark, data_dir, "documents")).drop("token_ids")


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet table ``table_name`` from a data directory."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def quality_model(spark: SparkSession, data_dir: str) -> ChainField:
    """Train the line model on a data directory's labels, holding out a quarter of them."""
    train_labels = read(spark, data_dir, "labels").filter(~_is_held_out())
    return quality.train_line_model(read(spark, data_dir, "documents"), train_labels)


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and decoded text."""
    tokenizer = bpe.Tokenizer.from_ranks(VOCABULARY)
    return bpe.round_trip(docs, tokenizer).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss spans parsed back from the output."""
    template = ChatTemplate()
    formatted = F.col("formatted")
    parsed_df = format_reply_trees(
        thread_turns(conversations), template=template
    ).select(
        F.col("tree_id").alias("conv_id"),
        template.read_turns(formatted).alias("turns"),
        F.array_join(template.read_spans(formatted, F.col("loss_spans")), "").alias(
            "loss"
        ),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    turns_sql = r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    return parsed_df.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2(array_join({turns_sql}, ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )


def _is_held_out() -> Column:
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")


def _units_removed() -> Column:
    return F.expr(
        "aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start) AS n_removed"
    )
