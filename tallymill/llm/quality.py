"""Document quality scoring, based on the expected fraction of a text that is in good lines.

A conditional random field (CRF) labels each line good or bad using surface features of that line
and its two neighbours. Scores depend only on the text and use no vocabulary, so one model works
across many languages.
"""

import string
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.arrays import start_offsets, batch_by_size
from tallymill.llm.crf import ChainField
from tallymill.llm.documents import KEY, document_key, store, text_or_empty
from tallymill.runtime.scratch import release

THRESHOLD = 0.7

# Character classes whose frequencies are line features. The rest are lowercase or non-ASCII letters.
_SENTENCE_MARKS = ".,;:'\"()?-"
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_MARKS,
    [char for char in string.punctuation if char not in _SENTENCE_MARKS],
    " \t",
)
_BYTE_TO_CHAR_CLASS = np.zeros(256, np.uint8)
for _number, _members in enumerate(_CHAR_CLASSES, start=1):
    _BYTE_TO_CHAR_CLASS[[ord(char) for char in _members]] = _number

# Labels are per document. Training concatenates the documents and splits them into chains of this
# many lines, so that the CRF also sees transitions between good and bad lines.
_TRAINING_CHAIN_LENGTH = 32

# Prior log-odds that a line is good, before any labels are seen.
_BENEFIT_OF_DOUBT = 2.0

_BATCH_BYTES = 1 << 20


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_lines: int = 100_000,
    penalty: float = 0.1,
) -> ChainField:
    """Fit the CRF to documents whose ``doc_id`` has a ``quality`` of 1 or 0 in ``labels``.

    Training uses a deterministic random sample of at most ``max_documents`` whole documents and
    ``max_lines`` lines, excluding documents longer than a tenth of ``max_lines``. Their features,
    not their texts, are collected to the driver. Null ids, null labels, ids with conflicting labels
    and empty texts are dropped, and duplicate rows count once. With no training data, the model
    classifies every text as good.
    """
    sample_key = F.xxhash64("doc_id").alias("draw")
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter("label IN (0, 1)")
        .select("doc_id", "label", sample_key)
        .orderBy("draw")
        .limit(max_documents)
    )
    line_count = F.regexp_count("text", F.lit("\n")) + 1
    labelled_docs = store(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter((F.col("text") != "") & (line_count <= max_lines // 10))
        .distinct()
        .select("draw", document_key(), line_count.alias("lines"), "text", "label")
    )
    # Select the sample using only keys and line counts, to avoid shuffling its texts into one task.
    selected_keys = (
        labelled_docs.select("draw", KEY, "lines")
        .orderBy("draw", KEY)
        .limit(max_documents)
        .select(KEY, F.sum("lines").over(Window.orderBy("draw", KEY)).alias("so_far"))
        .filter(F.col("so_far") <= max_lines)
    )

    @F.arrow_udf("binary")
    def featurize(texts: pa.Array) -> pa.Array:
        matrices = (extract_line_features([text.as_py()])[0] for text in texts)
        return pa.array(
            [matrix.astype(np.float32).tobytes() for matrix in matrices], pa.binary()
        )

    features_col = featurize(F.col("text").cast("binary")).alias("features")
    sample = labelled_docs.join(F.broadcast(selected_keys), KEY, "left_semi")
    sample = sorted(
        sample.select("draw", KEY, "lines", "label", features_col).collect()
    )
    release(labelled_docs)

    weights = np.zeros(extract_line_features([b""])[0].shape[1])
    weights[0] = _BENEFIT_OF_DOUBT
    prior = ChainField(weights, switch_cost=0.0)
    if not sample:
        return prior
    features = np.frombuffer(b"".join(row.features for row in sample), np.float32)
    targets = np.repeat([row.label for row in sample], [row.lines for row in sample])
    chain_lengths = np.bincount(np.arange(len(targets)) // _TRAINING_CHAIN_LENGTH)
    return prior.fitted(
        features.reshape(len(targets), -1).astype(float),
        targets,
        chain_lengths,
        penalty,
    )


def score_documents(docs: DataFrame, model: ChainField) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the underlying ``line_scores`` for each row.

    The score is the mean probability that a line is good, weighted by line length in bytes. It is 0
    for text that is null, empty or only line breaks. Even a long text is scored as a single chain.
    Null ids and duplicate rows pass through. Empty input returns no rows, and other columns are
    ignored. No shuffle is required.
    """
    return docs.select("doc_id", _predict_quality(model).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_low_quality(
    docs: DataFrame, model: ChainField, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose ``score_documents`` score is at least ``threshold``, with all columns."""
    return docs.filter(_predict_quality(model)["score"] >= threshold)


def extract_line_features(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and length of every line in ``texts``, and each text's line count.

    Each feature vector concatenates the features of the current, previous and next lines. Each
    group starts with a bias term of 1, and is all zeros if that neighbour does not exist.
    """
    line_counts = np.array([text.count(b"\n") + 1 for text in texts])
    word_stats = np.array(
        [stats for text in texts for stats in _compute_word_stats(text)], float
    )
    lengths, n_words, n_distinct, n_adjacent_repeats, is_duplicate, is_sentence = (
        word_stats.T
    )
    n_lines = len(lengths)
    safe_n_words = np.maximum(n_words, 1)

    classes = _BYTE_TO_CHAR_CLASS[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    bins = (
        np.repeat(
            np.arange(n_lines) * (len(_CHAR_CLASSES) + 1), lengths.astype(int) + 1
        )
        + classes
    )
    class_counts = np.bincount(
        bins, minlength=n_lines * (len(_CHAR_CLASSES) + 1)
    ).reshape(n_lines, -1)[:, 1:]
    features = np.column_stack(
        (
            np.ones(n_lines),
            class_counts / np.maximum(lengths, 1)[:, None],
            np.minimum(class_counts / safe_n_words[:, None], 1),
            np.log1p(lengths) / 5,
            np.log1p(lengths / safe_n_words) / 2,
            (n_words - n_distinct) / safe_n_words,
            n_adjacent_repeats / safe_n_words,
            n_words == 0,
            is_duplicate,
            is_sentence,
        )
    )
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    prev_features[start_offsets(line_counts)] = next_features[
        np.cumsum(line_counts) - 1
    ] = 0
    return np.hstack((features, prev_features, next_features)), lengths, line_counts


def _compute_word_stats(text: bytes):
    """Yield a tuple of statistics for each line.

    It holds the counts of bytes, words, distinct words and adjacent repeated words, then whether
    the line duplicates an earlier one and whether it ends a sentence.
    """
    seen = set()
    for line in text.split(b"\n"):
        words = line.split()
        n_adjacent_repeats = sum(map(eq, words, words[1:]))
        is_sentence = line.rstrip().endswith((b".", b"?", b'"'))
        yield len(line), len(words), len(
            set(words)
        ), n_adjacent_repeats, line in seen, is_sentence
        if words:
            seen.add(line)


def _predict_quality(model: ChainField) -> Column:
    @F.arrow_udf("score double, line_scores array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        results = []
        for batch in batch_by_size((text.as_py() for text in texts), len, _BATCH_BYTES):
            features, lengths, line_counts = extract_line_features(batch)
            probs = model.marginals(features, line_counts)
            starts = start_offsets(line_counts)
            total_bytes = np.maximum(np.add.reduceat(lengths, starts), 1)
            scores = np.add.reduceat(probs * lengths, starts) / total_bytes
            line_scores = pa.ListArray.from_arrays(
                np.append(starts, len(probs)).astype(np.int32), probs
            )
            results.append(
                pa.StructArray.from_arrays(
                    [scores, line_scores], ["score", "line_scores"]
                )
            )
        return pa.concat_arrays(results)

    return score_texts(text_or_empty().cast("binary"))
