"""Quality filtering with heuristics and a hashed n-gram log-likelihood ratio (Xie et al., 2023).

Word unigrams, bigrams and suffixes are hashed into a fixed number of buckets. One multinomial over
the buckets is estimated from trusted documents, and one from the whole corpus. A document's score
is the mean log ratio of the two over its n-grams, and it passes if the score meets a threshold.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    when,
)

from lanewise.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    counts_to_segment_ids,
    segment_sums,
)
from lanewise.llm.frames import bounded_sample, column, stored
from lanewise.llm.text import (
    Spans,
    Texts,
    limit_arrow_batch_size,
    map_texts,
    ngram_hashes,
    slices,
)
from lanewise.operators.sizes import repartition_if_small

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_METRICS_SCHEMA = ", ".join(f"{name} long" for name in COUNT_COLUMNS) + ", score double"
# Pseudocount added to each bucket's trusted and expected counts, so rare buckets score near 0.
_SMOOTHING = 10.0


class QualityModel(NamedTuple):
    """Per-bucket log ratios of trusted to raw probability, and the minimum passing score."""

    log_ratios: np.ndarray
    threshold: float


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, buckets: int = 2**18, max_labelled: int = 20_000
) -> QualityModel:
    """Fit the model to documents (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``trusted``).

    The raw multinomial is estimated from every row. From a sample of at most ``max_labelled``
    labelled documents, two thirds of the trusted ones train the trusted multinomial; the rest,
    along with the untrusted ones, are held out to choose the threshold. Null labels are ignored,
    and a document with conflicting labels is treated as untrusted. If there are no trusted
    documents, every score is 0 and passes.
    """
    valid_labels = labels.dropna(subset=["doc_id", "trusted"])
    doc_labels = valid_labels.groupBy("doc_id").agg(
        bool_and("trusted").alias("trusted")
    )
    is_train = col("trusted") & (pmod(F.hash("doc_id"), lit(3)) > 0)
    sample = stored(
        bounded_sample(doc_labels, "doc_id", max_labelled).withColumn(
            "counted", is_train
        )
    )
    texts = repartition_if_small(
        limit_arrow_batch_size(docs).select("doc_id", "text"), "doc_id"
    )
    joined = texts.join(broadcast(sample), "doc_id", "left")

    counts = (
        joined.select("text", expr("counted IS TRUE AS counted"))
        .mapInArrow(
            partial(_count_ngrams, buckets), "bucket long, raw long, trusted long"
        )
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
        .toArrow()
    )
    bucket_ids, raw, trusted = (
        counts[name].to_numpy() for name in ("bucket", "raw", "trusted")
    )
    expected = raw * (trusted.sum() / max(raw.sum(), 1))
    log_ratios = np.zeros(buckets, np.float32)
    log_ratios[bucket_ids] = np.log((trusted + _SMOOTHING) / (expected + _SMOOTHING))

    scored = score_documents(
        joined.where("NOT counted"), QualityModel(log_ratios, -np.inf)
    )
    held_out = (
        scored.groupBy("doc_id", "trusted")
        .agg(F.min(when(col("kept"), col("score"))).alias("score"))
        .toArrow()
        .drop_null()
    )
    scores, is_trusted = (held_out[name].to_numpy() for name in ("score", "trusted"))
    return QualityModel(
        log_ratios, choose_threshold(scores[is_trusted], scores[~is_trusted])
    )


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add quality metrics, computed over the full ``text``, and a ``kept`` flag to every row.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines that contain a word and duplicate an earlier line, and
    ``n_repeat_words`` the words in repeated trigrams. ``base_failed`` flags texts with fewer than
    50 words or with over half of their words repeated. Any other text is kept if its ``score`` is
    at least the threshold.

    Null text is treated as empty: its metrics are 0 and it fails. Rows are scored independently, so
    duplicate rows and null ids are preserved. The new columns replace any with the same names.
    """
    ratios_bc = docs.sparkSession.sparkContext.broadcast(model.log_ratios)
    docs = limit_arrow_batch_size(docs).drop(
        *COUNT_COLUMNS, "score", "base_failed", "kept"
    )
    metrics = map_texts(
        lambda texts: _compute_metrics(texts, ratios_bc.value), "text", _METRICS_SCHEMA
    )
    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        docs.select(
            struct(*map(column, docs.columns)).alias("row"), metrics.alias("measures")
        )
        .select("row.*", "measures.*")
        .withColumn("base_failed", expr(failed_expr))
        .withColumn("kept", ~col("base_failed") & (col("score") >= model.threshold))
    )


def choose_threshold(positives: np.ndarray, negatives: np.ndarray) -> float:
    """Return the score midpoint with the fewest misclassifications, preferring the widest gap.

    If no threshold beats accepting everything, return one far below the positive scores.
    """
    if len(positives) < 2:
        return -np.inf
    positives, negatives, scores = (
        np.sort(positives),
        np.sort(negatives),
        np.unique(np.concatenate([positives, negatives])),
    )
    midpoints = (scores[1:] + scores[:-1]) / 2
    errors = (
        np.searchsorted(positives, midpoints)
        + len(negatives)
        - np.searchsorted(negatives, midpoints)
    )
    if errors.min(initial=len(negatives)) >= len(negatives):
        return float(positives[0] - 3 * (positives[-1] - positives[0]))
    return float(midpoints[np.lexsort((-np.diff(scores), errors))[0]])


def _ngram_buckets(
    texts: Texts, words: Spans, word_hashes: np.ndarray, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the bucket ids and per-text n-gram counts for unigrams, bigrams and suffixes.

    A word's last two bytes capture punctuation and case in any language, even for rare words.
    """
    suffix_hashes = (
        texts.hashes(np.maximum(words.ends - 2, words.starts), words.ends)
        + GOLDEN_GAMMA
    )
    for token_hashes, n in ((word_hashes, 1), (word_hashes, 2), (suffix_hashes, 1)):
        hashes, _ = ngram_hashes(token_hashes, words.bounds, n)
        bucket_ids = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        yield bucket_ids.view(np.int64), np.maximum(words.counts - n + 1, 0)


def _count_ngrams(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    raw, trusted = np.zeros((2, buckets), np.int64)
    for batch in slices(batches):
        texts = Texts.of(batch["text"])
        is_train = batch["counted"].to_numpy(zero_copy_only=False)
        words = texts.words()
        hashes = texts.hashes(words.starts, words.ends)
        for bucket_ids, counts in _ngram_buckets(texts, words, hashes, buckets):
            np.add.at(raw, bucket_ids, 1)
            np.add.at(trusted, bucket_ids[np.repeat(is_train, counts)], 1)
    nonzero = np.flatnonzero(raw)
    yield pa.record_batch(
        {"bucket": nonzero, "raw": raw[nonzero], "trusted": trusted[nonzero]}
    )


def _compute_metrics(texts: Texts, log_ratios: np.ndarray) -> pa.Array:
    words = texts.words()
    hashes = texts.hashes(words.starts, words.ends)
    total, ngram_counts = 0.0, 0
    for bucket_ids, counts in _ngram_buckets(texts, words, hashes, len(log_ratios)):
        total = total + segment_sums(
            log_ratios[bucket_ids], counts_to_offsets(counts), np.float64
        )
        ngram_counts = ngram_counts + counts
    continuation_bytes = _count_per_segment(
        texts.data.view(np.int8) < -64, texts.bounds
    )
    metrics = [
        words.counts,
        segment_sums(words.ends - words.starts, words.bounds) - continuation_bytes,
        _count_per_segment(_IS_SYMBOL.take(texts.data), texts.bounds),
        _count_duplicate_lines(texts, words),
        _count_repeated_words(hashes, words),
        total / np.maximum(ngram_counts, 1),
    ]
    return pa.StructArray.from_arrays(metrics, [*COUNT_COLUMNS, "score"])


def _count_per_segment(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def _salt_hashes_by_text(hashes: np.ndarray, counts: np.ndarray) -> pd.Index:
    """Salt each hash with its text's index, so duplicates are only detected within a text."""
    return pd.Index(
        hashes + counts_to_segment_ids(counts).view(np.uint64) * GOLDEN_GAMMA
    )


def _count_duplicate_lines(texts: Texts, words: Spans) -> np.ndarray:
    lines = texts.lines()
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate = _salt_hashes_by_text(
        texts.hashes(lines.starts, lines.ends), lines.counts
    ).duplicated()
    return _count_per_segment(is_duplicate & has_words, lines.bounds)


def _count_repeated_words(word_hashes: np.ndarray, words: Spans) -> np.ndarray:
    hashes, trigram_starts = ngram_hashes(word_hashes, words.bounds, 3)
    is_repeated = _salt_hashes_by_text(
        hashes, np.maximum(words.counts - 2, 0)
    ).duplicated(keep=False)
    word_mask = np.zeros(len(word_hashes), bool)
    word_mask[trigram_starts[is_repeated, None] + np.arange(3)] = True
    return _count_per_segment(word_mask, words.bounds)
