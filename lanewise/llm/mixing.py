"""Mix data sources to target weights, in blocks of a fixed number of words.

The documents of each source are concatenated into one stream and split into numbered blocks. Each
output shard samples its slot count per source from a multinomial distribution. A source's n-th slot
is filled with the block at position n of a pseudorandom permutation, which changes every epoch.
Slots are joined to blocks on source and block number, so a hot source does not skew the join.
"""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    expr,
    least,
    struct,
)

from lanewise.llm.arrays import (
    counts_to_offsets,
    mix64,
    pack,
    concat_ranges,
    segment_sums,
)
from lanewise.llm.frames import column, deduplicate_by_id, stored
from lanewise.llm.text import Texts, limit_arrow_batch_size, map_texts, slices
from lanewise.operators.ordering import running_sums

MAX_SOURCES = 100_000

_SLOTS_SCHEMA = (
    "shard long, slot long, source_no long, epoch long, block long, room long"
)


class Mixture(NamedTuple):
    """The per-source targets of a mixture and the document spans sampled to meet them.

    ``documents`` has ``doc_id``, ``source``, ``size``, and the source's ``source_size`` and
    ``target``, in words. Each row of ``pieces`` places ``length`` words of ``doc_id``, starting at
    word ``start``, at ``offset`` in a ``slot`` of a ``shard``, for one ``epoch`` of its source.
    """

    documents: DataFrame
    pieces: DataFrame


class _MixturePlan(NamedTuple):
    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def blocks(self) -> np.ndarray:
        return -(-self.sizes // self.block_words)

    @property
    def quotas(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self.blocks - (-remainder // self.block_words)


def mix_sources(
    docs: DataFrame,
    weight: Callable[[int, str | None], float],
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Sample ``share`` times the words in documents (``doc_id``, ``source``, ``text``) by weight.

    ``weight`` is called with each source's rank (code point order, nulls last) and name. Each
    source contributes its target (see ``compute_capped_targets``) rounded to the nearest word, and
    no word is used more than ``max_epochs`` times. Slots drawn beyond a source's target are left
    unused, and the final shards make up any shortfall. The result is deterministic regardless of
    input partitioning. Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.

    Null is treated as a separate source. A null or wordless text has size 0 and no pieces, and a
    long text spans multiple blocks. Rows with a null id are dropped, rows are deduplicated by id
    (see ``deduplicate_by_id``), other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    docs = limit_arrow_batch_size(
        deduplicate_by_id(docs.select("doc_id", "text", "source"))
    )
    word_count = map_texts(lambda texts: pa.array(texts.words().counts), "text", "long")
    doc_sizes = stored(docs.select("doc_id", "source", word_count.alias("size")))
    source_totals = dict(
        doc_sizes.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    names = sorted(source_totals, key=lambda name: (name is None, name))
    sizes = np.array([source_totals[name] for name in names], np.int64)
    weights = [weight(rank, name) for rank, name in enumerate(names)]
    targets = np.array(
        compute_capped_targets(sizes.tolist(), weights, share, max_epochs), np.float64
    )
    source_columns = {
        "name": pa.array(names, pa.string()),
        "source_no": np.arange(len(names)),
        "source_start": counts_to_offsets(sizes)[:-1],
        "source_size": sizes,
        "target": targets,
    }
    source_lookup = broadcast(spark.createDataFrame(pa.table(source_columns)))
    documents = doc_sizes.join(source_lookup, expr("source <=> name"))

    plan = _MixturePlan(
        sizes, np.rint(targets).astype(np.int64), block_words, shard_blocks, seed
    )
    # Force a sort-merge join: Spark would estimate the size of the slots from the small range of
    # shard ids they are generated from, and broadcast them.
    pieces = (
        _assign_slots(spark, plan)
        .hint("merge")
        .join(_split_into_blocks(documents, block_words), ["source_no", "block"])
        .withColumn("length", least("length", col("room") - col("offset")))
        .filter("length > 0")
        .select("shard", "slot", "offset", "doc_id", "epoch", "start", "length")
    )
    return Mixture(
        documents.select("doc_id", "source", "size", "source_size", "target"), pieces
    )


def materialize_mixture(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return the mixture as rows of ``docs``, one per document and epoch in which it is sampled.

    ``text`` is reduced to the sampled words, each with its trailing whitespace.
    """
    docs = limit_arrow_batch_size(deduplicate_by_id(docs))
    spans = array_sort(collect_list(struct("start", "length"))).alias("spans")
    sampled_spans = stored(pieces.groupBy("doc_id", "epoch").agg(spans))
    rows = docs.select("doc_id", struct(*map(column, docs.columns)).alias("row"))
    excerpt = arrow_udf(_extract_excerpts, "string")("row.text", "spans")
    joined = rows.join(sampled_spans.hint("shuffle_hash"), "doc_id")
    return joined.select(col("row").withField("text", excerpt).alias("row")).select(
        "row.*"
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], share: float, max_epochs: int
) -> list[float]:
    """Allocate ``share`` times the total size by weight, with at most ``max_epochs`` per source.

    The excess from a capped source is redistributed among the others, also by weight.
    """
    if share < 0 or min(weights, default=0) < 0:
        raise ValueError("share and weights must not be negative")
    exact_weights = {i: Fraction(weight) for i, weight in enumerate(weights) if weight}
    targets = [0.0] * len(sizes)
    budget = Fraction(share) * sum(sizes)
    total_weight = sum(exact_weights.values())
    for i in sorted(exact_weights, key=lambda i: sizes[i] / exact_weights[i]):
        target = min(budget * exact_weights[i] / total_weight, max_epochs * sizes[i])
        targets[i], budget, total_weight = (
            float(target),
            budget - target,
            total_weight - exact_weights[i],
        )
    return targets


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by its key.

    Uses a Feistel network with cycle walking, so the permutation is never materialized.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_widths = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        half_width = half_widths[pending]
        mask = (np.uint64(1) << half_width) - np.uint64(1)
        left = values[pending] >> half_width
        right = values[pending] & mask
        key = keys[pending]
        for _ in range(6):
            key = mix64(key + np.uint64(1))
            left, right = right, left ^ (mix64(right ^ key) & mask)
        values[pending] = (left << half_width) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _split_into_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Split documents into the spans that make up each ``block`` of each source's stream."""
    non_empty = documents.filter("size > 0").select(
        "source_no", "source_start", "doc_id", "size"
    )
    return (
        running_sums(non_empty, ["source_no", "doc_id"], {"reached": col("size")})
        .withColumn("first", expr("reached - size - source_start"))
        .withColumn(
            "block",
            expr(
                f"explode(sequence(first div {block_words}, (first + size - 1) div {block_words}))"
            ),
        )
        .withColumn("start", expr(f"greatest(block * {block_words} - first, 0)"))
        .withColumn("offset", expr(f"first + start - block * {block_words}"))
        .withColumn("length", expr(f"least(size - start, {block_words} - offset)"))
        .select("source_no", "block", "offset", "doc_id", "start", "length")
    )


def _assign_slots(spark: SparkSession, plan: _MixturePlan) -> DataFrame:
    """Return each slot of each shard with its assigned block and its word capacity (``room``)."""
    shards = spark.range(int(plan.quotas.sum()) // plan.shard_blocks + 1)
    draws = shards.mapInArrow(
        partial(_draw_slot_counts, plan), "shard long, source_no long, drawn long"
    )
    # Each window partition has at most one row per shard, millions of times smaller than the corpus.
    running_total = F.sum("drawn").over(
        Window.partitionBy("source_no").orderBy("shard")
    )
    with_offsets = draws.withColumn("before", running_total - col("drawn"))
    return with_offsets.groupBy("shard").applyInArrow(
        lambda shard: _fill_slots(plan, shard), _SLOTS_SCHEMA
    )


def _draw_slot_counts(
    plan: _MixturePlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample each shard's slot count per source.

    The final shard requests the full quotas, which ``_fill_slots`` clips to what remains.
    """
    quotas = plan.quotas
    for shard in (
        shard_id for batch in batches for shard_id in batch["id"].to_pylist()
    ):
        slot_counts = quotas
        if shard < quotas.sum() // plan.shard_blocks:
            rng = np.random.default_rng([plan.seed, shard, 0])
            slot_counts = rng.multinomial(plan.shard_blocks, quotas / quotas.sum())
        sources = np.flatnonzero(slot_counts)
        columns = [np.full(len(sources), shard), sources, slot_counts[sources]]
        yield pa.record_batch(columns, ["shard", "source_no", "drawn"])


def _fill_slots(plan: _MixturePlan, draws: pa.Table) -> pa.Table:
    draws = draws.sort_by("source_no")
    shard = draws["shard"][0].as_py()
    sources, drawn, drawn_before = (
        draws[name].to_numpy() for name in ("source_no", "drawn", "before")
    )
    counts = np.clip(plan.quotas[sources] - drawn_before, 0, drawn)
    sources = np.repeat(sources, counts)
    epochs, positions = np.divmod(
        concat_ranges(drawn_before, counts), plan.blocks[sources]
    )

    # Only full blocks are permuted. A trailing partial block stays last in every epoch, so the
    # number of words before any slot can be computed directly.
    n_full_blocks = plan.sizes[sources] // plan.block_words
    is_full = positions < n_full_blocks
    blocks = positions.copy()
    keys = mix64(
        mix64(mix64(sources) + np.uint64(plan.seed)) + epochs.astype(np.uint64)
    )
    blocks[is_full] = permute_indices(
        positions[is_full], n_full_blocks[is_full], keys[is_full]
    )
    remaining_words = (
        plan.wanted[sources]
        - epochs * plan.sizes[sources]
        - positions * plan.block_words
    )

    order = np.random.default_rng([plan.seed, shard, 1]).permutation(len(sources))
    overflow, slots = np.divmod(order, plan.shard_blocks)
    columns = [
        shard + overflow,
        slots,
        sources,
        epochs,
        blocks,
        np.minimum(remaining_words, plan.block_words),
    ]
    return pa.table(columns, ["shard", "slot", "source_no", "epoch", "block", "room"])


def _extract_excerpts(text: pa.Array, spans: pa.Array) -> pa.Array:
    chunks = []
    for batch in slices([pa.record_batch({"text": text, "spans": spans})]):
        texts = Texts.of(batch["text"])
        span_counts = batch["spans"].value_lengths().to_numpy()
        words = texts.words()
        word_offsets = np.append(words.starts, len(texts.data))
        word_offsets[words.bounds] = texts.bounds
        starts, lengths = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        first_words = starts + np.repeat(words.bounds[:-1], span_counts)
        byte_lengths = word_offsets[first_words + lengths] - word_offsets[first_words]
        offsets = counts_to_offsets(
            segment_sums(byte_lengths, counts_to_offsets(span_counts))
        )
        chunks.append(
            pack(
                texts.data[concat_ranges(word_offsets[first_words], byte_lengths)],
                offsets,
            ).view(pa.string())
        )
    return pa.concat_arrays(chunks)
