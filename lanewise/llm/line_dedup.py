"""Line-level deduplication: remove blocks of lines that also occur in an earlier document.

Two documents that share a rare line are likely to overlap. Each document is aligned by patience
diff with every earlier document that contains any of its rare lines, and the common blocks are
removed. Among exact duplicates only the first is aligned; each of the rest is one common block.
A frequent line is boilerplate or part of a large duplicate group. It is no evidence for any
particular pair, so it counts as common in every document except the earliest that contains it. So
do blank lines between two frequent lines, and surrounding blank lines that align with that document.

Only line hashes are shuffled until the final step, and the documents containing a frequent line are
never collected into one group.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    btrim,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lanewise.llm.frames import column, deduplicate_by_id, stored, tidy
from lanewise.llm.patience import common_blocks
from lanewise.operators.rows import with_columns_no_pushdown

_DELETIONS_SCHEMA = "doc_id long, line int"


def remove_shared_lines(
    docs: DataFrame, rare_limit: int = 100, min_block_chars: int = 20
) -> DataFrame:
    """Remove from documents (``doc_id``, ``text``) the blocks that also occur under a smaller id.

    Lines are split on line feeds and trimmed before comparison. A line is rare if it occurs in at
    most ``rare_limit`` documents. A common block shorter than ``min_block_chars`` characters is
    treated as coincidental and kept. A line is never removed from the earliest document containing
    it, and repetition within a single document does not trigger removal.

    Returns the input columns with the updated ``text``, plus ``n_removed_lines``, which replaces
    any existing column of that name. Null and empty texts are unchanged, and an exact duplicate
    becomes empty. Texts are never truncated. Rows with a null id are dropped, rows are deduplicated
    by id (see ``deduplicate_by_id``), and empty input gives empty output.
    """
    docs = deduplicate_by_id(docs.drop("n_removed_lines"))
    deletions = shared_lines(docs, rare_limit, min_block_chars)
    deletions_by_doc = deletions.groupBy("doc_id").agg(
        collect_set("line").alias("gone")
    )
    rows = docs.select("doc_id", struct(*map(column, docs.columns)).alias("row"))
    joined = rows.join(deletions_by_doc.hint("shuffle_hash"), "doc_id", "left")
    with_lines = with_columns_no_pushdown(
        joined, lines=when(isnotnull("gone"), split("row.text", "\n"))
    )
    remaining_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), gone), at -> lines[at])"
    )
    text = when(isnull("gone"), col("row.text")).otherwise(
        array_join(remaining_lines, "\n")
    )
    return with_lines.select(
        col("row").withField("text", text).alias("row"),
        zeroifnull(array_size("gone")).cast("long").alias("n_removed_lines"),
    ).select("row.*", "n_removed_lines")


@tidy
def shared_lines(docs: DataFrame, rare_limit: int, min_block_chars: int) -> DataFrame:
    """Return ``doc_id`` and zero-based ``line`` for each line in a common block, once per block."""
    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(" \t\v\f\r")))
    lines = stored(
        docs.select("doc_id", trimmed.alias("lines")).selectExpr(
            "doc_id",
            "transform(lines, line -> xxhash64(line)) AS hashes",
            "transform(lines, line -> length(line)) AS lengths",
        )
    )
    non_blank_hashes = array_remove(array_distinct("hashes"), xxhash64(lit("")))
    has_blanks = array_contains("lengths", 0).alias("has_blanks")
    postings = lines.select(
        "doc_id", has_blanks, explode(non_blank_hashes).alias("hash")
    )
    line_stats = postings.groupBy("hash").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    exact_duplicates = stored(_find_exact_duplicates(lines, min_block_chars))
    shared = postings.join(stored(line_stats.filter("n > 1")), "hash")
    shared = stored(shared.join(exact_duplicates, "doc_id", "left_anti"))
    repeats = shared.filter("doc_id > first")

    is_rare = col("n") <= rare_limit
    # Alignment can only extend a run of frequent lines by the blank lines at its ends, so documents
    # without blank lines need no such pair.
    earliest_pairs = repeats.filter(~is_rare & col("has_blanks")).selectExpr(
        "doc_id", "first AS partner"
    )
    pairs = stored(
        _candidate_pairs(shared.filter(is_rare)).union(earliest_pairs).distinct()
    )
    aligned = (
        pairs.join(
            lines.selectExpr("doc_id AS partner", "hashes AS earlier"), "partner"
        )
        .join(lines, "doc_id")
        .withColumn("ordered", lit(True))
    )
    frequent = (
        repeats.filter(~is_rare)
        .groupBy("doc_id")
        .agg(collect_list("hash").alias("earlier"))
    )
    unaligned = frequent.join(lines, "doc_id").withColumn("ordered", lit(False))
    comparisons = aligned.drop("partner").unionByName(unaligned)
    duplicate_lines = exact_duplicates.selectExpr(
        "doc_id", "explode(sequence(0, n_lines - 1)) AS line"
    )
    return comparisons.mapInArrow(
        partial(_find_deletions, min_block_chars), _DELETIONS_SCHEMA
    ).union(duplicate_lines)


def _find_exact_duplicates(lines: DataFrame, min_chars: int) -> DataFrame:
    """Return ``doc_id`` and ``n_lines`` for each exact duplicate long enough to count as a block."""
    total_chars = expr("aggregate(lengths, 0L, (so_far, length) -> so_far + length)")
    keyed = lines.filter(total_chars >= max(min_chars, 1)).selectExpr(
        "doc_id", "xxhash64(hashes) AS key", "size(hashes) AS n_lines"
    )
    groups = keyed.groupBy("key").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    group_members = keyed.join(stored(groups.filter("n > 1")), "key")
    return group_members.filter("doc_id > first").select("doc_id", "n_lines")


def _candidate_pairs(postings: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with every earlier ``partner`` that contains one of its lines.

    Identical posting lists, which are common among near duplicates, are expanded only once.
    """
    posting_lists = postings.groupBy("hash").agg(
        sort_array(collect_list("doc_id")).alias("ids")
    )
    return (
        posting_lists.select("ids")
        .distinct()
        .select("ids", posexplode("ids").alias("place", "doc_id"))
        .selectExpr("doc_id", "explode(slice(ids, 1, place)) AS partner")
    )


def _find_known_runs(
    known_hashes: list[int], hashes: list[int], lengths: list[int]
) -> list[range]:
    """Return the maximal runs of known lines, in any order, including blank lines between them."""
    known_set = set(known_hashes)
    non_blank_lines = (line for line, length in enumerate(lengths) if length)
    groups = groupby(non_blank_lines, lambda line: hashes[line] in known_set)
    runs = (list(run) for is_known, run in groups if is_known)
    return [range(run[0], run[-1] + 1) for run in runs]


def _find_deletions(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, deleted_lines = [], []
        columns = ("doc_id", "ordered", "earlier", "hashes", "lengths")
        for doc_id, ordered, *list_cells in zip(*(batch[name] for name in columns)):
            earlier_hashes, hashes, lengths = (
                cell.values.to_numpy().tolist() for cell in list_cells
            )
            if ordered.as_py():
                blocks = common_blocks(earlier_hashes, hashes)
            else:
                blocks = _find_known_runs(earlier_hashes, hashes, lengths)
            for block in blocks:
                if sum(lengths[line] for line in block) >= min_chars:
                    ids += [doc_id.as_py()] * len(block)
                    deleted_lines += block
        yield pa.record_batch(
            {"doc_id": pa.array(ids, "int64"), "line": pa.array(deleted_lines, "int32")}
        )
