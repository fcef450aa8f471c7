"""An exact n-gram Jaccard self-join with adaptive prefix filtering (Wang, Li and Feng, 2012).

Each shingle set is sorted by ascending document frequency. If two sets must overlap in ``o``
shingles, their prefixes of ``size - o + m`` shingles share at least ``m``. An inverted index of the
minimal prefixes generates candidate pairs, and only those with ``m`` matches in the extended
prefixes are verified. A longer prefix costs more per candidate but leaves fewer to verify, so each
document picks the ``m`` with the lowest estimated cost.

Duplicate groups are never expanded into all pairs. Identical sets are joined through one
representative. Near duplicates are first compared with the leader (the most typical document) of
each prefix shingle, which connects most of a group. A second pass then checks all remaining
candidate pairs across different groups.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    expr,
    first,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from lanewise.llm.arrays import (
    counts_to_offsets,
    find_runs,
    concat_ranges,
    segment_sums,
    unpack,
)
from lanewise.llm.components import connected_components
from lanewise.llm.frames import deduplicate_by_id, stored, tidy
from lanewise.llm.shingles import find_shared_shingles

_SETS_SCHEMA = (
    "doc_id long, size long, n_own long, matches long, typicality double, "
    "prefix array<long>, shared array<long>"
)


@tidy
def jaccard_components(
    docs: DataFrame, width: int = 5, percent: int = 80, max_matches: int = 6
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) by the Jaccard similarity of their shingle sets.

    A document's shingles are its distinct n-grams of ``width`` words, ASCII-lowercased and compared
    by 64-bit hash. Two documents are linked if their intersection is at least ``percent`` percent
    of their union. ``max_matches`` limits prefix extension and does not affect the result.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected
    component. A text shorter than ``width`` words is a single shingle. A null or wordless text has
    no shingles and no links. Texts are never truncated. Rows with a null id are dropped, rows are
    deduplicated by id (see ``deduplicate_by_id``), other columns are ignored, and empty input gives
    empty output.
    """
    if width < 1 or max_matches < 1 or not 0 < percent <= 100:
        raise ValueError(
            "width and max_matches must be positive, and percent within 1 to 100"
        )
    sizes, entries = find_shared_shingles(
        deduplicate_by_id(docs.select("doc_id", "text")), width
    )
    sets = stored(
        sizes.groupBy("bucket")
        .cogroup(entries.groupBy("bucket"))
        .applyInArrow(
            lambda left, right: _build_ordered_sets(left, right, percent, max_matches),
            _SETS_SCHEMA,
        )
        .withColumn("content", _content_key())
    )
    set_columns = ("size", "n_own", "matches", "typicality", "prefix")
    distinct_sets = stored(
        sets.groupBy("content").agg(
            F.min("doc_id").alias("doc_id"),
            *(first(name).alias(name) for name in set_columns),
        )
    )

    singletons = distinct_sets.withColumn("group", col("doc_id"))
    leader_edges = _verify_candidates(_leader_pairs(singletons, percent), sets)
    initial_groups = stored(_merge_groups(singletons, leader_edges))
    cross_group_edges = _verify_candidates(
        _cross_group_pairs(initial_groups, percent), sets
    )
    groups = stored(
        _merge_groups(initial_groups.select("content", "group"), cross_group_edges)
    )

    members = stored(
        sets.select("doc_id", "content").join(groups, "content").drop("content")
    )
    return sizes.join(members, "doc_id", "left").selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(group, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each component found by ``jaccard_components``."""
    components = jaccard_components(docs, width, percent)
    duplicate_ids = (
        components.filter("doc_id != component_id")
        .select("doc_id")
        .hint("shuffle_hash")
    )
    return deduplicate_by_id(docs).join(duplicate_ids, "doc_id", "left_anti")


def choose_required_matches(
    doc_freqs: np.ndarray,
    offsets: np.ndarray,
    base_lengths: np.ndarray,
    max_matches: int,
) -> np.ndarray:
    """Return the number of required prefix matches that minimizes each document's estimated cost.

    ``doc_freqs`` holds the document frequencies of each document's shared shingles, rarest first;
    the first ``base_lengths`` of them are in its minimal prefix. The other documents with those
    shingles are its candidates, and each extra prefix shingle costs one comparison per candidate.
    A candidate that passes the filter accounts for ``m`` postings in the extended prefix, which
    bounds how many can pass; each of those costs a full set comparison.
    """
    cum_postings = np.concatenate([[0], np.cumsum(doc_freqs - 1, dtype=np.float64)])
    starts = offsets[:-1, None]
    ends = offsets[1:, None]
    matches = np.arange(1, max_matches + 1)
    prefix_ends = starts + base_lengths[:, None] + matches - 1
    n_postings = cum_postings[np.minimum(prefix_ends, ends)] - cum_postings[starts]
    n_candidates = n_postings[:, :1]
    n_to_verify = np.minimum(n_candidates, n_postings // matches)
    cost = n_candidates * (matches - 1) + n_to_verify * (ends - starts)
    return np.argmin(np.where(prefix_ends <= ends, cost, np.inf), axis=1) + 1


def _build_ordered_sets(
    sizes: pa.Table, entries: pa.Table, percent: int, max_matches: int
) -> pa.Table:
    """Sort the shared shingles of each document in a bucket by frequency and extract its prefix.

    The ``n_own`` shingles unique to a document sort first and are only counted. A document whose
    minimal prefix contains only unique shingles cannot match any other and is dropped.
    """
    ids, _ = unpack(entries["doc_ids"], np.int64)
    shingles, _ = unpack(entries["shingles"], np.int64)
    doc_freqs, _ = unpack(entries["holders"], np.float32)
    order = np.lexsort((shingles, doc_freqs, ids))
    starts, n_shared = find_runs(ids[order])
    ids = ids[order[starts]]
    sizes = sizes.sort_by("doc_id")
    size = sizes["size"].to_numpy()[np.searchsorted(sizes["doc_id"].to_numpy(), ids)]

    can_match = 100 * n_shared >= percent * size
    ids = ids[can_match]
    size = size[can_match]
    n_shared = n_shared[can_match]
    order = order[concat_ranges(starts[can_match], n_shared)]
    shingles = shingles[order]
    doc_freqs = doc_freqs[order]
    offsets = counts_to_offsets(n_shared)

    # A pair uses the larger set's required matches, so the prefix must cover this document's own
    # count against smaller sets and up to max_matches against larger ones.
    overlap_smaller = -(-percent * size // 100)
    overlap_larger = -(-2 * percent * size // (100 + percent))
    matches = choose_required_matches(
        doc_freqs, offsets, n_shared - overlap_smaller + 1, max_matches
    )
    prefix_lengths = n_shared - np.minimum(
        overlap_smaller - matches, overlap_larger - max_matches
    ).clip(0)
    prefixes = shingles[concat_ranges(offsets[:-1], prefix_lengths)]
    return pa.table(
        {
            "doc_id": ids,
            "size": size,
            "n_own": size - n_shared,
            "matches": matches,
            "typicality": segment_sums(np.log(doc_freqs), offsets, np.float64) / size,
            "prefix": pa.ListArray.from_arrays(
                counts_to_offsets(prefix_lengths), prefixes
            ),
            "shared": pa.ListArray.from_arrays(offsets, shingles),
        }
    )


def _content_key() -> Column:
    """Return a 128-bit fingerprint that identifies documents with identical shingle sets."""
    owner_id = when(col("n_own") > 0, col("doc_id"))
    hashes = (
        xxhash64(lit(salt), "n_own", owner_id, "shared").alias(salt) for salt in "ab"
    )
    return struct(*hashes)


def _min_overlap(size_col: str, other_size_col: str, percent: int) -> Column:
    return expr(
        f"({percent} * ({size_col} + {other_size_col}) + {99 + percent}) div {100 + percent}"
    )


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Build the inverted index of the minimal prefixes.

    ``ahead`` is the number of shingles from the indexed one, inclusive, to the end of the set.
    """
    exploded = sets.select("*", posexplode("prefix").alias("index", "shingle"))
    return exploded.selectExpr(
        "shingle",
        "typicality",
        "doc_id",
        "group",
        "size",
        "size - n_own - index AS ahead",
    ).filter(100 * col("ahead") >= percent * col("size"))


def _leader_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Return candidate pairs between the most typical document of each posting list and the rest."""
    postings = _build_prefix_index(sets, percent)
    posting = struct(*postings.drop("shingle").columns)
    shingle_stats = postings.groupBy("shingle").agg(
        F.max(posting).alias("leader"), count("*").alias("n")
    )
    leaders = stored(shingle_stats.filter("n > 1").select("shingle", "leader.*"))
    return _filter_by_prefix_matches(
        _generate_candidates(postings, leaders, "a.doc_id != b.doc_id", percent), sets
    )


def _cross_group_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Return all candidate pairs across different groups.

    The largest group in each posting list appears only on the right side of the join.
    """
    postings = _build_prefix_index(sets, percent)
    group_stats = postings.groupBy("shingle", "group").agg(
        count("*").alias("n"), F.min("size").alias("size")
    )
    shingle_stats = group_stats.groupBy("shingle").agg(
        max_by("group", "n").alias("main"),
        F.min("size").alias("smallest"),
        count("*").alias("groups"),
    )
    can_match = col("ahead") >= _min_overlap("size", "smallest", percent)
    eligible = stored(
        postings.join(stored(shingle_stats.filter("groups > 1")), "shingle").filter(
            can_match
        )
    )
    pair_filter = "b.group = b.main OR a.group < b.group"
    return _filter_by_prefix_matches(
        _generate_candidates(
            eligible.filter("group != main"), eligible, pair_filter, percent
        ),
        sets,
    )


def _generate_candidates(
    left: DataFrame, right: DataFrame, pair_filter: str, percent: int
) -> DataFrame:
    """Join postings on shingle and return the distinct pairs that satisfy ``pair_filter``.

    A positional filter drops matches too late in either set to reach the minimum ``overlap``.
    """
    overlap = _min_overlap("a.size", "b.size", percent)
    position_filter = least("a.ahead", "b.ahead") >= overlap
    join_condition = (
        expr(f"a.shingle = b.shingle AND ({pair_filter})") & position_filter
    )
    # Canonicalize pair order: the more typical document, which is in more pairs, comes second.
    in_order = "(a.typicality, a.doc_id) < (b.typicality, b.doc_id)"
    pair_columns = [
        expr(f"if({in_order}, {side}.{name}, {other}.{name})").alias(f"{side}_{name}")
        for side, other in ("ab", "ba")
        for name in ("doc_id", "group")
    ]
    joined = left.alias("a").join(right.alias("b"), join_condition)
    return joined.select(*pair_columns, overlap.alias("overlap")).distinct()


def _join_pair_sets(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    for side in "ab":
        side_sets = sets.select(
            *(col(name).alias(f"{side}_{name}") for name in ("doc_id", *columns))
        )
        pairs = pairs.join(side_sets, f"{side}_doc_id")
    return pairs


def _filter_by_prefix_matches(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep the pairs whose extended prefixes share as many shingles as the larger set requires."""
    prefixes = (
        expr(
            f"slice({side}_prefix, 1, int({side}_size - {side}_n_own - overlap + required))"
        )
        for side in "ab"
    )
    return stored(
        _join_pair_sets(pairs, sets, "size", "n_own", "matches", "prefix")
        .withColumn(
            "required",
            expr("least(if(a_size > b_size, a_matches, b_matches), overlap)"),
        )
        .filter(F.size(array_intersect(*prefixes)) >= col("required"))
        .select(*pairs.columns)
    )


def _verify_candidates(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return a group edge (``a``, ``b``) for each pair whose full sets reach the minimum overlap."""
    pairs_with_sets = _join_pair_sets(pairs, sets, "shared")
    verified = pairs_with_sets.filter(
        "size(array_intersect(a_shared, b_shared)) >= overlap"
    )
    return verified.selectExpr("a_group AS a", "b_group AS b")


def _merge_groups(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the groups connected by ``edges``."""
    roots = connected_components(edges).withColumnRenamed("node", "group")
    merged = sets.join(roots, "group", "left")
    return merged.withColumn("group", coalesce("root", "group")).drop("root")
