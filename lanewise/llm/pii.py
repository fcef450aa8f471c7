"""Detect and mask PII and the terms that could re-identify it (Sánchez and Batet, 2016).

Regex patterns detect the protected entities. Masking them is not enough: a surname or street that
occurs almost exclusively with one address still identifies it. An entity in ``n`` of ``N``
documents has information content ``log(N / n)``, and the amount a term discloses is their pointwise
mutual information (PMI) over the corpus. A term that discloses too much about an entity in its
document is generalised to its prefix if that is common enough to be safe, and is removed otherwise.

Everything runs in the JVM, without Python UDFs.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    array_sort,
    arrays_zip,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    desc,
    encode,
    exists,
    explode,
    flatten,
    forall,
    inline,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lanewise.llm.frames import (
    column,
    deduplicate_by_id,
    num_partitions_for,
    stored,
    tidy,
)
from lanewise.operators.rows import with_columns_no_pushdown
from lanewise.operators.sizes import estimate_input_bytes

TERM = "term"
_TERM_PATTERN = r"[\p{L}\p{N}]+"
_STEM_CHARS = 3
_MAX_STOP_WORDS = 10_000
# Maximum stored text per task when sorting words. Exploded into rows, it is many times larger.
_PARTITION_BYTES = 2 * 2**20
_ALL_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


class Detector(NamedTuple):
    """A Java regex that never matches the empty string, and a predicate to validate its matches.

    Every match contains ``literal``, so texts without it can be skipped. The predicate runs inside
    higher-order array functions, where Spark does not allow Python UDFs.
    """

    pattern: str
    accepts: Callable[[Column], Column] = isnotnull
    literal: str = ""


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(length(_digits(value)).between(16, 19), checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return length(_digits(value)).between(8, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and regex stack overflows on long runs.
DETECTORS = {
    "email": Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        literal="@",
    ),
    "ip": Detector(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    "card": Detector(r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": Detector(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, literal="+"),
}


def sanitise(
    docs: DataFrame,
    detectors: Mapping[str, Detector] = DETECTORS,
    max_disclosure: float = 0.9,
) -> DataFrame:
    """Mask PII in documents (``doc_id``, ``text``), along with the terms that disclose it.

    Each detector finds the leftmost non-overlapping matches; a match that fails validation is
    dropped without a retry. A term is a case-insensitive run of letters and digits. It is masked if
    it discloses at least the fraction ``max_disclosure`` of an entity's information content. This
    also applies to entities seen only once, so a term that occurs only with such an entity is
    masked even if the co-occurrence is coincidental. Documents without entities are unchanged.

    Returns the input columns with ``text`` masked, plus ``spans``, which replaces any existing
    column of that name. Each span has ``kind``, ``start``, ``end`` (code point offsets into the
    original text, end exclusive) and ``mask``. Spans are ordered by detector, with terms last, and
    then by start. Null and empty texts are unchanged and have no spans, and long texts are never
    truncated. Rows with a null id are dropped, rows are deduplicated by id (see
    ``deduplicate_by_id``), and empty input produces empty output.
    """
    docs = deduplicate_by_id(docs.drop("spans"))
    texts = docs.select("doc_id", "text")
    # Filtering during the scan avoids shuffling the whole corpus in each later join on doc_id.
    holders = stored(
        texts.filter(reduce(or_, map(_has_valid_match, detectors.values())))
    )
    entities = stored(find_entities(holders, detectors))
    term_spans = _term_spans(
        holders, revealing_terms(texts, holders, entities, max_disclosure)
    )
    entity_spans = entities.withColumn("mask", concat(lit("["), "kind", lit("]")))
    spans = entity_spans.select(*term_spans.columns).unionByName(term_spans)

    # Drop term spans that overlap an entity; those terms are masked as part of the entity.
    window = Window.partitionBy("doc_id").orderBy("start", col("kind") == TERM)
    is_entity = col("kind") != TERM
    max_entity_end = F.max(when(is_entity, col("end"))).over(window)
    overlaps = (max_entity_end > col("start")) | (
        lead("start").over(window) < col("end")
    )
    spans = spans.withColumn("hidden", ~is_entity & overlaps).filter(
        "hidden IS NOT TRUE"
    )
    with _allow_subset_key_copartitioning(docs.sparkSession):
        edits_by_doc = stored(_collect_edits(spans, [*detectors, TERM]))

    rows = docs.select("doc_id", struct(*map(column, docs.columns)).alias("row"))
    joined = rows.join(edits_by_doc, "doc_id", "left")
    masked_text = _apply_masks(col("row.text"), col("edits"), col("tail"))
    text = when(isnull("spans"), col("row.text")).otherwise(masked_text)
    return joined.select(
        col("row").withField("text", text).alias("row"),
        coalesce("spans", array()).alias("spans"),
    ).select("row.*", "spans")


def find_entities(
    texts: DataFrame, detectors: Mapping[str, Detector] = DETECTORS
) -> DataFrame:
    """Return one row per valid match: ``doc_id``, ``kind``, ``value``, ``start``, ``end``."""
    matches = _locate_matches(texts, detectors)
    validity_checks = (
        when(col("kind") == kind, detector.accepts(col("value")))
        for kind, detector in detectors.items()
    )
    return matches.filter(coalesce(*validity_checks))


@tidy
def revealing_terms(
    texts: DataFrame, holders: DataFrame, entities: DataFrame, max_disclosure: float
) -> DataFrame:
    """Return ``doc_id``, ``term`` and ``mask`` for terms that disclose an entity in their document.

    Document frequencies are computed over all ``texts``. ``holders`` is the subset of ``texts``
    that contains an entity.
    """
    total_docs = lit(texts.count())

    def information_content(doc_freq_col: str) -> Column:
        return log(total_docs / col(doc_freq_col))

    mentions = stored(
        _entity_mentions(entities)
        .withColumn("limit", max_disclosure * information_content("entity_docs"))
        .filter(col("limit") > 0)
    )
    vocabulary = stored(
        _extract_terms(texts).groupBy("term").agg(count("*").alias("term_docs"))
    )
    # A term's own information content is an upper bound on what it can disclose.
    min_limit = lit(mentions.agg(F.min("limit")).first()[0])
    may_disclose = information_content("term_docs") >= min_limit
    # The most frequent safe terms make up most of any text and would skew the join below.
    stop_words = (
        vocabulary.filter(~may_disclose)
        .orderBy(desc("term_docs"))
        .limit(_MAX_STOP_WORDS)
    )
    candidate_pairs = stored(
        _extract_terms(holders)
        .join(broadcast(stored(stop_words)), "term", "left_anti")
        .join(vocabulary.filter(may_disclose), "term")
        .join(mentions, "doc_id")
        .filter(information_content("term_docs") >= col("limit"))
    )
    pmi = information_content("entity_docs") + log(col("both") / col("term_docs"))
    revealing_pairs = stored(
        candidate_pairs.groupBy("entity", "entity_docs", "limit", "term", "term_docs")
        .agg(count("*").alias("both"))
        .filter(pmi >= col("limit"))
        .select("entity", "term")
    )

    # A stem's document frequency is at least that of its most frequent term, bounding disclosure.
    stem = substring("term", 1, _STEM_CHARS).alias("stem")
    stems = stored(vocabulary.groupBy(stem).agg(F.max("term_docs").alias("stem_docs")))
    is_safe = (length("term") > _STEM_CHARS) & (
        information_content("stem_docs") < col("limit")
    )
    mask = when(is_safe, concat("stem", lit("*"))).otherwise("[removed]")
    return (
        candidate_pairs.join(revealing_pairs, ["entity", "term"], "left_semi")
        .groupBy("doc_id", "term", stem)
        .agg(F.min("limit").alias("limit"))
        .join(stems, "stem")
        .select("doc_id", "term", mask.alias("mask"))
    )


def _has_valid_match(detector: Detector) -> Column:
    """Return whether ``text`` contains a match that the detector accepts."""
    matches = regexp_extract_all("text", lit(detector.pattern), 0)
    any_valid = exists(matches, lambda value: detector.accepts(value))
    return col("text").contains(detector.literal) & any_valid


def _locate_matches(texts: DataFrame, detectors: Mapping[str, Detector]) -> DataFrame:
    """Return each pattern's matches, with offsets from a running sum of match and gap lengths."""

    def extract_values(kind: str) -> Column:
        pattern, _, literal = detectors[kind]
        matches = regexp_extract_all("text", lit(pattern), 0)
        return when(col("text").contains(literal), matches).alias(kind)

    def build_match_struct(kind: str) -> Column:
        matches = col("values")[kind]
        gap_texts = split("text", detectors[kind].pattern)
        gap_lengths = when(size(matches) > 0, transform(gap_texts, length))
        return struct(
            lit(kind).alias("kind"), matches.alias("value"), gap_lengths.alias("gap")
        )

    window = Window.partitionBy("doc_id", "kind").orderBy("pos")
    return (
        with_columns_no_pushdown(texts, values=struct(*map(extract_values, detectors)))
        .select("doc_id", inline(array(*map(build_match_struct, detectors))))
        .select("doc_id", "kind", posexplode(arrays_zip("value", "gap")))
        .select("doc_id", "kind", "pos", "col.*")
        .filter(isnotnull("value"))
        .withColumn("end", F.sum(col("gap") + length("value")).over(window))
        .withColumn("start", col("end") - length("value"))
        .select("doc_id", "kind", "value", "start", "end")
    )


def _extract_terms(texts: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` and distinct lowercased ``term``."""
    matches = regexp_extract_all("text", lit(_TERM_PATTERN), 0)
    terms = array_distinct(transform(matches, lower))
    return texts.select("doc_id", explode(terms).alias("term"))


def _entity_mentions(entities: DataFrame) -> DataFrame:
    """Return the documents that mention each entity, with their count as ``entity_docs``.

    Entities that occur in exactly the same documents have identical disclosure and share one
    ``entity`` id, so a list of thousands of addresses is not joined to its terms once per address.
    """
    entity_key = xxhash64("kind", lower("value")).alias("name")
    mentions = entities.select("doc_id", entity_key).distinct()
    entity_stats = mentions.groupBy("name").agg(
        bit_xor(xxhash64("doc_id")).alias("entity"),
        count("*").alias("entity_docs"),
    )
    joined = mentions.join(stored(entity_stats), "name")
    return joined.select("doc_id", "entity", "entity_docs").distinct()


def _term_spans(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return a span for each occurrence of a revealing term.

    The exploded words are not shuffled when run under :func:`_allow_subset_key_copartitioning`.
    """
    # An explicit partition count stops AQE from coalescing partitions that are small until exploded.
    min_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        num_partitions_for(estimate_input_bytes(texts), _PARTITION_BYTES),
        min_partitions,
    )
    terms = terms.repartition(num_partitions, "doc_id").hint("shuffle_hash")
    affected_texts = texts.join(terms, "doc_id", "left_semi")
    matches = _locate_matches(affected_texts, {TERM: Detector(_TERM_PATTERN)})
    spans = matches.withColumn("term", lower("value")).join(terms, ["doc_id", "term"])
    return spans.select("doc_id", "kind", "start", "end", "mask")


@contextmanager
def _allow_subset_key_copartitioning(spark: SparkSession) -> Iterator[None]:
    """Temporarily let joins skip the shuffle if both sides are co-partitioned on a key subset."""
    previous = spark.conf.get(_ALL_KEYS_SETTING)
    spark.conf.set(_ALL_KEYS_SETTING, False)
    try:
        yield
    finally:
        spark.conf.set(_ALL_KEYS_SETTING, previous)


def _collect_edits(spans: DataFrame, kinds: list[str]) -> DataFrame:
    """Aggregate per document: ``spans`` by kind, ``edits`` by offset, and the max end as ``tail``.

    An edit preserves the text from ``covered``, the furthest end of any earlier span, up to its own
    ``start``. Overlapping spans are merged into the first span's edit.
    """
    window = Window.partitionBy("doc_id").orderBy("start", "end", "mask")
    covered = zeroifnull(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    edit = when(col("start") >= col("covered"), struct("covered", "start", "mask"))
    rank = array_position(lit(kinds), col("kind")).alias("rank")
    sorted_spans = array_sort(
        collect_list(struct(rank, "kind", "start", "end", "mask"))
    )
    return (
        spans.withColumn("covered", covered)
        .groupBy("doc_id")
        .agg(
            transform(sorted_spans, lambda span: span.dropFields("rank")).alias(
                "spans"
            ),
            array_sort(collect_list(edit)).alias("edits"),
            F.max("end").alias("tail"),
        )
    )


def _apply_masks(text: Column, edits: Column, tail: Column) -> Column:
    """Concatenate each edit's preserved substring and mask, then the text from ``tail`` onwards.

    Seeking to a code point in UTF-8 requires scanning from the start. Substrings are therefore
    taken from a fixed-width UTF-32 copy, which keeps the runtime linear for any number of spans.
    """

    def build_segments(utf32: Column) -> Column:
        def build_segment(edit: Column) -> Column:
            preserved = substr(
                utf32, 4 * edit["covered"] + 1, 4 * (edit["start"] - edit["covered"])
            )
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            with_bom = concat(lit(BOM_UTF32_BE), preserved)
            return concat(decode(with_bom, "UTF-32"), edit["mask"])

        return transform(edits, build_segment)

    segments = flatten(transform(array(encode(text, "UTF-32")), build_segments))
    return concat(array_join(segments, ""), substr(text, tail + 1))
