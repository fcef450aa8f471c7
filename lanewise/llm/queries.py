"""Jobs that run each corpus operator, with default settings, on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    expr,
    inline,
    length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from lanewise.llm.frames import read_corpus_table
from lanewise.llm.html_extraction import extract_main_text, fit_block_labeller
from lanewise.llm.jaccard_join import jaccard_components
from lanewise.llm.line_dedup import remove_shared_lines
from lanewise.llm.mixing import mix_sources
from lanewise.llm.neighbours import build_index, nearest_neighbours
from lanewise.llm.packing import pack_documents
from lanewise.llm.pii import DETECTORS, TERM, sanitise
from lanewise.llm.quality import COUNT_COLUMNS, fit_quality_model, score_documents
from lanewise.llm.suffix_dedup import remove_repeated_substrings
from lanewise.llm.url_filter import (
    apply_mined_rules,
    apply_rule_list,
    mine_url_rules,
    create_rule_table,
)

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
# Curated allow/block rules. Each matches a host (including subdomains) and a path prefix.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def cycling_weight(rank: int, source: str | None) -> int:
    """Return a source weight that cycles through 1, 2, 3 by rank."""
    return rank % 3 + 1


def read_trusted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each labelled document's ``trusted`` flag. High-quality toxic documents are excluded."""
    labels = read_corpus_table(spark, data_dir, "labels")
    unambiguous = labels.filter("quality = 0 OR toxic IS DISTINCT FROM 1")
    return unambiguous.selectExpr("doc_id", "quality = 1 AS trusted")


def pack_and_list_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and return one row per piece, with its position and a token id checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(docs, path, END_ID).select("*", inline("pieces"))
    checksum = expr(
        "crc32(substring(ids, int(4 * offset + 1), int(4 * length))) AS ids_crc32"
    )
    position_cols = ("sequence_id", "offset", "tier", "step", "rank")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are sampled from each document for a corpus-sized source mix."""
    documents, pieces = mix_sources(
        read_corpus_table(spark, data_dir, "documents"), cycling_weight
    )
    sampled_words = pieces.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    return documents.join(sampled_words, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        "source",
    )


def line_alignment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that appear in an earlier document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_shared_lines(docs.select("doc_id", "text"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and score, using a model fitted on ``labels``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_documents(
        docs, fit_quality_model(docs, read_trusted_labels(spark, data_dir))
    )
    return scored.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "score")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and report removal statistics per document."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_labeller(pages)).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify page URLs with the curated list, falling back to rules mined from its verdicts."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    labelled = apply_rule_list(pages, create_rule_table(spark, URL_RULES))
    verdict = coalesce("verdict", "mined_verdict").alias("verdict")
    classified = apply_mined_rules(labelled, mine_url_rules(labelled))
    return classified.select(
        "page_id", "host", "path", "rule", verdict, "mined_verdict", "mined_rule"
    )


def pii_sanitisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts and the spans of its PII and revealing terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return sanitise(docs).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in DETECTORS
        ),
        sha2(format_spans(filter_spans(*DETECTORS)), 256).alias("base_sha256"),
        format_spans(filter_spans(*DETECTORS, TERM)).alias("spans"),
    )


def hierarchical_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 4096 tokens, and list the pieces."""
    return pack_and_list_pieces(read_corpus_table(spark, data_dir, "documents"))


def learned_partition_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )
