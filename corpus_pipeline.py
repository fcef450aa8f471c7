"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage consumes the full output of the previous one. All but the last return documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lanewise.llm.frames import read_corpus_table, stored, tidy
from lanewise.llm.jaccard_join import drop_near_duplicates
from lanewise.llm.line_dedup import remove_shared_lines
from lanewise.llm.mixing import mix_sources, materialize_mixture
from lanewise.llm.quality import fit_quality_model, score_documents
from lanewise.llm.queries import (
    cycling_weight,
    pack_and_list_pieces,
    read_trusted_labels,
)

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass the quality rules, fitted on the ``labels`` table in ``sf_dir``.

    Null and empty texts fail. Duplicate rows and null ids get no special handling. In this and
    later stages, the full text is used, extra columns are dropped, and empty input gives empty
    output.
    """
    model = fit_quality_model(docs, read_trusted_labels(spark, sf_dir))
    return score_documents(docs.select(*COLUMNS), model).filter("kept").select(*COLUMNS)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines seen in an earlier document, and drop documents this leaves blank.

    Texts that were already null or empty are kept. Rows with a null id are dropped, and the rest
    are deduplicated by id.
    """
    cleaned = remove_shared_lines(docs.select(*COLUMNS))
    return _recompute_n_chars(
        cleaned.filter(r"n_removed_lines = 0 OR text RLIKE '\\S'")
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Null and empty texts never match and are kept. Rows with a null id are dropped, and the rest
    are deduplicated by id.
    """
    return drop_near_duplicates(docs.select(*COLUMNS)).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight; a document may appear up to three times, in part, or not at all.

    A null source is treated as its own source. Rows with a null id or no words are dropped, and
    the input is deduplicated by id.
    """
    docs = docs.select(*COLUMNS)
    return _recompute_n_chars(
        materialize_mixture(docs, mix_sources(docs, cycling_weight).pieces)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences, including duplicates and null ids. Null text counts as empty."""
    return pack_and_list_pieces(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    return _run_stages(read_corpus_table(spark, sf_dir, "documents"), sf_dir)


@tidy
def _run_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = stored(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(*COLUMNS)
