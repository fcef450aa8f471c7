"""Test jobs against their SQL definitions, and the pipeline on a corpus with known cases."""

import random
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from lanewise.llm import queries
from lanewise.llm.frames import stored, tidy
from lanewise.sql_definitions import load_definition
from tests.llm.corpus import (
    collect_by_id,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_rows


def write_labels(spark, data_dir, rows):
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")


def run_stages(spark, docs_df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = stored(stage(spark, docs_df, data_dir))
        assert name == "packing" or tuple(docs_df.columns) == corpus_pipeline.COLUMNS
    return results


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.ngram_jaccard_join, "shingle_components"),
        (queries.source_mixing, "source_targets"),
        (queries.quality_rules, "quality_measures"),
        (queries.url_filters, "listed_url_rules"),
    ],
)
def test_job_matches_sql_definition(spark, small_tables, job, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(
                str(Path(small_tables, f"{name}.parquet"))
            ).create_view(name)
        expected = connection.sql(load_definition(statement)).to_arrow_table()
    assert_same_rows(
        job(spark, small_tables).select(*expected.column_names).toArrow(), expected
    )


def test_tidy_deletes_intermediate_files_and_restores_config(spark):
    temp_paths, original_conf = [], spark.conf.getAll

    @tidy
    def double_ids(df):
        intermediate_df = stored(df)
        temp_paths.extend(
            Path(uri.removeprefix("file:")) for uri in intermediate_df.inputFiles()
        )
        return intermediate_df.selectExpr("2 * id AS id")

    assert sorted(row.id for row in double_ids(spark.range(3)).collect()) == [0, 2, 4]
    assert temp_paths and not any(path.exists() for path in temp_paths)
    assert spark.conf.getAll == original_conf


def test_pii_spans_are_ordered_by_type_and_start_offset(spark, out):
    # The addresses are synthetic test data.
    documents(spark, ["10.0.0.1 é a@b.c d@e.f", None]).write.parquet(
        f"{out}/documents.parquet"
    )
    rows = collect_by_id(queries.pii_sanitisation(spark, out))
    entities = "email:11:16,email:17:22,ip:0:8"
    assert rows[0][1:5] == (2, 1, 0, 0) and rows[0].spans == f"{entities},term:9:10"
    assert rows[1][1:5] == (0, 0, 0, 0) and rows[1].spans == ""
    assert rows[0].base_sha256 == sha256(entities.encode()).hexdigest()
    assert rows[1].base_sha256 == sha256(b"").hexdigest()


def test_packed_segment_includes_token_id_checksum(spark):
    [segment] = queries.pack_and_list_pieces(documents(spark, [None])).collect()
    assert (segment.length, segment.ids_crc32) == (1, zlib.crc32(b"\2\0\0\0"))


def test_each_stage_consumes_previous_stage_output(spark, out):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 150) for _ in range(60)]
    junk_texts = [generate_text(rng, 100).upper() for _ in range(10)]
    unique_line = generate_text(rng, 60)
    injected_texts = [
        clean_texts[0],
        f"{unique_line}\n{clean_texts[1]}",
        apply_random_edits(rng, clean_texts[2], 1),
        "too short",
    ]
    write_labels(
        spark, out, [(doc_id, int(doc_id < 60), 0) for doc_id in range(20, 65)]
    )
    results = run_stages(
        spark, documents(spark, clean_texts + junk_texts + injected_texts), out
    )

    assert sorted(collect_by_id(results["quality_rules"])) == [*range(60), 70, 71, 72]
    assert sorted(collect_by_id(results["line_dedup"])) == [*range(60), 71, 72]
    deduplicated = collect_by_id(results["ngram_jaccard_join"])
    assert {doc_id: row.text for doc_id, row in deduplicated.items()} == {
        **dict(enumerate(clean_texts)),
        71: unique_line,
    }
    mixed_rows = results["source_mixing"].collect()
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += len(split_words(row.text))
        assert row.n_chars == len(row.text)
    assert word_counts == {"s0": 1510, "s1": 3020, "s2": 4530}
    packed_rows = results["packing"].filter("start = 0").collect()
    assert Counter(row.doc_id for row in packed_rows) == Counter(
        row.doc_id for row in mixed_rows
    )


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", {None, 4, 5, 6}),
        ("line_dedup", {1, 2, 3, 4, 5, 7}),
        ("ngram_jaccard_join", {1, 2, 3, 4, 5, 7}),
        ("source_mixing", {4, 5, 6, 7}),
        ("packing", {None, *range(1, 8)}),
    ],
)
def test_stage_handles_edge_case_rows(spark, out, name, ids):
    write_labels(spark, out, [(None, None, None), (4, 1, None)])
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_edge_case_documents(spark), out
    )
    assert {row.doc_id for row in result_df.collect()} == ids


def test_pipeline_handles_empty_input(spark, out):
    write_labels(spark, out, [])
    documents(spark, []).write.parquet(f"{out}/documents.parquet")
    assert corpus_pipeline.run(spark, out).isEmpty()
