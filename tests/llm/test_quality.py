"""Test quality metrics against a Python reference, and the model on held-out documents."""

import random
from collections import Counter

import numpy as np
import pytest

from lanewise.llm.quality import (
    COUNT_COLUMNS,
    QualityModel,
    choose_threshold,
    fit_quality_model,
    score_documents,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)

LABEL_SCHEMA = "doc_id long, trusted boolean"
PASS_ALL_MODEL = QualityModel(np.zeros(8, np.float32), 0.0)


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    texts = [None, "", "a b c", "a b c", "x\n\n \n \nx\nx\r\nx", "😀\xa0é #*$%&|<>!"]
    texts += [
        "".join(rng.choices("ab#é \n\t", k=rng.randint(0, 400))) for _ in range(60)
    ]
    rows = collect_by_id(score_documents(documents(spark, texts), PASS_ALL_MODEL))
    for doc_id, text in enumerate(texts):
        assert tuple(
            rows[doc_id][name] for name in COUNT_COLUMNS
        ) == compute_reference_metrics(text)


def test_base_rules_at_boundary_values(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    word_lists = [
        distinct_words[1:],
        distinct_words,
        distinct_words[:25] + ["x"] * 25,
        distinct_words[:24] + ["x"] * 26,
    ]
    rows = collect_by_id(
        score_documents(
            documents(spark, list(map(" ".join, word_lists))), PASS_ALL_MODEL
        )
    )
    assert [rows[doc_id].kept for doc_id in range(4)] == [False, True, True, False]


def test_model_rejects_unlabelled_junk_and_keeps_unlabelled_prose(spark):
    rng = random.Random(2)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda t: t.replace(" ", "$$ "),
    ]
    is_junk = [i % 7 == 0 for i in range(700)]
    clean_texts = [generate_text(rng, rng.randint(60, 300)) for _ in is_junk]
    texts = [
        rng.choice(corruptions)(text) if junk else text
        for text, junk in zip(clean_texts, is_junk)
    ]
    docs_df = documents(spark, texts)
    labels_df = spark.createDataFrame(
        [(n, not is_junk[n]) for n in range(350)], LABEL_SCHEMA
    )
    rows = collect_by_id(
        score_documents(
            docs_df, fit_quality_model(docs_df, labels_df, max_labelled=300)
        )
    )
    assert [not rows[doc_id].kept for doc_id in range(350, 700)] == is_junk[350:]


def test_threshold_is_midpoint_or_accepts_all():
    good_scores = np.array([0.0, 0.1, 0.2])
    assert choose_threshold(good_scores, np.array([-3.0, -1.0])) == -0.5
    assert choose_threshold(good_scores, np.array([])) == pytest.approx(-0.6)
    assert choose_threshold(good_scores, np.array([0.1])) < 0
    assert choose_threshold(good_scores[:0], good_scores) == -np.inf


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = make_edge_case_documents(spark)
    labels_df = spark.createDataFrame(
        [(None, True), (4, None), (5, True), (5, False)], LABEL_SCHEMA
    )
    rows = score_documents(docs_df, fit_quality_model(docs_df, labels_df)).collect()
    assert len(rows) == 10 and {row["a.b"] for row in rows} == {"extra"}
    assert Counter(row.doc_id for row in rows if row.kept) == {
        None: 1,
        4: 1,
        5: 2,
        6: 1,
    }


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    model = fit_quality_model(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert score_documents(docs_df, model).collect() == []
