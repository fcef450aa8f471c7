"""Tests that line deduplication removes only aligned blocks, and only from the later document."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm.line_dedup import remove_shared_lines
from lanewise.llm.patience import align, common_blocks
from tests.llm.corpus import collect_by_id, documents, make_edge_case_documents


def text_of(letters):
    """Build a text with one line per character: long if uppercase, short if not, blank if a space."""
    return "\n".join(letter * (30 if letter.isupper() else 1) for letter in letters)


def run_line_dedup(spark, texts, **kwargs):
    rows = collect_by_id(remove_shared_lines(documents(spark, texts), **kwargs))
    return [rows[doc_id].text for doc_id in range(len(texts))]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 9)))
def test_alignment_pairs_equal_items_in_increasing_order(old, new):
    pairs = align(old, new)
    assert all(old[i] == new[j] for i, j in pairs)
    assert all(
        i < next_i and j < next_j for (i, j), (next_i, next_j) in zip(pairs, pairs[1:])
    )
    assert align(old, old) == [(i, i) for i in range(len(old))]


def test_alignment_anchors_on_unique_items_and_extends_to_repeated_items():
    assert common_blocks([1, 0, 2, 0, 3, 9], [3, 7, 1, 0, 2, 0, 8]) == [range(2, 6)]


def test_removes_expected_blocks(spark):
    input_letters = ["ABx CDy", "EBx CF", "GyH", "IDJABK", "ABx CDy", "LML"]
    expected_letters = ["ABx CDy", "EF", "GyH", "IDJK", "", "LML"]
    assert run_line_dedup(spark, list(map(text_of, input_letters))) == list(
        map(text_of, expected_letters)
    )


def test_random_documents_match_reference_implementation(spark):
    rng = random.Random(5)
    line_pool = [f"line {i} " * rng.randint(1, 4) + "." for i in range(400)]
    docs = [
        [rng.choice(line_pool[:3] * 30 + line_pool) for _ in range(8)]
        for _ in range(60)
    ]
    docs += [[*rng.choice(docs)[2:7], rng.choice(line_pool)] for _ in range(30)]
    doc_ids_by_line = {
        line: [doc_id for doc_id, doc in enumerate(docs) if line in doc]
        for line in line_pool
    }

    expected = []
    for doc_id, doc in enumerate(docs):
        seen_lines = {line for line in doc if doc_ids_by_line[line][0] < doc_id}
        rare_lines = {line for line in doc if len(doc_ids_by_line[line]) <= 10}
        candidate_ids = [
            other_id for other_id in range(doc_id) if rare_lines & set(docs[other_id])
        ]
        blocks = [
            block
            for other_id in candidate_ids
            for block in common_blocks(docs[other_id], doc)
        ]
        blocks.append([])
        for pos, line in enumerate(doc):
            if line in seen_lines and len(doc_ids_by_line[line]) > 10:
                blocks[-1].append(pos)
            else:
                blocks.append([])
        removed = {
            i
            for block in blocks
            if sum(len(doc[i]) for i in block) >= 20
            for i in block
        }
        expected.append(
            "\n".join(line for i, line in enumerate(doc) if i not in removed)
        )
    result = run_line_dedup(spark, ["\n".join(doc) for doc in docs], rare_limit=10)
    assert result == expected
    assert set("\n".join(result).split("\n")) >= {line for doc in docs for line in doc}


def test_removes_block_when_earliest_document_has_different_line_order(spark):
    result = run_line_dedup(
        spark, list(map(text_of, ["ABC", "CBA", "CBA", "DCBAE", "xy", "xy"]))
    )
    assert result[2:] == list(map(text_of, ["", "DE", "xy", "xy"]))


def test_repeated_lines_match_brute_force_alignment(spark):
    rng = random.Random(6)
    line_pool = ["", "", "", *(f"{i}." * rng.randint(1, 9) for i in range(15))]
    docs = [rng.choices(line_pool, k=rng.randint(1, 9)) for _ in range(80)]
    docs += rng.choices(docs, k=20)
    rng.shuffle(docs)

    expected = []
    for doc_id, doc in enumerate(docs):
        blocks = [
            block
            for earlier_doc in docs[:doc_id]
            for block in common_blocks(earlier_doc, doc)
        ]
        removed = {
            i
            for block in blocks
            if sum(len(doc[i]) for i in block) >= 20
            for i in block
        }
        expected.append(
            "\n".join(line for i, line in enumerate(doc) if i not in removed)
        )
    assert run_line_dedup(spark, ["\n".join(doc) for doc in docs]) == expected


def test_only_first_of_many_duplicates_keeps_its_lines(spark):
    assert (
        run_line_dedup(spark, [text_of("ABC")] * 1000) == [text_of("ABC")] + [""] * 999
    )


@pytest.mark.parametrize("holders", [100, 101])
def test_removes_blank_separated_short_lines_whether_rare_or_frequent(spark, holders):
    expected_by_template = {
        "Home\n\nAbout us\n\nContact\n\nPrivacy": "",
        "a{0}\n\nNews\n\nWeather\n \n\nSports\n\nTravel\n\nb{0}": "a{0}\nb{0}",
        "Log in\n\nSign up\n\nc{0}\n\nHelp\n\nTerms": "Log in\n\nSign up\n\nc{0}\n\nHelp\n\nTerms",
    }
    texts = [
        template.format(i) for i in range(holders) for template in expected_by_template
    ]
    deduplicated = [
        expected.format(i)
        for i in range(1, holders)
        for expected in expected_by_template.values()
    ]
    assert run_line_dedup(spark, texts) == texts[:3] + deduplicated


def test_keeps_unshared_blank_lines_around_frequent_line(spark):
    texts = list(map(text_of, ["A"] * 101 + ["B A C"]))
    assert run_line_dedup(spark, texts)[-1] == text_of("B  C")


def test_downstream_filter_does_not_recompute_split_per_line(spark, capsys):
    remove_shared_lines(documents(spark, [text_of("AB")] * 2)).filter(
        "text != ''"
    ).explain()
    assert capsys.readouterr().out.count("split(") == 1


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    result_df = remove_shared_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_removed_lines"]
    rows = collect_by_id(result_df)
    assert {doc_id: row.n_removed_lines for doc_id, row in rows.items()} == {
        **dict.fromkeys(range(1, 8), 0),
        6: 1,
    }
    assert (rows[1].text, rows[2].text, rows[6].text, rows[6]["row"]) == (
        None,
        "",
        "",
        "extra",
    )


def test_handles_empty_input(spark):
    assert run_line_dedup(spark, []) == []
