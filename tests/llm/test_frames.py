"""Tests that deduplication keeps one row per ID, at a cost that scales with the duplicates."""

from lanewise.llm.frames import deduplicate_by_id
from tests.llm.corpus import collect_by_id, documents, make_edge_case_documents
from tests.support.work import rows_moved


def test_single_duplicate_id_does_not_shuffle_other_rows(spark, tmp_path):
    docs_df = documents(spark, ["some text"] * 500)
    deduplicated_df = deduplicate_by_id(docs_df.union(docs_df.filter("doc_id = 7")))
    with rows_moved(spark, tmp_path / "log") as metrics:
        assert sorted(collect_by_id(deduplicated_df)) == list(range(500))
    assert metrics["shuffled"] == 0


def test_result_is_the_same_with_and_without_broadcast(spark, as_if_huge):
    def deduplicate(session):
        return deduplicate_by_id(
            make_edge_case_documents(session).select(
                "text", "`a.b`", "doc_id", "count", "row"
            )
        )

    broadcast_df = deduplicate(spark)
    no_broadcast_df = deduplicate(as_if_huge)
    assert (
        broadcast_df.columns
        == no_broadcast_df.columns
        == ["text", "a.b", "doc_id", "count", "row"]
    )
    assert collect_by_id(broadcast_df) == collect_by_id(no_broadcast_df)
    assert collect_by_id(broadcast_df)[7].text == "the second text of this id"
