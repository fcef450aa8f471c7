"""Tests for PII detection against reference regexes and for masking of identifying terms."""

import random
import re
from math import log

from lanewise.llm.pii import TERM, sanitise
from tests.llm.corpus import collect_by_id, documents, make_edge_case_documents
from tests.support.work import rows_moved

# All addresses, numbers and names in this module are synthetic.
FRAGMENTS = [
    *"a@.+-_ ()\n😀é0159",
    "ann@mail.test",
    "10.0.0.255",
    "1.2.3.256",
    "0000000000001.",
    "4111111111111111",
    "4111-1111 1111-1111",
    "+1 (555) 010-0199",
]


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        16 <= len(extract_digits(text)) <= 19
        and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def test_spans_match_reference_detectors(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(500)]
    texts.append("a@b.c_d@e.f")
    rows = collect_by_id(sanitise(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert [
            span[:3] for span in rows[doc_id].spans if span.kind != TERM
        ] == expected
        assert (rows[doc_id].text == text) == (not expected)


def test_identifying_terms_are_generalised_or_removed(spark):
    expected_by_text = {
        "the 😀 Zyxwell of marlinspike: zyx@mail.test": "the 😀 [removed] of mar*: [email]",
        "zyx@mail.test, the ZYXWELL market": "[email], the [removed] market",
        "once Marlinspike zyxwell zyx@mail.test": "[removed] mar* [removed] [email]",
        "only Quibble uses 10.0.0.1": "[removed] [removed] [removed] [ip]",
        "+4111111111111111@mail.test twice": "[email] [removed]",
    }
    clean_texts = [f"the market of day {i}" for i in range(200)]
    texts = [*expected_by_text, "only Quibble uses 10.0.0.1", *clean_texts]
    rows = collect_by_id(sanitise(documents(spark, texts)))
    assert [rows[doc_id].text for doc_id in range(len(texts))] == [
        expected_by_text.get(text, text) for text in texts
    ]


def test_masks_unique_terms_and_keeps_common_terms_for_entity_seen_once(spark):
    clean_texts = [f"only guest {i} uses it" for i in range(50)]
    rows = collect_by_id(
        sanitise(documents(spark, ["only Quibble uses 10.0.0.1", *clean_texts]))
    )
    assert [rows[doc_id].text for doc_id in range(51)] == [
        "only [removed] uses [ip]",
        *clean_texts,
    ]


def test_term_spans_match_brute_force_scoring(spark):
    rng = random.Random(3)
    words = [[f"w{int(rng.paretovariate(0.5))}" for _ in range(6)] for _ in range(300)]
    addresses = [
        [f"10.0.0.{rng.randrange(120)}" for _ in range(doc_id % 5 // 2)]
        for doc_id in range(300)
    ]
    docs = [
        doc_words + doc_addresses for doc_words, doc_addresses in zip(words, addresses)
    ]
    doc_ids_by_token = {
        token: {doc_id for doc_id, doc in enumerate(docs) if token in doc}
        for token in sum(docs, [])
    }

    def discloses(word, address):
        information_content = log(len(docs) / len(doc_ids_by_token[address]))
        conditional_prob = len(
            doc_ids_by_token[word] & doc_ids_by_token[address]
        ) / len(doc_ids_by_token[word])
        return information_content + log(conditional_prob) >= 0.9 * information_content

    texts = [" ".join(doc) for doc in docs]
    rows = collect_by_id(sanitise(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        expected = [
            word
            for word in words[doc_id]
            if any(discloses(word, a) for a in addresses[doc_id])
        ]
        assert [
            text[s.start : s.end] for s in rows[doc_id].spans if s.kind == TERM
        ] == expected


def test_long_repetitive_input_does_not_hang_or_overflow(spark):
    texts = ["a" * 300_000 + "@", "1" * 300_000, "1 " * 150_000, "a@b" + ".c" * 100_000]
    rows = collect_by_id(sanitise(documents(spark, texts)))
    assert [rows[doc_id].text for doc_id in range(4)] == [*texts[:3], "[email]"]


def test_masks_long_email_list_and_preserves_surrounding_text(spark):
    line_template = "\ufeff😀é {} \ufffe\n"
    text = "".join(line_template.format(f"user{i}@mail.test") for i in range(50_000))
    [row] = sanitise(documents(spark, [text])).select("text").collect()
    assert (
        row.text.splitlines(keepends=True) == [line_template.format("[email]")] * 50_000
    )


def test_does_not_shuffle_clean_texts_or_individual_words(as_if_huge, tmp_path):
    rng, num_words = random.Random(5), 10_000
    common_words = [f"w{letter}rd" for letter in "abcdefghijklmnopqrst"]
    texts = [" ".join(rng.choices(common_words, k=num_words)) for _ in range(40)]
    docs_df = documents(as_if_huge, [f"{texts[0]} Quibble 10.0.0.1", *texts[1:]])
    with rows_moved(as_if_huge, tmp_path / "log") as metrics:
        rows = collect_by_id(sanitise(docs_df).select("doc_id", "spans"))
    assert [span.mask for span in rows[0].spans] == ["[ip]", "[removed]"]
    assert metrics["shuffled"] < num_words / 2
    assert metrics["shuffled_bytes"] < sum(map(len, texts)) / 10


def test_non_identifying_common_terms_are_filtered_before_shuffle(as_if_huge, tmp_path):
    num_docs, num_words = 100, 500
    # Avoid adjacent digits, which would make each word a card number candidate too.
    common_text = " ".join(f"word{'x'.join(str(i))}" for i in range(num_words))
    texts = [f"{common_text} q{i}x user{i}@mail.test" for i in range(num_docs)]
    with rows_moved(as_if_huge, tmp_path / "log") as metrics:
        masked_rows = sanitise(documents(as_if_huge, texts)).select("text").collect()
    assert [row.text for row in masked_rows] == [
        f"{common_text} [removed] [email]"
    ] * num_docs
    assert metrics["shuffled"] < num_docs * num_words / 2


def test_masks_entities_with_nulls_duplicate_ids_and_invalid_matches(as_if_huge):
    rows = [
        (None, "Nobody 10.0.0.1"),
        (1, None),
        (2, ""),
        (3, "Quibble 10.0.0.3"),
        (3, "Quibble 10.0.0.3"),
        (4, "an earlier text 10.0.0.4"),
        (4, "the text that stands"),
        (5, "Zyxwell 1.2.3.256 1.2.3.99999999999"),
        (6, "1.2.3.256 then 10.0.0.6"),
    ]
    conf_key = "spark.sql.requireAllClusterKeysForCoPartition"
    original_value = as_if_huge.conf.get(conf_key)
    result = collect_by_id(
        sanitise(as_if_huge.createDataFrame(rows, "doc_id long, text string"))
    )
    assert {doc_id: row.text for doc_id, row in result.items()} == {
        1: None,
        2: "",
        3: "[removed] [ip]",
        4: "the text that stands",
        5: "Zyxwell 1.2.3.256 1.2.3.99999999999",
        6: "1.2.3.256 [removed] [ip]",
    }
    assert as_if_huge.conf.get(conf_key) == original_value


def test_handles_edge_case_rows(spark):
    rows = collect_by_id(sanitise(make_edge_case_documents(spark)))
    assert {doc_id: row.spans for doc_id, row in rows.items()} == dict.fromkeys(
        range(1, 8), []
    )
    assert (rows[1].text, rows[2].text, rows[2]["start"]) == (None, "", "extra")


def test_handles_empty_input(spark):
    assert sanitise(documents(spark, [])).collect() == []
