"""Test URL rules against hand-computed cases, and rule mining against brute-force counts."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql.functions import col

from lanewise.llm.queries import URL_RULES
from lanewise.llm.url_filter import (
    apply_mined_rules,
    apply_rule_list,
    mine_url_rules,
    create_rule_table,
    tokenize_url,
)
from tests.llm.corpus import with_conflicting_columns

# All URLs are synthetic test data.
CASES = {
    "http://A.Example.ORG/es/x?q": (
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12#f": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org?u=x://y.com/de/": ("example.org", "", None, None),
    "x://com/de/\nz": ("com", "/de/\nz", "com/de/", "block"),
    "http://É.borg/": ("É.borg", "/", None, None),
    "http://a.com:80/fr/": ("a.com:80", "/fr/", None, None),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_labelled_urls(rng, count):
    """Yield (url, verdict) pairs, blocking the host 'casino' and paths with 'free' and 'pills'."""
    for i in range(count):
        host = rng.choice(["casino", "news", "shop", "wiki"])
        path = rng.sample(["free", "pills", "cats", "maps"], 2)
        is_blocked = host == "casino" or set(path) == {"free", "pills"}
        yield f"http://{host}.test/{'/'.join(path)}/{i}", (
            "block" if is_blocked else "allow"
        )


def test_applies_longest_matching_rule_to_each_row(spark):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url, "x") for url in CASES] * 2, ["url", "host"])
    )
    rows = apply_rule_list(pages_df, create_rule_table(spark, URL_RULES)).collect()
    assert len(rows) == 2 * len(CASES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == CASES


def test_mines_minimal_high_confidence_rules_that_generalise(spark):
    rng = random.Random(1)
    labelled_df = spark.createDataFrame(
        make_labelled_urls(rng, 600), "url string, verdict string"
    )
    rules_df = mine_url_rules(labelled_df, min_support=0.02)

    itemset_counts, rule_counts = Counter(), Counter()
    for tokens, verdict in labelled_df.select(
        tokenize_url(col("url")), "verdict"
    ).collect():
        itemsets = [
            frozenset(items) for n in range(1, 6) for items in combinations(tokens, n)
        ]
        itemset_counts.update(itemsets)
        rule_counts.update((itemset, verdict) for itemset in itemsets)
    frequent_rules = {
        key: n / itemset_counts[key[0]] for key, n in rule_counts.items() if n >= 12
    }
    confident_rules = {
        key: confidence
        for key, confidence in frequent_rules.items()
        if confidence >= 0.95
    }
    minimal_rules = {
        (tokens, verdict): rule_counts[tokens, verdict]
        for (tokens, verdict), confidence in confident_rules.items()
        if not any(
            t < tokens and v == verdict and c >= confidence
            for (t, v), c in confident_rules.items()
        )
    }
    assert {
        (frozenset(r.antecedent), r.verdict): r.support for r in rules_df.collect()
    } == minimal_rules

    holdout_df = spark.createDataFrame(make_labelled_urls(rng, 200), labelled_df.schema)
    predictions = apply_mined_rules(holdout_df, rules_df).collect()
    assert [row.mined_verdict for row in predictions] == [
        row.verdict for row in predictions
    ]


def test_rules_combine_tokens_separated_by_many_rare_tokens(spark):
    rng = random.Random(2)

    def make_url(first, last):
        return f"http://shop.test/{first}/{'/'.join(map(str, rng.sample(range(10**9), 30)))}/{last}"

    verdicts = {
        ("free", "pills"): "block",
        ("free", "maps"): "allow",
        ("cats", "pills"): "allow",
    }
    rows = [
        (make_url(*token_pair), verdict)
        for token_pair, verdict in verdicts.items()
        for _ in range(20)
    ]
    rules_df = mine_url_rules(spark.createDataFrame(rows, "url string, verdict string"))
    [rule] = rules_df.filter("verdict = 'block'").collect()
    assert (rule.antecedent, rule.support, rule.confidence) == (
        ["path:free", "path:pills"],
        20,
        1,
    )


def test_rules_combine_tokens_separated_by_many_frequent_tokens(spark):
    shared_path = "/".join(map(str, range(40)))
    verdicts = {
        ("x.y", "casino=on"): "block",
        ("x.y", "maps"): "allow",
        ("z", "casino=on"): "allow",
    }
    rows = [
        (f"http://{host}/{shared_path}?{query}", v)
        for (host, query), v in verdicts.items()
    ] * 20
    rows += [("http://x.y/?casino=on", "block")] * 10
    rules_df = mine_url_rules(spark.createDataFrame(rows, "url string, verdict string"))
    block_rules = rules_df.filter("verdict = 'block'").collect()
    assert sorted(
        (rule.antecedent, rule.support, rule.confidence) for rule in block_rules
    ) == [
        ([f"host:{host}", f"query:{query}"], 30, 1)
        for host in "xy"
        for query in ("casino", "on")
    ]

    holdout_verdicts = {"http://y/?on": "block", "http://y/?off": "allow"}
    predictions = apply_mined_rules(
        spark.createDataFrame(zip(holdout_verdicts), "url string"), rules_df
    ).collect()
    assert {row.url: row.mined_verdict for row in predictions} == holdout_verdicts


def test_handles_edge_case_rows_and_long_frequent_url(spark):
    long_url = "http://long.test/" + "/".join(map(str, range(200)))
    rows = [(long_url, "block")] * 20 + [
        (None, "block"),
        ("", None),
        ("http://x.y/", None),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "url string, verdict string")
    )
    predictions = apply_mined_rules(pages_df, mine_url_rules(pages_df)).collect()
    assert Counter(row.mined_verdict for row in predictions) == {
        "block": 20,
        "allow": 3,
    }


def test_handles_empty_input(spark):
    labelled_df = apply_rule_list(
        spark.createDataFrame([], "url string"), create_rule_table(spark, [])
    )
    assert apply_mined_rules(labelled_df, mine_url_rules(labelled_df)).collect() == []
