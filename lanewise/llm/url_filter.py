"""URL classification using a list of host and path rules, and association rules mined from labels.

FP-growth finds the URL token sets associated with a verdict. Rules with low support or confidence
are pruned, as are those made redundant by a shorter rule. The rest are stored in an inverted index,
each keyed by its rarest token. Everything runs in Spark's JVM.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    xxhash64,
)

from lanewise.llm.frames import column, stored, tidy

_VERDICT_PREFIX = "verdict:"
_RULE_COLUMNS = ("token", "antecedent", "verdict", "confidence", "support")


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """A table for ``apply_rule_list`` from pairs such as ``("block", "example.org/es/")``."""
    rule_structs = [
        struct(*map(lit, (host, slash + path, verdict)))
        for verdict, rule in rules
        for host, slash, path in [rule.partition("/")]
    ]
    rule_array = array(*rule_structs).cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rule_array))


def apply_rule_list(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, and the matching ``rule`` and ``verdict``.

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest match wins, with ties going to "block" over "allow".
    If no rule matches, ``rule`` and ``verdict`` are null. A null URL, or one without "://", has an
    empty host and path. Every row is classified, including duplicates, regardless of its other
    columns. Existing columns with the output names are overwritten.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    parsed = pages.select(
        struct(*map(column, pages.columns)).alias("row"),
        _host(col("url")).alias("host"),
        _url_part(col("url"), 2).alias("path"),
    )
    rules = rules.selectExpr(
        "host AS domain", "path AS prefix", "host || path AS rule", "verdict"
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains_sql = f"""transform(sequence(1, least(size(labels), {max_depth})),
                            n -> array_join(slice(labels, -n, n), '.'))"""
    best_matches = (
        parsed.select("host", "path", split("host", r"\.").alias("labels"))
        .withColumn("domain", explode(expr(domains_sql)))
        .join(rules, "domain")
        .filter("startswith(path, prefix)")
        .groupBy("host", "path")
        .agg(F.max(struct(length("rule"), "verdict", "rule")).alias("best"))
    )
    classified = parsed.join(stored(best_matches), ["host", "path"], "left")
    return classified.select("row.*", "host", "path", "best.rule", "best.verdict")


def tokenize_url(url: Column) -> Column:
    """Return the distinct letter or digit runs in a URL's host, path and query, tagged by part."""

    def extract_tokens(group_index: int, prefix: str) -> Column:
        tokens = regexp_extract_all(
            lower(_url_part(url, group_index)), lit(r"\p{L}+|\p{N}+"), 0
        )
        return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

    return array_distinct(
        concat(
            extract_tokens(1, "host"),
            extract_tokens(2, "path"),
            extract_tokens(3, "query"),
        )
    )


@tidy
def mine_url_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.95,
    min_urls: int = 8,
) -> DataFrame:
    """Mine association rules from the rows of ``labelled`` (``url``, ``verdict``) with a verdict.

    A rule must hold for at least a ``min_support`` fraction of those rows and at least ``min_urls``
    rows, counting duplicates. Rarer tokens cannot appear in any rule and are filtered out first.
    Each URL's remaining tokens form one basket. Tokens that occur in exactly the same URLs are
    collapsed into one representative, so a long, frequent URL does not generate every subset of its
    tokens. The representative's rules are then expanded to each equivalent token.

    Returns ``antecedent``, ``verdict``, ``confidence``, ``support`` as a URL count, and the
    ``token`` that indexes the rule. The result is empty if there are too few labels.
    """
    urls = stored(
        labelled.filter(isnotnull("verdict"))
        .select(tokenize_url(col("url")).alias("tokens"), "verdict")
        .filter("size(tokens) > 0")
        .withColumn("number", monotonically_increasing_id())
    )
    min_count = max(min_support * urls.count(), min_urls)
    frequent_tokens = stored(_frequent_tokens(urls, min_count))
    baskets = stored(_build_baskets(urls, frequent_tokens.filter("token = leader")))
    num_baskets = baskets.count()
    # FP-growth takes support as a fraction of the baskets and rounds the resulting count up.
    support_fraction = min((min_count - 1e-6) / max(num_baskets, 1), 1.0)
    model = FPGrowth(minSupport=support_fraction, minConfidence=min_confidence).fit(
        baskets
    )
    rules = stored(
        model.associationRules.filter(col("consequent")[0].startswith(_VERDICT_PREFIX))
        .select(
            array_sort("antecedent").alias("antecedent"),
            substr(col("consequent")[0], lit(len(_VERDICT_PREFIX) + 1)).alias(
                "verdict"
            ),
            "confidence",
            F.round(col("support") * num_baskets).cast("long").alias("support"),
        )
        .filter(col("support") >= min_count)
    )
    candidates = stored(_index_rules(_prune_by_parent_rules(rules), frequent_tokens))
    minimal_rules = _prune_redundant_rules(candidates).drop("token")
    return _index_rules(_expand_rules(minimal_rules, frequent_tokens), frequent_tokens)


def apply_mined_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add each ``url``'s ``mined_verdict`` and the ``mined_rule`` that produced it.

    A rule matches if the URL contains all of its tokens. Matches are ranked by confidence, support,
    verdict and antecedent, all descending. If none matches, as for a null URL, the verdict is
    ``default``. Every row is classified, including duplicates. Existing columns with the output
    names are overwritten.
    """
    pages = pages.drop("mined_verdict", "mined_rule")
    urls = pages.select("url").distinct().withColumn("tokens", tokenize_url(col("url")))
    rank_key = struct("confidence", "support", "verdict", "antecedent")
    best_matches = (
        _match_rules(urls, rules).groupBy("url").agg(F.max(rank_key).alias("best"))
    )
    keyed_pages = pages.select("url", struct(*map(column, pages.columns)).alias("row"))
    return keyed_pages.join(stored(best_matches), "url", "left").select(
        "row.*",
        coalesce("best.verdict", lit(default)).alias("mined_verdict"),
        array_join("best.antecedent", " ").alias("mined_rule"),
    )


def _url_part(url: Column, group_index: int) -> Column:
    return coalesce(
        regexp_extract(url, "://([^/?#]*)([^?#]*)([^#]*)", group_index), lit("")
    )


def _host(url: Column) -> Column:
    return translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def _frequent_tokens(urls: DataFrame, min_count: float) -> DataFrame:
    """Return each frequent ``token`` with its ``count`` and representative (``leader``).

    The representative is the lexicographically first token that occurs in exactly the same URLs.
    """
    return (
        urls.select("number", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(count("*").alias("count"), bit_xor(xxhash64("number")).alias("holders"))
        .filter(col("count") >= min_count)
        .withColumn(
            "leader", F.min("token").over(Window.partitionBy("count", "holders"))
        )
        .drop("holders")
    )


def _build_baskets(urls: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build one basket per URL from its verdict and its tokens that are in ``vocabulary``."""
    verdict_item = concat(lit(_VERDICT_PREFIX), "verdict")
    return (
        urls.select("number", "verdict", explode("tokens").alias("token"))
        .join(vocabulary, "token", "left_semi")
        .groupBy("number", "verdict")
        .agg(collect_list("token").alias("tokens"))
        .select(array_append("tokens", verdict_item).alias("items"))
    )


def _expand_rules(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Expand rules over representative tokens to every combination of their equivalent tokens."""
    token_groups = frequent_tokens.groupBy("leader").agg(
        collect_list("token").alias("peers")
    )
    combinations_sql = """aggregate(groups, array(CAST(array() AS array<string>)), (chosen, peers) ->
        flatten(transform(chosen, part -> transform(peers, one -> array_append(part, one)))))"""
    return (
        rules.withColumn("leader", explode("antecedent"))
        .join(token_groups, "leader")
        .groupBy(*rules.columns)
        .agg(collect_list("peers").alias("groups"))
        .withColumn("choice", explode(expr(combinations_sql)))
        .withColumn("antecedent", array_sort("choice"))
        .select(*rules.columns)
    )


def _index_rules(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Index each rule by its rarest token to minimize false candidates during lookup."""
    return (
        rules.withColumn("token", explode("antecedent"))
        .join(token_counts, "token")
        .groupBy(*rules.columns)
        .agg(F.min(struct("count", "token"))["token"].alias("token"))
        .select(*_RULE_COLUMNS)
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the indexed rules whose antecedent is a subset of its ``tokens``."""
    candidates = df.withColumn("token", explode("tokens")).join(rules, "token")
    return candidates.filter("forall(antecedent, one -> array_contains(tokens, one))")


def _prune_by_parent_rules(rules: DataFrame) -> DataFrame:
    """Drop rules whose parent (one token fewer, same verdict) has equal or higher confidence.

    This reduces the number of rules that need pairwise comparison.
    """
    parent_rules = rules.selectExpr(
        "antecedent AS part", "verdict", "confidence AS sureness"
    )
    parent_antecedents = expr(
        "transform(antecedent, one -> array_remove(antecedent, one))"
    )
    redundant = (
        rules.withColumn("part", explode(parent_antecedents))
        .join(parent_rules, ["part", "verdict"])
        .filter("sureness >= confidence")
        .select("antecedent", "verdict")
    )
    return rules.join(redundant, ["antecedent", "verdict"], "left_anti")


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules subsumed by a shorter one with the same verdict and equal or higher confidence."""
    candidates = rules.selectExpr(
        "antecedent AS tokens", "verdict AS claim", "confidence AS sureness"
    )
    redundant = (
        _match_rules(candidates, rules)
        .filter(
            "size(antecedent) < size(tokens) AND verdict = claim AND confidence >= sureness"
        )
        .selectExpr("tokens AS antecedent", "claim AS verdict")
    )
    return rules.join(redundant, ["antecedent", "verdict"], "left_anti").select(
        *_RULE_COLUMNS
    )
