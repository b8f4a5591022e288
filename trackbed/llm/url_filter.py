"""URL filtering with a curated allow/block list, falling back to association rules for unmatched URLs.

FP-growth finds the combinations of URL tokens that are frequent among the URLs of one verdict and imply it
with high confidence. Each URL is compared only with the rules indexed by one of its tokens, and with the list
entries that match one of its host suffixes.
"""

from __future__ import annotations

from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame

from trackbed.functions.sql import with_pushdown_barrier, double, exprs
from trackbed.operators.lookups import GroupLookup
from trackbed.runtime import (
    broadcast_if_small,
    stage,
    stage_join_side,
    stage_with_metrics,
)

VERDICTS = ("allow", "block")

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.8,
    min_urls: int = 10,
) -> DataFrame:
    """Mine association rules ``verdict, tokens, key, confidence, support`` from all rows of ``url, blocked``.

    A rule's verdict and tokens must match a ``min_support`` fraction of the labelled URLs, and at least ``min_urls``.
    Rules that are supersets of another rule with the same verdict are pruned. A rule's ``key`` is its rarest token.

    All tokens of every URL are used. FP-growth enumerates every frequent itemset, so baskets are first reduced in
    two lossless ways: tokens that form a rule on their own are removed, and tokens that always co-occur are merged
    into one item. Rows with a null label are ignored, duplicate rows are all counted, and a verdict with too few
    URLs gets no rules.
    """
    label_expr = "if(boolean(blocked), 'block', 'allow') AS label"
    urls = _parse_urls(
        labelled_urls.filter("blocked IS NOT NULL").selectExpr("url", label_expr),
        "label",
    )
    urls, metrics = stage_with_metrics(
        urls.selectExpr("monotonically_increasing_id() AS basket", "label", "tokens")
    )
    min_count = max(1, min_urls, ceil(min_support * metrics.count))

    basket_tokens = urls.selectExpr("basket", "label", "explode(tokens) AS token")
    agg_exprs = (
        "count(1) AS size",
        "count_if(label = 'block') AS n_blocked",
        "bit_xor(xxhash64(basket)) AS company",
    )
    frequent_tokens = stage(
        basket_tokens.groupBy("token")
        .agg(*exprs(*agg_exprs))
        .selectExpr(
            "*",
            "stack(2, 'block', n_blocked, 'allow', size - n_blocked) AS (verdict, support)",
        )
        .filter(f"support >= {min_count}")
        .selectExpr(
            "*",
            "support / size AS confidence",
            "concat_ws(' ', verdict, size, company) AS item",
        )
    )
    is_confident = f"confidence >= {double(min_confidence)}"
    high_conf_tokens = frequent_tokens.filter(is_confident)
    low_conf_tokens = frequent_tokens.filter(f"NOT {is_confident}")
    multi_token_rules = _expand_item_rules(
        _mine_multi_token_rules(
            basket_tokens, low_conf_tokens, min_count, min_confidence
        ),
        low_conf_tokens,
    )
    single_token_rules = high_conf_tokens.selectExpr(
        "verdict", "array(token) AS tokens", "token AS key", "confidence", "support"
    )
    return single_token_rules.union(multi_token_rules)


def classify_urls(pages: DataFrame, entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``host``, ``path`` and ``verdict`` (allow or block) for each row of ``page_id, url``.

    A list entry ``host, path, verdict`` matches its host and all subdomains when its path is a prefix of the
    URL's path. The longest match takes precedence and is reported in ``rule``; ties resolve to block.
    If no entry matches, the highest-confidence mined rule whose tokens are all in the URL applies, and is reported in
    ``pattern`` and ``confidence``. Ties resolve to the higher support and then to block. Any other URL is allowed.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Entries containing a null
    are ignored. Duplicate rows and null ids are preserved.
    """
    urls = _parse_urls(
        pages.selectExpr("url", "struct(page_id, xxhash64(url) AS digest) AS page"),
        "page",
    )
    best_rule_expr = "max(struct(confidence, support, verdict, pattern)) AS mined"
    best_rules = (
        _match_rules(urls.select("page", "tokens"), rules)
        .groupBy("page")
        .agg(*exprs(best_rule_expr))
    )
    return (
        urls.drop("tokens")
        .join(_find_longest_matches(urls, entries).hint("merge"), "page", "left")
        .join(best_rules.hint("merge"), "page", "left")
        .selectExpr(
            "page.page_id",
            "host",
            "path",
            "entry.rule",
            "coalesce(entry.verdict, mined.verdict, 'allow') AS verdict",
            "array_join(mined.pattern, ' ') AS pattern",
            "mined.confidence",
        )
    )


def _mine_multi_token_rules(
    basket_tokens: DataFrame,
    low_conf_tokens: DataFrame,
    min_count: int,
    min_confidence: float,
) -> DataFrame:
    """Mine minimal multi-token rules with FP-growth. The output ``tokens`` holds item ids from ``low_conf_tokens``.

    Each verdict has its own items, and each URL produces one basket per verdict.
    """
    token_items = low_conf_tokens.groupBy("token", "size").agg(
        *exprs("collect_list(struct(verdict, item)) AS items")
    )
    baskets, metrics = stage_with_metrics(
        GroupLookup(token_items, ["token"])
        .join(basket_tokens, salt="basket")
        .selectExpr("basket", "label", "inline(items)")
        .groupBy("basket", "label", "verdict")
        .agg(*exprs("collect_set(item) AS items"))
        .filter("size(items) > 1")
        .selectExpr("if(label = verdict, array_append(items, verdict), items) AS items")
    )
    # Subtract 0.5 so that FPGrowth, which rounds up when converting the fraction to a count, recovers min_count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(metrics.count, min_count),
        minConfidence=min_confidence,
    )
    rules = stage(
        fp_growth.fit(baskets)
        .associationRules.filter(
            f"size(antecedent) > 1 AND consequent[0] IN {VERDICTS}"
        )
        .selectExpr(
            "consequent[0] AS verdict",
            "sort_array(antecedent) AS tokens",
            "antecedent[0] AS key",
            "confidence",
            f"bigint(round(support * {metrics.count})) AS support",
        )
    )
    redundant_rules = _match_rules(rules.select("tokens"), rules).filter(
        "size(pattern) < size(tokens)"
    )
    return rules.join(redundant_rules.select("tokens"), "tokens", "anti")


def _expand_item_rules(rules: DataFrame, low_conf_tokens: DataFrame) -> DataFrame:
    """Expand each item-level rule into token-level rules, taking the Cartesian product of its items' tokens."""
    item_tokens = low_conf_tokens.groupBy("item").agg(
        *exprs("collect_list(struct(size, token)) AS options")
    )
    extend_expr = "flatten(transform(chosen, head -> transform(options, one -> concat(head, array(one)))))"
    product_expr = f"aggregate(items, array(slice(items[0], 1, 0)), (chosen, options) -> {extend_expr})"
    return (
        rules.selectExpr("*", "explode(tokens) AS item")
        .join(item_tokens, "item")
        .groupBy("verdict", "tokens", "confidence", "support")
        .agg(*exprs("collect_list(options) AS items"))
        .selectExpr(
            "verdict", "confidence", "support", f"explode({product_expr}) AS spelled"
        )
        .selectExpr(
            "verdict",
            "sort_array(spelled.token)",
            "array_min(spelled).token",
            "confidence",
            "support",
        )
    )


def _ascii_lower_expr(text_expr: str) -> str:
    return f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _parse_urls(urls: DataFrame, passthrough_col: str) -> DataFrame:
    """Parse each URL into ``host``, ``path`` and ``tokens`` (letter sequences prefixed with their URL component)."""
    host, path, query = (
        f"coalesce(regexp_extract(string(url), r'{_URL_PARTS_PATTERN}', {group}), '')"
        for group in (1, 2, 3)
    )
    token_exprs = ", ".join(
        rf"transform(regexp_extract_all(lower({part}), r'\p{{L}}+', 0), word -> '{part}:' || word)"
        for part in ("host", "path", "query")
    )
    parsed = urls.selectExpr(
        passthrough_col,
        with_pushdown_barrier(
            f"{_ascii_lower_expr(host)} AS host", f"{path} AS path", f"{query} AS query"
        ),
    )
    return parsed.selectExpr(
        passthrough_col,
        "host",
        "path",
        f"array_distinct(concat({token_exprs})) AS tokens",
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``pattern`` is a subset of its ``tokens``, using ``key`` as the join key."""
    rule_index = stage_join_side(
        rules.selectExpr("key", "tokens AS pattern", "verdict", "confidence", "support")
    )
    candidates = df.selectExpr("*", "explode(tokens) AS key").join(rule_index, "key")
    return candidates.filter("size(array_except(pattern, tokens)) = 0")


def _find_longest_matches(urls: DataFrame, entries: DataFrame) -> DataFrame:
    entries = entries.selectExpr(
        f"{_ascii_lower_expr('host')} AS suffix", "path AS prefix", "verdict"
    ).dropna()
    entries, metrics = stage_with_metrics(
        entries, depth="coalesce(max(size(split(suffix, '[.]'))), 1)"
    )
    suffixes_expr = f"array_distinct(transform(sequence(1, {metrics.depth}), labels -> substring_index(host, '.', -labels)))"
    return (
        urls.selectExpr("page", "path", f"explode({suffixes_expr}) AS suffix")
        .join(broadcast_if_small(entries, metrics.count), "suffix")
        .filter("startswith(path, prefix)")
        .groupBy("page")
        .agg(
            *exprs(
                "max(struct(length(suffix || prefix), verdict, suffix || prefix AS rule)) AS entry"
            )
        )
    )
