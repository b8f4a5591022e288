"""Test URL allow/block lists and mined association rules. All URLs are fictional."""

from collections import Counter
from itertools import combinations, product
from random import Random

from tests.llm.texts import as_multiset
from trackbed.llm.corpus import literal_table
from trackbed.llm.queries import URL_LIST, url_verdicts
from trackbed.llm.url_filter import classify_urls, mine_rules


def make_labelled_urls_df(spark, rows):
    return spark.createDataFrame(rows, "url string, blocked boolean").coalesce(2)


def collect_url_verdicts(spark, urls, rules_df, entries=URL_LIST):
    pages_df = spark.createDataFrame(
        list(enumerate(urls)), "page_id bigint, url string"
    )
    url_list_df = literal_table(spark, entries, "host", "path", "verdict")
    return classify_urls(pages_df, url_list_df, rules_df).orderBy("page_id").collect()


def test_longest_matching_entry_takes_precedence(session):
    cases = {
        "http://A.Example.NET/en/1?x=/#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://É.org#/fr/": ("É.org", "", None, "allow"),
        "http://b.org/fr/x://example.com/de/\n": (
            "b.org",
            "/fr/x://example.com/de/\n",
            "org/fr/",
            "allow",
        ),
        "://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "example.net/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = collect_url_verdicts(
        session, cases, mine_rules(make_labelled_urls_df(session, []))
    )
    assert [tuple(row[1:5]) for row in actual] == list(cases.values())


def test_blocks_token_combination_but_not_individual_tokens(spark):
    token_pairs = [*product(["free", "fair", "old"], ["bets", "maps", "news"])] * 12
    rows = [
        (f"http://{a}-{b}.test/{i}", (a, b) == ("free", "bets"))
        for i, (a, b) in enumerate(token_pairs)
    ]
    rules_df = mine_rules(
        make_labelled_urls_df(
            spark, [*rows, (None, True), ("http://free-bets.test/", None)]
        )
    )
    urls = [
        "http://bets.free.other/",
        "http://free.test/bets",
        "http://free-bets.test/ok",
        "http://tie.test/",
    ]
    entries = [
        ("test", "/ok", "allow"),
        ("tie.test", "/", "allow"),
        ("tie.test", "/", "block"),
        (None, "", "block"),
    ]
    actual = collect_url_verdicts(spark, urls, rules_df, entries)
    assert [row.verdict for row in actual] == ["block", "allow", "allow", "block"]
    assert (actual[0].pattern, actual[0].confidence) == ("host:bets host:free", 1)


def minimal_rules(rows):
    labelled_itemsets = [
        (itemset, blocked)
        for words, blocked in rows
        for size in range(1, 7)
        for itemset in combinations(words, size)
    ]
    itemset_counts = Counter(itemset for itemset, _ in labelled_itemsets)
    rule_counts = Counter(labelled_itemsets)
    strong_rules = [
        rule
        for rule in rule_counts
        if rule_counts[rule] >= 10
        and rule_counts[rule] / itemset_counts[rule[0]] >= 0.8
    ]
    for itemset, blocked in strong_rules:
        if not any(
            set(other_itemset) < set(itemset) and other_blocked == blocked
            for other_itemset, other_blocked in strong_rules
        ):
            support = rule_counts[itemset, blocked]
            yield "block" if blocked else "allow", [
                f"host:{word}" for word in itemset
            ], support / itemset_counts[itemset], support


def test_rules_and_verdicts_match_brute_force(session):
    rng, rows = Random(3), []
    for _ in range(400):
        words = set(rng.sample("abcdefg", 4))
        block_probability = (
            0.9 if {"a", "b"} <= words or {"c", "d", "e"} <= words else 0.1
        )
        rows.append(
            (
                sorted(words | {word * 2 for word in words & {"a", "c"}}),
                rng.random() < block_probability,
            )
        )
    rules_df = mine_rules(
        make_labelled_urls_df(
            session, [(f"http://{'.'.join(words)}", blocked) for words, blocked in rows]
        )
    )
    expected_rules = list(minimal_rules(rows))
    assert (
        min(
            Counter(rule[0] for rule in expected_rules)[verdict]
            for verdict in ("allow", "block")
        )
        > 1
    )
    assert as_multiset(rules_df.drop("key").collect()) == as_multiset(expected_rules)

    hosts = [
        rng.sample([*"abcdefg", "aa", "cc"], rng.randrange(1, 8)) for _ in range(200)
    ]
    for host, row in zip(
        hosts,
        collect_url_verdicts(
            session, [f"http://{'.'.join(host)}" for host in hosts], rules_df
        ),
        strict=True,
    ):
        host_tokens = {f"host:{word}" for word in host}
        matching_rules = [
            (rule_confidence, support, verdict, " ".join(tokens))
            for verdict, tokens, rule_confidence, support in expected_rules
            if set(tokens) <= host_tokens
        ]
        confidence, _, verdict, pattern = max(
            matching_rules, default=(None, 0, "allow", None)
        )
        assert (row.verdict, row.pattern, row.confidence) == (
            verdict,
            pattern,
            confidence,
        )


def test_unlisted_urls_fall_back_to_mined_rules(spark, data_root):
    assert (
        url_verdicts(spark, str(data_root / "sf0.1"))
        .filter("rule IS NULL AND pattern IS NOT NULL")
        .count()
        > 100
    )


def test_url_with_many_tokens_retains_individually_weak_token(spark):
    host_labels = ["w" * size for size in range(1, 41)]
    base_url = f"http://{'.'.join(host_labels)}"
    rows = [
        (f"{base_url}/de/", True),
        (f"{base_url}/en/", False),
        *[("http://other.test/de/", False)] * 4,
    ] * 20
    rules_df = mine_rules(make_labelled_urls_df(spark, rows))
    block_rules_df = rules_df.filter("verdict = 'block'").drop("verdict", "key")
    assert as_multiset(block_rules_df.collect()) == as_multiset(
        ([f"host:{host_label}", "path:de"], 1.0, 20) for host_label in host_labels
    )
    assert [
        row.verdict
        for row in collect_url_verdicts(spark, [url for url, _ in rows[:3]], rules_df)
    ] == ["block", "allow", "allow"]


def test_duplicate_urls_with_many_tokens_do_not_cause_itemset_explosion(spark):
    url = "http://spam.test/" + "/".join("w" * size for size in range(1, 60))
    rules_df = mine_rules(
        make_labelled_urls_df(
            spark, [(url, True)] * 30 + [("http://fine.test/", False)] * 30
        )
    )
    assert [
        row.verdict
        for row in collect_url_verdicts(spark, [url, "http://fine.test/"], rules_df)
    ] == ["block", "allow"]
