"""Test URL rules and the URL classifier. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.llm import corpora
from tests.rows import create_df
from tonewire.llm.url_filter import ALLOW_ALL, fit_url_model, classify_urls
from tonewire.llm.url_rules import Rule

RULES = [
    Rule("allow", "test", "/"),
    Rule("block", "news.test", "/es/"),
    Rule("allow", "news.test", "/es/1"),
    Rule("allow", "tie.invalid"),
    Rule("block", "tie.invalid"),
]


def create_labelled_urls_df(spark, rows):
    return create_df(spark, "url string, blocked boolean", rows)


def create_rules_df(spark, rules):
    return create_df(spark, "verdict string, host string, path string", rules)


def create_pages_df(spark, urls):
    return create_df(spark, "page_id bigint, url string", enumerate(urls))


def generate_labelled_urls(seed, count):
    """Yield labelled URLs on new hosts; blocked URLs have a spam keyword in the host or path."""
    rng = random.Random(seed)
    for n in range(count):
        parts = corpora.generate_words((seed, n), 4)
        is_blocked = rng.random() < 0.3
        if is_blocked:
            parts[rng.randrange(4)] = rng.choice(["casino", "cheappills", "jackpot"])
        yield "https://{}-{}.invalid/{}/{}".format(*parts), is_blocked


@pytest.mark.parametrize("as_table", [False, True])
def test_parses_urls_and_applies_rules(spark, as_table):
    expected = [
        (
            "https://WWW.News.TEST/es/2?a=/b#c",
            "www.news.test",
            "/es/2",
            "news.test/es/",
            "block",
        ),
        ("https://news.test/es/10", "news.test", "/es/10", "news.test/es/1", "allow"),
        ("https://news.test/ES/", "news.test", "/ES/", "test/", "allow"),
        ("https://fakenews.test/es/", "fakenews.test", "/es/", "test/", "allow"),
        ("https://news.test?/es/", "news.test", "", None, "allow"),
        ("https://news.test:80/es/", "news.test:80", "/es/", None, "allow"),
        ("https://contest/", "contest", "/", None, "allow"),
        ("x://tie.invalid#/", "tie.invalid", "", "tie.invalid", "block"),
        ("?://É\n.a/b\nc://d", "É\n.a", "/b\nc://d", None, "allow"),
        ("file:///es/", "", "/es/", None, "allow"),
        ("news.test/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = create_pages_df(spark, [row[0] for row in expected])
    classified_df = classify_urls(
        pages_df, ALLOW_ALL, create_rules_df(spark, RULES) if as_table else RULES
    )
    actual = collect_sorted_rows(
        classified_df, "page_id", "url", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == expected


def test_rule_table_lookup_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path(min_labels):
        labels = rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(min_labels, 4))
        return (
            ".".join(labels),
            f"/{''.join(rng.choices('x/é', k=4))}"[: rng.randint(0, 5)],
        )

    def brute_force_match(host, path):
        matches = (
            r
            for r in rules
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        )
        best_rule = max(
            matches, key=lambda r: (len(r.name), len(r.host), r.verdict), default=None
        )
        return (best_rule.name, best_rule.verdict) if best_rule else (None, "allow")

    rules = [
        Rule(rng.choice(["allow", "block"]), *generate_host_and_path(2))
        for _ in range(500)
    ]
    url_parts = [generate_host_and_path(1) for _ in range(2_000)] + [
        rules[0][1:]
    ] * 1_000
    url_parts.append(
        (f"{'a.' * 50_000}{rules[0].host}", f"{rules[0].path}{'/' * 50_000}")
    )
    rule_rows = [(verdict, host, path or None) for verdict, host, path in rules * 2]
    rule_rows += [(None, "a", ""), ("watch", "a", ""), ("block", None, "")]
    pages_df = create_pages_df(spark, [f"x://{host}{path}" for host, path in url_parts])
    pages_df, rules_df = map(
        corpora.with_clashing_columns, (pages_df, create_rules_df(spark, rule_rows))
    )
    classified_df = classify_urls(pages_df, ALLOW_ALL, rules_df)
    actual = collect_sorted_rows(classified_df, "page_id", "rule", "verdict")
    assert actual == [
        (n, *brute_force_match(*parts)) for n, parts in enumerate(url_parts)
    ]
    corpora.assert_keeps_other_columns(classified_df, "host", "rule")


def test_handles_empty_rules_or_pages(spark):
    classified_df = classify_urls(
        create_pages_df(spark, ["x://news.test/es/"]),
        ALLOW_ALL,
        create_rules_df(spark, []),
    )
    assert collect_sorted_rows(classified_df, "rule", "verdict") == [(None, "allow")]
    assert classify_urls(
        create_pages_df(spark, []), ALLOW_ALL, create_rules_df(spark, RULES)
    ).isEmpty()


def test_unseen_hosts_are_classified_by_ngrams_unless_a_rule_matches(spark):
    model = fit_url_model(
        create_labelled_urls_df(
            spark,
            [*generate_labelled_urls(0, 600), (None, False), ("x://casino", None)],
        )
    )
    classified_df = classify_urls(
        corpora.with_clashing_columns(
            create_labelled_urls_df(spark, generate_labelled_urls(1, 1_000))
        ),
        model,
    )
    assert (
        classified_df.filter(F.col("blocked") == (F.col("verdict") == "block")).count()
        >= 990
    )
    assert "Exchange" not in corpora.get_physical_plan(classified_df)
    corpora.assert_keeps_other_columns(classified_df, "host", "rule")

    edge_case_urls = [
        None,
        None,
        "x://casino.test/",
        f"x://a.invalid/{'/' * 200_000}casino/jackpot",
    ]
    classified_df = classify_urls(
        create_df(spark, "n int, url string", enumerate(edge_case_urls)), model, RULES
    )
    assert [row[1] for row in collect_sorted_rows(classified_df, "n", "verdict")] == [
        "allow"
    ] * 3 + ["block"]


def test_model_works_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    model = fit_url_model(
        create_labelled_urls_df(spark, generate_labelled_urls(0, 30)), max_iterations=2
    )
    pages_df = create_labelled_urls_df(spark, generate_labelled_urls(1, 9)).repartition(
        2
    )
    assert len(collect_sorted_values(classify_urls(pages_df, model), "verdict")) == 9


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([False], "allow"), ([True], "block")]
)
def test_verdict_is_constant_with_fewer_than_two_classes(spark, labels, verdict):
    model = fit_url_model(
        create_labelled_urls_df(spark, [("x://a.invalid", label) for label in labels])
    )
    assert set(
        collect_sorted_values(
            classify_urls(
                create_labelled_urls_df(spark, generate_labelled_urls(2, 9)), model
            ),
            "verdict",
        )
    ) == {verdict}
    assert classify_urls(create_labelled_urls_df(spark, []), model, RULES).isEmpty()
