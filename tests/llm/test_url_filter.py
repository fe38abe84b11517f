import random
import re

import pytest
from pyspark.sql import functions as F

from ridelake.llm.bloom_cascade import BloomCascade
from ridelake.llm.queries import URL_RULES, read_corpus_table, url_verdicts
from ridelake.llm.url_filter import classify_urls
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_matches_sql_definition,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, executed_plan

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_multilevel_cascade_is_exact_on_its_universe(spark):
    universe = spark.range(20_000).select("id", F.col("id").cast("string").alias("key"))
    cascade = BloomCascade.of(
        universe.where("id % 7 = 0"), universe, universe_size=20_000, error_rate=0.25
    )
    assert len(cascade.levels) >= 4
    assert universe.where(
        cascade.contains(F.col("key")) != (F.col("id") % 7 == 0)
    ).isEmpty()
    assert not universe.where(
        cascade.levels[0].might_contain(F.col("key")) & (F.col("id") % 7 != 0)
    ).isEmpty()


@pytest.mark.parametrize("rules_per_cascade", [1000, 25])
def test_verdicts_match_brute_force(spark, rules_per_cascade):
    rng = random.Random(5)

    def random_host_and_path(min_labels: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(min_labels, 3))
        )
        return host, "".join(rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 2)))

    rules = [
        (*random_host_and_path(1), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    url_parts = [random_host_and_path(2) for _ in range(500)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (
                page_id,
                best_rule and best_rule[0] + best_rule[1],
                best_rule[2] if best_rule else "block",
            )
        )
    pages = table(
        spark,
        PAGES,
        enumerate(f"http://{host.upper()}{path}?q" for host, path in url_parts),
    )

    classified = classify_urls(
        pages,
        table(spark, RULES, rules),
        default="block",
        rules_per_cascade=rules_per_cascade,
    )

    assert_same_rows(classified.select("page_id", "rule", "verdict"), expected)
    assert not re.search("Join|Exchange|Python", executed_plan(classified))


def test_handles_edge_case_urls_invalid_rules_and_conflicting_columns(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://net/",
        "http://EXAMPLE.net/en/?a#b",
        "x://İ.NET/",
    ]
    urls += [
        "http://myexample.net/en/",
        "http://example.net/EN/",
        "http://a.org?/fr/",
        "http://a.net:80/",
    ]
    urls += [
        "a?b=http://example.com/de/x://org/fr/",
        "http://a\n.org/fr/\n",
        "http://a.net./",
    ]
    urls.append("http://" + "a." * 50_000 + "net" + "/b" * 50_000)
    pages = table(spark, PAGES, [*enumerate(urls), (None, "http://a.net/")])
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("ne", "t", "block"),
        ("org/fr", "/", "block"),
    ]
    rules = table(spark, RULES, [*URL_RULES * 2, *invalid_rules, ("org", "/", None)])

    classified = classify_urls(
        with_conflicting_columns(pages).withColumn("verdict", F.lit(0)), rules
    )

    assert_matches_sql_definition(
        classified.select("page_id", "host", "path", "rule", "verdict"),
        "url_verdicts",
        pages=pages,
    )
    assert_conflicting_columns_preserved(classified)


def test_handles_empty_pages_empty_rules_and_duplicate_rows(spark):
    assert (
        classify_urls(table(spark, PAGES, []), table(spark, RULES, URL_RULES)).collect()
        == []
    )
    classified = classify_urls(
        table(spark, PAGES, [(1, "http://a.net/b")] * 2), table(spark, RULES, [])
    )
    assert (
        classified.collect()
        == [(1, "http://a.net/b", "a.net", "/b", None, "allow")] * 2
    )


def test_query_matches_sql_definition(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    pages = read_corpus_table(spark, data_dir, "pages")
    assert_matches_sql_definition(
        url_verdicts(spark, data_dir), "url_verdicts", pages=pages
    )
