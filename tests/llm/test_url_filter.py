import re
from random import Random

import duckdb
import pytest

from forgepulse.definitions import load_sql_definition
from forgepulse.llm.queries import url_verdicts
from forgepulse.llm.url_filter import (
    index_rules,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.llm.support import (
    create_df_from_tuples,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_last_execution_id, collect_tuples

PAGE_SCHEMA = "page_id long, url string"
SITE_RULE_SCHEMA = "host string, path string, verdict string"
PATTERN_RULE_SCHEMA = "pattern string, verdict string"

# Synthetic test cases: (URL, expected site rule, expected verdict).
CASES = [
    ("https://A.Example.NET/en/1?x#y", "example.net/en/", "allow"),
    ("http://example.net/EN/1", "net/", "block"),
    ("http://badexample.net/en/1", "net/", "block"),
    ("http://net/", "net/", "block"),
    ("http://example.net", None, "allow"),
    ("http://example.net?/en/", None, "allow"),
    ("http://example.net:80/x", None, "allow"),
    ("http://example.com/x.net/?u=http://a.org/fr/", None, "allow"),
    ("http://examplexcom/de/", None, "allow"),
    ("://É.example.com/de/\n", "example.com/de/", "block"),
    ("http://casino.example.org/fr/", "org/fr/", "allow"),
    ("http://CASINO-win.example.com/", None, "block"),
    ("http://occasino.example.com/casinos", None, "allow"),
    ("example.net/x", None, "allow"),
    ("", None, "allow"),
    (None, None, "allow"),
    ("http://" + "a." * 50_000 + "net/" + "b" * 50_000, "net/", "block"),
]


def assert_matches_reference_sql(result_df, pages_path):
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.read_parquet(pages_path).create_view("pages")
        assert_same_rows(
            result_df.collect(),
            connection.sql(load_sql_definition("url_verdicts")).fetchall(),
        )


def test_query_matches_reference_sql_without_python_workers(spark, data_root):
    last_execution_id = get_last_execution_id(spark)
    assert_matches_reference_sql(
        url_verdicts(spark, f"{data_root}/sf0.1"), f"{data_root}/sf0.1/pages.parquet"
    )
    assert not uses_python_workers(spark, last_execution_id)


def test_handles_edge_case_urls(spark, tmp_path):
    pages = [(n, url) for n, (url, _, _) in enumerate(CASES)] * 2
    create_df_from_tuples(spark, pages, PAGE_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result_df = url_verdicts(spark, str(tmp_path))
    expected = [(n, rule, verdict) for n, (_, rule, verdict) in enumerate(CASES)] * 2
    assert_same_rows(collect_tuples(result_df, "page_id", "rule", "verdict"), expected)
    assert_matches_reference_sql(result_df, f"{tmp_path}/pages.parquet/*.parquet")


def test_rules_without_indexable_token_still_apply(spark):
    pattern_rules = [
        ("track*.gif^", "block"),
        ("(1+1)", "block"),
        (None, "block"),
        ("x", "maybe"),
    ]
    site_rules = [
        ("a.test", "/pri", "block"),
        ("a.test", "/pri", "allow"),
        ("B.test", None, "block"),
    ]
    rules_df = compile_pattern_rules(
        create_df_from_tuples(spark, pattern_rules, PATTERN_RULE_SCHEMA)
    ).union(
        compile_site_rules(create_df_from_tuples(spark, site_rules, SITE_RULE_SCHEMA))
    )
    rules_df = rules_df.union(
        compile_pattern_rules(
            create_df_from_tuples(spark, [("spam", "block")], PATTERN_RULE_SCHEMA)
        )
    )
    expected = {
        "x://c.test/TRACKER/1.GIF": "track*.gif^",
        "x://c.test/tracker/1.gifs": None,
        "x://c.test/(1+1)": "(1+1)",
        "x://antispammer.test/": "spam",
        "x://a.test/private": "a.test/pri",
        "x://b.test": "b.test",
        "x://b.tester": None,
    }
    pages_df = with_conflicting_columns(
        create_df_from_tuples(spark, enumerate(expected), PAGE_SCHEMA),
        "decision address token rule",
    )
    assert_same_rows(
        collect_tuples(
            apply_url_rules(pages_df, rules_df), "url", "rule", "verdict", "decision"
        ),
        [
            (url, rule, "block" if rule else "allow", "mine")
            for url, rule in expected.items()
        ],
    )


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = Random(8)

    def random_url_part(separators, max_words):
        words = rng.choices(["a", "ab", "b", "c1", "net"], k=rng.randint(1, max_words))
        return "".join(rng.choice(separators) + word for word in words)[1:]

    def random_verdict():
        return rng.choice(["allow", "block"])

    site_rules = [
        (
            f"{random_url_part('.', 2)}.net",
            f"/{random_url_part('/', 2)}",
            random_verdict(),
        )
        for _ in range(120)
    ]
    pattern_rules = [
        (
            f"{random_url_part('./*^', 2)}/{random_url_part('./*^', 3)}^",
            random_verdict(),
        )
        for _ in range(40)
    ]
    host_paths = [
        (random_url_part(".", 4), f"/{random_url_part('/.-', 3)}") for _ in range(3000)
    ]

    def brute_force_match(host, path):
        matching_rules = [
            (len(rule_host + path_prefix), verdict, rule_host + path_prefix)
            for rule_host, path_prefix, verdict in site_rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        for pattern, verdict in pattern_rules:
            regex = (
                pattern.replace(".", r"\.")
                .replace("*", ".*")
                .replace("^", r"(\A|\W|\Z)")
            )
            matching_rules += [(-1, verdict, pattern)] * bool(
                re.search(regex, host + path)
            )
        return max(matching_rules, default=(0, "allow", None))[1:]

    rules_df = compile_site_rules(
        create_df_from_tuples(spark, site_rules, SITE_RULE_SCHEMA)
    )
    rules_df = rules_df.union(
        compile_pattern_rules(
            create_df_from_tuples(spark, pattern_rules, PATTERN_RULE_SCHEMA)
        )
    )
    pages_df = create_df_from_tuples(
        spark, enumerate(f"x://{host}{path}" for host, path in host_paths), PAGE_SCHEMA
    )
    actual = collect_tuples(
        apply_url_rules(pages_df, rules_df).orderBy("page_id"), "verdict", "rule"
    )
    assert (
        actual == [brute_force_match(*host_path) for host_path in host_paths]
        and len(set(actual)) > 40
    )


def test_rule_is_indexed_by_rarest_token(spark):
    addresses = [(f"www.example.com/shop/{n}",) for n in range(5)] + [
        ("www.example.com/ads/",)
    ]
    rules_df = compile_site_rules(
        create_df_from_tuples(
            spark, [("example.com", "/ads/s", "block")], SITE_RULE_SCHEMA
        )
    )
    index_df = index_rules(
        rules_df, create_df_from_tuples(spark, addresses, "address string")
    )
    assert collect_tuples(index_df, "token") == [("ads",)]


@pytest.mark.parametrize("pages", [[], [(1, "http://example.com/")]])
def test_default_verdict_applies_without_rules(spark, pages):
    rules_df = compile_site_rules(create_df_from_tuples(spark, [], SITE_RULE_SCHEMA))
    result_df = apply_url_rules(
        create_df_from_tuples(spark, pages, PAGE_SCHEMA), rules_df, default="block"
    )
    assert collect_tuples(result_df, "verdict") == [("block",)] * len(pages)
