import random

import pytest

from gondola.llm import sql
from gondola.llm.queries import URL_RULES, url_verdicts
from gondola.llm.url_filter import apply_url_rules
from tests.llm.corpora import (
    assert_keeps_clashing_columns,
    table,
    with_clashing_columns,
)
from tests.support.rows import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)

RULE_SCHEMA = "host string, path string, verdict string"
LONG_PATH = "/es/" + "x" * 100_000
CASES = [
    (None, "", "", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("http://EXAMPLE.org/es/?a", "example.org", "/es/", "example.org/es/", "block"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    (
        "http://É.example.org/en/12#x",
        "É.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://com/de/\n😀://org/", "com", "/de/\n😀://org/", "com/de/", "block"),
    (
        f"http://example.org{LONG_PATH}",
        "example.org",
        LONG_PATH,
        "example.org/es/",
        "block",
    ),
]


def test_sample_verdicts_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        collect_rows(url_verdicts(spark, sample_dir)),
        run_sql(sample_dir, sql.URL_VERDICTS_SQL),
    )


def test_handles_edge_case_urls_and_rules(spark):
    pages_df = with_clashing_columns(
        table(
            spark, [(case[0], "old") for case in CASES * 2], "url string, Rule string"
        )
    )
    edge_case_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "/ES/", None),
        ("COM", "/de/", "allow"),
    ]
    verdicts_df = apply_url_rules(
        pages_df, table(spark, URL_RULES * 2 + edge_case_rules, RULE_SCHEMA)
    )
    rows = collect_rows(verdicts_df)
    assert_keeps_clashing_columns(rows)
    columns = ("url", "host", "path", "rule", "verdict")
    assert "Rule" not in verdicts_df.columns
    assert sorted(
        (tuple(row[name] for name in columns) for row in rows), key=str
    ) == sorted(CASES * 2, key=str)


def test_deeply_nested_rules_across_range_partitions_match_brute_force(spark):
    session = spark.newSession()
    rng = random.Random(2)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def random_host_and_path() -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "a-"], k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(rng.choices("a/é", k=rng.randint(0, 5)))

    rules = {random_host_and_path(): rng.choice(["allow", "block"]) for _ in range(150)}

    def expected_row(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            host,
            path,
            longest_match and "".join(longest_match),
            rules.get(longest_match, "block"),
        )

    host_paths = [random_host_and_path() for _ in range(2_000)]
    pages_df = table(
        session, [(f"http://{host}{path}",) for host, path in host_paths], "url string"
    )
    verdicts_df = apply_url_rules(
        pages_df,
        table(
            session, [(*rule, verdict) for rule, verdict in rules.items()], RULE_SCHEMA
        ),
        "block",
    )
    assert collect_sorted_tuples(verdicts_df.drop("url")) == sorted(
        expected_row(*host_path) for host_path in host_paths
    )


@pytest.mark.parametrize(("urls", "rules"), [([], URL_RULES), ([("http://org/",)], [])])
def test_handles_empty_urls_or_rules(spark, urls, rules):
    verdicts_df = apply_url_rules(
        table(spark, urls, "url string"), table(spark, rules, RULE_SCHEMA)
    )
    assert collect_sorted_tuples(verdicts_df, "rule", "verdict") == [
        (None, "allow")
    ] * len(urls)
