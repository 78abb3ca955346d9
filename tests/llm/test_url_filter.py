from snapsight.llm import jobs
from snapsight.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    fit_url_model,
    classify_urls,
)
from tests.helpers import physical_plan, values
from tests.llm.helpers import table

PAGES_SCHEMA = "page_id long, url string, host int"
NEUTRAL_MODEL = UrlModel((0.0,))

CASES = [
    (
        "https://A.Example.NET/en/Page?x=/#y",
        "a.example.net",
        "/en/Page",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/en/", "example.net", "/en/", "example.net/en/", ALLOW),
    ("http://badexample.net/en/1", "badexample.net", "/en/1", "net/", BLOCK),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://net/", "net", "/", "net/", BLOCK),
    ("http://example.net?/en/", "example.net", "", None, ALLOW),
    ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
    ("http://internet/", "internet", "/", None, ALLOW),
    (
        "x://Ä.example.com/de/a\nb://c#d",
        "Ä.example.com",
        "/de/a\nb://c",
        "example.com/de/",
        BLOCK,
    ),
    ("://a.org/fr/" + "x" * 200_000, "a.org", "/fr/" + "x" * 200_000, "org/fr/", ALLOW),
    ("example.net/en/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    pages = table(
        spark,
        [(page_id, case[0], 7) for page_id, case in enumerate(CASES)],
        PAGES_SCHEMA,
    )
    classified = classify_urls(pages, NEUTRAL_MODEL, jobs.URL_RULES)
    actual = values(classified, "page_id", "url", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == CASES
    assert classify_urls(pages.limit(0), NEUTRAL_MODEL).count() == 0


def test_block_rule_wins_ties_and_rules_override_model(spark):
    pages = table(
        spark, enumerate(["x://a.org/", "x://b.org/", "x://c.org/"]), PAGES_SCHEMA
    )
    rules = [Rule(ALLOW, "a.org"), Rule(BLOCK, "a.org"), Rule(ALLOW, "b.org")]
    classified = classify_urls(pages, UrlModel((1.0,)), rules)
    assert values(classified, "page_id", "verdict") == [
        (0, BLOCK),
        (1, ALLOW),
        (2, BLOCK),
    ]


def test_model_distinguishes_host_from_path(spark):
    def make_labeled_urls(numbers):
        rows = [(f"http://spam{n}.test/news/{n}", True) for n in numbers]
        rows += [(f"http://news{n}.test/spam/{n}", False) for n in numbers]
        return table(spark, [*rows, (None, None)], "url string, blocked boolean")

    classified = classify_urls(
        make_labeled_urls(range(500, 520)),
        fit_url_model(make_labeled_urls(range(50)), steps=5),
    )
    outcomes = set(values(classified, "blocked", "verdict"))
    assert outcomes == {(True, BLOCK), (False, ALLOW), (None, ALLOW)}
    assert not any(fit_url_model(make_labeled_urls([]), steps=1).weights)


def test_job_blocks_unwanted_hosts_without_python_udfs_or_shuffle(spark, large_dir):
    verdicts = jobs.url_verdicts(spark, large_dir)
    plan = physical_plan(verdicts)
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))

    model_verdicts = values(verdicts.filter("rule IS NULL"), "host", "verdict")
    # In the test data, only gambling, pharma spam and advertising hostnames contain a hyphen.
    is_correct = [
        ("-" in host) == (verdict == BLOCK) for host, verdict in model_verdicts
    ]
    assert sum(is_correct) > 0.99 * len(is_correct)
