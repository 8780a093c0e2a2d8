import numpy as np
import pytest
from pyspark.sql import functions as F

from sproutcast.llm.queries import URL_RULES
from sproutcast.llm.url_filter import (
    beta_lower_bound,
    compute_host_reputation,
    classify_urls,
    estimate_prior_strength,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, table

# All hostnames are synthetic.


def make_labelled_urls(spark, counts: dict[str, tuple[int, int]]):
    rows = [
        (f"https://{host}/{page}", page < n_bad)
        for host, (n_bad, n_pages) in counts.items()
        for page in range(n_pages)
    ]
    return table(
        spark,
        "url string, bad boolean",
        [*rows, (None, True), ("no scheme", True), ("http://a.test/", None)],
    )


def test_classifies_by_rules_then_falls_back_to_host_reputation(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    counts = {f"www.good{index}.test": (1, 30) for index in range(12)}
    counts |= {f"{subdomain}.spam.co.uk": (29, 30) for subdomain in "abc"}
    counts |= {
        "www.fine.co.uk": (0, 30),
        "bad.example.org": (90, 90),
        "unlucky.good1.test": (2, 2),
    }
    cases = [
        (
            "https://A.Example.ORG/es/1?q=/x",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17#top",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://bad.example.org/en/2", "bad.example.org", "/en/2", "org/", "allow"),
        ("http://bad.example.org?/en/2", "bad.example.org", "", None, "block"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("x://\xc9.COM/de/a://b\n", "\xc9.com", "/de/a://b\n", "com/de/", "block"),
        ("http://dotcom/de/", "dotcom", "/de/", None, "allow"),
        ("http://a.spam.co.uk/", "a.spam.co.uk", "/", None, "block"),
        ("http://me@new.spam.co.uk.:80/", "me@new.spam.co.uk.:80", "/", None, "block"),
        ("http://new.fine.co.uk/", "new.fine.co.uk", "/", None, "allow"),
        ("http://unlucky.good1.test/", "unlucky.good1.test", "/", None, "allow"),
        ("http://192.0.2.1/", "192.0.2.1", "/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (
            "http://a.test/" + "p" * 100_000,
            "a.test",
            "/" + "p" * 100_000,
            None,
            "allow",
        ),
    ]
    page_cases = [*enumerate(cases), (None, cases[0]), *[(7, cases[7])] * 30]
    pages = with_conflicting_columns(
        table(
            spark,
            "page_id long, url string",
            [(page_id, case[0]) for page_id, case in page_cases],
        )
    )
    classified = classify_urls(
        pages, with_conflicting_columns(make_labelled_urls(spark, counts)), URL_RULES
    )
    assert_same_rows(
        classified.select(classified.columns[:5]),
        [(page_id, *case[1:]) for page_id, case in page_cases],
    )


def test_bad_rate_shrinks_towards_parent_level(spark):
    # Between-host variance cannot be estimated from one labelled host, so every prior strength defaults to ten pages.
    global_rate = (3 + 0.5) / (4 + 1)
    suffix_rate = (10 * global_rate + 3) / 14
    domain_rate = (10 * suffix_rate + 3) / 14
    expected = [
        ("a.one.test", 4, 3, (10 * domain_rate + 3) / 14),
        ("b.one.test", 0, 0, domain_rate),
        ("two.test", 0, 0, suffix_rate),
        ("three.invalid", 0, 0, global_rate),
    ]
    hosts = table(spark, "host string", [row[:1] for row in expected])
    assert_same_rows(
        compute_host_reputation(
            hosts, make_labelled_urls(spark, {"a.one.test": (3, 4)})
        ).drop("bad_rate_bound"),
        expected,
    )


def test_recovers_prior_strength_from_simulated_data(spark):
    rng = np.random.default_rng(0)
    parents = np.arange(4000) % 200
    means = 0.1 + parents / 400
    n_pages = rng.integers(1, 60, 4000)
    n_bad = rng.binomial(n_pages, rng.beta(15 * means, 15 * (1 - means)))
    counts = table(
        spark, "parent long, n_pages long, n_bad long", zip(parents, n_pages, n_bad)
    )
    assert estimate_prior_strength(counts, ["parent"]) == pytest.approx(15, rel=0.15)


def test_beta_lower_bound_matches_posterior_quantile(spark):
    shapes = [
        (alpha, beta)
        for alpha in (0.01, 0.6, 2.0, 30.0, 1e6)
        for beta in (0.01, 1.0, 9.0, 400.0)
    ]
    bounds = table(spark, "a double, b double", shapes).select(
        "*", beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    )
    for alpha, beta, bound in bounds.collect():
        quantile = np.quantile(
            np.random.default_rng(0).beta(alpha, beta, 100_000), 0.05
        )
        assert bound == pytest.approx(quantile, abs=0.003)
