import numpy as np
import pytest

from countywatch.llm.host_reputation import beta_quantile, compute_host_reputations
from countywatch.llm.url_filter import DEFAULT_RULES, classify_urls, label_pages
from tests.support import assert_same_rows, create_df

PAGE_SCHEMA = "page_id long, url string, host string, verdict int"
OUTCOME_SCHEMA = "url string, good boolean"


def pages(spark, urls):
    return create_df(
        spark, [(n, url, "clash", 0) for n, url in enumerate(urls)], PAGE_SCHEMA
    )


def make_outcome_rows(host, num_good, num_bad):
    return [(f"http://{host}/", True)] * num_good + [
        (f"http://{host}/", False)
    ] * num_bad


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "https://M.Example.ORG/es/1?x=/a": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/a://b": ("com", "/de/a://b", "com/de/", "block"),
        "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        "http://Ä.com:80/de/": ("Ä.com:80", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    duplicated_df = pages(spark, cases).union(pages(spark, cases))
    actual = classify_urls(
        duplicated_df, create_df(spark, [], OUTCOME_SCHEMA), DEFAULT_RULES
    ).collect()
    expected = [(page_id, *case) for page_id, case in enumerate(cases.values())]
    assert_same_rows([row[:5] for row in actual], expected * 2)


def test_hosts_inherit_domain_reputation_until_they_have_enough_labels(spark):
    outcomes = [(None, None)] + make_outcome_rows("unlucky.good0.com", 0, 1)
    outcomes += make_outcome_rows("honest.spam0.co.uk", 300, 5) + make_outcome_rows(
        "hacked.good0.com", 5, 300
    )
    for domain in range(6):
        for host in range(6):
            outcomes += make_outcome_rows(f"h{host}.good{domain}.com", 19, 1)
            outcomes += make_outcome_rows(f"h{host}.spam{domain}.co.uk", 2, 18)
    expected = {
        "unlucky.good0.com": "allow",
        "hacked.good0.com": "block",
        "new.good1.com": "allow",
        "user@new.spam1.co.uk:8080": "block",
        "honest.spam0.co.uk": "allow",
        "unheard.co.uk": "block",
    }
    urls = [f"http://{host}/" for host in expected]
    classified_df = classify_urls(
        pages(spark, urls), create_df(spark, outcomes, OUTCOME_SCHEMA)
    )
    assert {row.host: row.verdict for row in classified_df.collect()} == expected


def test_shrinkage_reduces_error_and_bounds_are_calibrated(spark):
    rng, true_rates, rows = np.random.default_rng(0), {}, []
    for domain, domain_mean in enumerate(rng.beta(6, 3, 40)):
        for host, rate in enumerate(
            rng.beta(30 * domain_mean, 30 * (1 - domain_mean), 15)
        ):
            true_rates[hostname := f"h{host}.d{domain}.net"] = rate
            rows += [(hostname, bool(is_good)) for is_good in rng.random(8) < rate]
    reputations = compute_host_reputations(
        create_df(spark, rows, "host string, good boolean")
    ).collect()
    raw_rates = np.array([is_good for _, is_good in rows]).reshape(-1, 8).mean(axis=1)
    raw_mse = np.mean((raw_rates - list(true_rates.values())) ** 2)
    assert (
        np.mean([(row.reputation - true_rates[row.host]) ** 2 for row in reputations])
        < 0.4 * raw_mse
    )
    assert (
        0.88
        < np.mean([row.reputation_bound >= true_rates[row.host] for row in reputations])
        < 0.99
    )


@pytest.mark.parametrize("size", [0.05, 1, 7.5, 1e6])
def test_beta_quantiles_match_closed_forms(size):
    actual = beta_quantile(np.array([size, 1]), np.array([1, size]), 0.05)
    assert actual == pytest.approx(
        [0.05 ** (1 / size), 1 - 0.95 ** (1 / size)], abs=2e-3
    )


def test_labels_pages_by_doc_id_in_url_path(spark):
    urls = [f"http://a/{path}" for path in ("en/1.html?p=2", "2/", "3", "x", "9" * 30)]
    labels = [(1, 1, 0), (2, 1, 0), (2, 1, 1), (3, None, None), (None, 0, 0)]
    labels = create_df(spark, labels, "doc_id long, quality int, toxic int")
    labelled_df = label_pages(pages(spark, urls), labels)
    assert dict(labelled_df.collect()) == dict(zip(urls, (True, False, None)))


def test_empty_table(spark):
    assert (
        classify_urls(pages(spark, []), create_df(spark, [], OUTCOME_SCHEMA)).collect()
        == []
    )
