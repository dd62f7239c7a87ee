"""Tests for URL filtering and host reputation. All hosts are fictitious."""

import random

import pytest
from pyspark.sql.functions import array, col

from galley.llm.host_reputation import (
    estimate_dispersion,
    compute_host_reputation,
    classify_urls,
)
from galley.llm.jobs import URL_RULES, run_url_filter
from galley.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    host_name,
    public_suffix,
    registered_domain,
)
from galley.session import create_literal_df
from tests.llm.corpora import (
    evaluate_on_texts,
    write_data_folder,
    rows,
    with_clashing_columns,
)


def pages(spark, outcomes):
    page_rows = [(page_id, *outcome) for page_id, outcome in enumerate(outcomes)]
    return with_clashing_columns(
        create_literal_df(
            spark, page_rows, "page_id bigint, url string, is_bad boolean"
        )
    )


def labelled(host: str, num_bad: int, num_good: int) -> list[tuple]:
    return [
        (f"https://{host}/", is_bad)
        for is_bad in [True] * num_bad + [False] * num_good + [None]
    ]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "HTTP://WWW.Example.COM/en/a?x=/#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://a.example.com/en/": (
            "a.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "https://anexample.com/en/": ("anexample.com", "/en/", "com/", ALLOW),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "https://example.com?/en/": ("example.com", "", None, ALLOW),
        "x://net/es/\n://b.com/": ("net", "/es/\n://b.com/", "net/es/", BLOCK),
        "https://É.net:80/fr/": ("É.net:80", "/fr/", None, ALLOW),
        "example.net/fr/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified_df = classify_urls(
        pages(spark, [(url, None) for url in expected]), URL_RULES
    )
    assert [row[1:5] for row in rows(classified_df)] == list(expected.values())


def test_extracts_host_name_registered_domain_and_public_suffix(spark):
    def parse_host(host_col):
        name = host_name(col(host_col))
        return array(name, registered_domain(name), public_suffix(name))

    assert evaluate_on_texts(
        spark,
        ["me@a.b.co.uk.:8080", "a.b.test", "10.0.0.1:80", "[::1]", "localhost", ""],
        parse_host,
    ) == [
        ["a.b.co.uk", "b.co.uk", "co.uk"],
        ["a.b.test", "b.test", "test"],
        ["10.0.0.1", "10.0.0.1", ""],
        ["[::1]", "[::1]", ""],
        ["localhost"] * 3,
        [""] * 3,
    ]


def classify_with_background_hosts(
    spark, counts_by_host: dict[str, tuple[int, int]], rules=()
) -> dict:
    """Classify hosts with the given (bad, good) page counts alongside mostly good `.test` sites, a bad site and a bad suffix."""
    outcomes = [
        page
        for site in range(30)
        for subdomain in "ab"
        for page in labelled(f"{subdomain}.site{site}.test", 2, 18)
    ]
    outcomes += [
        page
        for subdomain in "abcd"
        for page in labelled(f"{subdomain}.spam.test", 19, 1)
    ]
    outcomes += [
        page for site in range(30) for page in labelled(f"site{site}.invalid", 20, 0)
    ]
    outcomes += [
        page
        for host, counts in counts_by_host.items()
        for page in labelled(host, *counts)
    ]
    return {
        row.host: row for row in classify_urls(pages(spark, outcomes), rules).collect()
    }


def test_host_with_few_labels_inherits_domain_and_suffix_reputation(spark):
    counts_by_host = {
        "new.spam.test": (0, 0),
        "once.site1.test": (1, 0),
        "stranger.test": (0, 0),
        "stranger.invalid": (0, 0),
    }
    hosts = classify_with_background_hosts(spark, counts_by_host)
    assert [hosts[host].verdict for host in list(counts_by_host)[:3]] == [
        BLOCK,
        ALLOW,
        ALLOW,
    ]
    assert (
        hosts["stranger.invalid"].bad_share
        > 0.8
        > 0.3
        > hosts["stranger.test"].bad_share
    )


def test_many_labels_outweigh_domain_prior_and_rules_override_both(spark):
    counts_by_host = {"honest.spam.test": (2, 40), "hijacked.site2.test": (40, 2)}
    hosts = classify_with_background_hosts(
        spark, counts_by_host, [UrlRule(ALLOW, "a.spam.test")]
    )
    assert [
        hosts[host].verdict for host in (*counts_by_host, "a.spam.test", "b.spam.test")
    ] == [ALLOW, BLOCK, ALLOW, BLOCK]


def test_single_host_labels_are_not_double_counted(spark):
    outcomes_df = create_literal_df(
        spark, [("a.b.test", n < 3) for n in range(4)], "name string, is_bad boolean"
    )
    # The uniform prior has variance 1/4 * 1/3. Each of the three hierarchy levels adds 10% of the remaining gap to 1/4.
    prior = (1 / (1 - 2 / 3 * 0.9**3) - 1) / 2
    assert tuple(compute_host_reputation(outcomes_df).first())[1:] == pytest.approx(
        (4, 3, prior + 3, prior + 1)
    )


def test_recovers_dispersion_of_simulated_hosts(spark):
    rng, hosts = random.Random(0), []
    for index in range(4000):
        mean, num_pages = (0.2, 0.6)[index % 2], rng.randint(1, 40)
        bad_rate = rng.betavariate(9 * mean, 9 * (1 - mean))
        hosts.append(
            (
                str(mean),
                num_pages,
                sum(rng.random() < bad_rate for _ in range(num_pages)),
            )
        )
    host_counts_df = create_literal_df(
        spark, hosts, "parent string, labelled bigint, bad bigint"
    )
    assert estimate_dispersion(host_counts_df) == pytest.approx(1 / (9 + 1), abs=0.01)


def test_job_derives_page_outcomes_from_document_labels(spark, tmp_path):
    urls = [
        f"https://{'good.test' if n % 2 else 'bad.invalid'}/en/{n}.html?page=2"
        for n in range(80)
    ]
    labels = [
        (n, 1, 0) if n % 2 else (n, None, 1) if n % 4 else (n, 0, 0) for n in range(80)
    ]
    input_dir = write_data_folder(
        tmp_path,
        pages=[(1001 + n, url, None) for n, url in enumerate(urls)],
        labels=labels * 2,
    )
    verdicts = rows(run_url_filter(spark, input_dir).groupBy("host", "verdict").count())
    assert verdicts == [("bad.invalid", BLOCK, 40), ("good.test", ALLOW, 40)]
