"""Tests for URL rules, hostname word segmentation and the URL classifier."""

import re
from collections import Counter
from functools import cache
from itertools import product
from math import log, tanh

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stocklens.llm import host_words, queries, urls
from stocklens.schemas import LONG, TEXT, schema
from tests.helpers import column, make_df, collect_tuples
from tests.llm.corpus import collect_sorted_by_id, read_input_rows

PAGES_SCHEMA = schema(page_id=LONG, url=TEXT, html=TEXT)
SAMPLE_HTML = "<p>best free online news from essex about the garden and its roads and cheap tools</p>"


def run_url_filter(spark, page_urls, rules=queries.URL_RULES) -> list:
    rows = (
        {"page_id": i, "url": url, "html": SAMPLE_HTML}
        for i, url in enumerate(page_urls)
    )
    pages = make_df(spark, rows, PAGES_SCHEMA)
    rules = urls.build_rule_table(spark, rules)
    return collect_sorted_by_id(
        urls.filter_urls(pages, rules, urls.build_page_vocabulary(pages))
    )


def test_url_parsing_and_rule_matching(spark):
    blocked = ("example.com/en/", "block")
    allowed = ("com/", "allow")
    cases = {
        "http://Example.COM/en/a?x=/b#c": ("example.com", "/en/a", *blocked),
        "https://a.b.example.com/en/": ("a.b.example.com", "/en/", *blocked),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", *allowed),
        "http://example.com/EN/": ("example.com", "/EN/", *allowed),
        "http://example.com/en": ("example.com", "/en", *allowed),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "://net/fr/\nb://com/": ("net", "/fr/\nb://com/", "net/fr/", "block"),
        "http://ÉCOLE.net/de/#/es/": ("École.net", "/de/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = [
        (row.host, row.path, row.rule, row.verdict)
        for row in run_url_filter(spark, cases)
    ]
    assert actual == list(cases.values())


def test_longer_host_breaks_tie_between_equal_length_rules(spark):
    (row,) = run_url_filter(
        spark, ["http://a.org/b/c"], {"org/b/": "block", "a.org/": "allow"}
    )
    assert (row.rule, row.verdict) == ("a.org/", "allow")


def test_unwanted_words_match_only_whole_words_in_hostnames(spark):
    # All hostnames are synthetic.
    unwanted = ["bestonlinecasino", "cheappills", "free-poker24"]
    benign = [
        "essexroads",
        "bestgardentools",
        "qzxvk",
        *(f"onlinenews{i}" for i in range(200)),
    ]
    rows = run_url_filter(
        spark, [f"http://www.{name}.test/page" for name in unwanted + benign], {}
    )
    assert [row.host_words[1:-1] for row in rows[:6]] == [
        ["best", "online", "casino"],
        ["cheap", "pills"],
        ["free", "poker"],
        ["essex", "roads"],
        ["best", "garden", "tools"],
        ["qzxvk"],
    ]
    assert [row.verdict for row in rows] == ["block"] * 3 + ["allow"] * len(benign)


def test_segmentation_keeps_long_tokens_intact(spark):
    long_word = "supercalifragilisticexpialidocious"
    page_urls = [f"http://a.test/{'q' * n}casino" for n in (50, 60, 5000)]
    page_urls += [
        f"http://best{long_word}news.test/",
        f"http://a.test/{long_word}-{long_word}ly",
    ]
    pages = make_df(
        spark, ({"url": url, "html": SAMPLE_HTML} for url in page_urls), PAGES_SCHEMA
    )
    actual = column(
        urls.segment_addresses(pages, urls.build_page_vocabulary(pages)), "tokens"
    )
    assert all(["a", "test", "q" * n, "casino"] in actual for n in (50, 60, 5000))
    assert ["best", long_word, "news", "test"] in actual


def test_hosts_without_seed_words_are_blocked_by_word_cooccurrence(spark):
    # All hostnames are synthetic.
    seeded = [
        f"lucky-{word}-spins{i}" for word in ("casino", "poker") for i in range(10)
    ]
    blocklisted = [f"replica-watch{i}" for i in range(20)]
    benign = [
        "adult-education",
        "garden-tools",
        *(f"online-news{i}" for i in range(300)),
    ]
    held_out = ["spins-lucky", "watchreplica"]
    rules = {f"{name}.test/": "block" for name in blocklisted} | {
        "adult-education.test/": "allow"
    }
    rows = run_url_filter(
        spark,
        [f"http://{n}.test/" for n in held_out + benign + seeded + blocklisted],
        rules,
    )
    assert [(row.rule, row.verdict) for row in rows[:2]] == [(None, "block")] * 2
    assert {row.verdict for row in rows[2 : 2 + len(benign)]} == {"allow"}


def test_rules_and_verdicts_match_python_reference(spark, medium_dir):
    def find_letter_runs(text: str) -> list[str]:
        return re.findall(r"[^\W\d_]+", text.lower())

    pages = read_input_rows(medium_dir, "pages")
    seed_words = urls.UNWANTED_WORDS
    vocabulary = urls.build_page_vocabulary(
        spark.read.parquet(f"{medium_dir}/pages.parquet")
    )
    costs = dict(collect_tuples(vocabulary))
    split = cache(lambda name: host_words.cheapest_split(name, costs))
    parsed_urls = [
        re.search("://([^/?#]*)([^?#]*)", page["url"]).groups() for page in pages
    ]
    parsed_urls = [(host.encode().lower().decode(), path) for host, path in parsed_urls]
    tokens = {
        url: [word for run in find_letter_runs(" ".join(url)) for word in split(run)]
        for url in parsed_urls
    }
    counts, n_rows = [Counter(), Counter()], [1, 1]
    for (host, _), words in tokens.items():
        masked = (
            seed_words
            if any(
                word in seed_words
                for run in find_letter_runs(host)
                for word in split(run)
            )
            else ()
        )
        counts[bool(masked)].update(word for word in words if word not in masked)
        n_rows[bool(masked)] += 1
    blocked_share = (counts[1].total() + 1) / (
        counts[0].total() + counts[1].total() + 2
    )
    counts[1].update(seed_words)

    rows = collect_sorted_by_id(queries.url_verdicts(spark, medium_dir))
    for row, (host, path) in zip(rows, parsed_urls, strict=True):
        parsed_rules = [rule.partition("/") for rule in queries.URL_RULES]
        matches = [
            r
            for r in parsed_rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1] + r[2])
        ]
        rule = max(map("".join, matches), key=len, default=None)
        log_odds = log(n_rows[1] / n_rows[0]) + sum(
            log(
                (counts[1][word] / blocked_share + 1)
                / (counts[0][word] / (1 - blocked_share) + 1)
            )
            for word in tokens[host, path]
        )
        verdict = queries.URL_RULES.get(rule, "block" if log_odds > 0 else "allow")
        assert row[1:5] == (host, path, rule, verdict)
        assert row.block_probability == pytest.approx(0.5 + 0.5 * tanh(log_odds / 2))


@given(
    st.text("ab", min_size=1, max_size=9),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.floats(1, 20)),
)
def test_segmentation_minimizes_total_cost(name, costs):
    def total_cost(words: list[str]) -> float:
        oov_cost = host_words.RARE_WORD_COST
        return sum(
            costs.get(word, oov_cost + host_words.LETTER_COST * len(word))
            for word in words
        )

    separators = product(["", " "], repeat=len(name))
    min_cost = min(
        total_cost("".join(map(str.__add__, name, seps)).split()) for seps in separators
    )
    actual = host_words.cheapest_split(name, costs)
    assert "".join(actual) == name and total_cost(actual) == pytest.approx(min_cost)


def test_weights_are_smoothed_multinomial_likelihood_ratios(spark):
    examples = [
        (["win", "win", "com"], True),
        (["news", "com"], False),
        (["news"] * 5, False),
    ]
    examples.append((["win"], None))
    train_df = spark.createDataFrame(examples, "tokens array<string>, blocked boolean")
    model = urls.fit_url_model(train_df)
    counts = {"win": (2, 0), "com": (1, 1), "news": (0, 6)}
    # Adding one token per class gives totals of 4 and 8; smoothing is split in the same ratio.
    expected = {
        t: log((b + 1 / 3) / 5 / ((a + 2 / 3) / 10)) for t, (b, a) in counts.items()
    }
    assert dict(collect_tuples(model.weights)) == pytest.approx(expected)
    assert model.prior == pytest.approx(log(2 / 3))


def test_detects_spam_hosts_in_sample_pages(spark, medium_dir):
    rows = queries.url_verdicts(spark, medium_dir).collect()
    assert len({row.page_id for row in rows}) == len(rows) > 100
    for row in rows:
        is_spam = any(
            w in row.host for w in ("casino", "bets", "pills", "ads-", "adult", "spam")
        )
        assert (row.block_probability > 0.5) == is_spam
        assert row.verdict == queries.URL_RULES.get(
            row.rule, "block" if is_spam else "allow"
        )
