"""URL filtering with explicit rules, falling back to naive Bayes on host and path tokens.

Rules, vocabulary and weights are all DataFrames, so none has to fit in a single task's memory.
Each distinct address is processed once, and each distinct name is segmented into words once.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    greatest,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    split,
    startswith,
    struct,
    substring_index,
    tanh,
    translate,
    unhex,
    when,
    zeroifnull,
)

from stocklens.llm.columns import (
    literal_table,
    sanitize_text,
    restore_columns,
    stash_columns,
)
from stocklens.llm.host_words import (
    extract_letter_runs,
    segment_names,
    compute_word_costs,
)
from stocklens.llm.steps import as_table
from stocklens.operators.joins import lookup

# Words that mark a host as gambling, pornography, drug or loan spam, advertising or malware.
UNWANTED_WORDS = (
    *("bets", "betting", "casino", "jackpot", "lottery", "poker", "roulette"),
    *("adult", "escort", "porn", "xxx"),
    *("cialis", "payday", "pills", "viagra"),
    *("ads", "clickbait", "spam"),
    *("keygen", "malware", "phishing", "warez"),
)

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
WHOLE_SITE_PATTERN = r"^[^/.]+\.[^/]+/\z"


def url_parts(url: Column | str) -> dict[str, Column]:
    """Parse a URL into ``host`` (A-Z lowercased), ``path`` and ``address``, a hash key of both."""
    host, path = (
        regexp_extract(sanitize_text(url), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return {"host": host, "path": path, "address": unhex(sha2(concat(host, path), 224))}


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Rules ``(host, path, verdict)`` from entries such as ``"example.com/en/": "block"``."""
    parsed_rules = (
        (rule.partition("/"), verdict) for rule, verdict in verdicts.items()
    )
    rows = [
        (host, slash + path, verdict) for (host, slash, path), verdict in parsed_rules
    ]
    return literal_table(spark, rows, "host", "path", "verdict")


def _longest_matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the longest matching rule for each address by joining on its host's domain suffixes."""
    rules = (
        rules.select("host", "path", "verdict")
        .dropna()
        .toDF("domain", "prefix", "ruling")
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        *(substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    address_domains = addresses.withColumn("domain", explode(array_distinct(domains)))
    rule = concat("domain", "prefix")
    precedence = struct(length(rule), length("domain"), "ruling", rule.alias("rule"))
    return (
        lookup(address_domains, rules, "domain", "inner")
        .where(startswith("path", "prefix"))
        .groupBy("address")
        .agg(F.max(precedence).alias("best"))
        .select("address", "best.rule", "best.ruling")
    )


def build_page_vocabulary(
    pages: DataFrame, extra_words: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Build a unigram model from the text in ``html`` and the hyphen-delimited words in URLs."""
    page_text = regexp_replace(sanitize_text("html"), "<[^<>]*+>", " ")
    url_word_regex = lit(r"(?<=-)\p{L}++|(?<!\p{L})\p{L}++(?=-)")
    text = concat_ws(
        " ", page_text, regexp_extract_all(sanitize_text("url"), url_word_regex, 0)
    )
    return compute_word_costs(pages.select(text.alias("text")), extra_words)


def segment_addresses(urls: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Materialise the distinct addresses in ``url`` with their ``host_words`` and ``tokens``.

    ``tokens`` holds the host words followed by the path words.
    """
    addresses = urls.select("url").withColumns(url_parts("url")).drop("url").distinct()
    letter_runs = array(
        extract_letter_runs(col("host")), extract_letter_runs(col("path"))
    )
    names = addresses.select("address", posexplode(letter_runs).alias("part", "names"))
    names = names.select("address", "part", posexplode("names").alias("place", "name"))
    segmented = (
        lookup(names, segment_names(names, vocabulary), "name")
        .groupBy("address")
        .agg(array_sort(collect_list(struct("part", "place", "words"))).alias("names"))
    )

    def flatten_words(names: Column) -> Column:
        return coalesce(flatten(names["words"]), array())

    host_names = F.filter("names", lambda name: name["part"] == 0)
    columns = {
        "host_words": flatten_words(host_names),
        "tokens": flatten_words(col("names")),
    }
    return as_table(
        addresses.join(segmented, "address", "left").withColumns(columns).drop("names")
    )


@dataclass(frozen=True)
class UrlModel:
    """Models the log odds of blocking as ``prior`` plus each token's weight in ``weights``."""

    prior: float
    weights: DataFrame

    def evidence(self, addresses: DataFrame) -> DataFrame:
        """Sum the token weights for each address, ignoring out-of-vocabulary tokens."""
        tokens = addresses.select("address", explode("tokens").alias("token"))
        weighted = lookup(tokens, self.weights, "token", "inner")
        exact_weight = col("weight").cast("decimal(18, 12)")
        return weighted.groupBy("address").agg(
            F.sum(exact_weight).cast("double").alias("evidence")
        )


def fit_url_model(
    examples: DataFrame, smoothing: float = 1.0, suspects: Sequence[str] = ()
) -> UrlModel:
    """Fit multinomial naive Bayes on all ``(tokens, blocked)`` rows, ignoring null labels.

    ``smoothing`` is split between the classes in proportion to their token counts. An equal split
    would bias every rare word towards the minority class and block unusual names. Each word in
    ``suspects`` gets one blocked pseudo-count, so it has a weight even if no example contains it.
    """
    classes = {"blocked": col("blocked"), "allowed": ~col("blocked")}
    n_tokens = greatest(size("tokens"), lit(0))
    blocked_rows, allowed_rows, blocked_tokens, allowed_tokens = examples.agg(
        *(count_if(in_class) + 1 for in_class in classes.values()),
        *(
            zeroifnull(F.sum(when(in_class, n_tokens))) + 1
            for in_class in classes.values()
        ),
    ).first()
    share = blocked_tokens / (blocked_tokens + allowed_tokens)
    ratio = (col("blocked") / share + smoothing) / (
        col("allowed") / (1 - share) + smoothing
    )
    suspect_tokens = literal_table(
        examples.sparkSession, [(word,) for word in suspects], "token"
    )
    weights = (
        examples.select("blocked", explode("tokens").alias("token"))
        .union(suspect_tokens.select(lit(True), "token"))
        .groupBy("token")
        .agg(*(count_if(in_class).alias(label) for label, in_class in classes.items()))
        .select("token", F.log(ratio).alias("weight"))
    )
    return UrlModel(log(blocked_rows / allowed_rows), weights)


def weak_labels(
    addresses: DataFrame, seed_words: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Build training examples for an unlabelled crawl from addresses with ``rule`` and ``ruling``.

    A site-wide rule labels that site. A rule for a section or a top-level domain says nothing about
    the site's name, so the address is instead labelled blocked if its host contains a seed word.
    Seed words are then removed from its tokens to prevent label leakage, so the model learns the
    words that co-occur with them.
    """
    seeds = lit(list(seed_words)).cast("array<string>")
    has_seed = arrays_overlap("host_words", seeds)
    rule_label = when(col("rule").rlike(WHOLE_SITE_PATTERN), col("ruling") == "block")
    non_seed_tokens = F.filter("tokens", lambda token: ~array_contains(seeds, token))
    features = when(rule_label.isNull() & has_seed, non_seed_tokens).otherwise(
        col("tokens")
    )
    return addresses.select(
        features.alias("tokens"), coalesce(rule_label, has_seed).alias("blocked")
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    vocabulary: DataFrame,
    model: UrlModel | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``host_words`` and ``block_probability``.

    A ``(host, path, verdict)`` rule matches its host and all subdomains if its path is a prefix of
    the path of ``url``. The longest rule wins; ties go to the longer host, and then to "block".
    Rules containing nulls are ignored. If no rule matches, the verdict is "block" when the model's
    probability exceeds 0.5 and "allow" otherwise. The default model is fit on :func:`weak_labels`.

    A URL that is null or lacks "://" has an empty host and path. The model allows addresses with no
    known tokens. Long URLs, duplicate rows, empty tables and extra columns are handled according to
    the package conventions.
    """
    addresses = segment_addresses(pages, vocabulary)
    addresses = as_table(
        addresses.join(_longest_matching_rules(addresses, rules), "address", "left")
    )
    model = model or fit_url_model(weak_labels(addresses), suspects=UNWANTED_WORDS)
    prediction = when(model.prior + col("evidence") > 0, "block").otherwise("allow")
    log_odds = model.prior + zeroifnull("evidence")
    classified = (
        addresses.select("address", "host_words", "rule", "ruling")
        .join(model.evidence(addresses), "address", "left")
        .withColumn("verdict", coalesce("ruling", prediction))
        .withColumn("block_probability", 0.5 + 0.5 * tanh(log_odds / 2))
    )
    joined = lookup(stash_columns(pages, **url_parts("url")), classified, "address")
    return restore_columns(
        joined, "host", "path", "rule", "verdict", "host_words", "block_probability"
    )
