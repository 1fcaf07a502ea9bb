"""Predefined corpus queries. Each takes a session and a data directory and returns a DataFrame."""

import os
from hashlib import sha256
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from stocklens.llm import (
    backoff,
    bpe,
    clustering,
    decontamination,
    jaccard,
    language,
    licenses,
    merkle,
    mixing,
    pii,
    repetition,
    search,
    urls,
)
from stocklens.llm.pii_spans import HIGH_CONFIDENCE_PATTERNS

TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

NEAR_DUPLICATES_SQL = (files("stocklens.llm") / "near_duplicates.sql").read_text(
    "utf-8"
)
BENCHMARK_RANKINGS_SQL = (files("stocklens.llm") / "benchmark_rankings.sql").read_text(
    "utf-8"
)
BENCHMARK_OVERLAP_SQL = (files("stocklens.llm") / "benchmark_overlap.sql").read_text(
    "utf-8"
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` table: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def default_tokenizer() -> Path:
    """Return the path of the word-level tokenizer file under ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a 25% ``held_out`` split for measuring accuracy."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = language.fit_prototypes(docs.where(~col("held_out")))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    quality = repetition.judge_quality(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return quality.select(*leading_cols, *quality.drop("text", *leading_cols).columns)


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using trigram counts from all other documents (leave-one-out)."""
    return backoff.backoff_scores(read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row of ``pages`` as allowed or blocked, by rule or by the words in its URL."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    rules = urls.build_rule_table(spark, URL_RULES)
    vocabulary = urls.build_page_vocabulary(pages)
    return urls.filter_urls(pages.select("page_id", "url"), rules, vocabulary).drop(
        "url"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    encoder, decoder = bpe.load_tokenizer(tokenizer or default_tokenizer())
    return bpe.encode_and_decode(
        read_documents(spark, data_dir), encoder, decoder, packed=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _format_spans(spans: Column) -> Column:
    parts = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(parts, ",")


def _count_spans_of_kind(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the high-confidence ones."""
    docs = read_documents(spark, data_dir)
    high_confidence = F.filter("spans", lambda span: span["certain"])
    return pii.detect_pii(docs, pii.fit_on_synthetic_examples(docs)).select(
        "doc_id",
        *(
            _count_spans_of_kind(high_confidence, kind).alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_PATTERNS
        ),
        sha2(_format_spans(high_confidence), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a mix 1.5x the corpus size."""
    mix_plan = mixing.plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint and Merkle tree for comparison with later versions."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return merkle.fingerprint_documents(docs).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, identified by its minimum document id."""
    groups = jaccard.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license each document declares or, if there is a ``path`` column, inherits."""
    docs = read_documents(spark, data_dir)
    path = col("path") if "path" in docs.columns else lit(None).cast("string")
    return licenses.scan_licenses(
        docs.select("doc_id", path.alias("path"), "text")
    ).drop("text")


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25."""
    index = search.build_index(read_documents(spark, data_dir))
    return search.search(index, read_benchmark(spark, data_dir))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of eight clusters, with inertias and a centroid checksum."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    clusters = clustering.fit_clusters(embeddings)
    serialized_centroids = (
        ",".join(map(str, centroid)) for centroid in clusters.centroids
    )
    digests = [
        sha256(centroid.encode()).hexdigest() for centroid in serialized_centroids
    ]
    return clustering.assign_clusters(embeddings, clusters).select(
        "vec_id",
        "cluster",
        "distance",
        get(lit([*clusters.inertias]).cast("array<long>"), "cluster").alias(
            "cluster_inertia"
        ),
        lit(sum(clusters.inertias)).cast("long").alias("inertia"),
        get(lit(digests).cast("array<string>"), "cluster").alias("centroid_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and checksum the matched item ids."""
    docs = read_documents(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    item_ids_csv = array_join(sort_array(col("items").cast("array<string>")), ",")
    return decontamination.find_contamination(
        docs.select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
