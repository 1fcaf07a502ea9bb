"""Build a tokenized training corpus from raw documents: ``python corpus_pipeline.py DATA OUTPUT``.

Each stage consumes the full output of the previous one. Every stage except the last returns only
the document columns, and all return an empty result for empty input. See the underlying operators
for how nulls, very long texts, ties and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from stocklens.llm import bpe, jaccard, language, mixing, pii
from stocklens.llm.queries import SOURCE_WEIGHTS, default_tokenizer, read_documents
from stocklens.llm.steps import as_table
from stocklens.session import build_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that match no corpus language, including null texts and those without letters.

    The language model is fitted on the labelled documents. Column values are unchanged.
    """
    return language.filter_known_languages(
        docs, language.fit_language_model(docs)
    ).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return jaccard.drop_near_duplicates(docs.select(COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. Other rows are unchanged."""
    pii_df = pii.detect_pii(docs, pii.fit_on_synthetic_examples(docs))
    n_chars = when(size("spans") > 0, length("redacted")).otherwise(col("n_chars"))
    return pii_df.withColumns({"text": col("redacted"), "n_chars": n_chars}).select(
        COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, dropping those with no words."""
    return mixing.explode_copies(mixing.plan_mix(docs, SOURCE_WEIGHTS)).select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids (none for null text), with a checksum of the decoded text."""
    encoder, decoder = bpe.load_tokenizer(default_tokenizer())
    checksum = sha2("decoded", 256).alias("decoded_sha256")
    encoded_df = bpe.encode_and_decode(docs, encoder, decoder)
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", checksum
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = as_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a token corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokens, as Parquet")
    options = parser.parse_args()
    run_pipeline(build_session(), options.data_dir).write.parquet(options.output)
