"""End-to-end tests for the corpus pipeline."""

import re
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from stocklens.llm.queries import default_tokenizer, read_documents
from tests.llm.corpus import make_document, read_input_rows, write_documents


def test_each_stage_takes_effect_and_preserves_clean_documents(
    spark, small_dir, tmp_path
):
    clean_rows = read_input_rows(small_dir)
    original = max((doc["text"] for doc in clean_rows), key=len)
    # The email address is synthetic.
    pii_text = "and the " * 3 + "write to jo@example.org on this"
    injected = {
        9001: "12345 67890",
        9002: original,
        9003: original + " end",
        9004: pii_text,
    }
    rows = [
        *clean_rows,
        *(make_document(i, text, source="planted") for i, text in injected.items()),
    ]
    docs = read_documents(spark, write_documents(tmp_path, rows))
    results = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs.collect())
    filtered, deduped, redacted, mixed = (
        {row.doc_id: row for row in rows} for rows in results[:4]
    )

    assert set(filtered) == {row["doc_id"] for row in rows} - {9001}
    assert not {9002, 9003} & set(deduped) and len(deduped) > 0.8 * len(filtered)
    assert len({row.text for row in deduped.values()}) == len(deduped)

    assert (
        set(redacted) == set(deduped) and "write to [EMAIL] on" in redacted[9004].text
    )
    assert all(
        redacted[i] == row
        for i, row in deduped.items()
        if not re.search(r"[\d@]", row.text)
    )
    assert all(row.n_chars == len(row.text) for row in redacted.values())

    copy_counts = Counter(row.doc_id for row in results[3])
    assert set(copy_counts.values()) == {1, 2} and all(
        redacted[i] == row for i, row in mixed.items()
    )

    tokenizer = Tokenizer.from_file(str(default_tokenizer()))
    assert Counter(row.doc_id for row in results[4]) == copy_counts
    assert all(
        row.token_ids == tokenizer.encode(mixed[row.doc_id].text).ids
        for row in results[4]
    )
    assert sorted(
        corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect()
    ) == sorted(results[4])


def test_empty_input_produces_no_tokens(spark, tmp_path):
    tokens = corpus_pipeline.run_pipeline(spark, write_documents(tmp_path, []))
    assert "token_ids" in tokens.columns and tokens.collect() == []
