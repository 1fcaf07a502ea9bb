"""Tests that corpus queries match their SQL equivalents in DuckDB."""

from random import Random

import duckdb
import pyarrow as pa
import pytest

from stocklens.llm import queries
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    read_input_rows,
    write_texts,
)


def test_near_duplicates_match_sql_on_sample_edge_case_and_chained_texts(
    spark, small_dir, tmp_path
):
    # Adjacent texts share 40 of 50 shingles, exactly the Jaccard threshold. The last is just below it.
    words = generate_words(Random(1), 80)
    chain = [" ".join(words[start : start + 49]) for start in (0, 5, 10, 15, 21)]
    texts = [
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        *(doc["text"] for doc in read_input_rows(small_dir)),
    ]
    data_dir = write_texts(tmp_path, texts)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = sorted(connection.sql(queries.NEAR_DUPLICATES_SQL).fetchall())
    assert expected[:5] == [(0, 45, 0), (1, 45, 0), (2, 45, 0), (3, 45, 0), (4, 45, 4)]
    assert_rows_equal(queries.near_duplicates(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_rankings, queries.BENCHMARK_RANKINGS_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["rankings", "overlap"],
)
def test_benchmark_queries_match_sql_on_sample_tables(
    spark, medium_dir, query, statement
):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(statement))
    actual = query(spark, medium_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types and len(actual) > 100
    assert_rows_equal(actual, expected)
