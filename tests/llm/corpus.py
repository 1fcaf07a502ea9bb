"""Test corpora and helpers. All texts are synthetic."""

import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stocklens.llm.columns import WORD_PATTERN
from stocklens.llm.terms import TERM_PATTERN
from stocklens.schemas import LONG, TEXT, schema
from tests.helpers import make_arrow_table, make_df

DOCUMENTS_SCHEMA = schema(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
BENCHMARK_SCHEMA = schema(item_id=LONG, text=TEXT)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "  padded  words \n\n",
    "no\u00a0break\u2003em\x1cfile\x85next",
    "ÉCOLE École école ΟΔΟΣ İstanbul",
    "日本語のテキスト。😀 \U0001f9ea\x00",
    "12345 !!! ???",
]


def make_document(doc_id: int | None, text: str | None, **overrides) -> dict:
    n_chars = None if text is None else len(text)
    row = {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": "web",
        "n_chars": n_chars,
    }
    return row | overrides


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_df(
        spark,
        (make_document(i, text) for i, text in enumerate(texts)),
        DOCUMENTS_SCHEMA,
    )


def make_benchmark_df(spark: SparkSession, items: Iterable[tuple]) -> DataFrame:
    return make_df(
        spark,
        (dict(zip(BENCHMARK_SCHEMA.names, item)) for item in items),
        BENCHMARK_SCHEMA,
    )


def write_documents(data_dir: Path, rows: Iterable[dict]) -> str:
    pq.write_table(
        make_arrow_table(rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    return str(data_dir)


def write_texts(data_dir: Path, texts: Iterable[str | None]) -> str:
    return write_documents(
        data_dir, (make_document(i, text) for i, text in enumerate(texts))
    )


def read_input_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read the rows of an input table, sorted by ID (the first column)."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row[0])


def get_shuffle_inputs(df: DataFrame) -> str:
    """Return the input columns of every shuffle in the physical plan of ``df`` as one string."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return " ".join(re.findall(r"\) Exchange\nInput (.*)", plan.getvalue()))


def words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in words(text)]


def terms(text: str | None) -> list[str]:
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def generate_words(rng: Random, n_words: int, vocab_size: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]
