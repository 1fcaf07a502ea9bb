"""Tests for mart build reruns, failures and restarts."""

import logging
import re
import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from stocklens.__main__ import main
from stocklens.queries import all_queries
from stocklens.queries import marts as queries
from stocklens.schemas import MART_SCHEMAS
from stocklens.session import run_together
from stocklens.sources.workspace import get_shared_dir
from tests.helpers import column


def test_failure_cancels_concurrent_jobs(spark):
    long_running_df = spark.range(10**15).agg(F.max(xxhash64("id")))
    with pytest.raises(ZeroDivisionError):
        run_together(spark, long_running_df.collect, lambda: 1 / 0)
    assert run_together(spark, spark.range(3).count, spark.range(5).count) == [3, 5]


def test_cli_prints_and_saves_results(spark, edge_dir, tmp_path, capsys):
    main(["alert_counts", edge_dir])
    assert "n_high_vital" in capsys.readouterr().out
    main(
        [
            "ingest_raw_files",
            edge_dir,
            "--out-dir",
            str(tmp_path),
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert (tmp_path / "raw" / "products.csv").is_dir()
    assert column(spark.read.parquet(f"{tmp_path}/result"), "n_rows") == [12, 12]


def test_docs_list_every_query():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(all_queries())


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
