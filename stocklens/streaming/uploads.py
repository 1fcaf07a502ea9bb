"""Ingest consumption CSV files as they are uploaded, deduplicating them by content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, sha2

from stocklens import schemas
from stocklens.operators import uploads
from stocklens.operators.records import MISSING_COLUMN_DEFAULTS
from stocklens.schemas import LONG, TEXT, TIMESTAMP
from stocklens.session import cached, run_together
from stocklens.sources import files
from stocklens.sources.formats import create_empty_df, read_parquet, write_parquet
from stocklens.streaming.job import StreamJob

LOAD_LOG_SCHEMA = schemas.schema(
    digest=TEXT,
    file_id=LONG,
    first_uploaded_at=TIMESTAMP,
    n_uploads=LONG,
    n_loaded=LONG,
    n_rejected=LONG,
    batch=LONG,
)


class CsvIngestionJob(StreamJob):
    """Write valid rows to ``records``, invalid rows to ``quarantine`` and uploads to ``load_log``.

    Files are identified by the SHA-256 of their content, regardless of name. Each batch writes its
    own partition in every table and reads only earlier batches' log entries, so replays are
    idempotent. A file is logged once per batch it appears in; only the first entry has line counts.
    """

    def _log(self) -> DataFrame:
        path = f"{self.folder}/load_log"
        if files.exists(self.spark, path):
            return read_parquet(self.spark, path, LOAD_LOG_SCHEMA)
        return create_empty_df(self.spark, LOAD_LOG_SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        distinct_files_df = (
            batch_df.dropna(subset="content")
            .groupBy(sha2("content", 256).alias("digest"))
            .agg(
                F.min("file_id").alias("file_id"),
                F.min("uploaded_at").alias("first_uploaded_at"),
                count("*").alias("n_uploads"),
            )
        )
        loaded_digests_df = self._log().where(col("batch") < batch_id).select("digest")
        new_ids_df = distinct_files_df.join(
            loaded_digests_df, "digest", "left_anti"
        ).select("file_id")
        new_files_df = batch_df.join(new_ids_df, "file_id", "left_semi").select(
            "file_id", "content"
        )
        parsed_df = uploads.parse_uploads(
            new_files_df, schemas.RECORDS_SCHEMA, MISSING_COLUMN_DEFAULTS
        )

        def write_batch(df: DataFrame, table_name: str) -> None:
            write_parquet(df, f"{self.folder}/{table_name}/batch={batch_id}")

        with cached(parsed_df):
            line_counts_df = parsed_df.groupBy("file_id").agg(
                count_if(isnull("reason")).alias("n_loaded"),
                count("reason").alias("n_rejected"),
            )
            run_together(
                self.spark,
                lambda: write_batch(
                    uploads.good_lines(parsed_df, schemas.RECORDS_SCHEMA), "records"
                ),
                lambda: write_batch(uploads.bad_lines(parsed_df), "quarantine"),
            )
            write_batch(
                distinct_files_df.join(line_counts_df, "file_id", "left").fillna(0),
                "load_log",
            )

    def result(self) -> DataFrame:
        """Return the load log aggregated to one row per distinct file."""
        log_by_digest = self._log().groupBy("digest")
        return log_by_digest.agg(
            F.min("file_id").alias("file_id"),
            F.min("first_uploaded_at").alias("first_uploaded_at"),
            F.sum("n_uploads").alias("n_uploads"),
            F.sum(col("n_loaded") + col("n_rejected")).alias("n_lines"),
            F.sum("n_loaded").alias("n_loaded"),
            F.sum("n_rejected").alias("n_rejected"),
        ).drop("digest")
