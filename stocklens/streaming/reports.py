"""Streaming jobs over stock reports: current records, district KPIs and data quality checks.

Job state is kept in Spark's state store, and each micro-batch writes only changed rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    create_map,
    explode,
    inline,
    lit,
    struct,
    when,
)

from stocklens import schemas
from stocklens.operators import feed, rollups, tallies
from stocklens.operators.corrections import PRECEDENCE, has_whole_key
from stocklens.operators.joins import with_districts, with_products
from stocklens.operators.records import without_nan
from stocklens.schemas import (
    LONG,
    MERGED_RECORDS_SCHEMA,
    QUANTITY_COLUMNS,
    RECORD_KEY,
    RECORD_VALUE_COLUMNS,
)
from stocklens.sources.formats import create_empty_df, stored
from stocklens.sources.partitioned import BY_ISSUE_MONTH, PartitionedTable
from stocklens.streaming.batches import BatchOutputSink
from stocklens.streaming.job import StreamJob
from stocklens.streaming.winners import track_latest_report_changes

DISTRICT_MONTH_KEY = ["district_id", "month"]


class ReportEnrichmentJob(StreamJob):
    """Append deduplicated reports, enriched with master data and stock metrics."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        products: DataFrame,
        districts: DataFrame,
    ):
        super().__init__(spark, folder)
        self.masters = (products, districts)
        schema = feed.enrich_reports(
            create_empty_df(spark, schemas.REPORTS_SCHEMA), *self.masters
        ).schema
        self.table = PartitionedTable(
            spark, f"{folder}/enriched_reports", schema, BY_ISSUE_MONTH
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = feed.enrich_reports(batch_df.distinct(), *self.masters)
        self.table.append_new(
            enriched_df, "report_id", self.table.partitions_of(batch_df)
        )

    def result(self) -> DataFrame:
        return self.table.read()


class RecordUpsertJob(StreamJob):
    """Upsert the latest report for each key, along with the number of versions received.

    Reports with an incomplete key are written to ``<folder>/quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = schemas.schema(MERGED_RECORDS_SCHEMA, n_versions=LONG)
        self.table = BatchOutputSink(spark, f"{folder}/consumption", schema)
        self.quarantine = BatchOutputSink(
            spark, f"{folder}/quarantine", schemas.REPORTS_SCHEMA
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        # Group reports with an incomplete key by report ID so that each is emitted exactly once.
        fallback_key = when(~has_whole_key(), col("report_id"))
        latest_report = F.max(struct(*PRECEDENCE, *RECORD_VALUE_COLUMNS)).alias(
            "winner"
        )
        return (
            stream_df.dropDuplicates(["report_id"])
            .groupBy(*RECORD_KEY, fallback_key)
            .agg(latest_report, count("*").alias("n_versions"))
            .select(*RECORD_KEY, "winner.*", "n_versions")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store, so materialize it once and read it back.
        materialized_df = stored(batch_df, f"{self.folder}/last_batch")
        self.quarantine.write(batch_id, materialized_df.where(~has_whole_key()))
        self.table.write(batch_id, without_nan(materialized_df.where(has_whole_key())))

    def result(self) -> DataFrame:
        return self.table.newest(RECORD_KEY)


class DistrictKpiJob(StreamJob):
    """Maintain monthly KPIs for each district in the master data, using the latest report per key.

    The state holds sums and counts. Each batch adds its latest reports and retracts the ones they
    supersede, using the price at which those were originally added.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        products: DataFrame,
        districts: DataFrame,
    ):
        super().__init__(spark, folder)
        self.prices = products.select("product_id", "unit_cost_fcfa")
        self.districts = districts
        mart_df = create_empty_df(spark, schemas.MART_SCHEMAS["district_monthly"]).drop(
            *schemas.DISTRICTS_SCHEMA.names[1:]
        )
        self.table = BatchOutputSink(
            spark, f"{folder}/district_monthly", mart_df.schema
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        priced_df = with_products(
            with_districts(stream_df, self.districts, "left_semi"), self.prices
        )
        deltas_by_sign = create_map(
            *(lit(1), array_except("after", "before")),
            *(lit(-1), array_except("before", "after")),
        )
        deltas_df = (
            track_latest_report_changes(
                priced_df, [*QUANTITY_COLUMNS, "stockout", "unit_cost_fcfa"]
            )
            .select("district_id", explode(deltas_by_sign).alias("sign", "winners"))
            .select("district_id", "sign", inline("winners"))
        )
        signed_df = tallies.weighted(deltas_df, col("sign"), *DISTRICT_MONTH_KEY)
        return rollups.district_month_kpis(signed_df, n_products=F.sum("n_rows"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.table.newest(DISTRICT_MONTH_KEY)


class DailyValidationJob(StreamJob):
    """Aggregate data quality results by report date. Failed checks never stop the stream."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        products: DataFrame,
        districts: DataFrame,
    ):
        super().__init__(spark, folder)
        self.masters = (products, districts)
        self.table = BatchOutputSink(
            spark, f"{folder}/findings", feed.DAILY_VALIDATION_SCHEMA
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return feed.daily_validation(stream_df, *self.masters)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.table.newest(["report_day"])
