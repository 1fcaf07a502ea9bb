"""Incrementally update all seven marts from the report stream."""

from pyspark.sql import DataFrame

from stocklens.plans import deliveries
from stocklens.sources.inputs import InputTables
from stocklens.sources.marts import Marts, mart_totals
from stocklens.sources.merged import MergedTables
from stocklens.streaming.job import StreamJob


class MartUpdateJob(StreamJob):
    """Initialize ``marts`` from ``inputs``, then apply each micro-batch as an incremental load.

    The checkpoint is stored with the merged records. A full rebuild deletes both, so the stream
    then replays its reports on top of the new input.
    """

    def __init__(self, inputs: InputTables, marts: Marts):
        deliveries.begin_deliveries(inputs, marts)
        merged_tables = MergedTables(marts.spark, marts.root)
        super().__init__(marts.spark, f"{merged_tables.records.path}/_stream")
        self.marts = marts
        self.districts = inputs.districts

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        deliveries.deliver(self.marts, self.districts, reports=batch_df)

    def result(self) -> DataFrame:
        """Return the control totals of the stored marts."""
        return mart_totals(self.marts)
