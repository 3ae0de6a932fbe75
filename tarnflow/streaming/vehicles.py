"""Streaming job that ingests vehicle lookup responses."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tarnflow.plans.vehicles import VehicleStore
from tarnflow.streaming.job import StreamJob


class VehicleIngestion(StreamJob):
    """Runs the batch ingestion on each micro-batch. Its tables are keyed, so it needs no state."""

    @property
    def store(self) -> VehicleStore:
        return VehicleStore(self.spark, self.folder)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(
            lambda batch, _: self.store.ingest(batch)
        )

    def result(self) -> DataFrame:
        return self.store.records.read()
