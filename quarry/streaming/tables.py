"""A keyed table maintained by a streaming query in update mode."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.commits import CommitList


def _batch_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")
    return write


def run_to_table(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None):
    """Start ``stream`` (an aggregation) in update mode, writing changed rows per batch.

    An empty first version is written so the table can be read before any input arrives.
    With ``available_now`` the query processes everything available and stops; otherwise it
    runs continuously with the given processing-time trigger. Returns the StreamingQuery.
    """
    spark = stream.sparkSession
    empty = spark.createDataFrame([], stream.schema)
    empty.write.mode("ignore").parquet(f"{output.rstrip('/')}/batch_id=-1")
    writer = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(output)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_table(spark: SparkSession, output: str, keys: list[str], values: list[str]) -> DataFrame:
    """The latest value of every key written by :func:`run_to_table`."""
    changes = spark.read.parquet(output)
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_latest")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


class CompactedTable:
    """A keyed table of mergeable records, stored as a base version and the changes after it.

    ``merge`` combines records of equal keys in any order. After ``compact_after`` changes, base and
    changes are merged into a new base, which replaces the old one the moment it is listed: readers see
    either the old base with its changes or the new one. A stop at any point loses and repeats nothing,
    because a change is known by its batch and a batch that is listed already isn't taken again.
    """

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], compact_after: int = 10):
        self.commits, self.merge, self.compact_after = CommitList(spark, path), merge, compact_after

    def _current(self) -> tuple[list, list]:
        """The latest base, if any, and the changes that it doesn't contain."""
        parts = self.commits.parts()
        bases = [part for part in parts if part.kind == "base"][-1:]
        return bases, [part for part in parts if part.kind == "change" and (not bases or part.number > bases[0].number)]

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Store the records of a batch, unless that batch is stored already."""
        if all(part.number < batch_id for part in self.commits.parts()):
            self.commits.write(records, "change", batch_id)
        if len(self._current()[1]) >= self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Replace the base by one that contains all changes so far."""
        changes = self._current()[1]
        if changes:
            self.commits.write(self.read(), "base", changes[-1].number)

    def read(self) -> DataFrame:
        """The current record of every key. A table needs a first batch, which may be empty."""
        spark, parts = self.commits.spark, sum(self._current(), [])
        stored = [spark.read.parquet(part.folder) for part in parts]
        together = stored[0]
        for more in stored[1:]:
            together = together.union(more)
        return self.merge(together)


def run_to_compacted_table(stream: DataFrame, records: Callable[[DataFrame], DataFrame], table: CompactedTable, checkpoint: str):
    """Start a query that turns each batch of ``stream`` into ``records``, adds them to ``table`` and stops
    when everything available is processed. Returns the StreamingQuery."""
    return (stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
                  .foreachBatch(lambda batch, batch_id: table.add(records(batch), batch_id)).start())
