"""A stored table maintained by a streaming query."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from straintrace.execution import checkpointed, local_table
from straintrace.sources.store import StoredTable


@dataclass(frozen=True)
class LiveTable:
    """A `stream` written to `table` by the `foreachBatch` handler `take_in`, checkpointed in `state_dir`.

    Spark may replay the last micro-batch after a restart, so `take_in` must be idempotent.
    """

    stream: DataFrame
    output_mode: str
    take_in: Callable[[DataFrame, int], None]
    table: StoredTable
    state_dir: str

    @classmethod
    def of_updates(
        cls, aggregate: DataFrame, keys: Sequence[str], state_dir: str
    ) -> "LiveTable":
        """Upsert the changed rows of a streaming aggregate after each micro-batch."""
        table = StoredTable(aggregate.sparkSession, f"{state_dir}/table", keys)
        return cls(
            aggregate,
            "update",
            lambda batch_df, _: table.upsert(batch_df),
            table,
            state_dir,
        )

    @classmethod
    def of_snapshots(cls, aggregate: DataFrame, state_dir: str) -> "LiveTable":
        """Publish a full snapshot of a small streaming aggregate after each micro-batch."""
        table = StoredTable(aggregate.sparkSession, f"{state_dir}/table", keys=[])
        return cls(
            aggregate,
            "complete",
            lambda batch_df, _: table.replace(batch_df),
            table,
            state_dir,
        )

    @classmethod
    def of_roll_up(
        cls,
        partial_aggregates: DataFrame,
        keys: Sequence[str],
        partial_keys: Sequence[str],
        roll_up: Callable[[DataFrame], DataFrame],
        state_dir: str,
    ) -> "LiveTable":
        """Store streaming `partial_aggregates` and recompute the rollup for each changed key.

        This replaces a chained streaming aggregation, which would require a watermark.
        """
        spark = partial_aggregates.sparkSession
        partials_table = StoredTable(
            spark, f"{state_dir}/parts", [*keys, *partial_keys], keys
        )
        table = StoredTable(spark, f"{state_dir}/table", keys)

        def process_batch(batch_df: DataFrame, _: int) -> None:
            batch_df = checkpointed(batch_df)
            partials_table.upsert(batch_df)
            table.upsert(roll_up(partials_table.rows_for(batch_df.select(*keys))))

        return cls(partial_aggregates, "update", process_batch, table, state_dir)

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the streaming query, passing `trigger` to `DataStreamWriter.trigger`."""
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.take_in)
            .option("checkpointLocation", f"{self.state_dir}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all rows that have arrived since the last run and return the table."""
        self.start(availableNow=True).awaitTermination()
        if not self.table.exists():
            # No data has arrived yet; process an empty batch (id -1) to initialize the table's schema.
            self.take_in(
                local_table(self.table.spark, [], self.stream.schema.toDDL()), -1
            )
        return self.table.read()
