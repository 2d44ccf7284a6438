"""Apply each micro-batch of a stream to a store exactly once."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marksheet.session import configure_for_large_state
from marksheet.sinks.store import Store


class StreamJob(NamedTuple):
    """A streaming DataFrame and the function that writes each of its micro-batches.

    A batch's writes are committed atomically along with its batch ID. On restart, Spark replays at
    most the last batch, and the ID shows whether it was already committed. The streaming checkpoint
    is kept inside the store so that the two stay in sync.
    """

    stream: DataFrame
    apply: Callable[[DataFrame, Store], None]
    output_mode: str = "append"

    def start(self, output: str, interval: str | None = None) -> StreamingQuery:
        """Start the query with the given trigger interval. Without one, process all available data and stop."""

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            store = Store(batch.sparkSession, output)
            last_committed_id = store.notes.get("batch_id", -1)
            if batch_id > last_committed_id:
                self.apply(batch, store)
                for name in store.names:
                    store.compact(name)
                store.commit(batch_id=batch_id)
            elif batch_id == last_committed_id:
                # Force evaluation of the replayed batch, or a stateful query will not save its state.
                batch.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"The checkpoint in {output} is older than the tables beside it"
                )

        configure_for_large_state(self.stream.sparkSession)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{output}/_checkpoint")
            .trigger(**trigger)
            .foreachBatch(commit_batch)
            .start()
        )

    def catch_up(self, output: str) -> Store:
        """Process all data that has arrived since the last run and return the output store.

        If no data has ever arrived, the output tables are created empty.
        """
        self.start(output).awaitTermination()
        store = Store(self.stream.sparkSession, output)
        if not store.version:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.stream.schema
            )
            self.apply(store.spark.range(0).select(*null_columns), store)
            store.commit()
        return store
