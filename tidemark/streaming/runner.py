"""Running streaming jobs: topic sources, exactly-once file sinks, checkpoints, bounded
replays and late-row reporting.

The topic here is a folder of Parquet files carrying the message columns (offset,
partition, arrival time, value), which is what a topic archive or a Kafka sink to files
holds; ``read_kafka_stream`` reads a live topic with the same columns when the Kafka
connector is on the classpath.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from tidemark.sources.files import empty, path_exists, read_table_or_none
from tidemark.sources.tables import EVENT_PAYLOADS

def read_topic_stream(spark: SparkSession, path: str, schema: str = EVENT_PAYLOADS,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the message files under ``path``; a single file is read through its folder
    with a name filter, since a file stream watches folders."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one file rather than a folder, on any file system: a listing of
    a folder returns paths below it, a listing of a file returns the file itself."""
    if not path.rstrip("/").endswith(".parquet"):
        return False
    listed = (spark.read.format("binaryFile").load(path).select("path").limit(2).collect())
    inside = path.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    return len(listed) == 1 and inside not in listed[0].path


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A live topic (latest offsets by default) projected to the archive's message columns.
    Options (servers, topic, SASL settings) are passed through and never logged."""
    raw = (spark.readStream.format("kafka").option("startingOffsets", "latest").options(**options).load())
    return raw.select(F.col("offset").alias("kafka_offset"), F.col("partition").alias("kafka_partition"),
                      F.col("timestamp").alias("kafka_timestamp"), F.col("value").cast("string").alias("value"))


def write_kafka_stream(df: DataFrame, options: dict[str, str], checkpoint: str):
    """Publish rows as JSON records to a topic (Kafka connector required)."""
    return (df.select(F.to_json(F.struct("*")).alias("value")).writeStream.format("kafka")
            .options(**options).option("checkpointLocation", checkpoint).start())


def open_groups(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """Keys and values that a stateful query still holds after its last batch, or None before its
    first. Together with the appended rows they are the result of a bounded run, while the
    checkpoint stays as it is: the next run goes on with the same groups."""
    if not path_exists(spark, f"{checkpoint}/state"):
        return None
    return spark.read.format("statestore").load(checkpoint).select("key", "value")


def batch_replacing_sink(path: str, transform: Callable[[DataFrame], dict[str, DataFrame]] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``<output>/batch_id=<id>``
    with overwrite, so a batch replayed after a failure replaces its earlier output instead
    of duplicating it. ``transform`` may split a batch into several named outputs."""
    def write(batch: DataFrame, batch_id: int) -> None:
        outputs = transform(batch) if transform else {"": batch}
        if len(outputs) > 1:
            batch.persist()
        try:
            for name, out in outputs.items():
                target = f"{path}/{name}" if name else path
                fmt = "parquet"
                if isinstance(out, tuple):
                    out, fmt = out
                out.write.mode("overwrite").format(fmt).save(f"{target}/batch_id={batch_id}")
        finally:
            if len(outputs) > 1:
                batch.unpersist()
    return write


def start_query(df: DataFrame, sink, checkpoint: str, output_mode: str = "append",
                trigger: dict | None = None, name: str | None = None):
    """Start a query with its own checkpoint. ``trigger`` defaults to a 10-second
    processing-time trigger; bounded replays pass ``{"availableNow": True}``."""
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.start()


def await_all(queries) -> None:
    for q in queries:
        q.awaitTermination()


def _late_rows(progress) -> int:
    """Rows that one batch's stateful operators dropped as late."""
    return sum(int(op.numRowsDroppedByWatermark or 0) for op in progress.stateOperators)


def dropped_by_watermark(query) -> int:
    """Rows the query's stateful operators dropped as late, over the progress it has kept."""
    return sum(map(_late_rows, query.recentProgress))


class ProgressRecorder(StreamingQueryListener):
    """Stores every batch's input and late-row counts as soon as the batch has ended.

    The rows lie in ``<path>/job=<job>/batch_id=<id>``, so a job that never ends can be watched
    from outside, a restarted one goes on where it stopped, and a repeated batch counts once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.jobs: dict[str, str] = {}
        self.ended: dict[str, Event] = {}

    def query_name(self, job: str) -> str:
        """A name to start ``job``'s query under, by which its batches are known."""
        name = f"{job}_{uuid.uuid4().hex}"
        self.jobs[name] = job
        return name

    def onQueryStarted(self, event) -> None:
        if event.name in self.jobs:
            self.ended[str(event.runId)] = Event()

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name in self.jobs:
            counts = {"query_id": str(progress.id), "rows_dropped_by_watermark": _late_rows(progress),
                      "input_rows": int(progress.numInputRows)}
            (self.spark.range(1).select(*(F.lit(n).cast("string" if c == "query_id" else "long").alias(c)
                                          for c, n in counts.items()))
             .write.mode("overwrite").parquet(f"{self.path}/job={self.jobs[progress.name]}/batch_id={progress.batchId}"))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) in self.ended:
            self.ended[str(event.runId)].set()


@contextmanager
def recorded_progress(spark: SparkSession, path: str) -> Iterator[ProgressRecorder]:
    """Record the queries started inside, which must have ended before the block does."""
    recorder = ProgressRecorder(spark, path)
    spark.streams.addListener(recorder)
    try:
        yield recorder
        for ended in recorder.ended.values():  # the last batch is reported shortly after the end
            ended.wait(60)
    finally:
        spark.streams.removeListener(recorder)


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches of a sink; no rows before the first batch."""
    rows = read_table_or_none(spark, path, schema + ", batch_id bigint")
    return empty(spark, schema) if rows is None else rows.drop("batch_id")


@contextmanager
def stream_settings(spark: SparkSession, state_partitions: int | None = None) -> Iterator[None]:
    """Settings that a stateful query takes over when it starts, put back afterwards.

    ``state_partitions`` is the number of state partitions, which a checkpoint keeps for good;
    by default it is the session's ``spark.sql.shuffle.partitions``. Sessions of a busy key are
    merged before their shuffle.
    """
    wanted = {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}
    if state_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
