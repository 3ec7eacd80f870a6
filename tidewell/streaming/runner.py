"""Running streaming queries and keeping exactly-once per-batch outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def start_stream(
    stream: DataFrame,
    checkpoint: str,
    *,
    sink: str | None = None,
    fmt: str = "parquet",
    output_mode: str = "append",
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query; one with the same checkpoint continues where an earlier one ended.

    With ``every``, such as ``2 seconds``, the query looks for new input at that interval until it
    is stopped; without, it processes everything the source holds now and ends.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt)
        if sink is not None:
            writer = writer.option("path", sink)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start()


def run_available_now(stream: DataFrame, checkpoint: str, **settings) -> StreamingQuery:
    """Process everything the source holds now (see :func:`start_stream`), and return the query
    when it has ended.  Raises when it fails."""
    query = start_stream(stream, checkpoint, **settings)
    query.awaitTermination()
    return query


class BatchFolders:
    """A ``foreachBatch`` sink that writes each micro-batch's result to ``<path>/batch_id=<n>``.

    A batch that is replayed after a failure overwrites its own folder, so the folder set is
    exactly-once even though the write itself is not transactional across batches.  Reading
    ``path`` back gives every batch's rows plus a ``batch_id`` column.

    With ``find_by`` the files hold Bloom filters of that column: reads for up to ten of its values
    (``spark.sql.parquet.pushdown.inFilterThreshold``) skip the row groups without any of them,
    though every batch covers the whole range of values.
    """

    def __init__(
        self, path: str, transform: Callable[[DataFrame], DataFrame], preview: int = 0, find_by: str | None = None
    ):
        self.path = path.rstrip("/")
        self.transform = transform
        self.preview = preview
        # A column that is written as a dictionary throughout would get no filter.
        self.options = {
            f"parquet.bloom.filter.enabled#{find_by}": "true",
            f"parquet.enable.dictionary#{find_by}": "false",
            "parquet.bloom.filter.adaptive.enabled": "true",
        } if find_by else {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.transform(batch)
        out.write.mode("overwrite").options(**self.options).parquet(f"{self.path}/batch_id={batch_id}")
        if self.preview:
            print(f"batch {batch_id}: first {self.preview} rows")
            out.show(self.preview, truncate=False)

    def prepare(self, spark: SparkSession, schema: StructType | str) -> None:
        """Create the folder with an empty batch so that reading it works before any data."""
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{self.path}/batch_id=-1")

    @property
    def compacted_path(self) -> str:
        return f"{self.path}.compacted"

    def _latest_compaction(self, spark: SparkSession) -> int | None:
        try:
            marks = spark.read.parquet(self.compacted_path).select("upto").distinct().collect()
        except AnalysisException:
            return None
        return max((r.upto for r in marks), default=None)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every batch's rows with ``batch_id``: the newest compaction (as ``batch_id`` = its
        last batch) plus the batches written after it."""
        batches = spark.read.parquet(self.path)
        upto = self._latest_compaction(spark)
        if upto is None:
            return batches
        folded = (
            spark.read.parquet(self.compacted_path).where(F.col("upto") == upto)
            .drop("upto").withColumn("batch_id", F.lit(upto).cast(batches.schema["batch_id"].dataType))
        )
        return folded.unionByName(batches.where(F.col("batch_id") > upto))

    def compact(self, spark: SparkSession, keys: list[str], sums: list[str]) -> int:
        """Fold every batch written so far into one set of rows per ``keys``, summing ``sums``,
        stored as ``<path>.compacted/upto=<last batch>``; later reads skip those batches.

        Nothing is deleted; a new compaction supersedes older ones, so this can run while the
        stream keeps adding batches.  Returns the last batch folded in.
        """
        current = self.read(spark)
        upto = current.agg(F.max("batch_id")).first()[0]
        folded = current.where(F.col("batch_id") <= upto).groupBy(*keys).agg(
            *[F.sum(c).cast("bigint").alias(c) for c in sums]
        )
        folded.write.mode("overwrite").parquet(f"{self.compacted_path}/upto={upto}")
        return upto


class MultiBatchFolders:
    """Several :class:`BatchFolders` fed from one micro-batch (the batch is cached once)."""

    def __init__(self, sinks: list[BatchFolders]):
        self.sinks = sinks

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for sink in self.sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()


class DeliveryLedger:
    """Message ids already processed by a stream, kept as Parquet partitioned by
    ``(day, batch_id)``, to drop repeated deliveries across micro-batches without state.

    A repeated delivery is an identical row, so its first copy has the same UTC day and the
    same offset.  Each batch lists and reads the folders of its own days only and, through a
    pushed-down filter, only the offsets it covers; ledger files are written sorted by id, so
    Parquet statistics skip every other row group.  Within a batch,
    copies are dropped with a ``distinct`` (partial aggregation absorbs large groups of
    copies).  A replayed batch ignores and overwrites its own ``batch_id`` folders, so
    restarts are exactly-once.
    """

    def __init__(self, path: str, id_columns: list[str], id_schema: str):
        self.path = path.rstrip("/")
        self.ids = id_columns
        self.schema = f"{id_schema}, day date, batch_id bigint"

    def prepare(self, spark: SparkSession) -> None:
        empty = spark.createDataFrame([], self.schema)
        empty.write.mode("append").partitionBy("day", "batch_id").parquet(self.path)

    def _seen(self, spark: SparkSession, fresh: DataFrame, batch_id: int) -> DataFrame | None:
        ordered = self.ids[-1]
        days = fresh.groupBy("day").agg(F.min(ordered).alias("lo"), F.max(ordered).alias("hi")).collect()
        folders = ",".join("__HIVE_DEFAULT_PARTITION__" if r.day is None else str(r.day) for r in days)
        if not days:
            return None
        covered = F.col(ordered).between(min(r.lo for r in days), max(r.hi for r in days))
        reader = spark.read.schema(self.schema).option("basePath", self.path)
        try:
            seen = reader.parquet(f"{self.path}/day={{{folders}}}")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":  # the first messages of these days
                return None
            raise
        return seen.where(covered & (F.col("batch_id") != batch_id)).select(*self.ids)

    def first_deliveries(
        self,
        batch: DataFrame,
        batch_id: int,
        day: Column,
        consume: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame | None:
        """The batch's rows whose ids were not processed before, once each, with ``day``.

        Without ``consume`` their ids are recorded in the ledger and the new rows are returned,
        checkpointed first so later uses never re-read a ledger that already holds them.  With
        ``consume`` the new rows are handed to it once and nothing else is recorded: the
        consumer writes rows partitioned like the ledger to its path (see :meth:`write`), in a
        job that reads the older ledger entries before it commits.
        """
        spark = batch.sparkSession
        fresh = batch.distinct().withColumn("day", day).persist()
        try:
            seen = self._seen(spark, fresh, batch_id)
            new = fresh if seen is None else fresh.join(seen, self.ids, "left_anti")
            if consume is not None:
                consume(new)
                return None
            new = new.checkpoint()
        finally:
            fresh.unpersist()
        self.write(new.select(*self.ids, "day"), batch_id)
        return new

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` (ids, ``day`` and any other columns) as this batch's ledger entries."""
        (
            rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .sortWithinPartitions("day", "batch_id", *self.ids)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id").parquet(self.path)
        )
