"""Helpers for running Structured Streaming jobs with exactly-once visible output.

Output written from ``foreachBatch`` never replaces or deletes anything.  Each
micro-batch writes into new attempt folders, ``<base>/<name>/batch_id=<n>/attempt=<id>``,
and is committed by one record, an empty file ``<base>/commits/batch_id=<n>.attempt=<id>``,
once all its outputs are complete.  A committed batch is skipped when it is replayed after a
failure, and readers list the records alone and take one attempt per batch, so a crashed,
partial attempt is never read.  Stateful jobs keep their state in the checkpoint, so a
restarted query continues where it stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

Builder = Callable[[DataFrame], DataFrame]
BatchOutputs = dict[str, Builder | tuple[Builder, str]]


def _fs(spark: SparkSession, path: str):
    """Hadoop file system and path object for ``path`` (any scheme Spark can read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_files(spark: SparkSession, path: str) -> list[str]:
    """Path, size and time of every file of a table, sorted."""
    fs, hpath = _fs(spark, path)
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return sorted(found)


def committed_attempts(spark: SparkSession, base: str) -> dict[int, str]:
    """The attempt that counts of every committed batch under ``base``, by batch id."""
    fs, hpath = _fs(spark, f"{base.rstrip('/')}/commits")
    names = sorted(status.getPath().getName() for status in fs.listStatus(hpath)) if fs.exists(hpath) else []
    found: dict[int, str] = {}
    for name in names:
        batch, attempt = name.removeprefix("batch_id=").split(".attempt=")
        found.setdefault(int(batch), attempt)
    return found


def commit_attempt(spark: SparkSession, base: str, batch_id: int, attempt: str) -> None:
    """Record that everything ``attempt`` wrote for a batch is complete."""
    fs, record = _fs(spark, f"{base}/commits/batch_id={batch_id}.attempt={attempt}")
    fs.create(record, False).close()


def input_generation(spark: SparkSession, base: str, files: list[str]) -> str:
    """The folder under ``base`` for the state of a job over a table that now has ``files``.

    It stays the same while files are only added, so a job goes on with the new ones; once a
    file it has seen is gone or replaced, there is a new folder and the job starts over."""
    fs, hpath = _fs(spark, base)
    numbers = [int(status.getPath().getName().removeprefix("generation=")) for status in fs.listStatus(hpath)] \
        if fs.exists(hpath) else []
    folder = f"{base}/generation={max(numbers, default=0)}"
    known = {row.value for row in spark.read.text(f"{folder}/inputs").collect()} if numbers else set()
    if not known <= set(files):
        folder, known = f"{base}/generation={max(numbers) + 1}", set()
    new = [(file,) for file in files if file not in known]
    if new:
        spark.createDataFrame(new, "value string").coalesce(1).write.mode("append").text(f"{folder}/inputs")
    return folder


def write_batch_outputs(base: str, outputs: BatchOutputs) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each named output of a micro-batch to a new
    attempt folder under ``base/<name>/batch_id=<id>``, unless that batch is committed
    already.  An output is a builder (written as Parquet) or a (builder, format) pair."""
    committed: set[int] | None = None

    def run(batch: DataFrame, batch_id: int) -> None:
        nonlocal committed
        spark = batch.sparkSession
        if committed is None:  # only batches from before this start can come again
            committed = set(committed_attempts(spark, base))
        if batch_id in committed:
            return
        attempt = uuid.uuid4().hex
        cached = batch.persist() if len(outputs) > 1 else batch
        try:
            for name, spec in outputs.items():
                build, fmt = spec if isinstance(spec, tuple) else (spec, "parquet")
                target = f"{base}/{name}/batch_id={batch_id}/attempt={attempt}"
                build(cached).write.mode("errorifexists").format(fmt).save(target)
        finally:
            if cached is not batch:
                cached.unpersist()
        commit_attempt(spark, base, batch_id, attempt)
        committed.add(batch_id)

    return run


def write_changes(base: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for update-mode aggregations: each batch's changed
    rows, tagged with the batch id, go to a new attempt folder under ``base``;
    ``read_current`` keeps the latest row per key.  Stored output grows with the
    changes, not with the size of the table times the number of triggers."""
    tagged = write_batch_outputs(base.rsplit("/", 1)[0], {
        base.rsplit("/", 1)[1]: lambda b: b})

    def run(batch: DataFrame, batch_id: int) -> None:
        tagged(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)

    return run


def read_current(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The current table of an update-mode job: per key, the row of the latest batch."""
    changes = read_output(spark, path, schema + ", batch_id bigint")
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), "batch_id").alias("_row")
    return (changes.groupBy(*keys).agg(latest)
                   .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]))


def start(stream: DataFrame, checkpoint: str, fn: Callable[[DataFrame, int], None] | None = None,
          output_mode: str = "append", trigger: dict | None = None,
          sink: str | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start a query with a checkpoint; ``trigger`` defaults to processing all data
    available now and stopping (``{'availableNow': True}``).  Without ``fn`` the rows go
    to Spark's Parquet file sink at ``sink``, which commits each batch exactly once."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if fn is not None:
        return writer.foreachBatch(fn).start()
    return writer.format("parquet").option("path", sink).start()


def stream_transform(stream: DataFrame, fn: Callable[[DataFrame], DataFrame], checkpoint: str,
                     sink: str, interval: str = "1 second") -> StreamingQuery:
    """Apply a stateless DataFrame function to a stream in micro-batches of ``interval``
    and commit its rows to a Parquet file sink exactly once."""
    return start(fn(stream), checkpoint, sink=sink, trigger={"processingTime": interval})


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _committed(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of each committed batch of the output ``path``."""
    base = path.rstrip("/").rsplit("/", 1)[0]
    return {batch: f"{path.rstrip('/')}/batch_id={batch}/attempt={attempt}"
            for batch, attempt in committed_attempts(spark, base).items()}


def read_output(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Everything a job has written under ``path``: one committed attempt per batch
    (empty, with ``schema``, before the first batch)."""
    attempts = _committed(spark, path)
    if not attempts:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).load(list(attempts.values()))


def read_latest(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """The output of the latest committed batch under ``path`` (for complete-mode
    results, where each batch holds the whole current table)."""
    attempts = _committed(spark, path)
    if not attempts:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).load(attempts[max(attempts)])


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the Parquet file sink has committed under ``path``, by the sink's own log
    (empty, with ``schema``, before the first batch)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
