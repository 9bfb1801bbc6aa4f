"""Restart-safe tables written from micro-batches.

A :class:`BatchLog` is a Parquet table partitioned by ``batch``: micro-batch
``n`` writes (and on a rerun overwrites) only ``batch=n``. Together with the
stream's checkpoint, which records which batches are committed, a batch that
is replayed after a failure replaces its own earlier partial output instead
of adding to it, so restarts neither lose nor repeat rows. A :class:`KeyedTable`
holds one current row per key and is updated bucket by bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of part files."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


class BatchLog:
    """An append-only table with one partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def all(self) -> DataFrame | None:
        """Rows of all finished batches; a batch that was killed while writing has no success mark."""
        jvm = self.spark.sparkContext._jvm
        marks = jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch=*/_SUCCESS")
        fs = marks.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        done = [mark.getPath().getParent().toString() for mark in fs.globStatus(marks) or []]
        return self.spark.read.option("basePath", self.path).parquet(*done) if done else None

    def rows(self, schema: str) -> DataFrame:
        """Rows of all finished batches; an empty table of this schema when there are none."""
        df = self.all()
        return self.spark.createDataFrame([], schema) if df is None else df

    def latest(self, keys: Sequence[str], schema: str) -> DataFrame:
        """Newest row per key; an empty table of this schema when no batch is finished."""
        df = self.current(keys)
        return self.spark.createDataFrame([], schema) if df is None else df

    def before(self, batch_id: int) -> DataFrame | None:
        """Rows of the batches committed before ``batch_id`` (partition-pruned)."""
        df = self.all()
        return None if df is None else df.filter(F.col("batch") < batch_id)

    def current(self, keys: Sequence[str], batch_id: int | None = None) -> DataFrame | None:
        """Newest row per key (optionally only from batches before ``batch_id``)."""
        df = self.all() if batch_id is None else self.before(batch_id)
        if df is None:
            return None
        rest = [c for c in df.columns if c not in keys and c != "batch"]
        return (df.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("_r"))
                .select(*keys, "_r.*"))


class KeyedTable:
    """Current rows by key, kept in buckets so that a batch reads and writes only those it touches.

    ``bucket`` is an expression over the key columns. Ranges of growing ids suit rows that
    arrive about in order: a batch then costs as much as the ranges it falls into, however many
    batches came before. Micro-batch ``n`` writes the whole new content of its buckets below
    ``rows/batch=n``, and then an index that names the newest batch of every bucket. A replayed
    batch starts from the index of the batch before it, so it gives the same table again.
    Contents that were replaced stay until you remove them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, bucket: Column):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.bucket = bucket.cast("string")

    def _list(self, pattern: str) -> list[str]:
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [found.getPath().toString() for found in fs.globStatus(jpath) or []]

    def _index(self, batch_id: int) -> dict[str, int]:
        """The newest batch of every bucket after ``batch_id``."""
        if batch_id < 0:
            return {}
        rows = self.spark.read.schema("bucket string, written int").parquet(f"{self.path}/index/batch={batch_id}")
        return {r["bucket"]: r["written"] for r in rows.collect()}

    def _read(self, index: dict[str, int]) -> DataFrame:
        if not index:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/rows/batch={batch}/bucket={bucket}" for bucket, batch in sorted(index.items())])

    def near(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """All rows, as they were before this batch, of the buckets that ``rows`` fall into."""
        index = self._index(batch_id - 1)
        touched = {r[0] for r in rows.select(self.bucket).distinct().collect()} if index else ()
        return self._read({b: n for b, n in index.items() if b in touched})

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Write buckets anew; ``rows`` is the whole new content of every bucket it falls into."""
        target = f"{self.path}/rows/batch={batch_id}"
        (rows.withColumn("bucket", self.bucket).hint("rebalance", "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(target))
        written = [path.rsplit("/bucket=", 1)[1] for path in self._list(f"rows/batch={batch_id}/bucket=*")]
        index = self._index(batch_id - 1) | dict.fromkeys(written, batch_id)
        (self.spark.createDataFrame(sorted(index.items()), "bucket string, written int").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/index/batch={batch_id}"))

    def rows(self) -> DataFrame:
        """The table after the newest finished batch."""
        done = [int(path.split("/batch=")[1].split("/")[0]) for path in self._list("index/batch=*/_SUCCESS")]
        return self._read(self._index(max(done, default=-1)))


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: str,
                 max_files: int | None = None) -> DataFrame:
    """Read a table folder (or a ``<name>.parquet`` file in ``data_dir``) as a stream.

    New files dropped into the source are picked up by later triggers; the
    stream's checkpoint remembers which files were processed. All files that wait are
    one batch: every batch looks up its state, so a backlog cut into many small batches
    would read that state once for each. ``max_files`` limits a batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    for folder in (f"{data_dir.rstrip('/')}/{name}", f"{data_dir.rstrip('/')}/{name}.parquet"):
        if is_folder(spark, folder):
            return reader.parquet(folder)
    if not path_exists(spark, f"{data_dir.rstrip('/')}/{name}.parquet"):
        raise FileNotFoundError(f"no table {name} in {data_dir}")
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def run_to_end(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
               name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop."""
    writer = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name or ''} failed: {query.exception()}")
