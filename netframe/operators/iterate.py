"""Driving iterative graph algorithms from the driver while all state stays in DataFrames.

Each round builds one small plan on top of the previous round's state. To
keep plans (and recomputation after an executor loss) short, the state is
written as a Parquet table below the folder the cluster names in
``spark.checkpoint.dir`` and read back; only convergence scalars come back
to the driver.

A written table is used rather than ``DataFrame.checkpoint``: a checkpointed
frame still carries the logical plan it came from, so a state that joins
itself every round drags along a plan that grows with the number of rounds,
and planning time explodes after a few dozen rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from netframe.session import checkpoint_root, work_dir


class IterationLimit(RuntimeError):
    """A fixed-point loop did not converge within its round budget."""


class Rounds:
    """Round bookkeeping: lineage cuts to written tables and a hard round limit.

    Round tables of one run live in one fresh folder; results may still read
    earlier rounds' tables, so they are left in place.
    """

    def __init__(self, spark: SparkSession, max_iter: int, what: str):
        checkpoint_root(spark)
        self.spark = spark
        self.max_iter = max_iter
        self.what = what
        self.done = 0
        self._base: str | None = None
        self._cuts = 0
        self._parts: dict[str, list] = {}

    def cut(self, df: DataFrame) -> DataFrame:
        """Write ``df`` below the shared checkpoint folder and read it back."""
        if self._base is None:
            self._base = work_dir(self.spark, self.what)
        self._cuts += 1
        path = f"{self._base}/t{self._cuts:05d}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next part of the table ``name`` of this run and return that part alone.

        A result that grows by some rows each round is written once this way, and
        read as a whole with :meth:`table`."""
        if self._base is None:
            self._base = work_dir(self.spark, self.what)
        parts = self._parts.setdefault(name, [])
        path = f"{self._base}/{name}/part={len(parts):05d}"
        df.write.mode("errorifexists").parquet(path)
        parts.append((path, df.schema))
        return self.spark.read.schema(df.schema).parquet(path)

    def table(self, name: str, last: int | None = None) -> DataFrame | None:
        """All parts of a table, or its ``last`` ones, with the number of each part in ``part``; None without parts."""
        parts = self._parts.get(name, [])[-last if last else 0:]
        if not parts:
            return None
        schema = StructType([*parts[0][1], StructField("part", IntegerType())])
        return (self.spark.read.schema(schema).option("basePath", f"{self._base}/{name}")
                .parquet(*[path for path, _ in parts]))

    def stationary(self, edges: DataFrame) -> DataFrame:
        """Edges reused by every round, written once.

        They are deliberately not pinned to a hash partitioning by sender: a
        hub's edges would then sit in one partition that adaptive execution
        cannot split. Each round's join shuffles them, and skewed partitions
        are split at run time."""
        return self.cut(edges)

    def keep(self, df: DataFrame) -> DataFrame:
        """Keep one round's state for the next round (a written table)."""
        return self.cut(df)

    def step(self) -> int:
        self.done += 1
        if self.done > self.max_iter:
            raise IterationLimit(f"{self.what} did not converge in {self.max_iter} rounds")
        return self.done
