"""Storage for intermediate results, and helpers to safely move small datasets in and out of Spark."""

import pickle
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import RDD, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callworthy.sources import files

T = TypeVar("T")


class _ScratchScope(threading.local):
    """Thread-local record of the directories created in the active ``scratch_scope``, if any."""

    made: list[str] | None = None

    def __reduce__(self) -> tuple:
        # Task closures are pickled with their globals, so reset this to start with no active scope on executors.
        return type(self), ()


_scope = _ScratchScope()


class TableTooLargeError(RuntimeError):
    """Raised when a table that must fit in a single process exceeds its size limit."""


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint directory, then to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="callworthy-")
        fs, path = files.resolve_hadoop_path(spark, shared_dir)
        fs.deleteOnExit(path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a uniquely named directory on shared storage that is deleted when the application exits."""
    fs, path = files.resolve_hadoop_path(
        spark, f"{get_shared_dir(spark)}/callworthy-{uuid.uuid4().hex}"
    )
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    scratch_dir = fs.makeQualified(path).toString()
    if _scope.made is not None:
        _scope.made.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's checkpoints and scratch directories on exit, so they do not accumulate across runs."""
    outer_dirs, _scope.made = _scope.made, []
    try:
        yield
    finally:
        created_dirs, _scope.made = _scope.made, outer_dirs
        for scratch_dir in created_dirs:
            files.delete_scratch_dir(spark, scratch_dir)


class IntermediateStore:
    """Intermediate storage for a sequence of steps that each read only the previous step's output."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._held: list[str] = []

    @contextmanager
    def step(self) -> Iterator[None]:
        """Delete the previous step's checkpoints and scratch directories once this step succeeds."""
        outer_dirs, _scope.made = _scope.made, []
        try:
            yield
        finally:
            created_dirs, _scope.made = _scope.made, outer_dirs
            if outer_dirs is not None:
                outer_dirs.extend(created_dirs)
        previous_dirs, self._held = self._held, created_dirs
        for scratch_dir in previous_dirs:
            files.delete_scratch_dir(self._spark, scratch_dir)


class PrePickledFunction:
    """A function pickled once for reuse across many short jobs.

    This package is pickled by value, which can take longer than the job itself.
    """

    def __init__(self, function: Callable):
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args: object) -> object:
        return self._function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply the settings that are not already set on the session, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, preserving its partitioning and row order."""
    get_shared_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    if _scope.made is not None:
        _scope.made.append(
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
    return checkpointed


def checkpoint_rdd(spark: SparkSession, rdd: RDD) -> None:
    """Eagerly write a cached RDD to a reliable checkpoint. Must be called before any job has run on the RDD."""
    get_shared_dir(spark)
    rdd.checkpoint()
    rdd.count()
    if _scope.made is not None:
        _scope.made.append(rdd.getCheckpointFile())


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back, so later scans benefit from column pruning."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work. Inputs with enough partitions are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small table, such as a model, to the driver. Raise rather than truncate if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TableTooLargeError(f"{description} has more than {max_rows:,} rows.")
    return table


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Uses Arrow so that the plan needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(
        max_workers, initializer=setattr, initargs=(_scope, "made", _scope.made)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
