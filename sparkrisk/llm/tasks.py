"""Broadcast, partitioning, memory and prefetch helpers for Python worker tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import wraps
from queue import SimpleQueue
from threading import Event, Thread
from time import process_time

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession

from sparkrisk.session import total_cores, shuffle_partitions

# A worker using less than this fraction of a CPU core is considered idle.
_IDLE_CPU_FRACTION = 0.02


def broadcast_value[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size and return a getter for use in tasks.

    Each Python worker deserializes the object once and caches it for later tasks. Unlike a plain broadcast, this
    uses cloudpickle so that the object's class is serialized with it.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value():
        cache = broadcast.value
        if "unpacked" not in cache:
            cache["unpacked"] = pickle.loads(cache["packed"])
        return cache["unpacked"]

    return get_value


def repartition_by_group(df: DataFrame, n_groups: int, group_id: Column) -> DataFrame:
    """Partition groups round-robin to avoid skew from hash collisions, adding the partition id as ``task``."""
    n_partitions = min(
        max(1, n_groups),
        max(shuffle_partitions(df.sparkSession), total_cores(df.sparkSession)),
    )
    return df.withColumn("task", (group_id % n_partitions).cast("int")).repartitionById(
        n_partitions, "task"
    )


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a task to release unused memory to the operating system when it finishes.

    Spark reuses Python workers across stages, and their allocators retain freed memory. In a job with many
    operators, each operator's peak usage would otherwise add to the memory retained from earlier ones.
    """

    @wraps(task)
    def wrapper(batches):
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def prefetch_batches(batches: Iterator, patience: float = 5.0) -> Iterator:
    """Prefetch one input batch, plus another each time the worker has been idle for ``patience`` seconds.

    A worker's input and output share one socket. If a packet is dropped while both buffers are full, a write can
    block until the worker reads again. The extra read prevents this deadlock in functions whose output is as large as
    their input. A slow but busy worker triggers no extra reads, so batches don't accumulate in memory.
    """
    batch_queue, drained = SimpleQueue(), Event()

    def wait_until_drained_or_idle() -> None:
        while True:
            cpu_start = process_time()
            if (
                drained.wait(patience)
                or process_time() - cpu_start < _IDLE_CPU_FRACTION * patience
            ):
                return

    def read_batches() -> None:
        try:
            for batch in batches:
                drained.clear()
                batch_queue.put(batch)
                wait_until_drained_or_idle()
            batch_queue.put(None)
        except BaseException as error:
            batch_queue.put(error)

    Thread(target=read_batches, daemon=True).start()
    while (batch := batch_queue.get()) is not None:
        if isinstance(batch, BaseException):
            raise batch
        if batch_queue.empty():
            drained.set()
        yield batch
