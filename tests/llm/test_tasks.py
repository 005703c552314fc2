"""Tests for prefetching task input and releasing task memory."""

import time
from threading import Event
from types import SimpleNamespace

import pyarrow as pa
import pytest

from sparkrisk.llm.tasks import prefetch_batches, releasing_memory


def test_prefetches_at_most_one_batch_before_timeout():
    batches = iter(range(10))
    assert next(prefetch_batches(batches, patience=60)) == 0
    time.sleep(0.1)
    assert next(batches) <= 2


def test_prefetch_applies_backpressure_while_worker_is_busy():
    batches = iter(range(100))
    assert next(prefetch_batches(batches, patience=0.2)) == 0
    busy_until = time.monotonic() + 1.5
    while time.monotonic() < busy_until:
        pass
    assert next(batches) <= 3


def test_prefetch_continues_while_worker_is_blocked():
    drained = Event()

    def generate_batches():
        yield from range(5)
        drained.set()

    prefetched = prefetch_batches(generate_batches(), patience=0.01)
    assert next(prefetched) == 0 and drained.wait(10)
    assert list(prefetched) == [1, 2, 3, 4]


def test_releases_memory_after_task_arrays_are_freed(monkeypatch):
    baseline_bytes = pa.total_allocated_bytes()
    bytes_at_release = []
    pool = SimpleNamespace(
        release_unused=lambda: bytes_at_release.append(
            pa.total_allocated_bytes() - baseline_bytes
        )
    )
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)

    @releasing_memory
    def allocate_arrays(sizes):
        for size in sizes:
            numbers = pa.array(range(size))
            yield len(numbers)

    assert list(allocate_arrays([10, 100_000])) == [10, 100_000]
    assert len(bytes_at_release) == 1 and bytes_at_release[0] <= 0


def test_prefetch_propagates_read_errors():
    with pytest.raises(ZeroDivisionError):
        list(prefetch_batches(1 / divisor for divisor in (1, 0)))
