"""Reduce per-job overhead when running thousands of short jobs over the same cached RDD.

These optimisations do not affect job results.
"""

import pickle
import socket
import traceback
from base64 import b64decode, b64encode
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from typing import TypeVar

import numpy as np
from pyspark import RDD, TaskContext

REQUEST_PROPERTY = "cardsieve.pass"

# Freeing a buffer this large raises glibc's mmap threshold, so smaller ones are reused, not remapped.
_RETAINED_BYTES = 30 * 2**20

_NO_DELAYS = [
    getattr(socket, name)
    for name in ("TCP_NODELAY", "TCP_QUICKACK")
    if hasattr(socket, name)
]

T = TypeVar("T")


class PartitionAggregator:
    """Sums arrays across partitions, running the same function with different arguments per job.

    Submitting a new RDD to the JVM can take as long as running its tasks. One RDD is therefore
    reused for all passes over the same blocks, and arguments are sent to tasks as a local property.
    """

    def __init__(self, of_task: Callable[..., Iterable[np.ndarray]]):
        self._task = partial(_run_task, of_task)
        self._blocks = None
        self._answers = None

    def total(self, blocks: RDD, *task_args: object) -> np.ndarray:
        """Sum the arrays produced by ``of_task(partition, *task_args)``, in partition order."""
        if blocks is not self._blocks:
            self._blocks, self._answers = blocks, blocks.mapPartitions(self._task)
        blocks.context.setLocalProperty(
            REQUEST_PROPERTY, b64encode(pickle.dumps(task_args)).decode()
        )
        try:
            return sum(self._answers.collect())
        finally:
            blocks.context.setLocalProperty(REQUEST_PROPERTY, None)


def _run_task(
    of_task: Callable[..., Iterable[np.ndarray]], blocks: Iterable
) -> Iterable[np.ndarray]:
    task_args = pickle.loads(
        b64decode(TaskContext.get().getLocalProperty(REQUEST_PROPERTY))
    )
    return of_task(promptly(blocks), *task_args)


def promptly(blocks: Iterable[T]) -> Iterator[T]:
    """Yield a task's input blocks, disabling the TCP delays that dominate short tasks.

    TCP can delay the last bytes of a task's input and result by up to 40 ms. Workers connected
    via ``spark.python.unix.domain.socket.enabled`` are not affected.
    """
    np.empty(_RETAINED_BYTES, dtype=np.uint8)
    connection = _find_executor_socket()
    for block in blocks:
        for option in _NO_DELAYS if connection else ():
            with suppress(OSError):
                connection.setsockopt(socket.IPPROTO_TCP, option, 1)
        yield block


def _find_executor_socket() -> socket.socket | None:
    """Search the call stack for this worker's TCP socket to the executor; return None if absent."""
    for frame, _ in traceback.walk_stack(None):
        connection = frame.f_locals.get("sock")
        if isinstance(connection, socket.socket) and connection.family in (
            socket.AF_INET,
            socket.AF_INET6,
        ):
            return connection
    return None
