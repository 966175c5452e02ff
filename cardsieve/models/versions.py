"""Versioned model storage with atomic replacement.

Each save writes a new version directory and then updates a pointer file, so concurrent reads and
interrupted saves never mix files from two models. Older versions are retained.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from cardsieve.sources import files

POINTER_FILE = "current.json"


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a path for a new version, and make it the current one if the block succeeds."""
    version = f"version-{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
    yield f"{folder}/{version}"
    files.write_document(spark, f"{folder}/{POINTER_FILE}", {"version": version})


def is_saved(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a committed model version."""
    return files.exists(spark, f"{folder}/{POINTER_FILE}")


def current(spark: SparkSession, folder: str, description: str) -> str:
    """Return the path of the current version."""
    files.require_path(spark, f"{folder}/{POINTER_FILE}", description)
    return f"{folder}/{files.read_json(spark, f'{folder}/{POINTER_FILE}')['version']}"
