"""Several stored folders that change together.

A snapshot is a small file that names the folders of its tables (or partitions), with
anything else that must change with them. New data goes to new folders, and only the
snapshot's file, which appears at once and whole, makes them current. A job that stops
before leaves the earlier snapshot in place. Folders of earlier snapshots stay until
someone removes them, so readers that still use them aren't disturbed.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import SparkSession

from marketlens.sources import fs

_FOLDER = "_snapshots"


def _numbers(spark: SparkSession, base: str) -> list[int]:
    return [int(n) for n in fs.list_names(spark, os.path.join(base, _FOLDER)) if n.isdigit()]


def current(spark: SparkSession, base: str) -> dict | None:
    """The content of the newest snapshot below ``base``; None before the first."""
    numbers = _numbers(spark, base)
    if not numbers:
        return None
    return json.loads(fs.read_text(spark, os.path.join(base, _FOLDER, f"{max(numbers):08d}")))


def new_folder(base: str, name: str) -> str:
    """A folder below ``base`` that no snapshot names yet."""
    return os.path.join(base, name, uuid.uuid4().hex)


def commit(spark: SparkSession, base: str, content: dict) -> None:
    """Make ``content`` the newest snapshot; fails if another job has committed meanwhile."""
    number = max(_numbers(spark, base), default=0) + 1
    fs.publish_text(spark, os.path.join(base, _FOLDER, f"{number:08d}"),
                    json.dumps(content, indent=1, sort_keys=True))
