"""Text clean-up shared by reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed(text: Column | str) -> Column:
    """Text without surrounding white space of any kind, not only blanks."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
