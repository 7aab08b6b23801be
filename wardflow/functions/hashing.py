"""Keyed pseudonyms that stay stable across tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonym(c: Column, secret: Column | str) -> Column:
    """Lower-case hex SHA-256 of ``secret`` followed by the value; NULL for NULL."""
    return F.sha2(F.concat(F.lit(secret), c), 256)
