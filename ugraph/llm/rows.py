"""Carrying a user's columns through a stage that adds columns of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEYS = ("doc_id", "text")


def pack_columns(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, so that none can clash with a working column."""
    others = [F.col(f"`{c}`") for c in documents.columns if c not in _KEYS]
    return documents.select(*_KEYS, *([F.struct(*others).alias("_packed")] if others else []))


def unpack_columns(packed: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that ``pack_columns`` was given, in their order."""
    return packed.select(*(F.col(c) if c in _KEYS else F.col("_packed")[c].alias(c) for c in columns))
