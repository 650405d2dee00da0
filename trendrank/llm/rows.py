"""Helpers for work on rows: texts in bounded runs, and decisions carried back to their rows.

Ids can be null or repeated, so a row is known by two hashes of its id and its text (96
bits together). Rows that agree in both are repeats of one another.
"""

from __future__ import annotations

from collections.abc import Iterator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["_key", "_key2"]


def keys(*columns: str) -> list[Column]:
    """The two hashes, under the names ``KEYS``."""
    return [F.xxhash64(*columns).alias("_key"), F.hash(*columns).alias("_key2")]


def join_once(rows: DataFrame, decided: DataFrame, *columns: str) -> DataFrame:
    """``rows`` whose keys are in ``decided`` (one row per key), with its other columns. Of
    repeated rows one is returned."""
    joined = rows.select("*", *keys(*columns)).join(decided, KEYS)
    nth = F.row_number().over(Window.partitionBy(*KEYS).orderBy(*KEYS))
    return joined.withColumn("_nth", nth).where("_nth = 1").drop("_nth", *KEYS)


def portions(texts: list[str], chars: int = 2_000_000) -> Iterator[list[str]]:
    """``texts`` in runs of about ``chars`` characters, which bounds a task's memory."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= chars:
            yield run
            run, size = [], 0
    yield run
