"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import fresh_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table once and read it back, so that lost executors cost no earlier step.

    The folder is a new one under the session's checkpoint directory and stays there, since
    lazy results read from it.
    """
    path = fresh_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
