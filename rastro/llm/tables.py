"""Intermediate tables: written once to the cluster's shared folder, and joins that check a side's size."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rastro.session import checkpoint_dir

BROADCAST_ROWS = 2_000_000


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    What follows starts from the files, so a lost executor costs a reread and not
    the steps before. The files stay until the folder's owner clears it.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_counted(large: DataFrame, small: DataFrame, on: str | list[str], how: str,
                 broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join with a stored table of narrow rows: broadcast when it is counted to be small, shuffled otherwise."""
    return large.join(F.broadcast(small) if small.count() <= broadcast_rows else small, on, how)


def site_of(source: Column) -> Column:
    """A source's name as a group key, where null is a group of its own."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("null"))


def with_fields(df: DataFrame, **fields: T.DataType) -> T.StructType:
    """A table's schema with more fields at its end."""
    return T.StructType([*df.schema, *(T.StructField(name, kind) for name, kind in fields.items())])
