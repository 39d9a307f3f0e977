"""Shared pieces of the corpus jobs: text expressions, row identity and written intermediates."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourstar.session import work_dir

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def row_identity(id_col: str, text_col: str) -> Column:
    """Identity of a row by its id and its text.

    As a struct it compares null ids as equal, and rows that repeat an id with
    another text stay apart.  Exact copies of a row share one identity.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_key"))


def new_folder(df: DataFrame, label: str) -> str:
    """A fresh path for ``label`` in the cluster's shared folder."""
    return f"{work_dir(df.sparkSession)}/hourstar-{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, differences: bool = False) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The result has no lineage to recompute after a lost executor, and its file
    size lets Catalyst choose between broadcast and shuffle joins.  With
    ``differences``, whole numbers are written as steps from one to the next,
    which takes less space for sorted lists.
    """
    path = new_folder(df, label)
    df.write.options(**{"parquet.writer.version": "PARQUET_2_0"} if differences else {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
