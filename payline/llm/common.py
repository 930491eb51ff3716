"""What several corpus steps share: the word pattern, saved intermediate tables, and text columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payline.sources.storage import shared_root

#: A word is a run of anything but the space and the ASCII control white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def saved(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """The rows of ``df``, written once as Parquet under the session's shared folder and read back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only the tasks it ran, and the plan above is not run again.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/payline-llm/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
