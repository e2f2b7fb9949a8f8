"""Intermediate tables and text batches shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonerate.session import fresh_dir

# Characters of text that a task works on at once.
CHUNK_CHARS = 1_000_000
# Texts reach Python workers in batches of about so many bytes, unless the
# session sets another bound.
_BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks only, and
    values such as generated row keys stay fixed for every later reader.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches() -> None:
    """Keep a worker's memory independent of the texts' lengths."""
    spark = SparkSession.getActiveSession()
    if spark is not None and spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def text_udf(returns: str):
    """Decorator for a pandas function on texts, called with bounded batches.

    Spark may repeat a column's expression wherever the column is used, in a
    filter for instance. Calling the function non-deterministic rules that out,
    so each text is worked on once.
    """
    bound_batches()
    return lambda function: F.pandas_udf(function, returns).asNondeterministic()


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def chunks(texts: Sequence[str], limit: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Consecutive runs of texts of about ``limit`` characters in all.

    A text is never cut; one longer than the limit makes a run of its own.
    """
    run: list[str] = []
    size = 0
    for text in texts:
        if run and size + len(text) > limit:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run
