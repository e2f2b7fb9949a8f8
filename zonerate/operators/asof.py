"""As-of history of stored rates and its exponential fold.

Question: for each probe (a series key, a time ``as_of``, a row budget
``p``), which are the newest ``|p|`` stored rates of its series at or before
``as_of`` (all of them when p = 0)? A range join of probes against history
grows with probes x history, so the lookup is built from equi-joins:

1. Number each series' documents ``seq = 1..n`` in ascending order, the
   reverse of "newest first". Numbering runs inside time buckets; a running
   total over each series' buckets gives the start number of each. So a long
   series is spread over many tasks.
2. Find how many documents a probe can use. The buckets that hold documents and
   those that probes ask for are put in one order, so each asked bucket learns
   what came before it; the distinct times inside it (no more than it has
   seconds) settle the rest. Empty stretches, however long, have no rows.
3. The kept rows are ``seq`` in ``[lo, hi]``, ``lo = max(1, hi - |p| + 1)``.
   ``kept_pieces`` fetches them in blocks of ``BLOCK_ROWS`` documents, so what is
   shuffled grows with the probes and the documents, not with their product.
   ``kept_rows`` fetches them one by one, which suits small budgets.

Hot series or buckets requested by many probes are split by adaptive
skew-join handling on the probe side; the document side of every join is
keyed uniquely.

The fold is ``sum(alpha * (1 - alpha)^i * rate_i)``, i = 0 for the newest. Parts
of a history are each summed newest first, then the parts' sums in the same
order. So the floating-point order is fixed, and no task holds a whole history.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 300
FOLD_ROWS = 1000
BLOCK_ROWS = 1000


def number_series(docs: DataFrame, series: list[str], order_asc: list[Column],
                  time: str = "compute_at", bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``seq`` (1-based) per series in the given ascending order, which
    must start with ``time``."""
    keyed = docs.withColumn("_bucket", F.floor(F.col(time) / bucket_seconds))
    bucket = [*series, "_bucket"]
    earlier = Window.partitionBy(*series).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_n")).select(
        *bucket, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(*bucket).orderBy(*order_asc))
    return keyed.withColumn("_i", inside).join(starts, bucket).select(
        *docs.columns, (F.col("_start") + F.col("_i")).cast("bigint").alias("seq"))


def locate(probes: DataFrame, numbered: DataFrame, series: list[str], as_of: str = "as_of",
           time: str = "compute_at", bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``hi``: how many documents of the probe's series are at or before
    ``as_of`` (0 when none). Probes must carry the series columns."""
    keyed = probes.withColumn("_bucket", F.floor(F.col(as_of) / bucket_seconds))
    times = numbered.groupBy(*series, F.col(time).alias("t")).agg(F.max("seq").alias("hi"))
    held = times.groupBy(*series, F.floor(F.col("t") / bucket_seconds).alias("_bucket")).agg(
        F.collect_list(F.struct("t", "hi")).alias("steps"), F.max("hi").alias("last"))
    asked = keyed.select(*series, "_bucket").distinct().withColumn("asked", F.lit(True))
    both = held.unionByName(asked, allowMissingColumns=True).groupBy(*series, "_bucket").agg(
        F.first("steps", ignorenulls=True).alias("steps"), F.max("last").alias("last"), F.max("asked").alias("asked"))
    before = Window.partitionBy(*series).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    found = both.select(*series, "_bucket", "steps", F.max("last").over(before).alias("before"), "asked").where("asked")
    usable = F.filter("steps", lambda s: s["t"] <= F.col(as_of))
    hi = F.coalesce(F.array_max(F.transform(usable, lambda s: s["hi"])), F.col("before"), F.lit(0))
    return keyed.join(found, [*series, "_bucket"]).select(*probes.columns, hi.cast("bigint").alias("hi"))


def row_budget(p: Column) -> Column:
    """Most rows that a precision allows: its size, 0 for all. The smallest
    64-bit number has no positive counterpart and allows all."""
    return F.when(p == F.lit(-2**63), F.lit(0)).otherwise(F.abs(p))


def oldest_kept(p: str = "p") -> Column:
    """``seq`` of the oldest document that a probe with the newest one ``hi`` keeps."""
    budget = row_budget(F.col(p))
    return F.when(budget == 0, F.lit(1)).otherwise(F.greatest(F.lit(1), F.col("hi") - budget + 1)).cast("bigint")


def kept_rows(located: DataFrame, numbered: DataFrame, series: list[str],
              p: str = "p") -> DataFrame:
    """Explode each located probe into the seqs it keeps and fetch them.

    Probes with hi = 0 give no rows; callers restore them with a left join.
    """
    exploded = located.where(F.col("hi") > 0).withColumn(
        "seq", F.explode(F.sequence(oldest_kept(p), F.col("hi"))))
    return exploded.join(numbered, series + ["seq"], "inner")


def kept_pieces(located: DataFrame, numbered: DataFrame, series: list[str], columns: list[str],
                tasks: int | None = None) -> DataFrame:
    """The documents from ``lo`` to ``hi`` of each located probe, in pieces.

    A piece has ``rows``, an array of ``columns``, newest first, and ``i``, how many
    newer documents the probe keeps. Probes with hi = 0 have none. The blocks are
    dealt to ``tasks`` tasks; if None, Spark goes by the size of what it shuffles.
    """
    def block(seq: str) -> Column:
        return F.floor((F.col(seq) - 1) / BLOCK_ROWS)
    newest_first = F.sort_array(F.collect_list(F.struct("seq", *columns)), asc=False)
    held = numbered.select(*series, block("seq").alias("block"), "seq", *columns)
    asked = located.where(F.col("hi") > 0).withColumn("block", F.explode(F.sequence(block("lo"), block("hi"))))
    if tasks:
        held, asked = (side.repartition(tasks, *series, "block") for side in (held, asked))
    blocks = held.groupBy(*series, "block").agg(newest_first.alias("rows"))
    newest = F.least(F.col("hi"), (F.col("block") + 1) * BLOCK_ROWS)
    oldest = F.greatest(F.col("lo"), F.col("block") * BLOCK_ROWS + 1)
    skipped = F.col("rows")[0]["seq"] - newest
    kept = F.slice("rows", (skipped + 1).cast("int"), (newest - oldest + 1).cast("int"))
    return asked.join(blocks, [*series, "block"]).select(
        *located.columns, (F.col("hi") - newest).alias("i"), kept.alias("rows"))


def recency_weight(alpha: str = "alpha", i: Column | None = None) -> Column:
    """alpha * (1 - alpha)^i, where 0^0 is 1."""
    return F.col(alpha) * F.pow(F.lit(1.0) - F.col(alpha), (F.col("i") if i is None else i).cast("double"))


def weighted_rows(alpha: str = "alpha") -> Column:
    """How many of the newest rows can have a weight above zero in double
    precision, at least 1. The older ones add exactly nothing to a fold."""
    fading = (F.col(alpha) > 0) & (F.col(alpha) < 1)
    return F.when(fading, F.ceil(F.least(F.lit(1e15), F.lit(math.log(5e-324)) / F.log1p(-F.col(alpha)))) + 1).otherwise(1)


def in_order(by: str, value: str) -> Column:
    """Sum of a group's values in the order of ``by``."""
    listed = F.sort_array(F.collect_list(F.struct(by, value)))
    return F.aggregate(listed, F.lit(0.0), lambda total, each: total + each[value])


def fold_history(located: DataFrame, numbered: DataFrame, series: list[str], key: list[str],
                 alpha: str = "alpha", rate: str = "rate") -> DataFrame:
    """One row per key of located probes that keep documents: result (the
    weighted sum of ``lo`` to ``hi``) and n_used."""
    asked = located.select(*key, *series, alpha, "hi", (F.col("hi") - F.col("lo") + 1).alias("n_used"),
                           F.greatest(F.col("lo"), F.col("hi") - weighted_rows(alpha) + 1).alias("lo"))
    terms = F.transform("rows", lambda row, k: recency_weight(alpha, F.col("i") + k) * row[rate])
    parts = kept_pieces(asked, numbered, series, [rate]).select(
        *key, "n_used", "i", F.aggregate(terms, F.lit(0.0), lambda total, term: total + term).alias("part"))
    return parts.groupBy(*key).agg(in_order("i", "part").alias("result"), F.max("n_used").alias("n_used"))


def fold(rows: DataFrame, key: list[str], alpha: str = "alpha", rate: str = "rate") -> DataFrame:
    """One row per key of ranked rows: result (the weighted sum) and n_used."""
    terms = rows.select(*key, F.floor(F.col("i") / FOLD_ROWS).alias("run"), "i",
                        (recency_weight(alpha) * F.col(rate)).alias("term"))
    runs = terms.groupBy(*key, "run").agg(in_order("i", "term").alias("part"), F.count(F.lit(1)).alias("n"))
    return runs.groupBy(*key).agg(in_order("run", "part").alias("result"), F.sum("n").alias("n_used"))
