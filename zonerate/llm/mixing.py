"""Mixing the documents of several sources to target weights.

Each source gets a target number of words. It is met with whole copies of all
its documents first; the rest is drawn by Pareto order sampling: a document's
random odds, divided by its odds of inclusion, give its rank, and documents
are taken by rank, each if it still fits into the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonerate.llm.tables import store, unused

MAX_COPIES = 3
# Ranks are dealt into this many steps, so that running totals need no window
# over a whole source.
STEPS = 4096


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Column ``weight``: the given weights, repeating, over the sources in
    code point order with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int")))


def targets(sources: DataFrame, share: float = 1.0, max_copies: int = MAX_COPIES) -> DataFrame:
    """Column ``target``: ``share`` of all words, divided by ``weight``.

    ``sources`` has one row per source with its ``words`` and ``weight``. No
    target exceeds ``max_copies`` times the source's words; what a source can't
    take is shared by weight among the others. So every target is the same
    multiple of the weight unless capped: sources are put in order of the
    multiple at which they reach their cap, and running totals give it.
    """
    cap, weight = F.col("words") * max_copies, F.col("weight")
    order = Window.orderBy(cap / weight, F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("words").over(everything) * share - full) / open_weight
    named = sources.withColumn("level", F.when(level <= cap / weight, level))
    level = F.coalesce(F.max("level").over(everything), F.lit(float("inf")))
    return named.withColumn("target", F.least(cap.cast("double"), level * weight)).drop("level")


def _uniform(*cols: Column) -> Column:
    """A number in (0, 1) that depends on the columns' values only."""
    return (F.pmod(F.xxhash64(*cols), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def _take(drawn: DataFrame) -> DataFrame:
    """Documents taken by rank, each if its words fit into what its source has left.

    ``drawn`` has each document's ``rank``, the ``step`` of its rank and its
    source's ``room`` in words. A round takes documents by rank up to the first
    that doesn't fit. It and all others larger than the room now left are out,
    and the next round goes on among the rest, until nothing more fits.
    """
    taken = None
    while True:
        drawn = drawn.where("size <= room")
        earlier = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
        steps = drawn.groupBy("source", "step").agg(F.sum("size").alias("in_step")).select(
            F.col("source").alias("source_"), F.col("step").alias("step_"),
            F.coalesce(F.sum("in_step").over(earlier), F.lit(0)).alias("before"))
        within = Window.partitionBy("source", "step").orderBy("rank", "id", "key").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        reached = drawn.withColumn("reached", F.sum("size").over(within)).join(
            steps, F.col("source").eqNullSafe(F.col("source_")) & (F.col("step") == F.col("step_")))
        tried = store(reached.select("source", "size", "rank", "step", "id", "key", "room",
                                     (F.col("before") + F.col("reached") <= F.col("room")).alias("fits")), "mix-round")
        fitting = tried.where("fits").select("source", "size", "key")
        taken = fitting if taken is None else taken.unionByName(fitting)
        rooms = store(tried.groupBy(F.col("source").alias("source_")).agg(
            (F.first("room") - F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0))).alias("room"),
            F.min(F.when(~F.col("fits"), F.col("size"))).alias("least")).where("least <= room").drop("least"), "mix-rooms")
        if rooms.isEmpty():
            return taken
        drawn = tried.where("not fits").drop("fits", "room").join(
            rooms, F.col("source").eqNullSafe(F.col("source_"))).drop("source_")


def mix(docs: DataFrame, size: Column, weigh=cyclic_weights, id_col: str = "doc_id", source_col: str = "source",
        share: float = 1.0, max_copies: int = MAX_COPIES, preference: Column | None = None, seed: int = 0,
        keep: list[str] | None = None) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    ``size`` gives a document's words. ``weigh`` adds ``weight`` to a table of
    sources. ``preference`` (positive, 1 if not given) multiplies a document's
    odds of getting one copy more than the others of its source. Returns the
    columns named by ``keep`` (all if not given) and ``size``, ``source_size``,
    ``target`` and ``copies``; input columns with these names are replaced.

    A source's words end as near its target as one last document, chosen for
    its size, can bring them. Null is a source of its own. Documents without
    words get the whole copies of their source. Draws depend on ids and sizes
    only, so reruns agree; repeated rows are drawn one by one. An empty table
    gives an empty result.
    """
    out = ("size", "source_size", "target", "copies")
    kept = [c for c in (keep or docs.columns) if c not in out]
    key, src, ident = unused(docs, "row_key"), unused(docs, "mix_source"), unused(docs, "mix_id")
    odds = F.lit(1.0) if preference is None else preference
    rows = store(docs.select(
        *[F.col(f"`{c}`") for c in kept], size.cast("long").alias("size"), F.col(f"`{source_col}`").alias(src),
        F.col(f"`{id_col}`").alias(ident), odds.cast("double").alias("odds_"),
        F.monotonically_increasing_id().alias(key)), "mix")
    plain = rows.select(F.col(src).alias("source"), "size", F.col(ident).alias("id"), F.col("odds_").alias("odds"),
                        F.col(key).alias("key"))
    sources = weigh(plain.groupBy("source").agg(F.sum("size").alias("words")))
    sources = targets(sources, share, max_copies).withColumn(
        "whole", F.coalesce(F.floor(F.col("target") / F.when(F.col("words") > 0, F.col("words")) + 1e-12), F.lit(1)))
    sources = sources.withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("words")))
    sources = store(sources.select("source", "words", "target", "whole", "rest"), "mix-sources")

    chance = F.least(F.greatest(F.col("rest") / F.col("words"), F.lit(1e-12)), F.lit(1 - 1e-12))
    draw = _uniform(F.lit(seed), F.col("id"), F.col("size"))
    rank = draw / (1 - draw) / (F.col("odds") * chance / (1 - chance))
    same = plain["source"].eqNullSafe(sources["source"])
    drawn = (plain.join(sources, same).where("rest > 0 and size > 0").drop(sources["source"])
             .withColumn("rank", rank).withColumn("step", F.floor(F.col("rank") / (1 + F.col("rank")) * STEPS)))
    drawn = store(drawn.select("source", "size", "rank", "step", "id", "key", F.col("rest").alias("room")), "mix-drawn")
    taken = _take(drawn)
    used = taken.groupBy(F.col("source").alias("source_")).agg(F.sum("size").alias("used"))
    gaps = sources.join(used, F.col("source").eqNullSafe(F.col("source_")), "left").select(
        F.col("source").alias("source_"), (F.col("rest") - F.coalesce("used", F.lit(0))).alias("gap"))
    miss = F.abs(F.col("gap") - F.col("size"))
    last = (drawn.join(taken.select("key"), "key", "left_anti").join(gaps, F.col("source").eqNullSafe(F.col("source_"))).where(miss < F.col("gap"))
            .groupBy("source").agg(F.min(F.struct(miss, "rank", "id", "key")).alias("last")).select("last.key"))
    extra = taken.select("key").unionByName(last).select(F.col("key").alias("extra_"))

    names = sources.select(F.col("source").alias("source_"), F.col("words").alias("source_size"), "target", "whole")
    return (rows.join(names, F.col(src).eqNullSafe(F.col("source_")))
            .join(extra, F.col(key) == F.col("extra_"), "left")
            .select(*[F.col(f"`{c}`") for c in kept], "size", "source_size", "target",
                    (F.col("whole") + F.col("extra_").isNotNull().cast("int")).cast("int").alias("copies")))


def word_count(text: Column) -> Column:
    """Words ended by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
