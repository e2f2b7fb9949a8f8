"""How well smoothed rates predict the next stored rate.

Every document is predicted from the earlier documents of its side and zone
with each setting of smoothing (alpha) and precision (p, 0 for all):

    prediction = sum of alpha * (1 - alpha)^i * rate_i, i = 0 for the newest

Series are numbered and cut into runs of ``RUN`` documents, so a series of any
length is spread over tasks. A run also gets the documents before it whose
weight isn't zero in double precision, which makes its sums the full ones.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonerate.operators.asof import number_series
from zonerate.sources.tables import read_table

SERIES = ["side", "polygon_name"]
ALPHA_TENTHS = (1, 3, 5, 7, 9)
PRECISIONS = (0, 3, 10)
RUN = 50_000


def reach(alpha: float) -> int:
    """Number of newest documents whose weight is above zero in doubles."""
    return math.ceil(math.log(5e-324) / math.log1p(-alpha)) + 1


def smoothed_after(rates: pd.Series, alpha: float, p: int) -> pd.Series:
    """Smoothed rate after each document of a series, newest p rates only."""
    # The leading zero makes the recursion start from nothing.
    full = pd.concat([pd.Series([0.0]), rates]).ewm(alpha=alpha, adjust=False).mean().iloc[1:]
    full.index = rates.index
    return full if p == 0 else full - (1 - alpha) ** p * full.shift(p, fill_value=0.0)


def predictions(numbered: DataFrame, settings: list[tuple[int, int]], run: int = RUN) -> DataFrame:
    """Per series and seq: the smoothed rate of each setting after that document."""
    halo = max(reach(tenths / 10) for tenths, _ in settings) + max(p for _, p in settings)
    first, last = F.floor((F.col("seq") - 1) / run), F.floor((F.col("seq") - 1 + halo) / run)
    spread = numbered.select(*SERIES, "seq", "rate", F.explode(F.sequence(first, last)).alias("run"))

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq", ignore_index=True)
        columns = [smoothed_after(pdf["rate"], tenths / 10, p) for tenths, p in settings]
        pdf["predicted"] = pd.concat(columns, axis=1).to_numpy().tolist()
        own = (pdf["seq"] - 1) // run == pdf["run"]
        return pdf.loc[own, [*SERIES, "seq", "predicted"]]

    return spread.groupBy(*SERIES, "run").applyInPandas(
        smooth, "side string, polygon_name string, seq long, predicted array<double>")


def smoothing_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per side and setting: documents scored, mean absolute error and bias."""
    settings = [(tenths, p) for tenths in ALPHA_TENTHS for p in PRECISIONS]
    docs = read_table(spark, root, "rate_docs").select("doc_id", *SERIES, "compute_at", "rate")
    numbered = number_series(docs, SERIES, [F.asc("compute_at"), F.desc("doc_id")])
    # A document's past ends before the first document of its own tick.
    ticks = numbered.groupBy(*SERIES, "compute_at").agg((F.min("seq") - 1).alias("seq"))
    scored = docs.join(ticks.where("seq > 0"), [*SERIES, "compute_at"]).select(*SERIES, "seq", "rate")
    each = scored.join(predictions(numbered, settings), [*SERIES, "seq"])
    error = [F.col("predicted")[k] - F.col("rate") for k in range(len(settings))]
    sums = each.groupBy("side").agg(F.count(F.lit(1)).alias("n_scored"), F.array(*[
        F.struct(F.lit(tenths).alias("alpha_tenths"), F.lit(p).alias("p"),
                 F.avg(F.abs(error[k])).alias("mean_abs_error"), F.avg(error[k]).alias("bias"))
        for k, (tenths, p) in enumerate(settings)]).alias("setting"))
    return sums.select("side", "n_scored", F.inline("setting")).select(
        "side", "alpha_tenths", "p", "n_scored", "mean_abs_error", "bias")
