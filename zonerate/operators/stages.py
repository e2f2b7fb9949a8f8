"""Splitting long per-row computations into separately compiled stages.

Spark fuses consecutive row-wise operators into one generated Java method
per stage. A JVM does not JIT-compile methods longer than 8000 bytes of
bytecode, so a stage holding a long chain of expressions (every field
check of a text record) is left interpreted and
runs several times slower. ``stage_break`` passes rows through a
``stack(1, ...)`` generator, which has no code generation, so the operators
above it start a new, separately compiled stage. Filters on columns it
outputs are not pushed below it either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stage_break(df: DataFrame) -> DataFrame:
    """The same rows and columns, starting a new generated-code stage."""
    cols = ", ".join(f"`{c}`" for c in df.columns)
    return df.select(F.expr(f"stack(1, {cols}) as ({cols})"))
