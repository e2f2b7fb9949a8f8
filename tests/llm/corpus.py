"""Small document tables for the corpus tests; all texts are made up."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def docs_frame(spark, rows):
    """Documents from (doc_id, text) or (doc_id, text, lang, source) rows."""
    full = [(r + (None, None))[:4] for r in rows]
    return spark.createDataFrame([(i, t, lang, src, None if t is None else len(t)) for i, t, lang, src in full], COLUMNS)


def words(seed: int, n: int, vocabulary: int = 2000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary):04d}" for _ in range(n)]


ODD_TEXTS = [None, "", "   \n\t ", "one", "two words", "É", "\n\n", "x" * 30000, "word " * 20000]
