"""Quality rules for texts, evaluated as one Spark projection.

RULES is a table of measures with the range that good texts keep. ``judge``
compiles it into columns of built-in functions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonerate.llm.tables import unused

_WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# Frequent short words of English, German, French and Spanish.
STOP_WORDS = ("the of and to in is that it for was on are as with be by at from this or an "
              "der die das und ist den von zu mit sich des auf für nicht ein eine dem "
              "le la les de des et en un une du que est pour dans qui sur pas par au "
              "el los las del se por con una su para al lo como y").split()

# measure, lowest and highest value of a good text (None: no limit)
RULES = [
    ("mean_word_length", 2.0, 15.0),
    ("symbol_ratio", None, 0.2),
    ("stop_word_ratio", 0.02, None),
    ("duplicate_line_ratio", None, 0.4),
    ("exclaimed_word_ratio", None, 0.3),
]
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Up to this many different repeated runs are looked up one by one.
_FEW = 50


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, width: int = 3) -> Column:
    """Words inside runs of ``width`` words that occur twice or more.

    Runs are hashed and sorted, so that equal ones are neighbours. The places
    of repeated runs, in order, each add the words that the one before does not
    cover. Where only few different runs repeat, their places are looked up in
    that short list; else runs are sorted together with their places, so the
    work stays within n log n.
    """
    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda x, i: F.when(i == 0, width).otherwise(F.least(F.lit(width), x - F.get(places, i - 1))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def sorted_places(runs: Column) -> Column:
        def twice(ordered: Column) -> Column:
            near = F.filter(ordered, lambda x, i: F.get(ordered, i - 1)["run"].eqNullSafe(x["run"])
                            | F.get(ordered, i + 1)["run"].eqNullSafe(x["run"]))
            return F.sort_array(F.transform(near, lambda x: x["at"]))
        return _named(F.sort_array(F.transform(runs, lambda x, i: F.struct(x.alias("run"), i.alias("at")))), twice)

    def of_runs(runs: Column) -> Column:
        repeated = _named(F.sort_array(runs), lambda ordered: F.array_distinct(
            F.filter(ordered, lambda x, i: F.get(ordered, i - 1) == x)))
        all_places = F.sequence(F.lit(0), F.size(runs) - 1)
        return _named(repeated, lambda few: F.when(F.size(few) == 0, 0).otherwise(_named(
            F.when(F.size(few) <= _FEW, F.filter(all_places, lambda i: F.array_contains(few, runs[i]))).otherwise(sorted_places(runs)),
            covered)))

    runs = F.transform(F.sequence(F.lit(0), F.size(words) - width), lambda i: F.xxhash64(*[words[i + k] for k in range(width)]))
    return F.when(F.size(words) > width, _named(runs, of_runs)).otherwise(0)


def _without(text: Column, characters: str) -> Column:
    """The text less some ASCII characters."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def spaced(text: Column) -> Column:
    """The text with a space for every other white-space character."""
    text = F.coalesce(text, F.lit(""))
    for c in _WHITE[1:]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return text


def word_counts(spaced_text: Column) -> Column:
    """Counts that need the single words, as a struct; null without any word."""
    words = F.array_remove(F.split(spaced_text, " "), "")
    return F.when(F.trim(spaced_text) != "", _named(words, lambda words: F.struct(
        F.size(words).alias("n_words"), repeated_words(words).alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).alias("n_stop_words"))))


def measures(text: Column, spaced_text: Column, counts: Column) -> dict[str, Column]:
    """Counts that the rules and their callers use; 0 for null. The last two
    are columns that already hold ``spaced`` and ``word_counts`` of the text."""
    text = F.coalesce(text, F.lit(""))
    with_word = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(_WHITE)) != "")
    in_words = {name: F.coalesce(counts[name], F.lit(0)).cast("long") for name in ("n_words", "n_repeat_words", "n_stop_words")}
    return {
        "n_words": in_words["n_words"],
        "word_chars": (F.length(text) - F.octet_length(spaced_text)
                       + F.octet_length(_without(spaced_text, " "))).cast("long"),
        "n_symbols": (F.octet_length(text) - F.octet_length(_without(text, SYMBOLS))).cast("long"),
        "n_lines": F.size(with_word).cast("long"),
        "n_dup_lines": (F.size(with_word) - F.size(F.array_distinct(with_word))).cast("long"),
        "n_repeat_words": in_words["n_repeat_words"],
        "n_stop_words": in_words["n_stop_words"],
        "n_exclaimed": (F.octet_length(text) - F.octet_length(_without(text, "!"))).cast("long"),
    }


def judge(docs: DataFrame, text_col: str = "text", rules: list[tuple] | None = None) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to each row.

    A text fails outright with fewer than MIN_WORDS words or with more than
    MAX_REPEATED_PERCENT of them in repeated three-word runs. ``kept`` is true
    for the others if each measure lies in its rule's range. Null counts as
    empty. Input columns with the added names are replaced.
    """
    plain, counts = unused(docs, "spaced_text"), unused(docs, "word_counts")
    docs = docs.withColumn(plain, spaced(F.col(f"`{text_col}`"))).withColumn(counts, word_counts(F.col(plain)))
    columns = measures(F.col(f"`{text_col}`"), F.col(plain), F.col(counts))
    added = [*columns, "base_failed", "kept"]
    rest = [c for c in docs.columns if c not in (plain, counts, *added)]
    counted = docs.select(*[F.col(f"`{c}`") for c in rest], *[
        c.alias(name) for name, c in columns.items()])
    n = F.greatest(F.col("n_words"), F.lit(1))
    values = {
        "mean_word_length": F.col("word_chars") / n,
        "symbol_ratio": F.col("n_symbols") / n,
        "stop_word_ratio": F.col("n_stop_words") / n,
        "duplicate_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "exclaimed_word_ratio": F.col("n_exclaimed") / n,
    }
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    kept = ~F.col("base_failed")
    for name, low, high in RULES if rules is None else rules:
        if low is not None:
            kept = kept & (values[name] >= low)
        if high is not None:
            kept = kept & (values[name] <= high)
    return counted.withColumn("base_failed", failed).withColumn("kept", kept)
