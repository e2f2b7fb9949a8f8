"""Language identification with character language models.

One interpolated Kneser-Ney model of four-character runs per language is
learned from a bounded sample of labelled texts. A text gets the language whose
model needs the fewest nats per character. A text that needs far more than
nearly all calibration texts of about its length did is rejected: it is not
prose of a known language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonerate.llm.tables import bound_batches, chunks, store, text_udf

ORDER = 4
# Bounds of the model: texts learned from and runs kept, per language.
SAMPLE_TEXTS = 2000
KEPT_RUNS = 60_000
# A table of one row per language is broadcast up to this many.
MAX_LANGUAGES = 10_000
_SPACE, _EDGE = 32, 0
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Of ten sampled texts, this many calibrate the rejection.
_CALIBRATION_TENTHS = 2
_MARGIN = 1.25
# They are put in classes of about so many by length. The costliest texts of a
# class may be mislabelled, so its limit comes from the text at this quantile.
_CLASS_TEXTS = 100
_QUANTILE = 0.95
# Shorter texts are too short to judge and never rejected.
_JUDGED_CHARACTERS = 40


def _letter_table() -> np.ndarray:
    """For each code point: itself if a letter, else a space."""
    return np.array([i if chr(i).isalpha() else _SPACE for i in range(0x110000)], np.uint32)


_letters: list[np.ndarray] = []


def characters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts in a row, and the text that each belongs to.

    Letters are lower-cased and all else turns to single spaces. Before each
    text stand ORDER - 1 edge codes, so no run reaches into another text. One
    more at the end gives even a single empty text a whole run.
    """
    if not _letters:
        _letters.append(_letter_table())
    edge = "\0" * (ORDER - 1)
    lowered = [t.lower().replace("\0", " ") for t in texts]
    raw = np.frombuffer((edge + edge.join(lowered) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.append(np.repeat(np.arange(len(texts)), [len(t) + ORDER - 1 for t in lowered]), len(texts) - 1)
    codes = np.where(raw == _EDGE, _EDGE, _letters[0].take(raw))
    space = codes == _SPACE
    keep = ~(space & np.roll(space, 1))
    return codes[keep], owner[keep]


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` codes that end at each place from ORDER - 1 on."""
    n = len(codes) - ORDER + 1
    out = np.zeros(n, np.uint64)
    for back in range(length - 1, -1, -1):
        first = ORDER - 1 - back
        out = (out + codes[first:first + n].astype(np.uint64) + np.uint64(1)) * _MIX
        out ^= out >> np.uint64(29)
    return out


@dataclass
class Table:
    """Sorted run hashes with a row of values for each."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys[:-1], keys)
        return at, self.keys.take(at) == keys


@dataclass
class Models:
    """Log probabilities of runs, and back-off weights of their beginnings,
    by length; one column per language."""

    languages: list[str]
    runs: dict[int, Table]
    contexts: dict[int, Table]
    unseen: float
    limits: dict[str, list[tuple[int, float]]]

    def log_probabilities(self, codes: np.ndarray, length: int = ORDER) -> np.ndarray:
        """For each window of ORDER codes (one a row) the log probability of its last."""
        if length == 0:
            return np.full((len(codes), len(self.languages)), self.unseen, np.float32)
        at, known = self.runs[length].find(_window_hash(codes, length))
        out = self.runs[length].values.take(at, axis=0)
        missing = np.flatnonzero(~known)
        if len(missing):
            rest = codes[missing]
            lower = self.log_probabilities(rest, length - 1)
            at, known = self.contexts[length].find(_window_hash(rest[:, :-1], length - 1))
            lower += np.where(known[:, None], self.contexts[length].values.take(at, axis=0), 0)
            out[missing] = lower
        return out

    def cross_entropies(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text under each model, and its characters
        (0 for a text without letters)."""
        codes, owner = characters(texts)
        windows = np.lib.stride_tricks.sliding_window_view(codes, ORDER)
        hashes = run_hashes(codes, ORDER)
        inside = np.flatnonzero(codes[ORDER - 1:] != _EDGE)
        at, known = self.runs[ORDER].find(hashes[inside])
        logs = self.runs[ORDER].values.take(at, axis=0)
        missing = np.flatnonzero(~known)
        if len(missing):
            logs[missing] = self.log_probabilities(windows[inside[missing]])
        texts_of = owner[ORDER - 1:][inside]
        length = np.bincount(texts_of, minlength=len(texts))
        total = np.stack([np.bincount(texts_of, column, len(texts)) for column in logs.T], axis=1)
        letters = np.bincount(texts_of, codes[ORDER - 1:][inside] != _SPACE, len(texts))
        return -total / np.maximum(length, 1)[:, None], np.where(letters > 0, length, 0)

    def limit(self, language: str, length: int) -> float:
        """Most nats per character that a text of this length may need; beyond the
        longest calibration text, as many as that one's length."""
        if length < _JUDGED_CHARACTERS:
            return np.inf
        limits = self.limits.get(language, [(0, np.inf)])
        return min((each for each in limits if each[0] >= length), default=max(limits))[1]


def _window_hash(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the last ``length`` codes of each row, equal to run_hashes'."""
    out = np.zeros(len(codes), np.uint64)
    for column in range(codes.shape[1] - length, codes.shape[1]):
        out = (out + codes[:, column].astype(np.uint64) + np.uint64(1)) * _MIX
        out ^= out >> np.uint64(29)
    return out


def _discount(counts: np.ndarray) -> float:
    """Absolute discount from the runs that occur once and twice."""
    once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    return min(0.95, max(0.1, once / (once + 2 * twice))) if once else 0.1


def fit(runs: pd.DataFrame) -> Models:
    """Models from counted runs: columns ``lang``, ``run`` (ORDER characters) and ``n``.

    The longest runs use their counts, shorter ones the number of different
    characters seen before them. Each probability is what the discounted count
    gives plus the freed share of the next shorter run's.
    """
    runs = runs.sort_values(["lang", "run"])
    languages = sorted(runs["lang"].unique())
    codes = np.frombuffer("".join(runs["run"]).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, ORDER)
    which, counts = np.searchsorted(languages, runs["lang"].to_numpy(str)), runs["n"].to_numpy(np.float64)
    unseen = -np.log(max(2, len(np.unique(codes[:, -1]))) * 4)
    table = {0: None}
    contexts = {}
    levels = {}
    for length in range(ORDER, 0, -1):
        levels[length] = (codes[:, -length:], which, counts)
        whole = np.concatenate([which[:, None].astype(np.uint32), codes[:, -length:]], axis=1)
        shorter = np.unique(whole, axis=0)
        if length > 1:
            cut = np.concatenate([shorter[:, :1], shorter[:, 2:]], axis=1)
            cut, seen = np.unique(cut, axis=0, return_counts=True)
            which, codes, counts = cut[:, 0].astype(np.int64), cut[:, 1:], seen.astype(np.float64)
    models = Models(languages, table, contexts, float(unseen), {})
    for length in range(1, ORDER + 1):
        codes, which, counts = levels[length]
        before = _window_hash(codes[:, :-1], length - 1)
        keys, context = np.unique(before, return_inverse=True)
        shape = (len(keys), len(languages))
        total, kinds = np.zeros(shape), np.zeros(shape)
        np.add.at(total, (context, which), counts)
        np.add.at(kinds, (context, which), 1)
        off = np.array([_discount(counts[which == i]) for i in range(len(languages))])
        freed = np.where(total > 0, off * kinds / np.maximum(total, 1), 1)
        contexts[length] = Table(np.append(keys, np.uint64(2**64 - 1)), np.log(np.vstack([freed, np.ones(len(languages))])).astype(np.float32))
        own = _window_hash(codes, length)
        run_keys, first, run = np.unique(own, return_index=True, return_inverse=True)
        share = np.zeros((len(run_keys), len(languages)))
        share[run, which] = (counts - off[which]) / total[context, which]
        windows = np.zeros((len(first), ORDER), np.uint32)
        windows[:, ORDER - length:] = codes[first]
        lower = np.exp(models.log_probabilities(windows, length - 1))
        chance = np.maximum(share, 0) + freed[context[first]] * lower
        table[length] = Table(np.append(run_keys, np.uint64(2**64 - 1)),
                              np.log(np.vstack([chance, np.ones(len(languages))])).astype(np.float32))
    return models


def _runs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of ORDER characters in each language's texts, counted per chunk."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for part in chunks(texts.tolist()):
                codes, _ = characters(part)
                windows = np.lib.stride_tricks.sliding_window_view(codes, ORDER)
                windows, hashes = windows[codes[ORDER - 1:] != _EDGE], run_hashes(codes, ORDER)[codes[ORDER - 1:] != _EDGE]
                _, first, n = np.unique(hashes, return_index=True, return_counts=True)
                text = windows[first].astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
                yield pd.DataFrame({"lang": lang, "run": [text[i:i + ORDER] for i in range(0, len(text), ORDER)], "n": n})


def sample(labelled: DataFrame, texts: int = SAMPLE_TEXTS) -> DataFrame:
    """At most ``texts`` different texts of each language, those of lowest hash.

    A first cut by hash, from the number of different texts, leaves a few more
    than needed, so that only those are freed of copies and put in order.
    """
    rows = labelled.where("text is not null and lang is not null").select(
        "text", "lang", F.pmod(F.xxhash64("text"), F.lit(1 << 40)).alias("draw"))
    sizes = rows.select("lang", "draw").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    sizes = store(sizes, "language-sizes")
    few = rows.join(F.broadcast(sizes) if sizes.count() < MAX_LANGUAGES else sizes, "lang").where(
        F.col("draw") < F.lit(float(1 << 40)) * (1.3 * texts + 50) / F.col("n")).select("text", "lang", "draw").distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return few.withColumn("place", place).where(F.col("place") <= texts).select("text", "lang", "draw")


def learn(labelled: DataFrame, texts: int = SAMPLE_TEXTS, kept_runs: int = KEPT_RUNS) -> Models:
    """Fit and calibrate models on labelled texts (columns ``text``, ``lang``).

    At most ``texts`` texts and the ``kept_runs`` most frequent runs of each
    language are used. Without any labelled text no language is known.
    """
    bound_batches()
    rows = store(sample(labelled, texts), "language-sample")
    held = F.col("draw") % 10 < _CALIBRATION_TENTHS
    schema = "lang string, run string, n long"
    counted = rows.where(~held).select("lang", "text").mapInPandas(_runs_of, schema).groupBy("lang", "run").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("n").desc(), "run"))
    counts = counted.withColumn("place", place).where(F.col("place") <= kept_runs).drop("place").toPandas()
    if counts.empty:
        return Models([], {}, {}, 0.0, {})
    models = fit(counts)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts_ in batch.groupby("lang")["text"]:
                if lang in models.languages:
                    for part in chunks(texts_.tolist()):
                        nats, length = models.cross_entropies(part)
                        yield pd.DataFrame({"lang": lang, "length": length, "nats": nats[:, models.languages.index(lang)]})

    tried = rows.where(held).select("lang", "text").mapInPandas(measure, "lang string, length long, nats double")
    by_length = Window.partitionBy("lang").orderBy("length", "nats")
    classes = F.greatest(F.lit(1), F.floor(F.count(F.lit(1)).over(Window.partitionBy("lang")) / _CLASS_TEXTS))
    tried = tried.where("length > 0").withColumn("classes", classes).withColumn(
        "class", F.floor(F.percent_rank().over(by_length) * F.col("classes") * (1 - 1e-9)))
    costs = F.sort_array(F.collect_list("nats"))
    tried = tried.groupBy("lang", "class").agg(F.max("length").alias("length"), costs.alias("costs")).select(
        "lang", "length", F.get("costs", F.floor((F.size("costs") - 1) * _QUANTILE).cast("int")).alias("nats"))
    for row in tried.collect():
        models.limits.setdefault(row.lang, []).append((row.length, row.nats * _MARGIN))
    return models


def identify(text, models: Models):
    """Column with a struct: ``lang`` (a learned language; ``und`` for null or a
    text without letters), ``score`` (its share of all models' likelihood per
    character, 0 to 1) and ``accepted`` (false for ``und`` and for text that
    the best model explains worse than it does prose)."""
    @text_udf("struct<lang:string,score:double,accepted:boolean>")
    def best(texts: pd.Series) -> pd.DataFrame:
        out = []
        for part in chunks([t or "" for t in texts]):
            if not models.languages:
                out += [("und", 0.0, False)] * len(part)
                continue
            nats, length = models.cross_entropies(part)
            likely = np.exp(nats.min(axis=1, keepdims=True) - nats)
            for i, n in enumerate(length.tolist()):
                k = int(nats[i].argmin())
                lang = models.languages[k]
                out.append((lang, float(1 / likely[i].sum()), bool(nats[i, k] <= models.limit(lang, n))) if n else ("und", 0.0, False))
        return pd.DataFrame(out, columns=["lang", "score", "accepted"])
    return best(text)
