"""Filtering URLs by rules and by character language models.

Rules block or allow a host, its subdomains and paths under a prefix. Where no
rule fits, two Markov models decide, one of accepted and one of rejected URLs:
a URL is blocked if, per character, the model of rejected ones explains it
better than that of accepted ones by more than a calibrated margin.

The models have the last one to four characters as context, mixed by how many
different characters follow each context. Each host counts once per run of
characters, so one with many pages doesn't shape a model. Hosts are dealt into
two halves, and the model of accepted URLs that judges one half is learned from
the other: no host vouches for itself. The margin comes from URLs that rules
allow, which neither of their models has seen. Characters are folded to 32 symbols,
so a model has at most 32^4 rows and can be broadcast whatever the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonerate.llm.tables import store, unused

# (verdict, host, start of the path)
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
# Words in a host that mark the URLs from which the model of rejected ones is learned.
REJECTED_WORDS = ("casino", "poker", "bets", "pills", "viagra", "porn", "spam", "ads-", "adserv", "warez", "payday", "free-money")
ORDER = 4
# Share of URLs like the allowed ones that the margin may block.
FALSE_BLOCKS = 0.002


def host(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased; empty without ``://`` or for null."""
    found = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host_: Column, path_: Column, rules: list[tuple[str, str, str]] | None = None) -> Column:
    """Struct (rule, verdict) of the longest fitting rule; null if none fits."""
    ordered = sorted(RULES if rules is None else rules, key=lambda r: -len(r[1] + r[2]))
    fitting = [F.when(((host_ == h) | F.endswith(host_, F.lit(f".{h}"))) & F.startswith(path_, F.lit(p)),
                      F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))) for verdict, h, p in ordered]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


def folded(host_: Column, path_: Column) -> Column:
    """Host and path in 32 symbols: a-z, 0 for digits, ``.``, ``-``, ``/`` and
    ``_`` for all else, after ``^`` marks for the start."""
    text = F.regexp_replace(F.lower(F.concat(host_, path_)), "[0-9]", "0")
    return F.concat(F.lit("^" * (ORDER - 1)), F.regexp_replace(text, r"[^a-z0./-]", "_"))


def _folded_host() -> Column:
    return F.substring_index("folded", "/", 1)


def _first_half(host_: Column) -> Column:
    return F.pmod(F.xxhash64(host_), F.lit(2)) == 0


def _grams(texts: DataFrame, *cols: str) -> DataFrame:
    """Each run of ORDER symbols of column ``folded``."""
    places = F.sequence(F.lit(1), F.length("folded") - ORDER + 1)
    return (texts.where(F.length("folded") >= ORDER).select("folded", *cols, F.explode(places).alias("at"))
            .select("folded", *cols, F.substring("folded", F.col("at"), F.lit(ORDER)).alias("gram")))


def learn(texts: DataFrame) -> DataFrame:
    """(gram, first, second): how much more likely the last symbol of each run is
    among rejected than among accepted URLs, as a difference of logarithms, for
    judging hosts of the first and of the second half. Runs are counted by the
    hosts that have them.

    ``texts`` has distinct ``folded`` URLs with ``accepted``: true, false, or
    null for URLs to score only, whose runs get a weight as well.
    """
    first = _first_half(F.col("host"))
    kinds = {"first": F.col("accepted") & first, "second": F.col("accepted") & ~first, "r": ~F.col("accepted")}
    by_host = _grams(texts, "accepted").select("gram", "accepted", _folded_host().alias("host")).distinct()
    counts = store(by_host.groupBy("gram").agg(
        *[F.count(F.when(is_kind, 1)).alias(f"n_{k}") for k, is_kind in kinds.items()]), "url-grams")
    chances = None
    for length in range(1, ORDER + 1):
        level = counts.groupBy(F.right("gram", F.lit(length)).alias("gram")).agg(*[F.sum(f"n_{k}").alias(f"n_{k}") for k in kinds])
        level = level.withColumn("context", F.left("gram", F.lit(length - 1)))
        followed = level.groupBy("context").agg(*[x for k in kinds for x in (
            F.sum(f"n_{k}").alias(f"all_{k}"), F.count(F.when(F.col(f"n_{k}") > 0, 1)).alias(f"kinds_{k}"))])
        level = level.join(followed, "context")
        if chances is None:
            lower = {k: F.lit(1 / 32) for k in kinds}
        else:
            shorter = chances.select(F.col("gram").alias("end"), *[F.col(f"p_{k}").alias(f"lower_{k}") for k in kinds])
            level = level.join(shorter, F.right("gram", F.lit(length - 1)) == F.col("end"))
            lower = {k: F.col(f"lower_{k}") for k in kinds}
        # A context that was never seen passes its shorter one's chances on.
        mixed = {k: F.when(F.col(f"all_{k}") > 0, (F.col(f"n_{k}") + F.col(f"kinds_{k}") * lower[k])
                           / (F.col(f"all_{k}") + F.col(f"kinds_{k}"))).otherwise(lower[k]) for k in kinds}
        chances = level.select("gram", *[p.alias(f"p_{k}") for k, p in mixed.items()])
    return chances.select("gram", (F.log("p_r") - F.log("p_second")).alias("first"),
                          (F.log("p_r") - F.log("p_first")).alias("second"))


def judge(pages: DataFrame, url_col: str = "url", rules: list[tuple[str, str, str]] | None = None,
          rejected_words: tuple[str, ...] = REJECTED_WORDS, false_blocks: float = FALSE_BLOCKS) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` to each row.

    ``score`` is the difference of log likelihoods per character, positive for
    URLs like rejected ones. Hosts with one of ``rejected_words`` are learned
    from as rejected, all others that no rule blocks as accepted. The margin is
    the score that a share of ``false_blocks`` of the latter that a rule allows
    exceed, but never below 0; without any it is 0, and the likelier model
    decides. Without a URL, or without both kinds to learn from in either
    half, nothing is blocked but by rules. Input columns with the added names are
    replaced; repeated rows stay.
    """
    added = ("host", "path", "rule", "verdict", "score")
    kept = [c for c in pages.columns if c not in added]
    text, fit = unused(pages, "folded"), unused(pages, "fit")
    url = F.col(f"`{url_col}`")
    rows = pages.select(*[F.col(f"`{c}`") for c in kept], host(url).alias("host"), path(url).alias("path"))
    rows = rows.withColumn(fit, longest_rule(F.col("host"), F.col("path"), rules)).withColumn(
        text, folded(F.col("host"), F.col("path")))
    spam = F.lit(False)
    for word in rejected_words:
        spam = spam | F.contains("host", F.lit(word))
    texts = rows.select(F.col(text).alias("folded"), spam.alias("spam"), F.col(f"{fit}.verdict").alias("by_rule"))
    allowed = ~F.col("spam") & F.coalesce(F.col("by_rule") == "allow", F.lit(False))
    accepted = F.when(F.col("spam"), False).when(F.coalesce("by_rule", F.lit("allow")) == "allow", True)
    texts = store(texts.select("folded", accepted.alias("accepted"), allowed.alias("allowed")).groupBy("folded")
                  .agg(F.min("accepted").alias("accepted"), F.min("allowed").alias("allowed")), "urls")
    weights = F.broadcast(learn(texts))
    half = _first_half(_folded_host())
    scores = store(_grams(texts, "accepted", "allowed").join(weights, "gram").groupBy("folded", "accepted", "allowed")
                   .agg(F.avg(F.when(half, F.col("first")).otherwise(F.col("second"))).alias("score")), "url-scores")
    margin, *learned = scores.agg(
        F.percentile_approx(F.when(F.col("allowed"), F.col("score")), 1 - false_blocks, 10_000),
        *[F.count(F.when(kind, 1)) for kind in (~F.col("accepted"), F.col("accepted") & half, F.col("accepted") & ~half)]).first()
    by_model = F.when(F.col("score") > max(0.0, margin or 0.0), "block").otherwise("allow") if all(learned) else F.lit("allow")
    scored = rows.join(scores.select(F.col("folded").alias("folded_"), "score"), F.col(text) == F.col("folded_"), "left")
    return scored.select(*[F.col(f"`{c}`") for c in kept], "host", "path", F.col(f"{fit}.rule").alias("rule"),
                         F.coalesce(F.col(f"{fit}.verdict"), by_model).alias("verdict"), "score")
