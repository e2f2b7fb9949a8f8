"""Spelling variants, against comparing all words with each other."""

from __future__ import annotations

import random

from zonerate.llm.spelling import group_variants, index_keys, near_words, one_edit


def edits(word, letters="ab"):
    """All words that one edit makes of a word."""
    cut = {word[:i] + word[i + 1:] for i in range(len(word))}
    new = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    return (cut | new | {word[:i] + c + word[i + 1:] for i in range(len(word)) for c in letters}) - {word}


def test_one_edit():
    for word in ("a", "ab", "abba", "aabbab"):
        assert all(one_edit(word, other) and one_edit(other, word) for other in edits(word))
    assert not any(one_edit(a, b) for a, b in [("", ""), ("ab", "ab"), ("ab", "ba"), ("abc", "a"), ("abcd", "badc")])


def test_near_words_share_a_key():
    rng = random.Random(3)
    some = ["".join(rng.choice("abc") for _ in range(rng.randrange(1, 13))) for _ in range(300)]
    for frequent in (frozenset(), {"ab", "ba", "abc", "aa", "aab", "bc"}, {a + b for a in "abc" for b in "abc"}):
        for word in some:
            assert all(set(index_keys(word, frequent)) & set(index_keys(other, frequent)) for other in edits(word, "abc"))


def test_near_words_equal_all_pairs(spark):
    rng = random.Random(4)
    vocabulary = sorted({"".join(rng.choice(["th", "er", "on", "é", "a"]) for _ in range(rng.randrange(1, 7))) for _ in range(900)})
    want = {(a, b) for i, a in enumerate(vocabulary) for b in vocabulary[i + 1:] if one_edit(a, b)}
    table = spark.createDataFrame([(w,) for w in vocabulary], "word string")
    for listed in (5, 100):
        got = [tuple(r) for r in near_words(table, listed).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_forms_lead_to_roots(spark):
    counts = {"colours": 40, "colour": 90, "color": 20, "colou": 3, "colur": 9, "other": 50, "othar": 24, "othur": 25, "under": 25,
              "undir": 13, "rare1": 2, "tiny": 99, "x" * 3000: 3, "x" * 3001: 7}
    rows = [(w, 0) for w, n in counts.items() for _ in range(n)] + [(None, 1)] * 5
    got = {r.word: tuple(r)[1:] for r in group_variants(spark.createDataFrame(rows, "word string, n int")).collect()}
    assert got == {
        "colours": ("colour", "colour", 40, 1, 90), "colour": (None, "colour", 90, 4, None), "color": ("colour", "colour", 20, 3, 90),
        "colou": ("colour", "colour", 3, 2, 90), "colur": ("colour", "colour", 9, 2, 90), "other": (None, "other", 50, 2, None),
        "othar": ("other", "other", 24, 2, 50), "othur": ("other", "other", 25, 2, 50), "under": (None, "under", 25, 1, None),
        "undir": (None, "undir", 13, 1, None), "x" * 3000: ("x" * 3001, "x" * 3001, 3, 1, 7), "x" * 3001: (None, "x" * 3001, 7, 1, None)}


def test_long_chain_and_no_words(spark):
    chain = {"a" * (5 + i): 3 * 2 ** i for i in range(9)}
    rows = [(w,) for w, n in chain.items() for _ in range(n)]
    got = group_variants(spark.createDataFrame(rows, "word string")).collect()
    assert {r.root for r in got} == {"a" * 13} and sum(r.form is None for r in got) == 1
    assert group_variants(spark.createDataFrame([], "word string")).collect() == []
