"""Byte-level BPE encoding and decoding with a given vocabulary.

A text is split by a pattern and each piece is encoded by itself: of all
neighbouring tokens whose joined bytes are in the vocabulary, the leftmost
pair of lowest rank is merged, until none is left. A segment tree over the
piece's byte positions holds each pair's rank with its position, so its root
names the next merge, and a merge changes three leaves and their ancestors.
Pieces of a batch have trees of one width and are merged side by side.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from zonerate.llm.tables import chunks, text_udf

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same split for texts of ASCII and Latin letters only, which most are; it
# needs no Unicode properties and takes a third of the time.
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_LATIN_PATTERN = rf"""'(?:[stmd]|re|ve|ll)| ?[{_LATIN}]+| ?[0-9]+| ?[^\s0-9{_LATIN}]+|\s+(?!\S)|\s+"""
_OTHER_CHARACTER = rf"[^\t-\r -~{_LATIN}]"
# Encoded pieces that a worker remembers.
CACHED_PIECES = 150_000
_NO_PAIR = np.int64(2**62)
_WIDE = 64
# Trees kept side by side, few enough to stay in a core's cache.
_SIDE_BY_SIDE = 4096


class Vocabulary:
    """Tokens by rank, and the pairs of tokens that join to another one."""

    def __init__(self, tokens: dict[bytes, int]):
        self.tokens = tokens
        self.bytes = {rank: token for token, rank in tokens.items()}
        pairs = {}
        for token, rank in tokens.items():
            for cut in range(1, len(token)):
                left, right = tokens.get(token[:cut]), tokens.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = pairs
        self.pair_keys = np.array([*sorted(pairs), 2**62], np.int64)
        self.pair_ranks = np.array([*(pairs[k] for k in sorted(pairs)), _NO_PAIR], np.int64)
        self.of_byte = np.array([tokens.get(bytes([b]), -1) for b in range(256)], np.int64)
        if self.of_byte.min() < 0:
            raise ValueError("the vocabulary lacks single bytes")

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair; _NO_PAIR where it is no token."""
        keys = left << 32 | right
        at = np.searchsorted(self.pair_keys, keys)  # the last key is larger than any pair's
        return np.where(self.pair_keys.take(at) == keys, self.pair_ranks.take(at), _NO_PAIR)


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a file of lines with a token's base64 bytes and its rank."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})


def merge_one(piece: bytes, vocabulary: Vocabulary) -> tuple[int, ...]:
    """Encode one long piece; each merge costs the tree's height."""
    n, pairs = len(piece), vocabulary.pairs
    token = vocabulary.of_byte[np.frombuffer(piece, np.uint8)].tolist()
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    width = 1 << (n - 1).bit_length()
    none = (_NO_PAIR, n)

    def leaf(i: int) -> tuple:
        rank = pairs.get(token[i] << 32 | token[after[i]]) if after[i] < n else None
        return none if rank is None else (rank, i)

    tree = [none] * width + [leaf(i) for i in range(n)] + [none] * (width - n)
    for k in range(width - 1, 0, -1):
        tree[k] = min(tree[2 * k], tree[2 * k + 1])
    while tree[1] is not none and tree[1] != none:
        rank, i = tree[1]
        gone = after[i]
        token[i], token[gone], after[i] = rank, -1, after[gone]
        if after[i] < n:
            before[after[i]] = i
        for changed, value in ((gone, none), (i, leaf(i)), (before[i], before[i] >= 0 and leaf(before[i]))):
            if changed >= 0:
                k = width + changed
                tree[k] = value
                while k > 1:
                    k >>= 1
                    tree[k] = min(tree[2 * k], tree[2 * k + 1])
    return tuple(t for t in token if t >= 0)


def merge_many(pieces: Sequence[bytes], vocabulary: Vocabulary) -> list[tuple[int, ...]]:
    """Encode pieces of at most _WIDE bytes, one merge of each at a time."""
    found: list[tuple[int, ...]] = [()] * len(pieces)
    lengths = np.array([len(p) for p in pieces])
    for width in (2, 4, 8, 16, 32, 64):
        rows = np.flatnonzero((lengths <= width) & (lengths > (width // 2 if width > 2 else 0)))
        for part in np.split(rows, range(_SIDE_BY_SIDE, len(rows), _SIDE_BY_SIDE)) if len(rows) else ():
            merged = _merge_block([pieces[r] for r in part.tolist()], lengths[part], width, vocabulary)
            for r, ids in zip(part.tolist(), merged):
                found[r] = ids
    return found


def _merge_block(pieces: list[bytes], lengths: np.ndarray, width: int, vocabulary: Vocabulary) -> list[tuple[int, ...]]:
    """One tree per piece, in flat arrays. A piece has ``width`` positions and
    one more on either side, which takes the writes for missing neighbours."""
    stride, n = width + 2, len(pieces)
    raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
    token = np.full((n, stride), -1)
    token[:, 1:-1] = np.where(np.arange(width) < lengths[:, None], vocabulary.of_byte[raw], -1)
    ranks = vocabulary.ranks(token[:, 1:-1], token[:, 2:])
    tree = np.full((n, 2 * width), _NO_PAIR)
    tree[:, width:] = np.where(ranks < _NO_PAIR, ranks * width + np.arange(width), _NO_PAIR)
    half = width
    while half > 1:
        half >>= 1
        tree[:, half:2 * half] = np.minimum(tree[:, 2 * half:4 * half:2], tree[:, 2 * half + 1:4 * half:2])
    token, tree = token.ravel(), tree.ravel()
    places = np.arange(n * stride)
    after, before = places + 1, places - 1
    row = np.arange(n)
    top = tree[1::2 * width]
    while True:
        going = top < _NO_PAIR
        row, top = row[going], top[going]
        if not len(row):
            break
        start, root = row * stride + 1, row * (2 * width)
        rank, leaf = top // width, top % width
        at = start + leaf
        gone = after.take(at)
        following, preceding = after.take(gone), before.take(at)
        token[at], token[gone] = rank, -1
        after[at], before[following] = following, at
        joined = vocabulary.ranks(rank, token.take(following))
        earlier = vocabulary.ranks(token.take(preceding), rank)
        leaf_gone, leaf_before = gone - start, np.maximum(preceding - start, 0)
        tree[root + width + leaf_gone] = _NO_PAIR
        # Without a preceding token its leaf is the merge's own, written last.
        tree[root + width + leaf_before] = np.where(earlier < _NO_PAIR, earlier * width + leaf_before, _NO_PAIR)
        tree[root + width + leaf] = np.where(joined < _NO_PAIR, joined * width + leaf, _NO_PAIR)
        nodes = [leaf_gone + width, leaf_before + width, leaf + width]
        half = width
        while half > 1:
            half >>= 1
            nodes = [k >> 1 for k in nodes]
            for k in nodes if half > 1 else nodes[:1]:
                child = root + 2 * k
                tree[root + k] = np.minimum(tree.take(child), tree.take(child + 1))
        top = tree.take(root + 1)
    kept = token >= 0
    flat = tuple(token[kept].tolist())  # slices of it are tuples, which the garbage collector can skip
    ends = np.cumsum(kept.reshape(n, stride).sum(axis=1)).tolist()
    return [flat[a:b] for a, b in zip([0, *ends], ends)]


class Encoder:
    """Encodes texts, remembering the pieces it has met."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary, self.known = vocabulary, {}
        self.split_any = regex.compile(pattern).findall
        self.split_latin = re.compile(_LATIN_PATTERN).findall if pattern == SPLIT_PATTERN else self.split_any
        self.other = re.compile(_OTHER_CHARACTER).search

    def learn(self, pieces: Iterable[str]) -> None:
        new = {p: p.encode("utf-8", "surrogatepass") for p in pieces if p not in self.known}
        whole = {p: (self.vocabulary.tokens[b],) for p, b in new.items() if b in self.vocabulary.tokens}
        short = [p for p, b in new.items() if len(b) <= _WIDE and p not in whole]
        self.known.update(whole)
        self.known.update(zip(short, merge_many([new[p] for p in short], self.vocabulary)))
        self.known.update((p, merge_one(b, self.vocabulary)) for p, b in new.items() if len(b) > _WIDE and p not in whole)

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        """Token ids of each text."""
        split = [(self.split_any if self.other(t) else self.split_latin)(t) for t in texts]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        self.learn(set().union(*split))
        return [list(chain.from_iterable(map(self.known.__getitem__, pieces))) for pieces in split]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.vocabulary.bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def _encoder(path: str, pattern: str) -> Encoder:
    return Encoder(load_vocabulary(path), pattern)


def encode(text: Column, vocabulary_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text; none for a null or empty one.

    ``vocabulary_path`` names a rank file that every executor can open.
    Strings that look like special tokens are ordinary text.
    """
    @text_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        encoder = _encoder(vocabulary_path, pattern)
        return pd.Series([np.array(x, np.int32) for run in chunks([t or "" for t in texts]) for x in encoder.encode(run)],
                         dtype=object)
    return ids(text)


def decode(ids: Column, vocabulary_path: str) -> Column:
    """Bytes of a text from its token ids; none for null."""
    @text_udf("binary")
    def text_bytes(rows: pd.Series) -> pd.Series:
        encoder = _encoder(vocabulary_path, SPLIT_PATTERN)
        return pd.Series([encoder.decode(() if r is None else r.tolist()) for r in rows], dtype=object)
    return text_bytes(ids)


def round_trip(text: Column, vocabulary_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Encode and decode a text at once: a struct of its ``ids`` and whether they
    decode to the same bytes (``intact``). A null text is an empty one."""
    @text_udf("struct<ids:array<int>,intact:boolean>")
    def both(texts: pd.Series) -> pd.DataFrame:
        encoder = _encoder(vocabulary_path, pattern)
        ids, intact = [], []
        for run in chunks([t or "" for t in texts]):
            for one, found in zip(run, encoder.encode(run)):
                ids.append(np.array(found, np.int32))
                intact.append(encoder.decode(found) == one.encode("utf-8", "surrogatepass"))
        return pd.DataFrame({"ids": pd.Series(ids, dtype=object), "intact": intact})
    return both(text)


def digest(text: Column, vocabulary_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Encode, decode and sum up a text without keeping its ids: a struct of
    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one space) and
    ``decoded_sha256`` (of the bytes that the ids decode to)."""
    @text_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def sums(texts: pd.Series) -> pd.DataFrame:
        encoder = _encoder(vocabulary_path, pattern)
        decimal = _decimals(len(encoder.vocabulary.bytes))
        out = []
        for run in chunks([t or "" for t in texts]):
            for ids in encoder.encode(run):
                listed = " ".join(map(decimal.__getitem__, ids)).encode()
                out.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()))
        return pd.DataFrame(out, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
    return sums(text)


@lru_cache(maxsize=2)
def _decimals(n: int) -> list[str]:
    return [str(i) for i in range(n)]


def default_vocabulary() -> str:
    """The 50k-token rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
