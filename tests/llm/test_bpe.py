"""Byte-level BPE against the tiktoken library, and round trips."""

from __future__ import annotations

import random

import pytest
import tiktoken
from corpus import ODD_TEXTS, docs_frame
from hypothesis import given, settings
from hypothesis import strategies as st

from zonerate.llm import bpe

TEXTS = ["Hello world, it's we'll THEY'RE 123 4567\n\n  x \t\r\n end  ", "naïve ÜBER größe 中文字 🙂🙂 ½ ²", "a" * 700,
         "=" * 65 + "-" * 64, "x\x1cy\x85z   q", "<|endoftext|> !'s 's", "ab" * 3000]


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(bpe.load_vocabulary(bpe.default_vocabulary()))


@pytest.fixture(scope="module")
def reference(encoder):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.vocabulary.tokens, special_tokens={})


def test_same_ids_as_tiktoken(encoder, reference):
    rng = random.Random(1)
    made = ["".join(rng.choices("abcdeéß thnio\n'.,09", k=n)) for n in range(1, 200)]
    for text, ids in zip(TEXTS + made, encoder.encode(TEXTS + made)):
        assert ids == reference.encode_ordinary(text), text[:80]
        assert encoder.decode(ids).decode() == text


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(codec="utf-8", max_codepoint=0x2FFF), max_size=150))
def test_any_text(encoder, reference, text):
    ids = encoder.encode([text])[0]
    assert ids == reference.encode_ordinary(text)


def test_both_merge_loops_agree(encoder):
    rng = random.Random(2)
    pieces = [bytes(rng.choices(b"abcdeinorst \xc3\xa9", k=rng.randrange(1, 65))) for _ in range(500)]
    for piece, ids in zip(pieces, bpe.merge_many(pieces, encoder.vocabulary)):
        assert ids == bpe.merge_one(piece, encoder.vocabulary)


def test_columns(spark, reference):
    path = bpe.default_vocabulary()
    docs = docs_frame(spark, list(enumerate(ODD_TEXTS + TEXTS)))
    got = docs.withColumn("ids", bpe.encode(docs.text, path)).withColumn("bytes", bpe.decode(bpe.encode(docs.text, path), path))
    for r in got.collect():
        assert r.ids == reference.encode_ordinary(r.text or "")
        assert bytes(r.bytes).decode() == (r.text or "")
    assert docs.limit(0).select(bpe.digest(docs.text, path)).count() == 0
