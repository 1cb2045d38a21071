"""BPE encoding against the tiktoken library, and decoding back to the same bytes."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import tiktoken

from starforge.llm import bpe
from starforge.llm.texts import utf8

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={})


def invented_texts() -> list[str]:
    """Made-up texts with contractions, odd white space, digits, emoji and long runs."""
    rng = random.Random(5)
    parts = [*"ab'strevlmd  \n\t.,!?12é漢😀　\x1c\x85٣½", "'s", "'ll", "'re", " '", "''", "\r\n", "the", " and"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    return [*texts, "", "a" * 3000, "!" * 500 + "x", " " * 300, "ab" * 400, "\n\n", "'", "''s's", "x" * 64, "é" * 65]


def test_same_tokens_as_the_library(ranks, library):
    texts = invented_texts()
    vocabulary = bpe.Vocabulary(ranks)
    for part in (texts, texts[::-1]):  # the second time, many pieces come from the cache
        tokens, offsets = vocabulary.encode(*utf8(pa.array(part)))
        got = [tokens[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
        assert got == [library.encode_ordinary(text) for text in part]
        assert vocabulary.decode(tokens).tobytes() == "".join(part).encode()


def test_encode_and_decode_frames(spark, ranks, library):
    rows = [(1, "It's 42 degrees", "x"), (2, None, "y"), (3, "", None), (None, "we'll see", "z"), (1, "It's 42 degrees", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    got = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert len(got) == len(rows)
    for row, (doc_id, text, _) in zip(got, rows):
        assert row.id == doc_id
        assert row.tokens == library.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()
    assert bpe.encode(docs.limit(0), ranks).count() == 0
