"""Byte-level token ids against the tiktoken library. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from quarry.llm import byte_codec

MARKS = " ▁ab\n\t.the!1é日'sre<s>\x00ँ\xa0  hello world's²..''  ===aaaa"
ODD_TEXTS = ["", " \n\t", "!!!", "é 日本 \U0001F600", "x" * 20_000, "word " * 5_000, " " * 999, "日" * 3_000, "<|endoftext|>"]


@pytest.fixture(scope="module")
def codec():
    return byte_codec.codec(rank_file())


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=byte_codec.SPLIT_PATTERN, mergeable_ranks=byte_codec.read_ranks(rank_file()),
                             special_tokens={})


def rank_file() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def drawn(draw, most):
    return "".join(draw.choice(MARKS) for _ in range(draw.randrange(most)))


def test_ids_match_the_library_and_decode_to_the_text(codec, library):
    draw = random.Random(1)
    texts = ODD_TEXTS + [drawn(draw, 80) for _ in range(5000)]
    for text, ids in zip(texts, codec.encode_all(texts)):
        assert ids.tolist() == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_long_texts_are_split_in_stretches_without_a_difference(codec):
    draw = random.Random(2)
    for text in [drawn(draw, 300) for _ in range(200)] + ["é 's" * 100 + "b" * 300 + "  a" * 99]:
        for at_once in (4, 7, 50):
            assert [part for parts in codec.split(text, at_once) for part in parts] == codec.pattern.findall(text)


def test_appends_and_edits_give_the_ids_of_a_fresh_encoding(codec, library):
    draw = random.Random(3)
    for start in [drawn(draw, 200) for _ in range(60)] + ["ab" * 300]:
        text, encoded = start, byte_codec.EncodedText(codec, start)
        for _ in range(20):
            new = drawn(draw, 9)
            if draw.random() < 0.3:
                text += new
                encoded.append(new)
            else:
                a = draw.randrange(len(text) + 1)
                b = min(len(text), a + draw.choice([0, 1, 5]))
                text = text[:a] + new + text[b:]
                encoded.replace(a, b, new)
            assert encoded.ids() == library.encode_ordinary(text)


def test_tables_of_vocabularies_with_equal_and_unreachable_merges():
    """A tiny vocabulary where ``abc`` can only come from ``bc``, and ``aaa`` only as a whole string."""
    ranks = {bytes([b]): b for b in range(256)} | {t: 256 + i for i, t in enumerate([b"aa", b"bc", b"ab", b"abc", b"aaaa", b"xyz"])}
    codec = byte_codec.ByteCodec(ranks)
    library = tiktoken.Encoding("tiny", pat_str=byte_codec.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(4)
    texts = ["xyz", "xyza", "aaa"] + ["".join(draw.choice("abcxyz"[:draw.choice([1, 3, 6])]) for _ in range(draw.randrange(12)))
                                      for _ in range(3000)]
    assert [ids.tolist() for ids in codec.encode_all(texts)] == [library.encode_ordinary(text) for text in texts]


def test_documents(spark, library):
    texts = [None, *ODD_TEXTS, ODD_TEXTS[3]]
    docs = spark.createDataFrame([(i % 5 or None, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, encoded string")
    rows = byte_codec.encode_documents(docs).collect()
    assert [(r.text, r.encoded.ids, bytes(r.encoded.decoded).decode()) for r in rows] == \
        [(t, library.encode_ordinary(t or ""), t or "") for t in texts]
    assert byte_codec.encode_documents(docs.limit(0)).count() == 0
