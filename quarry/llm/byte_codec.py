"""Byte-level BPE encoding through a table of prefixes, which also follows appends and edits.

The encoding of every prefix of a byte string ends in one particular token. Of the tokens that end
at a byte, only one can follow the last token of the prefix before it without any merge across
their border, so that one is stored. Reading the table backwards gives the ids. An entry depends on
nothing to its right, so appended bytes only add entries, and after an edit the old entries hold
again as soon as a whole token length of them is unchanged.
"""

from __future__ import annotations

import base64
import os
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How texts are split before encoding: contractions, words, numbers, other marks and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A split looks at most this far past its own end.
SPLIT_LOOKAHEAD = 2
# Characters split and parts encoded at once.
CHARACTERS_AT_ONCE = 1_000_000
PARTS_AT_ONCE = 250_000
# What each Python worker remembers between them: memory for the ids of parts, with what an entry
# takes besides its text, and pairs of tokens (about 150 bytes each).
REMEMBERED_BYTES = 32_000_000
ENTRY_BYTES = 200
REMEMBERED_PAIRS = 200_000


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and their ids from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class ByteVocabulary:
    """Tokens whose ids are the order of their merges. Bytes are held as characters of the same number."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.bytes = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, self.ids))
        self.halves: dict[str, tuple[str, str]] = {}
        for token in sorted(self.ids, key=self.ids.get):
            merged = self._merged_until_two(token)
            if len(merged) == 2:
                self.halves[token] = merged
        self.reachable = {token for token in self.ids if len(token) == 1 or token in self.halves}
        self.follows = _Pairs(self)

    def _merged_until_two(self, token: str) -> tuple[str, ...]:
        """The parts of a token before its own merge; more than two if merging never yields it."""
        parts = list(token)
        while len(parts) > 2:
            rank, i = min((self.ids.get(a + b, len(self.ids)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= self.ids[token]:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return tuple(parts)

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging the bytes of both tokens together yields just these two tokens.

        The merges that built them are undone, latest first. If the two parts then facing each
        other at the border would merge earlier than the merge undone, the tokens never arise.
        """
        limit = (len(self.ids), 0)
        while True:
            # of equal merges the leftmost is done first: left of the border, across it, right of it
            if (self.ids.get(left + right, len(self.ids)), 1) < limit:
                return False
            of_left = (self.ids[left], 0) if left in self.halves else (-1, 0)
            of_right = (self.ids[right], 2) if right in self.halves else (-1, 0)
            limit = max(of_left, of_right)
            if limit[0] < 0:
                return True
            if limit == of_left:
                left = self.halves[left][1]
            else:
                right = self.halves[right][0]


class _Pairs(dict):
    """Pairs of tokens with whether the second may follow the first; every token may begin a string."""

    def __init__(self, vocabulary: ByteVocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        known = self[pair] = not pair[0] or self.vocabulary.may_follow(*pair)
        return known


class PrefixTable:
    """The last token of every prefix of a byte string; :meth:`replace` appends, inserts and deletes."""

    def __init__(self, vocabulary: ByteVocabulary, content: bytes = b""):
        self.vocabulary = vocabulary
        self.content = content.decode("latin-1")
        self.last = [""]  # the empty prefix has no last token
        self._extend(len(content))

    def _extend(self, stop: int) -> None:
        """Add the entries up to byte ``stop``. The first token that fits is the only one."""
        text, last, known, follows = self.content, self.last, self.vocabulary.reachable, self.vocabulary.follows
        for end in range(len(last), stop + 1):
            start = end - 1
            while (token := text[start:end]) not in known or not follows[last[start], token]:
                start -= 1
            last.append(token)

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in the place of the bytes from ``start`` to ``stop`` and renew what depends on them."""
        self.content = self.content[:start] + new.decode("latin-1") + self.content[stop:]
        old = self.last[stop + 1:]
        del self.last[start + 1:]
        self._extend(start + len(new))
        unchanged = 0
        for i, token in enumerate(old):
            if unchanged == self.vocabulary.longest:
                self.last += old[i:]
                break
            self._extend(len(self.last))
            unchanged = unchanged + 1 if self.last[-1] == token else 0

    def become(self, content: bytes) -> None:
        """Take another content, keeping the entries of the beginning that both share."""
        old, self.content, shared = self.content, content.decode("latin-1"), 0
        for a, b in zip(old, self.content):
            if a != b:
                break
            shared += 1
        del self.last[shared + 1:]
        self._extend(len(content))

    def ids(self) -> list[int]:
        """The ids of the whole string; one that is itself a token gives that token."""
        known = self.vocabulary.ids
        if self.content in known:
            return [known[self.content]]
        found, end = [], len(self.last) - 1
        while end:
            token = self.last[end]
            found.append(known[token])
            end -= len(token)
        return found[::-1]


class ByteCodec:
    """Encodes and decodes whole texts, remembering the ids of the parts they are split into."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        self.vocabulary = ByteVocabulary(ranks)
        self.pattern = regex.compile(split_pattern)
        self.known: dict[str, bytes] = {}
        self.used = 0

    def split(self, text: str, at_once: int = CHARACTERS_AT_ONCE) -> Iterator[list[str]]:
        """The parts of a text in order, some at a time. Parts near a stretch's end wait for the text after it."""
        start, size = 0, at_once
        while start + size < len(text):
            parts = self.pattern.findall(text, start, start + size)[:-SPLIT_LOOKAHEAD - 1]
            start += sum(map(len, parts))
            size = at_once if parts else 2 * size
            yield parts
        yield self.pattern.findall(text, start)

    def _learn(self, parts: set[str]) -> None:
        """Encode the parts not yet known in sorted order, so that each extends what it shares with the last."""
        if self.used > REMEMBERED_BYTES:
            self.known, self.used = {}, 0
        table = PrefixTable(self.vocabulary)
        for part in sorted(parts - self.known.keys()):
            table.become(part.encode())
            ids = self.known[part] = array("i", table.ids()).tobytes()
            self.used += ENTRY_BYTES + 4 * len(part) + len(ids)

    def encode_all(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for a null or empty one."""
        found, waiting, n_parts = [], [], 0

        def encode_waiting() -> None:
            self._learn({part for _, parts in waiting for part in parts})
            for ids, parts in waiting:
                ids.append(b"".join(map(self.known.__getitem__, parts)))
            waiting.clear()

        for text in texts:
            found.append([])
            for parts in self.split(text or ""):
                waiting.append((found[-1], parts))
                n_parts += len(parts)
                if n_parts > PARTS_AT_ONCE:
                    encode_waiting()
                    n_parts = 0
        encode_waiting()
        return [np.frombuffer(b"".join(ids), np.int32) for ids in found]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.vocabulary.bytes.__getitem__, ids.tolist()))


class EncodedText:
    """A text whose ids stay those of a fresh encoding while it is appended to and edited.

    Only the parts around an edit are split anew, until the splits fall together with the old
    ones. An edit inside one part renews only that part's table around the edit.
    """

    def __init__(self, codec: ByteCodec, text: str = ""):
        self.codec, self.text = codec, ""
        self.starts: list[int] = []
        self.tables: list[PrefixTable] = []
        self.replace(0, 0, text)

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in the place of the characters from ``start`` to ``stop``."""
        old_text, self.text = self.text, self.text[:start] + new + self.text[stop:]
        shift = len(self.text) - len(old_text)
        first = max(bisect_right(self.starts, start - SPLIT_LOOKAHEAD) - 1, 0)
        rest, found = len(self.starts), []
        for part in self.codec.pattern.finditer(self.text, self.starts[first] if self.starts else 0):
            same = bisect_left(self.starts, part.start() - shift)
            if part.start() >= start + len(new) and same < rest and self.starts[same] == part.start() - shift:
                rest = same
                break
            found.append(part.span())
        if len(found) == 1 == rest - first and self.starts[first] <= start:
            begin, table = self.starts[first], self.tables[first]
            size = lambda text: len(text.encode())
            from_byte = size(old_text[begin:start])
            table.replace(from_byte, from_byte + size(old_text[start:stop]), new.encode())
            tables = [table]
        else:
            tables = [PrefixTable(self.codec.vocabulary, self.text[a:b].encode()) for a, b in found]
        self.starts[first:] = [a for a, _ in found] + [a + shift for a in self.starts[rest:]]
        self.tables[first:rest] = tables

    def ids(self) -> list[int]:
        return [i for table in self.tables for i in table.ids()]


@lru_cache(maxsize=2)
def codec(content: bytes) -> ByteCodec:
    """The codec of a rank file's content, kept by the worker process for its next tasks."""
    return ByteCodec(read_ranks(content))


def encode_documents(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``documents`` with the struct ``encoded`` of each whole text: ``ids`` and the ``decoded`` bytes.

    ``rank_file`` is read once by the driver and defaults to ``byte_bpe_multi_50k.tiktoken`` in the
    folder that TOKENIZER_DIR names. Special tokens in a text are ordinary text. A null or empty
    text has no ids and decodes to nothing. An existing column ``encoded`` is replaced.
    """
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("ids array<int>, decoded binary")
    def encode(texts: pa.Array) -> pa.Array:
        known = codec(ranks.value)
        ids = known.encode_all(text.as_py() for text in texts)
        starts = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(starts, np.concatenate([*ids, np.zeros(0, np.int32)]))
        return pa.StructArray.from_arrays([lists, pa.array(map(known.decode, ids), pa.binary())], ["ids", "decoded"])

    return documents.withColumn("encoded", encode("text"))
