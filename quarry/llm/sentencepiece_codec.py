"""SentencePiece encoding of merge-type (BPE) models through a prefix table.

The encoding of every prefix of a text ends in one particular token. An automaton lists the
pieces that end at each position; the one that follows the last token of the prefix before it
without being merged differently is that prefix's last token. Reading the table from the end
backwards gives the ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from sys import getsizeof

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Characters of words in a regular expression's set; other marks are cut off from them.
LETTERS = "A-Za-zÀ-ɏ"
# What each Python worker remembers: memory for encoded parts, with what an entry takes besides its
# strings, and pairs of tokens (about 150 bytes each).
REMEMBERED_BYTES = 80_000_000
ENTRY_BYTES = 160
REMEMBERED_PAIRS = 200_000
# Characters of the texts whose results are handed over at once.
CHARACTERS_AT_ONCE = 1_000_000


class PrefixTableCodec:
    """Encodes and decodes texts exactly as a BPE model with byte fallback and no text changes does.

    Texts are cut where no piece can reach across, and the ids of such parts are remembered in a
    bounded part of memory until :meth:`forget`.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.vocab_size())
        special = lambda i: (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)
                             or self.model.is_unused(i))
        self.ids = {self.model.id_to_piece(i): i for i in ids if not special(i)}
        self.rank = {piece: -self.model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.text = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        self.text |= {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in sorted(self.ids, key=len):
            if len(piece) == 1 or self._halves(piece):
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.parts = self._part_pattern()
        self.known = _Parts(self)

    def forget(self) -> None:
        """Free what was remembered. Parts and pairs lie side by side in memory, so both must go."""
        self.known.clear()
        self.pairs.clear()

    def _part_pattern(self) -> re.Pattern:
        """Parts that no piece links: words and runs of other marks, each with the spaces before it."""
        kind = lambda c: 0 if c == SPACE else 1 if re.match(f"[{LETTERS}]", c) else 2
        links = {(kind(a), kind(b)) for piece in self.ids for a, b in zip(piece, piece[1:])}
        if links & {(1, 0), (2, 0)}:
            return re.compile("(?s).+")
        if links & {(1, 2), (2, 1)}:
            return re.compile(f"{SPACE}+[^{SPACE}]*")
        return re.compile(f"{SPACE}*(?:[{LETTERS}]+|[^{LETTERS}{SPACE}]+)|{SPACE}+")

    def _merge(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """The tokens of a short text by merging step by step, and the two halves merged last."""
        tokens, last = list(text), None
        while True:
            best = min(((self.rank[a + b], i) for i, (a, b) in enumerate(zip(tokens, tokens[1:])) if a + b in self.ids),
                       default=None)
            if best is None:
                return tokens, last
            i = best[1]
            last = tokens[i], tokens[i + 1]
            tokens[i:i + 2] = ["".join(last)]

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two tokens that merge into a piece; none for one character or an unreachable piece."""
        if piece not in self.halves:
            tokens, last = self._merge(piece)
            self.halves[piece] = last if len(tokens) == 1 else None
        return self.halves[piece]

    def compatible(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens stay as they are, with no merge across their border.

        Merges are undone from the latest to the earliest on either side of the border. A merge
        across it would have happened if it ranks before the one that was undone.
        """
        undone = (float("inf"), 0)
        while True:
            across = self.rank.get(left + right)
            # of equal merges the leftmost comes first: left side 0, across 1, right side 2
            if across is not None and (across, 1) < undone:
                return False
            a = (self.rank[left], 0) if len(left) > 1 else None
            b = (self.rank[right], 2) if len(right) > 1 else None
            if a is None and b is None:
                return True
            if b is None or a is not None and a > b:
                undone, left = a, self._halves(left)[1]
            else:
                undone, right = b, self._halves(right)[0]

    def _tokens(self, part: str) -> list[str]:
        """Tokens of a part, from the last token of each of its prefixes."""
        last = [""] * (len(part) + 1)
        pairs = self.pairs
        for end, piece in self.automaton.iter(part):
            if last[end + 1]:
                continue
            before = last[end + 1 - len(piece)]
            if before:
                fits = pairs.get((before, piece))
                if fits is None:
                    if len(pairs) >= REMEMBERED_PAIRS:
                        pairs.clear()
                    fits = pairs[before, piece] = self.compatible(before, piece)
                if not fits:
                    continue
            last[end + 1] = piece
        tokens, end = [], len(part)
        while end:
            token = last[end] or part[end - 1]
            tokens.append(token)
            end -= len(token)
        return tokens[::-1]

    def encode_part(self, part: str) -> tuple[str, str]:
        """Decimal ids of a part, joined by one space, and the text that they decode to."""
        ids: list[int] = []
        for token in self._tokens(part):
            known = self.ids.get(token)
            ids += [self.bytes[b] for b in token.encode()] if known is None else [known]
        return " ".join(map(str, ids)), self.decode(ids)

    def decode(self, ids: list[int]) -> str:
        """The text of ids, with the space that stands before every text."""
        pieces = (self.text[i] for i in ids)
        return b"".join(pieces).decode(errors="replace")

    def round_trip(self, text: str | None) -> tuple[int, str, str]:
        """Number of ids with the end id, the ids joined by one space, and the text they decode to."""
        end = str(self.model.eos_id())
        if not text:
            return 1, end, ""
        parts = self.parts.findall(SPACE + text.replace(" ", SPACE))
        found = list(map(self.known.__getitem__, parts))
        ids = " ".join([ids for ids, _ in found] + [end])
        return ids.count(" ") + 1, ids, "".join([decoded for _, decoded in found])[1:]


class _Parts(dict):
    """The encoded parts that a codec remembers. When half the memory is used, parts that were not
    needed since the last time are dropped."""

    def __init__(self, codec: PrefixTableCodec):
        super().__init__()
        self.codec, self.older, self.used = codec, {}, 0

    def clear(self) -> None:
        super().clear()
        self.older, self.used = {}, 0

    def __missing__(self, part: str) -> tuple[str, str]:
        if self.used > REMEMBERED_BYTES // 2:
            older = dict(self)
            self.clear()
            self.older = older
        encoded = self[part] = self.older.pop(part, None) or self.codec.encode_part(part)
        self.used += ENTRY_BYTES + sum(map(getsizeof, (part, *encoded)))
        return encoded


@lru_cache(maxsize=2)
def codec(model: bytes) -> PrefixTableCodec:
    """The codec of a model file's content, kept by the worker process for its next tasks."""
    return PrefixTableCodec(model)


ENCODED = pa.struct([("n_ids", pa.int64()), ("ids", pa.string()), ("decoded", pa.string())])


def encode_in_steps(known: PrefixTableCodec, texts: Iterable[str | None]) -> Iterator[pa.Array]:
    """The round trips of all texts in order, handed over whenever they cover enough characters."""
    done, size = [], 0
    for text in texts:
        done.append(known.round_trip(text))
        size += len(text or "")
        if size >= CHARACTERS_AT_ONCE:
            yield _as_structs(done)
            done, size = [], 0
    if done:
        yield _as_structs(done)


def _as_structs(rows: list[tuple[int, str, str]]) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), ENCODED)], fields=list(ENCODED))


def encode_documents(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """``documents`` with the struct ``encoded``: ``n_ids``, ``ids`` and ``decoded`` of each whole text.

    ``ids`` are decimal numbers joined by one space, ending in the end id; ``decoded`` is the text
    they stand for. ``model_file`` is read once by the driver and defaults to
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names. A null text counts as empty
    and gives the end id alone. An existing column ``encoded`` is replaced.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("n_ids long, ids string, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = codec(model.value)
        for texts in batches:
            yield from encode_in_steps(known, (text.as_py() for text in texts))
        known.forget()  # an idle worker would hold it

    return documents.withColumn("encoded", encode("text"))
