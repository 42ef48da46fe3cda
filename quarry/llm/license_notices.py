"""License notices in texts, found by an exact set-similarity join with license templates.

A template matches a block of a text if the block holds at least a given share of the template's
distinct words. Words are ordered by how many texts have them, rarest first. A matching block must
hold one of the template's few rarest words (its prefix), the text must be long enough, and enough
template words must stand close enough to that prefix word. These filters drop no match.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField, StructType)

from quarry.llm.words import words

# Phrases whose words must stand next to each other, with their labels.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

# Typical wording of notices, with labels of their own; a block of similar wording is enough.
NOTICES = {
    "notice:apache-2.0": "licensed under the apache license version 2 0",
    "notice:bsd": "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met",
    "notice:cc-by-nc": "licensed under cc by nc 4 0",
    "notice:gpl": "this work is licensed under the gnu general public license version 3",
    "notice:mit": "released under the mit license",
    "notice:mit-permission": "permission is hereby granted free of charge to any person obtaining a copy of this "
                             "software and associated documentation files",
    "notice:reserved": "all rights reserved",
}
# Share of a notice's distinct words that a block must hold.
CONTAINMENT = 0.8


@dataclass
class Template:
    """A template's words in order, its prefix of rarest words, and the count of words that must match."""

    label: str
    in_order: list[bytes]
    prefix: frozenset[bytes]
    needed: int
    phrase: bool

    @property
    def block_words(self) -> int:
        """Length of a block: the template's own, and longer by the share that need not match."""
        return len(self.in_order) if self.phrase else int(np.ceil(len(self.in_order) / CONTAINMENT))


def make_templates(text_counts: dict[bytes, int]) -> list[Template]:
    """The phrases and notices with prefixes by the words' counts of texts."""
    out = []
    for group, share in ((PHRASES, 1.0), (NOTICES, CONTAINMENT)):
        for label, wording in group.items():
            in_order = wording.encode().split()
            rarest_first = sorted(set(in_order), key=lambda word: (text_counts.get(word, 0), word))
            needed = int(np.ceil(share * len(rarest_first) - 1e-9))
            prefix = frozenset(rarest_first[:len(rarest_first) - needed + 1])
            out.append(Template(label, in_order, prefix, needed, group is PHRASES))
    return out


def text_counts(documents: DataFrame) -> dict[bytes, int]:
    """In how many texts each template word occurs, over all documents."""
    wanted = frozenset(w for group in (PHRASES, NOTICES) for text in group.values() for w in text.encode().split())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                counts.update(wanted.intersection(words(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()),
                                          pa.array(list(counts.values()), pa.int64())], ["word", "texts"])

    counted = documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word binary, texts long")
    return {bytes(r.word): r.texts for r in counted.groupBy("word").agg(F.sum("texts").alias("texts")).collect()}


def phrase_places(text_words: list[bytes], template: Template, near: list[int]) -> list[int]:
    """Starts of the phrase in the text, each checked around a place of its prefix word."""
    (rarest,), size = template.prefix, len(template.in_order)
    starts = {place - i for place in near if text_words[place] == rarest
              for i, word in enumerate(template.in_order) if word == rarest}
    return sorted(s for s in starts if s >= 0 and text_words[s:s + size] == template.in_order)


def best_containment(text_words: list[bytes], template: Template, near: list[int]) -> float:
    """The largest share of the template's words in one block; 0 if below the needed share."""
    wanted, size, best, done = frozenset(template.in_order), template.block_words, 0, -1
    if len(text_words) < template.needed:
        return 0.0
    for place in near:
        if text_words[place] not in template.prefix:
            continue
        first = max(place - size + 1, done + 1, 0)
        reach = text_words[first:place + size]
        if len(wanted.intersection(reach)) < template.needed:
            continue
        # blocks that start before ``done`` were seen from an earlier prefix word
        for start in range(first, place + 1):
            if text_words[start] in wanted:
                best = max(best, len(wanted.intersection(text_words[start:start + size])))
        done = place
    return best / len(wanted) if best >= template.needed else 0.0


def scan_text(text: bytes | None, templates: list[Template], rare: frozenset[bytes]) -> tuple:
    """Word count, phrase places (count, first, last), phrase labels, all labels and best containment."""
    text_words = words(text)
    if rare.isdisjoint(text_words):
        return len(text_words), 0, None, None, [], [], 0.0
    near = [i for i, word in enumerate(text_words) if word in rare]
    places, phrase_labels, labels, score = [], [], [], 0.0
    for template in templates:
        if template.phrase:
            found = phrase_places(text_words, template, near)
            places += found
            share = float(bool(found))
            phrase_labels += [template.label] * bool(found)
        else:
            share = best_containment(text_words, template, near)
        labels += [template.label] * (share > 0)
        score = max(score, share)
    return (len(text_words), len(places), min(places, default=None), max(places, default=None),
            sorted(phrase_labels), sorted(labels), score)


FOUND = StructType([
    StructField("n_words", LongType()), StructField("n_phrases", LongType()), StructField("first_word", LongType()),
    StructField("last_word", LongType()), StructField("phrase_labels", ArrayType(StringType())),
    StructField("labels", ArrayType(StringType())), StructField("score", DoubleType())])


def find_license_notices(documents: DataFrame) -> DataFrame:
    """``documents`` with the struct ``license``, from each whole text.

    It holds ``n_words``, the number of places of the phrases with ``first_word`` and
    ``last_word`` (smallest and largest start, null without any), the labels of the phrases, all
    labels, and ``score``, the best share of a template's words held by one block of the text (0
    without a match). A null text counts as empty. An existing column ``license`` is replaced.
    """
    templates = make_templates(text_counts(documents))
    rare = frozenset().union(*(t.prefix for t in templates))

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scan_text(text, templates, rare) for text in texts], columns=FOUND.names)
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return documents.withColumn("license", scan(F.col("text").cast("binary")))
