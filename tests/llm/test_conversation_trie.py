"""The conversation trie against a plain version in dictionaries. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from quarry.llm.conversation_trie import SpillingQueue, build_trie

TURNS = "conv_id long, turn long, role string, text string, node string"
NO_ONE = hashlib.sha256(b"").hexdigest()


def plain_trie(conversations):
    members, ends = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
        ends.setdefault(tuple(turns), []).append(conv_id)
    rows = {}
    for start in sorted(members, key=len, reverse=True):
        below = [rows[other] for other in rows if len(other) == len(start) + 1 and other[:-1] == start]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", start[-1][1])) if start else 0
        ids = ",".join(map(str, sorted(ends.get(start, []))))
        rows[start] = (min(members[start]), len(start), min(members[start[:-1]]) if start else None, len(members[start]),
                       len(below), sum(r[5] for r in below) or 1,
                       sum(r[6] for r in below) + (len(members[start]) - 1) * words, hashlib.sha256(ids.encode()).hexdigest())
    return sorted(rows.values(), key=repr)


def trie_rows(spark, conversations, **sizes):
    rows = [(c, i, role, text, "old") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, build_trie(spark.createDataFrame(rows, TURNS), ids, **sizes).collect()), key=repr)


def test_trie_of_shared_beginnings(spark):
    draw = random.Random(1)
    turn = lambda: ("user", draw.choice(["a", "b b", "", "c\xa0c  c"]))
    conversations = {c * 7 - 50: [turn() for _ in range(draw.choice([0, 1, 3, 6]))] for c in range(150)}
    conversations |= {1000 + c: [("user", "same thing")] * 12 for c in range(40)}
    conversations[5000] = [("user", f"turn {i}") for i in range(700)]
    want = plain_trie(conversations)
    assert trie_rows(spark, conversations) == want
    # a low upper part, narrow shards and a queue that spills give the same rows
    assert trie_rows(spark, conversations, least_shared=5, upper_nodes=2000, queue_room=3) == want


def test_trie_of_odd_rows(spark):
    rows = [(1, None, "user", "first", ""), (1, 0, None, "second", ""), (2, None, "user", "first", ""), (2, 5, "", "second", ""),
            (3, 1, "user", None, ""), (3, 1, "user", None, ""), (None, 1, "user", "lost", "")]
    turns = spark.createDataFrame(rows, TURNS)
    want = plain_trie({1: [("user", "first"), ("", "second")], 2: [("user", "first"), ("", "second")], 3: [("user", "")] * 2})
    assert sorted(map(tuple, build_trie(turns).collect()), key=repr) == want
    assert build_trie(turns.limit(0)).count() == 0
    lonely = build_trie(turns.limit(0), spark.createDataFrame([(9,)], "conv_id long")).collect()
    assert [tuple(r) for r in lonely] == [(9, 0, None, 1, 0, 1, 0, hashlib.sha256(b"9").hexdigest())] and NO_ONE not in lonely[0]


def test_queue_yields_what_is_due_after_spilling():
    draw, queue, waiting = random.Random(2), SpillingQueue(room=4), []
    for now in range(200):
        for _ in range(draw.randrange(4)):
            item = ((now + draw.randrange(1, 30),), draw.randrange(100))
            queue.push(item)
            waiting.append(item)
        if draw.random() < 0.7:  # what was due at a skipped time is dropped
            assert sorted(queue.take((now,))) == sorted(m for t, m in waiting if t == (now,))
            waiting = [item for item in waiting if item[0] > (now,)]
