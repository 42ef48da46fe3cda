"""E-mail and verse indexes."""

from __future__ import annotations

from quarry.operators import indexes as ix

# Made-up e-mail header lines on a reserved test domain.
MAIL = [
    "Message-ID: <2> From: a@x.test To: b@x.test, c@x.test Subject: hi Cc: d@x.test",
    "Message-ID: <1> From: a@x.test To: b@x.test, b@x.test Bcc: e@x.test Mime-Version: 1.0",
    "From: z@x.test To: y@x.test Subject: no id",
    "Message-ID: <3> From: a@x.test To: Cc: f@x.test Subject: empty to",
]


def mail(spark, lines=MAIL):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_email_index(spark):
    idx = {f"{r.role}:{r.address}": ",".join(r.message_ids)
           for r in ix.email_address_index(ix.email_addresses(mail(spark))).collect()}
    assert idx == {"From:a@x.test": "<1>,<2>,<3>", "To:b@x.test": "<1>,<2>", "To:c@x.test": "<2>",
                   "Bcc:e@x.test": "<1>", "Cc:f@x.test": "<3>"}


def test_email_occurrences(spark):
    rows = [(r.message_id, r.role, r.address) for r in ix.email_addresses(mail(spark, MAIL[1:2])).collect()]
    assert rows == [("<1>", "From", "a@x.test"), ("<1>", "To", "b@x.test"), ("<1>", "To", "b@x.test"),
                    ("<1>", "Bcc", "e@x.test")]


def test_correspondent_pairs(spark):
    lines = MAIL + [MAIL[0]]
    got = {(r.sender, r.recipient): r.messages
           for r in ix.email_correspondent_pairs(ix.email_addresses(mail(spark, lines))).collect()}
    assert got == {("a@x.test", "b@x.test"): 2, ("a@x.test", "c@x.test"): 1, ("a@x.test", "e@x.test"): 1,
                   ("a@x.test", "f@x.test"): 1}


VERSES = ["Alpha:10:1 Light, light!", "Alpha:2:10 light (rain)", "Alpha:2:9 Light", "Beta:1:1 rain; light's",
          "Alpha:x:1 light", "Gamma:1:1 ...", "ALPHA:2:9 light"]


def test_verse_index_orders(spark):
    words = ix.verse_words(spark.createDataFrame([(x,) for x in VERSES], "line string"))
    by_freq = ix.verse_index_by_frequency(words).orderBy("position").collect()
    assert [(r.word, r.n_refs, r.refs) for r in by_freq] == [
        ("light", 4, ["alpha:2:9", "alpha:2:10", "alpha:10:1", "alpha:x:1"]),
        ("rain", 2, ["alpha:2:10", "beta:1:1"]),
        ("light's", 1, ["beta:1:1"])]
    by_word = ix.verse_index_by_word(words).orderBy("position").collect()
    assert [r.word for r in by_word] == ["light", "light's", "rain"]
    assert [r.position for r in by_word] == [1, 2, 3]
