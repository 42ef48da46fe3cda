"""Text operators against plain Python versions. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import sys
import time

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from quarry.llm import license_notices, near_duplicates, private_data, quality, sentencepiece_codec, source_mix, toxicity
from quarry.llm.html_text import extract_main_text, main_text

DOCUMENT = "doc_id long, text string, source string, score string"
ODD_TEXTS = [None, "", " \n\t", "!!!", "a", "é 日本 \U0001F600", "x" * 50_000, "word " * 20_000]


def odd_documents(spark):
    """Odd texts, repeated rows, null ids and sources, and a column whose name an operator also uses."""
    rows = [(i if i % 5 else None, t, "s" if i % 3 else None, "old") for i, t in enumerate(ODD_TEXTS + ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[:2], DOCUMENT)


def test_main_text_keeps_the_article_only():
    page = """<body><nav>Home, Shop</nav><header>Site</header><div class="cookie-notice">We use, cookies</div>
    <article><h1>Title</h1><p>One, two<br>three &amp; four<b>!<p>Next  line</article>
    <aside>More, links</aside><div id="comments"><p>Nice, post</p></div><form>Mail</form><footer>End</footer>"""
    assert main_text(page) == "Title\nOne, two three & four!\nNext line"
    assert main_text(None) == main_text("") == main_text("<script>x</script>") == ""
    assert main_text("<div>" * 5000 + "deep, text") == "deep, text"
    assert main_text("<![if x]>a <a hre") .startswith("a")


def test_main_text_inside_elements_with_misleading_names():
    article = "<p>One, two, three and more</p><p>Four, five, six and more</p>"
    text = "One, two, three and more\nFour, five, six and more"
    for name in ("layout has-sidebar", "content no-sidebar", "page social"):
        assert main_text(f'<div class="{name}"><div>{article}</div><div class="sidebar">Ads, more</div></div>') == text
        assert main_text(f'<div class="{name}"><main>{article}</main></div><div id="comments"><p>Nice, post</p></div>') == text
    assert main_text(f'<article><header class="entry-header"><h1>Title</h1></header>{article}</article>') == "Title\n" + text
    assert main_text(f'{article}<p>Last, line<span class="share">Share</span></p>') == text + "\nLast, line"
    comments = '<article class="comment"><p>Nice, post</p></article>' * 3
    assert main_text(f'<article>{article}</article><div id="comments">{comments}</div>') == text


def test_main_text_keeps_short_parts_of_an_article():
    long = "".join(f"<p>Sentence {i}, with more, and more words, to fill a line of the story.</p>" for i in range(9))
    lines = [f"Sentence {i}, with more, and more words, to fill a line of the story." for i in range(9)]
    page = f"<article><section>{long}</section><section><p>The end.</p></section></article><div><p><a>More</a></p></div>"
    assert main_text(page) == "\n".join([*lines, "The end."])
    assert main_text(f"<p>First.</p><div>{long}</div><p>Last.</p><footer>Site</footer>") == "\n".join(["First.", *lines, "Last."])


def test_main_text_ignores_end_tags_without_a_start():
    begun = time.perf_counter()
    assert main_text("<div><p>a, b" + "<i><div>" * 5000 + "</section>" * 50_000 + "c") == "a, b\nc"
    assert time.perf_counter() - begun < 5


def test_main_text_of_a_table(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>", "old"), (2, None, None)], "page_id long, html string, text string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == {1: "a", 2: ""}


def test_group_names_do_not_raise_toxicity(spark):
    draw = random.Random(1)
    filler = [f"w{i}" for i in range(50)]
    rows = []
    for i in range(600):
        bad = i % 2
        text = draw.sample(filler, 12) + ["idiot"] * bad + ["muslims"] * (draw.random() < (0.8 if bad else 0.1))
        rows.append((" ".join(text).encode(), float(bad)))
    sample = spark.createDataFrame(rows, "text binary, label double")
    free, held = (toxicity.fit_toxicity(sample, swap_penalty=p) for p in (0.0, 100.0))
    texts = spark.createDataFrame([("w1 w2 muslims",), ("w1 w2 idiot",), (None,)], "text string")
    scores = lambda model: [r[0] for r in texts.select(toxicity.toxicity_score(F.col("text"), model)).collect()]
    assert scores(held)[0] < scores(free)[0]
    assert scores(held)[0] < 0.5 < scores(held)[1]


def test_quality_orders_held_out_texts(spark):
    draw = random.Random(2)
    good = lambda: " ".join(draw.choice("the old house stood near a river and its garden".split()) for _ in range(60)) + "."
    bad = lambda: " ".join(draw.choice(["BUY!!", "NOW!!", "$$$", "WIN!!"]) for _ in range(60))
    docs = spark.createDataFrame([(i, good() if i % 3 else bad()) for i in range(300)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    scored = quality.score_quality(docs, labels, F.col("doc_id") < 200).where("doc_id >= 200").collect()
    assert all(r.predicted == (r.doc_id % 3 > 0) == (r.score >= 0.7) for r in scored)


def test_quality_learns_from_every_pair_of_documents(spark):
    draw = np.random.default_rng(5)
    width = len(quality.text_shape(b""))
    good = np.arange(600) % 4 > 0
    shapes = draw.normal(size=(600, width)) + 0.4 * good[:, None]
    rows = spark.createDataFrame([(shape.tolist(), float(label)) for shape, label in zip(shapes, good)], "shape array<double>, label double")
    weights, cut = quality.fit_quality(rows)
    pairs = ((shapes[good][:, None] - shapes[~good]) / shapes.std(axis=0)).reshape(-1, width)
    scaled = weights * shapes.std(axis=0)
    slope = -pairs.T @ (1 / (1 + np.exp(pairs @ scaled))) / len(pairs) + quality.RIDGE * scaled
    assert np.abs(slope).max() < 0.004
    scores = shapes @ weights
    errors = lambda at: (scores[good] < at).mean() + (scores[~good] >= at).mean()
    assert errors(cut) < min(errors(at) for at in scores) + 0.01


def test_classifiers_take_odd_rows_and_missing_labels(spark):
    docs = odd_documents(spark)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for scored in (quality.score_quality(docs, none, F.lit(True)), toxicity.score_toxicity(docs, none, F.lit(True))):
        rows = scored.collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def is_valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    doubled = [sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(digits))]
    return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in match.split(".")),
            "card": 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]


def test_private_data_matches_plain_expressions(spark):
    texts = ODD_TEXTS + ["a@b.co_x@y.z.. 1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004", "é4539 1488 0343 6467 +1 (212) 555-0199 ..",
                         "\U0001F600 x@y a@b.c, +49 30 1234567- 4539148803436467", "1" * 5000 + " a." * 3000 + "@"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.known for r in private_data.find_private_data(docs).select(
        "doc_id", private_data.span_list(F.col("known")).alias("known")).collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), rank, m.end(), kind) for rank, (kind, form) in enumerate(PLAIN.items())
                       for m in re.finditer(form, text or "") if is_valid(kind, m.group()))
        assert got[i] == ",".join(f"{kind}:{start}:{stop}" for start, _, stop, kind in spans)


def test_contexts_lead_to_unknown_identifiers(spark):
    card = "4539148803436467"
    known = [f"paid with {card[:-2]}{a}{b} today" for a in range(10) for b in range(10)]
    docs = spark.createDataFrame(list(enumerate([k for k in known if is_valid("card", k.split()[2])]
                                                + ["paid with 4539148803436468 today", "part no 4539148803436468 here"])),
                                 "doc_id long, text string")
    texts = [r.text for r in private_data.redact_private_data(docs).orderBy("doc_id").collect()]
    assert texts[0] == "paid with [card] today"
    assert texts[-2:] == ["paid with [identifier] today", "part no 4539148803436468 here"]


def test_contexts_lead_to_identifiers_of_other_forms(spark):
    """The numbers are made up for the test."""
    found = ["call (212) 555-0199 today", "call 4539 1488 0343 6468 today", "call K12345678 today", "call 123456 1.2.3.4"]
    docs = spark.createDataFrame(list(enumerate([f"call +1 (212) 555-01{i} today" for i in range(10, 40)]
                                                + found + ["part (212) 555-0199 here"])), "doc_id long, text string")
    texts = [r.text for r in private_data.redact_private_data(docs).orderBy("doc_id").collect()]
    assert texts[30:] == ["call [identifier] today"] * 3 + ["call [identifier] [ip]", "part (212) 555-0199 here"]


def test_discovered_identifiers_lead_to_further_contexts(spark):
    """The numbers are made up for the test. Badge numbers have no known form; some are also called."""
    called = [f"call +1 (212) 555-01{i} today" for i in range(10, 70)] + [f"call K{i}77 today" for i in range(10, 16)]
    badges = [f"badge K{i}77 shown" for i in range(10, 16)] + ["badge K9044 shown", "part K9044 here"]
    docs = spark.createDataFrame(list(enumerate(called + badges)), "doc_id long, text string")
    texts = [r.text for r in private_data.redact_private_data(docs).orderBy("doc_id").collect()]
    assert texts[60:] == ["call [identifier] today"] * 6 + ["badge [identifier] shown"] * 7 + ["part K9044 here"]


def test_rows_keep_columns_of_any_name(spark):
    """Columns named like those that the operators use inside; the address is made up."""
    names = ["key", "spans", "row", "known", "_id", "_copies", "copies", "place_read", "_row", "_node", "_place", "size"]
    docs = spark.createDataFrame([(i, f"write to a{i}@b.co", "s") for i in range(4)], "doc_id long, text string, source string")
    docs = docs.select("*", *(F.lit(f"own {name}").alias(name) for name in names))
    for changed in (private_data.redact_private_data, source_mix.repeat_by_mix, near_duplicates.keep_one_of_each_class):
        rows = changed(docs)
        assert rows.columns == docs.columns and rows.count() == 4
        assert all(r[name] == f"own {name}" for r in rows.collect() for name in names)


def test_operators_take_tables_without_rows(spark):
    docs = odd_documents(spark).limit(0)
    for changed in (private_data.redact_private_data, private_data.find_private_data, source_mix.repeat_by_mix,
                    near_duplicates.keep_one_of_each_class, near_duplicates.group_near_duplicates,
                    license_notices.find_license_notices):
        assert changed(docs).count() == 0


def shingle_set(text):
    w = text.split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}


def classes_of_all_pairs(texts):
    parent, sets = list(range(len(texts))), [*map(shingle_set, texts)]
    find = lambda x: x if parent[x] == x else find(parent[x])
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if len(x & y) >= 0.8 * len(x | y):
                parent[max(find(i), find(j))] = min(find(i), find(j))
    return [find(i) for i in range(len(texts))]


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(3)
    texts = []
    for size in (6, 30, 200, 400):
        base = [f"{draw.choice('abcdefg')}{draw.randrange(400)}" for _ in range(size)]
        texts += [" ".join(base)] * 3
        for edits in (1, 1, 2, 30):
            copy = list(base)
            for place in draw.sample(range(size), min(edits, size // 2)):
                copy[place] = "new"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.copies) for r in near_duplicates.group_near_duplicates(docs).collect()}
    want = classes_of_all_pairs(texts)
    assert got == {i: (c, want.count(c)) for i, c in enumerate(want)}


def test_near_duplicates_inside_a_group_of_similar_texts(spark):
    """Texts from one template are too different to be copies, but some pairs among them are."""
    draw = random.Random(6)
    template = [f"w{i}" for i in range(200)]

    def edited(text, edits):
        copy, places = list(text), draw.sample(range(0, 200, 5), edits)
        for place in places:
            copy[place] = f"n{draw.randrange(10 ** 9)}"
        return copy

    texts = [edited(template, 4) for _ in range(600)]
    texts += [edited(pair, 2) for pair in [edited(template, 2) for _ in range(30)] for _ in range(2)]
    texts = [" ".join(text) for text in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == dict(enumerate(classes_of_all_pairs(texts)))


def test_near_duplicates_of_odd_rows(spark):
    docs = odd_documents(spark)
    assert near_duplicates.group_near_duplicates(docs).count() == docs.count()
    kept = near_duplicates.keep_one_of_each_class(docs)
    assert kept.columns == docs.columns and kept.count() == len({t or "" for t in ODD_TEXTS})


def test_license_notices_match_plain_search(spark):
    texts = ODD_TEXTS + ["GNU General Public\nLicense, gnu general public license", "mit license" * 3, "Apache  License CC-BY",
                         "Licensed under the Apache License, Version 2.0.", "the license of gnu is general and public"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.license for r in license_notices.find_license_notices(docs).collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(p, label) for label, phrase in license_notices.PHRASES.items() for p in range(len(w))
                  if w[p:p + len(phrase.split())] == phrase.split()]
        row = got[i]
        assert (row.n_words, row.n_phrases) == (len(w), len(places))
        assert row.first_word == min((p for p, _ in places), default=None)
        assert row.phrase_labels == sorted({label for _, label in places})
    assert "notice:apache-2.0" in got[len(ODD_TEXTS) + 3].labels and got[len(texts) - 1].labels == []


def test_budgets_are_filled_exactly():
    draw = np.random.default_rng(4)
    lengths, counts = np.unique(draw.integers(1, 4000, 3000), return_counts=True)
    total = int((lengths * counts).sum())
    for budget in (0, lengths[0] - 1, lengths[0], total // 3, total // 2, total):
        taken = source_mix.fit_budget(lengths, counts, int(budget))
        assert (taken <= counts).all() and (taken >= 0).all()
        assert (lengths * taken).sum() == (budget if budget >= lengths[0] else 0)


def test_short_and_long_documents_are_taken_at_the_same_rate():
    lengths = np.unique(np.random.default_rng(5).lognormal(5.6, 1, 900).astype(int) + 1)
    counts = np.ones(len(lengths), np.int64)
    total, half = int(lengths.sum()), len(lengths) // 2
    taken = np.mean([source_mix.fit_budget(lengths, counts, total * 2 // 5, seed) for seed in range(40)], axis=0)
    assert abs(taken[:half].mean() - 0.4) < 0.08 and abs(taken[half:].mean() - 0.4) < 0.08


def test_mix_of_sources(spark):
    rows = [(i, "w " * (i % 40), ["a", "b", "c", None][i % 7 % 4]) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mix_sources(docs).collect()
    assert sorted(map(tuple, mixed)) == sorted(map(tuple, source_mix.mix_sources(docs.repartition(5)).collect()))
    by_source = {}
    for r in mixed:
        by_source.setdefault((r.source, r.target, r.source_size), []).append(r.size * r.copies)
        assert r.copies <= 3
    assert sum(t for _, t, _ in by_source) == pytest.approx(sum(s for _, _, s in by_source))
    assert all(abs(sum(taken) - target) <= 1 and target <= 3 * size for (_, target, size), taken in by_source.items())
    assert source_mix.mix_sources(odd_documents(spark)).count() == odd_documents(spark).count()
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def test_rows_of_repeated_ids_are_mixed_one_by_one(spark):
    rows = [(i % 5, "w " * (1 + i % 9), "a" if i < 300 else "b") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = {r.source: r.target for r in source_mix.mix_sources(docs).select("source", "target").distinct().collect()}
    taken = source_mix.repeat_by_mix(docs).groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n"))
    assert {r.source: r.n for r in taken.collect()} == pytest.approx(targets, abs=1)


def test_ids_match_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model), sentencepiece_codec.codec(model)
    draw = random.Random(5)
    marks = " ▁ab\n\t.the!1é日<s>\x00ँ\xa0  hello world's²."
    texts = [t for t in ODD_TEXTS if t is not None]
    texts += ["".join(draw.choice(marks) for _ in range(draw.randrange(60))) for _ in range(2000)]
    for text in texts:
        ids = library.encode(text, add_eos=True)
        assert codec.round_trip(text) == (len(ids), " ".join(map(str, ids)), library.decode(ids))


def test_encoding_takes_bounded_memory(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    monkeypatch.setattr(sentencepiece_codec, "REMEMBERED_BYTES", 200_000)
    monkeypatch.setattr(sentencepiece_codec, "REMEMBERED_PAIRS", 100)
    monkeypatch.setattr(sentencepiece_codec, "CHARACTERS_AT_ONCE", 5_000)
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model), sentencepiece_codec.PrefixTableCodec(model)
    draw = random.Random(6)
    texts = [None, *[" ".join("".join(draw.choices("etaoinsh", k=9)) for _ in range(20)) for _ in range(300)]]
    found = []
    for rows in sentencepiece_codec.encode_in_steps(codec, texts):
        assert len(rows) <= 30 and len(codec.pairs) <= 100
        kept = [*codec.known.items(), *codec.known.older.items()]
        assert sum(sys.getsizeof(x) for part, encoded in kept for x in (part, *encoded)) <= 200_000
        found += rows.to_pylist()
    assert [r["ids"] for r in found] == [" ".join(map(str, library.encode(t or "", add_eos=True))) for t in texts]
