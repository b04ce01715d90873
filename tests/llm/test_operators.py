"""The training-data operators against brute force, round trips and held-out rows.

All texts, pages and identifiers are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainledger.llm import (
    bpe, inner_products, jobs, labelled_pages, language, licences, near_duplicates, neighbours, packing, pages, private_data)

ODD = [None, "", " \n ", "word", "a" * 9000, "<|endoftext|> x <|startoftext|>y", "é" * 50 + " 中文 \x1c|", "!?" * 2000, "it's WE'LL  \n\n go"]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def mixed_texts(count=150, seed=1):
    r = random.Random(seed)
    letters = "abcdeéßΣσ \n\t'!.,-_0123中😀́"
    return ["".join(r.choice(letters) for _ in range(r.randrange(300))) for _ in range(count)]


def test_tree_concatenation_equals_encoding_in_one_call():
    tree = bpe.TreeEncoder(bpe.word_vocabulary(), leaf=32)
    for text in [t or "" for t in ODD] + mixed_texts():
        ids = tree.tokenizer.encode(text, add_special_tokens=False).ids
        runs = [r for r in tree.text(text) if r[0]]
        assert " ".join(r[1] for r in runs) == " ".join(map(str, ids))
        assert " ".join(r[2] for r in runs) == tree.tokenizer.decode(ids, skip_special_tokens=False)


def test_searches_compare_vectors_of_each_length_in_blocks(spark, monkeypatch):
    r = np.random.default_rng(9)
    known = {k: np.round(r.normal(size=4 if k % 7 else 3) * 64) / 64 for k in range(150)}
    table = spark.createDataFrame([(k, x.tolist()) for k, x in known.items()], "vec_id long, embedding array<double>")
    for module in (neighbours, inner_products):
        monkeypatch.setattr(module, "BLOCK", 20)  # several blocks of vectors and of queries
    near, products = ({(x.query_id, x.rank): (x.vec_id, x.score) for x in module.search(table, 5, 3).collect()} for module in (neighbours, inner_products))
    hits = 0
    for q in range(0, 150, 5):
        others = [k for k in known if k != q and len(known[k]) == len(known[q])]
        best = sorted((-int((known[k] * 64) @ (known[q] * 64)), k) for k in others)[:3]
        assert [products[q, n + 1] for n in range(3)] == [(k, -score) for score, k in best]
        nearest = sorted((np.linalg.norm(known[k] - known[q]), k) for k in others)[:3]
        hits += len({k for _, k in nearest} & {near[q, n + 1][0] for n in range(3)})
    assert hits >= 0.9 * 90


def test_packing_places_every_token_once(spark):
    texts = ODD + mixed_texts(60)
    rows = packing.pack(documents(spark, texts), packing.byte_vocabulary(), 64).collect()
    encoder = packing.encoder(packing.byte_vocabulary())
    lengths = {}
    for r in rows:
        lengths.setdefault(r.doc_id, []).append((r.start, r.length))
    for doc_id, text in enumerate(texts):
        assert sum(n for _, n in lengths[doc_id]) == len(encoder.tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 64 + 1


@pytest.mark.parametrize("text, found", [
    ("mail jo.doe at example dot com now", "jo.doe at example dot com"), ("jane [at] mail (dot) example [dot] org", "jane [at] mail (dot) example [dot] org"),
    ("call plus one five five five one two three four five six seven", "plus one five five five one two three four five six seven"),
    ("to jo.doe (at) example.com", "jo.doe (at) example.com"), ("to jo [at] example.com", "jo [at] example.com"),
    ("to jo < AT > example.com", "jo < AT > example.com"), ("to jo\t@\nexample.com", "jo\t@\nexample.com"), ("to jo@example·com", "jo@example·com"),
    ("to jo@example( . )com", "jo@example( . )com"), ("call plus four 9 1 5 5 5 0 1 2 3 4 now", "plus four 9 1 5 5 5 0 1 2 3 4"),
    ("call plus five five five five five five five five five five now", "plus five five five five five five five five five five"),
    ("jоhn@exаmple.com", "jоhn@exаmple.com"), ("at 10[.]0[.]0[.]1 ok", "10[.]0[.]0[.]1"), ("look at the dot com boom", None)])
def test_disguised_identifiers_map_back_to_the_source(text, found):
    spans = private_data.disguised_spans(text, private_data.plain_spans(text))
    assert [text[a:b] for a, _, b in spans] == ([found] if found else [])


def test_no_text_that_rewriting_changes_is_passed_over():
    r = random.Random(4)
    parts = ["at", "AT", "@", "dot", ".", "[", "]", "(", ")", " ", " ", "\n", "plus", "one", "oh", "ſix", "fİve", "7", "0", "-", "·", "٣", "о", "x", "é"]
    for _ in range(40_000):
        text = "".join(r.choice(parts) for _ in range(r.randrange(3, 12)))
        assert private_data.rewrite(text)[0] == text or private_data._may_be_disguised(text), text


def test_private_data_of_odd_texts(spark):
    rows = {r.doc_id: r for r in private_data.find(documents(spark, [*ODD, "x@y.org 1.2.3.4; 4111 1111 1111 1111; +1 (555) 010-9999"])).collect()}
    assert rows[0].spans == "" and rows[len(ODD)].spans == "email:0:7,ip:8:15,card:17:36,phone:38:55"
    assert private_data.masked("to x@y.org") == "to [EMAIL]" and private_data.masked(None) is None


@pytest.fixture(scope="module")
def page_weights():
    return pages.fit(labelled_pages.labelled_pages())


def test_main_texts_of_held_out_pages(page_weights):
    weights = page_weights
    right, held_out = 0, labelled_pages.labelled_pages(80, seed=99)
    for page in held_out:
        tree, blocks = pages.parse(page), {}
        for k, block, text in tree.pieces:
            if labelled_pages.MARK in tree.names[k].split():
                blocks.setdefault(block, []).append(text)
        truth = " ".join(t for b in blocks.values() if (t := " ".join("".join(b).split())))
        right += pages.main_texts([page.replace(labelled_pages.MARK, "")], weights) == [truth]
    assert right >= 72
    assert pages.main_texts(["", "<p", "<script>x"], weights) == ["", "", ""]
    assert all("</head>" in page for page in held_out)
    assert pages.main_texts([p.replace("</head>", "") for p in held_out], weights) == pages.main_texts(held_out, weights)


RIVER = "The river rose again on Monday, and the town closed both of its bridges."
MARKET = "Nobody was hurt, but the market moved to the square near the old station for a week."
MENU = '<nav><a href="/">Home</a> <a href="/news">News</a></nav>'


@pytest.mark.parametrize("page, text", [
    (f"{MENU}<article><p>{RIVER}</p></article>", RIVER), (f"{MENU}<main><p>{RIVER}</p><p>{MARKET}</p></main><footer>&copy; Us</footer>", f"{RIVER} {MARKET}"),
    (f"{MENU}<div><p>{RIVER}</p><p>{MARKET}</p></div>", f"{RIVER} {MARKET}"), (f"<p>{RIVER}<p>{MARKET}", f"{RIVER} {MARKET}"),
    (f"<div id=page><div>{MENU}</div><div><h2>Flood</h2><p>{RIVER}</p><p>{MARKET}</p></div></div>", f"Flood {RIVER} {MARKET}"),
    (f"<header><h1>The Example</h1></header><article><header><h1>Flood</h1></header><p>{RIVER}</p></article><aside><p>More</p></aside>", f"Flood {RIVER}"),
    (f"<table><tr><td><a href=/a>Home</a></td><td><p>{RIVER}</p><p>{MARKET}</p></td></tr></table>", f"{RIVER} {MARKET}"),
    (f"{MENU}<section><h3>Flood</h3><p>{RIVER}</p><blockquote><p>{MARKET}</p></blockquote></section>", f"Flood {RIVER} {MARKET}"),
    (f"<div class=content><h1>Flood</h1><p>{RIVER}</p><div class=ad>Buy</div><p>{MARKET}</p></div><div class=comments><p>So true.</p></div>", f"Flood {RIVER} {MARKET}"),
    (f"{MENU}{RIVER}<br>{MARKET}", f"{RIVER} {MARKET}"), (f"{MENU}<div><div><div><p>{RIVER}</p></div></div></div><form><label>Search</label></form>", RIVER),
    (f"<main><article><h1>Flood</h1><ul><li>{RIVER}</li><li>{MARKET}</li></ul></article></main><footer><p>Contact</p></footer>", f"Flood {RIVER} {MARKET}")])
def test_articles_in_layouts_written_by_hand(page_weights, page, text):
    assert pages.main_texts([f"<html><head><title>T</title></head><body>{page}</body></html>"], page_weights) == [text]


def test_elements_left_open_cost_no_search():
    assert len(pages.parse("<b>" * 30_000 + "x" + "</u>" * 30_000).tags) == 30_001


@pytest.mark.parametrize("page, shown", [
    ("<head><title>T</title><body><article>Text</article>", "Text"), ("<head><title>T</title><meta name=a><p>Text", "Text"),
    ("<head><title>T</title> Text", "Text"), ("<head><script>x</script><noscript><img>no</noscript><style>y</style></head><body>Text", "Text")])
def test_a_head_ends_where_the_body_begins(page, shown):
    assert "".join(text for _, _, text in pages.parse(page).pieces).strip() == shown


def test_near_copies_share_a_class_and_others_do_not(spark):
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(6))
    base = [word() for _ in range(200)]
    near = [[word() if k in (20 + n, 120) else w for k, w in enumerate(base)] for n in range(4)]
    texts = [" ".join(base), " ".join(base).upper() + "!", *map(" ".join, near), " ".join(base[:100] + [word() for _ in range(100)]), *ODD, None, ""]
    rows = {x.doc_id: x.class_id for x in near_duplicates.classes(documents(spark, texts)).collect()}
    assert [rows[k] for k in range(7)] == [0] * 6 + [6]
    assert rows[7] == rows[8] == rows[len(texts) - 1] == 7 and rows[10] == 10


def test_every_two_texts_of_a_bucket_are_compared(spark, monkeypatch):
    r = random.Random(6)
    texts = [[str(r.random()) for _ in range(100)] for _ in range(30)]
    texts += [t[:50] + ["other"] + t[51:] for t in texts[20:]]  # near copies of the last ten
    shingled = near_duplicates._shingled(documents(spark, [" ".join(t) for t in texts]))
    posted = shingled.selectExpr("1L as bucket", "doc_id")
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)  # several blocks
    parts, links = near_duplicates._linked(posted, shingled)
    assert {x.doc_id: x.component for x in parts.collect()} == {k: k if k < 30 else k - 10 for k in range(40)}
    assert links.count() == 10


def test_classes_of_repeated_rows_and_of_an_empty_table(spark):
    base = [str(n * 7919) for n in range(60)]
    near = " ".join(base[:30] + ["other"] + base[31:])
    table = spark.createDataFrame([(1, " ".join(base)), (1, " ".join(base)), (2, near), (2, near), (2, "a different text"), (None, near), (3, None)],
                                  "doc_id long, text string").selectExpr("*", "text as same", "'x' as component")
    rows = sorted((x.doc_id or 0, x.class_id, x.links) for x in near_duplicates.classes(table).collect())
    assert len(rows) == 7 and rows[0] == (0, 1, 1) and rows[1:3] == [(1, 1, 1)] * 2 and rows[-1] == (3, 3, 0)
    assert rows[3:5] == [(2, 1, 1)] * 2
    assert near_duplicates.classes(table.limit(0)).count() == 0


def test_marks_never_differ_more_than_the_shingles():
    r = np.random.default_rng(7)
    for size in (1, 50, 3000):
        a = r.choice(1 << 31, size, replace=False).astype(np.uint32)
        b = np.concatenate([a[size // 5:], r.choice(1 << 31, size // 6, replace=False).astype(np.uint32)])
        bits = sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(near_duplicates.marks(a), near_duplicates.marks(b)))
        assert bits <= len(np.setxor1d(a, b))


def vector_rows(spark):
    r = np.random.default_rng(2)
    rows = [(k, x.tolist()) for k, x in enumerate(r.normal(size=(600, 8)))]
    rows += [(k, rows[0][1]) for k in range(600, 640)]  # copies
    rows += [(700, None), (720, [0.0] * 8), (740, [float("nan")] * 8), (760, [1.0] * 7 + [None])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>"), {k: np.array(v) for k, v in rows[:640]}


def test_vector_searches_against_brute_force(spark):
    table, known = vector_rows(spark)
    ids, data = np.array(list(known)), np.stack(list(known.values()))
    hits = total = 0
    near = neighbours.search(table, 20, 5).toPandas()
    for query in ids[ids % 20 == 0]:
        far = np.sqrt(((data - known[query]) ** 2).sum(1))
        far[ids == query] = np.inf
        hits += len(set(near[near.query_id == query].vec_id) & set(ids[np.lexsort((ids, far))[:5]]))
        total += 5
    assert hits >= 0.9 * total
    table = table.filter("vec_id != 720")
    best = inner_products.search(table, 20, 5).toPandas()
    whole = np.floor(64 * data)
    for query in ids[ids % 20 == 0]:
        score = whole @ np.floor(64 * known[query])
        score[ids == query] = -np.inf
        order = np.lexsort((ids, -score))[:5]
        rows = best[best.query_id == query].sort_values("rank")
        assert rows.vec_id.tolist() == ids[order].tolist() and rows.score.tolist() == score[order].tolist()
    empty = table.limit(0)
    assert neighbours.search(empty, 20).count() == inner_products.search(empty, 20).count() == 0


def test_language_follows_text_and_declaration(spark):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de")] * 5, "text string, language string")
    rows = spark.createDataFrame([(1, "the dog and the cat", None, None), (2, "die katze und der hund", "de", "https://a.example/de/x"),
                                  (3, None, None, None), (4, "123 !!", None, "")], "id long, text string, declared string, address string")
    found = {r.id: r.text_language for r in language.identify(rows, language.fit(known)).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_rare_languages_are_learnt_from_large_tables(spark):
    rows = spark.range(200_000).selectExpr(
        "id as doc_id", "if(id in (7, 70007), 'η γάτα και ο σκύλος', 'the cat and the dog') as text", "if(id in (7, 70007), 'el', 'en') as lang")
    assert jobs.language_model(rows)[0] == ["el", "en", language.UNKNOWN]


def test_notices_of_known_and_other_licences(spark):
    wrapped = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, subject to the following conditions:"""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    affero = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
              "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    notices = {
        "Intro.\nLicensed under the Apache License, Version 2.0.": ("Apache-2.0", True), wrapped: ("MIT", True),
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": ("BSD", True),
        "This work is licensed under the GNU General Public License, version 3.": ("GPL-3.0", True), isc: ("unknown", False), affero: ("unknown", False),
        "Licensed under the Eclipse Public License 2.0.": ("unknown", False), "Licensed under the Cambrian License 4.": ("unknown", False),
        "Distributed under the Boost Software License, Version 1.0.": ("unknown", False)}
    prose = ["She lost her driving license.", "The weather was fine and the library was open to the public all day.", None, ""] + [
        f"The {a} {b} went home. It was late." for a in ("old", "young", "tired") for b in ("man", "dog", "king", "cook")]
    table = documents(spark, [*notices, *prose]).withColumn("family", F.lit("x"))  # a column of the result's name
    found = {r.doc_id: (r.family, r.confirmed) for r in licences.scan(table).collect()}
    assert found == dict(enumerate(notices.values()))
    assert licences.scan(table.limit(0)).count() == 0


def test_toxicity_on_held_out_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = jobs.toxicity_scores(spark, base).filter("held_out").join(jobs.table(spark, base, "labels"), "doc_id")
    found = {(r.toxic, r.predicted): r["count"] for r in scores.groupBy("toxic", "predicted").count().collect()}
    assert found[1, 1] >= 0.9 * (found[1, 1] + found.get((1, 0), 0))
    assert found.get((0, 1), 0) <= 0.01 * found[0, 0]
