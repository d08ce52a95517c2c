"""Every corpus operator over small tables made up here: exact results where they can be stated, and odd rows."""

import base64
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from tripwire.llm import (
    language_codes, license_scan, line_frequency, mixing, order_minhash, page_difference, recursive_bpe, resync_counts,
    scaled_sketch, url_cascade)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, `key` int"
FOLDER = Path(os.environ["TOKENIZER_DIR"])
RANKS = (FOLDER / "byte_bpe_50k.tiktoken").read_bytes()


def sentence(draw, n):
    return " ".join("".join(draw.choices("abdeilmnorst", k=draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Unrelated texts, copies, an edited copy, and texts that are null, blank, tiny, repetitive or very long."""
    draw = random.Random(5)
    plain = ["\n".join(sentence(draw, 12) for _ in range(8)) for _ in range(12)]
    edited = plain[0].replace(plain[0].split()[40], "changed", 1)
    long = "\n".join(sentence(draw, 30) for _ in range(1500))
    return [*plain, plain[0], edited, plain[3], plain[3], None, "", " \n\t", "word", "one two three", "aa bb " * 60, long,
            "héé 中文 ½ don't\x1c x  y"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en", f"host{k % 2}" if k % 7 else None, 1, "clash", 3) for k, t in enumerate(texts)]
    rows += [(None, texts[1], None, None, None, None, None), rows[5], rows[5]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {k + d for k, w in enumerate(windows) if times[w] > 1 for d in range(8)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_match_brute_force(docs, empty):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in line_frequency.quality_rules(docs).collect():
        assert tuple(row[n] for n in names) == measures(row.text)
        assert row.kept == (not row.base_failed)
    assert line_frequency.quality_rules(empty).count() == 0


def test_shared_lines_go_but_copies_stay(spark):
    draw = random.Random(1)
    menu = ["Home and products and prices", "All rights reserved by us"]
    own = [[sentence(draw, 20) for _ in range(4)] for _ in range(40)]
    chrome = [[*menu, f"only {sentence(draw, 2)}"] for _ in range(40)]
    copied = [sentence(draw, 20) for _ in range(5)]
    rows = [(k, "\n".join(lines), "h") for k, lines in enumerate([*([*menu, *o] for o in own), *chrome, *[copied] * 100])]
    judged = line_frequency.judge_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_left=0.5)
    text = line_frequency.without_lines(judged.text, judged.source, judged.removed_lines)
    for row in judged.select("doc_id", "depleted", text.alias("left")).collect():
        k = row.doc_id
        assert row.depleted == (40 <= k < 80)
        assert row.left == "\n".join(own[k] if k < 40 else chrome[k - 40][2:] if k < 80 else copied)


@pytest.mark.parametrize("shared, own", [(5, 2), (10, 4), (20, 2)])
def test_templates_of_many_lines_go_but_edited_copies_stay(spark, shared, own):
    draw = random.Random(shared)
    template = [sentence(draw, 12) for _ in range(shared)]
    pages = ["\n".join([*template, *(sentence(draw, 12) for _ in range(own))]) for _ in range(200)]
    original = [sentence(draw, 12) for _ in range(20)]
    copies = ["\n".join(line + f" edit{k}" * (n == k % 20) for n, line in enumerate(original)) for k in range(200)]
    table = spark.createDataFrame([(k, t, "h") for k, t in enumerate(pages + copies)], "doc_id long, text string, source string")
    for row in line_frequency.judge_lines(table).collect():
        assert len(row.removed_lines or ()) == (shared if row.doc_id < 200 else 0)


def test_mix_meets_targets_and_repeats_itself(spark, docs, empty):
    draw = random.Random(2)
    rows = [(k, draw.choice(["b", "a", "c", None]), int(draw.expovariate(1 / 300))) for k in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, n long")
    mixed = mixing.mix_sources(table, size=table.n).toPandas()
    for _, own in mixed.groupby("source", dropna=False):
        assert (own.copies * own["size"]).sum() == pytest.approx(own.target.iloc[0], rel=0.01)
    assert mixed.copies.between(0, 2).all() and len(mixed) == 3000
    again = mixing.mix_sources(table.repartition(7), size=table.n).toPandas()
    assert dict(zip(again.doc_id, again.copies)) == dict(zip(mixed.doc_id, mixed.copies))
    assert mixing.mix_sources(docs).count() == docs.count()
    assert mixing.repeated(mixing.mix_sources(empty), empty.columns).count() == 0


def test_target_shares_stop_at_the_limit():
    assert mixing.share_out([10, 100, 100], [3, 1, 2], 300, 2) == [20, pytest.approx(280 / 3), pytest.approx(560 / 3)]
    assert mixing.share_out([10, 10], [1, 1], 100, 2) == [20, 20]


def test_page_text_without_its_surroundings(spark):
    page = lambda own, extra="": (f"<html><head><title>t</title></head><body><div>Home</div><div>Shop &amp; more</div>{extra}"
                                  f"<div><p>{own}</p></div><div>Imprint</div></body></html>")
    article = "<nav>menu</nav><article><h1>A &lt; b</h1><p>x<b>y</b>\n z<p>last<div class='comments'>nice!</div></article><footer>f</footer>"
    rows = [(1, "http://a.org/x/1", page("first text")), (2, "http://a.org/x/2", page("second text", "<script>p('</p>')</script>")),
            (3, "http://b.org/", article), (4, "http://b.org/2", article), (5, None, None), (6, "no url", ""), (7, "http://c.org", "<p>cut &am")]
    found = page_difference.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1))
    assert {r.page_id: r.text for r in found.collect()} == {
        1: "first text", 2: "second text", 3: "A < b\nxy z\nlast", 4: "A < b\nxy z\nlast", 5: "", 6: "", 7: "cut &am"}


@pytest.mark.parametrize("html, text", [
    ("<div class='layout with-sidebar'><p>own</p><div class='sidebar'>side</div></div>", "own"),
    ("<div class='no-sidebar'><article>own</article></div>", "own"),
    ("<div class='page sidebar-left'><div class='menu'>x</div><article>own<div class='comments'><article>nice</article></div></article></div>", "own"),
    ("<div class='sidebar-left'><div><div><article>own</article></div></div><div class='related'><article>teaser</article></div></div>", "own"),
    ("<article>own</article><div class='related'><article>teaser</article></div>", "own"),
    ("<nav><article>menu</article></nav>", "")])
def test_containers_named_after_a_side_part(html, text):
    assert page_difference.main_text(page_difference.text_lines(html), None) == text


@pytest.mark.parametrize("html, text", [
    ("<article><p>one <svg/> two</p><p>three</p></article>", "one two\nthree"),
    ("<article><div class='entry-header'><h1>Title</h1></div><div class='share-of-market'><p>Text</p></div></article>", "Title\nText"),
    ("<article><p class='advert'>Buy</p><p>Text</p><div class='ad-slot-2'>Buy</div><ul><li id=share-buttons>Send<li>Point</ul></article>", "Text\nPoint")])
def test_parts_of_an_article(html, text):
    assert page_difference.main_text(page_difference.text_lines(html), None) == text


def test_common_lines_is_a_longest_common_subsequence():
    draw = random.Random(3)
    for _ in range(200):
        a, b = ([draw.randrange(4) for _ in range(draw.randrange(12))] for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        places = sorted(page_difference.common_lines(a, b))
        rest = iter(b)
        assert len(places) == best[-1, -1] and all(a[k] in rest for k in places)


def test_near_duplicate_classes(docs, empty, texts):
    found = {(r.doc_id, r.class_id) for r in order_minhash.near_duplicates(docs).collect()}
    expected = {k: k for k in range(len(texts))} | {12: 0, 13: 0, 14: 3, 15: 3}
    assert found == {*expected.items(), (None, 1)}
    kept = [r.doc_id for r in order_minhash.one_of_each(docs).collect()]
    assert sorted(kept) == sorted(set(expected.values()))
    assert order_minhash.near_duplicates(empty).count() == 0


def test_near_copies_are_found_among_texts_that_share_a_long_passage(spark):
    """Every fifth text against all others, by comparing their shingles: classes join at least 0.9 of the similar pairs."""
    draw = random.Random(12)
    texts = []
    passage = sentence(draw, 250).split()
    for k in range(500):
        own = sentence(draw, 50).split()
        at = draw.randrange(len(own))
        texts.append(own[:at] + passage + own[at:])
        if k % 3 == 0:
            texts.append([word if draw.random() > 0.02 else "edited" for word in texts[-1]])
    draw.shuffle(texts)
    table = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id long, text string")
    classes = {row.doc_id: row.class_id for row in order_minhash.near_duplicates(table).collect()}
    parts = [{tuple(words[k:k + 5]) for k in range(len(words) - 4)} for words in texts]
    similar = [(a, b) for a in range(0, len(texts), 5) for b in range(len(texts)) if a != b and len(parts[a] & parts[b]) >= 0.8 * len(parts[a] | parts[b])]
    assert len(similar) > 20 and sum(classes[a] == classes[b] for a, b in similar) >= 0.9 * len(similar)


def test_one_document_of_each_class_stays(spark):
    draw = random.Random(3)
    a, b = sentence(draw, 60), sentence(draw, 60)
    rows = [(5, a), (3, a), (3, a), (4, a + " end"), (None, b), (None, b), (7, None), (8, " "), (7, None)]
    table = spark.createDataFrame([(k, text, "clash") for k, text in rows], "doc_id long, text string, node string")
    kept = [(row.doc_id, row.text) for row in order_minhash.one_of_each(table).collect()]
    assert sorted(kept, key=str) == sorted([(3, a), (None, b), (7, None), (7, None), (8, " ")], key=str)


def test_cascade_is_exact_for_every_key(spark):
    universe = spark.range(20_000).selectExpr("cast(id as string) as key")
    levels = url_cascade.build_cascade(universe.where("key % 9 = 0"), universe)
    wrong = universe.where(url_cascade.is_listed(universe.key, levels) != (universe.key % 9 == 0))
    assert len(levels) > 1 and wrong.count() == 0
    assert url_cascade.build_cascade(universe.limit(0), universe) == []


def test_url_rules(spark):
    rules = [url_cascade.Rule("allow", "com", "/"), url_cascade.Rule("block", "a.com", "/en/")]
    urls = ["http://A.com/en/1", "http://x.a.com/en", "http://com", "http://bad.org?u=/", "http://sub.bad.org/", "none", None, "x://b.com/é#?"]
    table = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    blocked = spark.createDataFrame([("bad.org",)], "host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_cascade.judge_urls(table, rules, blocked).collect()}
    assert found == {
        0: ("a.com", "/en/1", "a.com/en/", "block"), 1: ("x.a.com", "/en", "com/", "allow"), 2: ("com", "", None, "allow"),
        3: ("bad.org", "", None, "block"), 4: ("sub.bad.org", "/", None, "block"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("b.com", "/é", "com/", "allow")}


def test_license_statements():
    text = "Some text. Licensed under CC BY-NC 4.0. More.\nReleased under the MIT License.\nA driving licence is needed here.\n"
    assert [f.license for f in license_scan.scan(text)] == ["CC-BY-NC-4.0", "MIT"]
    assert [f.license for f in license_scan.scan("This work is licensed under the GNU General Public License, version 2.")] == ["GPL-2.0"]
    assert license_scan.scan("Licensed under the Apache License, Version 7.0.") == []


MIT_TEXT = """Copyright (c) 2020 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
BSD_TEXT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *   * Redistributions of source code must retain the above copyright notice,
 *     this list of conditions and the following disclaimer.
 *   * Redistributions in binary form must reproduce the above copyright notice,
 *     this list of conditions and the following disclaimer in the documentation
 *     and/or other materials provided with the distribution.
"""
BSD_NAMES = """ *   * Neither the name of Example Inc. nor the names of its contributors may be
 *     used to endorse or promote products derived from this software without
 *     specific prior written permission.
"""
GPL_NOTICE = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version.
"""


@pytest.mark.parametrize("text, names", [
    (MIT_TEXT, ["MIT"]), (BSD_TEXT, ["BSD-2-Clause"]), (BSD_TEXT + BSD_NAMES, ["BSD-3-Clause"]),
    (GPL_NOTICE.format(2), ["GPL-2.0"]), (GPL_NOTICE.format(3), ["GPL-3.0"]), (GPL_NOTICE.format(7), []),
    (GPL_NOTICE.format(3).replace("GNU", "GNU Lesser"), ["LGPL-3.0"]),
    ("Released under the\nMIT License.\nMore text.", ["MIT"]),
    (MIT_TEXT + "Some words.\n" + MIT_TEXT + BSD_TEXT + "Licensed under CC BY 4.0.", ["MIT", "MIT", "BSD-2-Clause", "CC-BY-4.0"]),
    *((text, [name]) for name, text, _ in license_scan.TEXTS)])
def test_wrapped_license_texts(text, names):
    assert [f.license for f in license_scan.scan(f"First line\n{text}\nLast line")] == names


def test_languages_of_held_out_documents(spark, docs, empty, medium):
    table = spark.read.parquet(f"{medium}/documents.parquet")
    model = language_codes.learn_languages(table.where("doc_id % 2 = 0"))
    other = table.where("doc_id % 2 = 1 and lang is not null")
    right = other.where(language_codes.identify(other.text, model)["lang"] == other.lang).count()
    assert right >= 0.98 * other.count()
    found = {r.text: r.found for r in docs.select("text", language_codes.identify(docs.text, model).alias("found")).collect()}
    assert {found[t].lang for t in (None, "", " \n\t")} == {"und"}
    assert not any(len(language_codes.ngram_buckets(text)) for text in ("½", "²", "Ⅷ", "〇", "12_3"))
    nothing = language_codes.learn_languages(empty)
    assert docs.select(language_codes.identify(docs.text, nothing)["lang"]).distinct().collect() == [("und",)]


def test_unlabelled_documents_stay(spark):
    rows = [(1, "Some words", None), (2, "中文", None), (3, "12 + 3", None), (4, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_languages(spark, table, "").collect()} == {1, 2}


def test_wrong_bits_are_corrected():
    codes = language_codes.codewords(6)
    for k, code in enumerate(codes):
        votes = code * 8.0
        votes[:5] *= -1
        assert language_codes.decode(votes, codes)[0] == k
    assert language_codes.decode(np.zeros(codes.shape[1]), codes)[1] < language_codes.AMBIGUOUS_BELOW


def test_sketches_and_edits(docs, empty):
    rows = [(-2 ** 63 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect()]
    rows.sort(key=lambda r: (-r[0], r[1].encode()))
    expected = Counter()
    for (key, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        expected[key, text[:len(text) - half] + after[:half]] += 1
    found = scaled_sketch.sketch_with_edits(docs).collect()
    assert Counter((-2 ** 63 if r.doc_id is None else r.doc_id, r.edited) for r in found) == expected
    assert scaled_sketch.sketch_with_edits(empty).count() == 0


def test_containment_of_a_part_in_a_much_longer_text(spark, texts):
    long = texts[22]
    part = "\n".join(long.split("\n")[:300])
    row = spark.createDataFrame([(long, part)], "a string, b string")
    near = row.select(scaled_sketch.containment(scaled_sketch.sketch(row.a), scaled_sketch.sketch(row.b))).first()[0]
    assert near > 0.99


def test_containment_of_short_texts(spark):
    draw = random.Random(8)
    parts = [sentence(draw, 20) for _ in range(300)]
    table = spark.createDataFrame([(part, f"{sentence(draw, 200)} {part} {sentence(draw, 200)}") for part in parts], "a string, b string")
    near = table.select(scaled_sketch.containment(scaled_sketch.sketch(table.a), scaled_sketch.sketch(table.b)).alias("near"))
    assert near.where("near = 1").count() >= 0.97 * len(parts)


def test_token_ids_and_round_trip(docs, empty):
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, RANKS.splitlines())}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    encoded = docs.select("text", recursive_bpe.encode(docs.text, RANKS).alias("ids"))
    for row in encoded.select("text", "ids", recursive_bpe.decode(encoded.ids, RANKS).alias("bytes")).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.bytes) == (row.text or "").encode()
    for row in docs.select("text", recursive_bpe.round_trip(docs.text, RANKS).alias("coded")).collect():
        assert (row.coded.ids, bytes(row.coded.bytes)) == (library.encode_ordinary(row.text or ""), (row.text or "").encode())
    assert empty.select(recursive_bpe.round_trip(empty.text, RANKS)).collect() == []


def test_token_counts_are_those_of_the_library(docs):
    content = (FOLDER / "byte_bpe_50k.json").read_bytes()
    library = Tokenizer.from_str(content.decode())
    expected = lambda text: len(library.encode(text or "", add_special_tokens=False).ids)
    for row in docs.select("text", resync_counts.count_tokens(docs.text, content).alias("n")).collect():
        assert row.n == expected(row.text)
    small = resync_counts.Counter(content)
    for text in ("a" * 900 + " b" * 300, "<|endoftext|> x" * 40, " " * 500 + "q", "ab\n\n cd " * 90, "中文，測試 " * 50):
        assert small.count(text, chunk=60, overlap=4) == expected(text)


def test_no_text_stops_the_encoders():
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, RANKS.splitlines())}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library, codec = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), recursive_bpe.Codec(RANKS)
    draw = random.Random(9)
    texts = ["".join(draw.choices(letters, k=size)) for letters, size in (
        ("abcdefghijklmnopqrstuvwxyz", 80_000), ("etaoinshr", 40_000), ("é中文½1", 5_000), ("-=#*", 5_000), ("ab's ", 3_000))]
    assert [list(ids) for ids in codec.encode(texts)] == [library.encode_ordinary(text) for text in texts]
    content = (FOLDER / "byte_bpe_50k.json").read_bytes()
    counter, own = resync_counts.Counter(content), Tokenizer.from_str(content.decode())
    for text in ("a" + " " * 1_000_000 + "b", "\n" * 300_000, "x \n\t " * 3 + " " * 5_000 + "\u3000" * 5_000 + "y <|endoftext|>", " " * 4_096 + "\nz"):
        assert counter.count(text) == len(own.encode(text, add_special_tokens=False).ids)
