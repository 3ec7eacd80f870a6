"""Corpus operators on small tables made up for the tests, with NULLs, empty and repeated rows,
empty tables and columns whose names the operators use themselves."""

import io
import random
import struct
import tempfile

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tests.llm import brute
from tokenizers import Tokenizer

from tidewell.llm import (
    boilerplate,
    license_scan,
    packing,
    quality,
    secret_ledger,
    simhash,
    tiling,
    tokens,
    url_policy,
    wavelet,
    web_archive,
)
from tidewell.llm.components import connected_components
from tidewell.llm.words import Vocabulary, folded_words

DOCS = "doc_id long, text string"
WORDS = [f"w{i}" for i in range(400)]


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def text_of(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=150, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("abÉéßΣİ'.,!|9 \n\t\r\x1c\xa0　東́ﬁ🙂<>"), max_size=40))
def test_encoder_agrees_with_the_tokenizer(name, text):
    encode = tokens.encoder(tokens.tokenizer_file(name))
    assert encode.encode(text) == encode.whole(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_special_tokens_in_texts(name):
    encode = tokens.encoder(tokens.tokenizer_file(name))
    assert encode.special
    for token in encode.special:
        text = f"a {token} b{token}c <| x"
        plain = Tokenizer.from_file(tokens.tokenizer_file(name)).encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode.encode(text), encode.dtype).tolist() == plain


@pytest.mark.parametrize("size,distinct", [(1, 1), (5, 1), (7, 2), (3000, 300), (200_000, 3), (140_000, 50_000)])
def test_shard_answers_like_a_list(size, distinct):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, distinct, size).astype("u2")
    shard = wavelet.Shard(wavelet.build_shard(7, [3, None], [ids[: size // 2], ids[size // 2 :]]))
    assert shard.order == 7 and shard.doc_ids == [3, None] and shard.doc_ends.tolist() == [size // 2, size]
    assert np.array_equal(shard.tokens(), ids)
    for position in rng.integers(0, size, 20).tolist():
        token = int(ids[position])
        end = int(rng.integers(position, size)) + 1
        places = np.flatnonzero(ids == token)
        assert shard.token(position) == token
        assert shard.count(token, position, end) == np.count_nonzero(ids[position:end] == token)
        n = int(rng.integers(len(places)))
        assert shard.find(token, n) == places[n]
    assert shard.count(60_000) == 0
    with pytest.raises(IndexError):
        shard.find(int(ids[0]), size)


def test_token_counts_without_unpacking(spark):
    file, path = tokens.tokenizer_file("word_bpe_49k.json"), folder() + "/shards"
    docs = spark.createDataFrame([(2, "a b a"), (1, "a"), (None, None), (2, "")], DOCS)
    wavelet.write_token_shards(docs, path, file, end_id=1)
    encode = tokens.encoder(file)
    a = int(np.frombuffer(encode.whole("a"), encode.dtype)[0])
    counts = wavelet.count_tokens(spark, path, [a, 1]).groupBy("token").agg(F.sum("n")).collect()
    assert dict(map(tuple, counts)) == {a: 3, 1: 4}
    rows = wavelet.read_token_shards(spark, path).orderBy("shard", "place").collect()
    assert [(r.doc_id, len(r.ids) // 4) for r in rows] == [(None, 1), (1, 2), (2, 1), (2, 4)]


def test_empty_tables(spark):
    docs, path = spark.createDataFrame([], DOCS), folder()
    file = tokens.tokenizer_file("byte_bpe_50k.json")
    wavelet.write_token_shards(docs, f"{path}/shards", file, end_id=1)
    assert wavelet.read_token_shards(spark, f"{path}/shards").count() == 0
    assert packing.pack_documents(docs, file, 0, packing.Room(8, 8, 64)).count() == 0
    assert simhash.near_duplicates(docs, 3, 2).count() == 0
    assert simhash.one_of_each(docs, 3, 2).count() == 0
    assert boilerplate.remove_shared_lines(docs.withColumn("source", F.lit("s")), 2).count() == 0
    assert license_scan.license_notices(docs).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert tiling.benchmark_leaks(docs, items).count() == 0
    some = spark.createDataFrame([(1, "a b c d e f")], DOCS)
    assert tiling.benchmark_leaks(some, items).count() == 0 and tiling.without_leaks(some, items).count() == 1
    secret_ledger.update_ledger(docs.select(F.col("text").alias("content")), f"{path}/ledger")
    assert secret_ledger.findings(spark.read.parquet(f"{path}/ledger")).count() == 0
    web_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{path}/archive")
    assert web_archive.read_archive(spark, f"{path}/archive").count() == 0
    trees = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.judge_quality(docs, trees).count() == 0 and quality.keep_good(docs, trees).count() == 0
    nothing = spark.createDataFrame([], "a string, b string")
    rules = spark.createDataFrame([], url_policy.RULES)
    assert url_policy.judge_urls(spark.createDataFrame([], "url string"), nothing, rules).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_components(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [(i, i + 1) for i in range(1000, 1060)] + [(5, None), (7, 7), (2000, 2001), (2000, 2001)]
    edges += [(3000, i) for i in range(3001, 3200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = brute.components([e for e in edges if e[1] is not None and e[0] != e[1]])
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected


def test_ledger_scans_only_what_is_new(spark):
    path = folder() + "/ledger"
    first, second = [("a", "token=abcdef1"), ("b", "token=abcdef1"), ("c", None)], [("a", "now password: hunter22"), ("d", "token=abcdef1")]
    assign = secret_ledger.RULES[:1]

    def update(rows, rules):
        secret_ledger.update_ledger(spark.createDataFrame(rows, "path string, content string"), path, rules)
        ledger = spark.read.parquet(path)
        return ledger.count(), sorted(map(tuple, secret_ledger.findings(ledger, rules).select("kind", "start", "end").collect()))

    assert update(first, assign) == (2, [("assign", 0, 13)])
    assert update(first, assign) == (2, [("assign", 0, 13)])
    assert update(first + second, assign) == (3, [("assign", 0, 13), ("assign", 4, 22)])
    newer = (secret_ledger.Rule("assign", 2, "hunter[0-9]+"),)
    assert update(first, newer) == (5, [])
    assert update(first + second, newer) == (6, [("assign", 14, 22)])


def test_many_secrets_in_one_text(spark):
    path, n = folder() + "/ledger", 20_000
    text = "é token=abc123 " * n + "🙂secret: x"
    secret_ledger.update_ledger(spark.createDataFrame([(text,)], "content string"), path)
    found = secret_ledger.findings(spark.read.parquet(path)).orderBy("start").collect()
    assert [(r.kind, r.start, r.end) for r in found] == [("assign", 15 * i + 2, 15 * i + 14) for i in range(n)]


@pytest.mark.parametrize("fit", ["norm", "dot"])
def test_sequences_hold_every_limit(fit):
    rng = np.random.default_rng(1)
    lengths = np.sort(rng.integers(1, 101, 3000))[::-1]
    room = packing.Room(tokens=100, documents=4, attention=6000, fit=fit)
    lengths = lengths[lengths**2 <= room.attention]
    sequences, offsets = packing.best_fit(lengths, room)
    for sequence in np.unique(sequences):
        own = np.flatnonzero(sequences == sequence)
        own = own[np.argsort(offsets[own])]
        assert len(own) <= 4 and lengths[own].sum() <= 100 and (lengths[own] ** 2).sum() <= 6000
        assert offsets[own].tolist() == [0, *np.cumsum(lengths[own])[:-1]]
    with pytest.raises(ValueError):
        packing.best_fit(np.array([101]), room)


def test_shared_lines(spark):
    menu, notice = "home about contact us", "all rights reserved here"
    rows = [(i, f"s{i % 7}", f"{menu}\nown line number {i} of this\n{notice if i % 7 < 3 else 'short'}") for i in range(1, 30)]
    rows += [(None, "s0", menu), (40, None, menu), (41, "s1", None), (42, "s2", ""), (3, "s3", "home about contact us")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    docs = docs.withColumns({"place": F.lit("kept"), "row": F.lit(1), "key": F.lit(2)})
    found = boilerplate.remove_shared_lines(docs, min_sites=4, count="lost").collect()
    expected = []
    for doc_id, source, text in rows:
        lines = text.split("\n") if text is not None else None
        kept = [x for x in lines if x != menu or doc_id == 1] if lines else lines
        expected.append((doc_id, source, kept and "\n".join(kept) if kept else ("" if kept == [] else None), "kept", 1, 2))
    assert sorted((tuple(r)[:6] for r in found), key=repr) == sorted(expected, key=repr)
    assert sum(r.lost for r in found) == 31


def test_address_groups(spark):
    rules = spark.createDataFrame(
        [("bad.org", "/", "block"), ("ok.bad.org", "/", "allow"), ("good.com", "/a/", "allow"), ("com", "/a/b", "block")],
        url_policy.RULES,
    )
    pages = [
        ("http://bad.org/x", '<LINK href="https://mirror.net/x/" rel="canonical">'),
        ("https://MIRROR.net/x#top", None),
        ("http://other.net/y", '<meta http-equiv="refresh" content="0; url=http://mirror.net/x">'),
        ("http://good.com/a/1", '<link rel=canonical href=http://bad.org/x>'),
        ("http://good.com/a/b", ""),
        ("http://ok.bad.org/", ""),
        ("http://free.net", "<link rel='canonical' href='/relative'>"),
        ("no address", ""),
        (None, "<link rel=canonical href=http://bad.org/x>"),
        (None, ""),
    ]
    pages = spark.createDataFrame(pages, "url string, html string")
    found = url_policy.judge_urls(pages, url_policy.page_links(pages), rules).collect()
    assert {r.url: (r.rule, r.verdict) for r in found} == {
        "http://bad.org/x": ("bad.org/", "block"),
        "https://MIRROR.net/x#top": (None, "block"),
        "http://other.net/y": (None, "block"),
        "http://good.com/a/1": ("good.com/a/", "allow"),
        "http://good.com/a/b": ("good.com/a/", "allow"),
        "http://ok.bad.org/": ("ok.bad.org/", "allow"),
        "http://free.net": (None, "allow"),
        "no address": (None, "allow"),
        None: (None, "allow"),
    }
    assert len(found) == 9


def test_relative_targets(spark):
    def canonical(target):
        return f"<link rel='canonical' href='{target}'>"

    page = "http://a.net/en/x?id=1"
    targets = {
        "/es/x": "http://a.net/es/x", "y": "http://a.net/en/y", "../es/./x": "http://a.net/es/x", "../../..": "http://a.net/",
        "//b.net/x": "http://b.net/x", "?id=2": "http://a.net/en/x?id=2", "#top": page, "/go?to=http://c.net/": "http://a.net/go?to=http://c.net/",
        "HTTPS://b.net": "HTTPS://b.net",
    }
    pages = [(page, canonical(target)) for target in targets]
    pages += [(page, "<base href='/fr/'>" + canonical("z")), ("http://d.net", '<meta http-equiv="refresh" content="0; url=z">')]
    pages += [(page, canonical("mailto:x")), ("no address", canonical("/z")), (page, None)]
    links = url_policy.page_links(spark.createDataFrame(pages, "url string, html string"))
    expected = [*((page, b) for b in targets.values()), (page, "http://a.net/fr/z"), ("http://d.net", "http://d.net/z")]
    assert sorted(map(tuple, links.collect())) == sorted(expected)
    rules = spark.createDataFrame([("net", "/es/", "block")], url_policy.RULES)
    pages = spark.createDataFrame([("http://a.net/x", canonical("/es/x"))], "url string, html string")
    assert [r.verdict for r in url_policy.judge_urls(pages, url_policy.page_links(pages), rules).collect()] == ["block"]


def test_notices():
    known = license_scan.Wordings(license_scan.WORDINGS)

    def found(text):
        return [(name, round(coverage, 2), first) for name, coverage, first, _ in known.find(text, 0.8)]

    apache = "Licensed under the Apache License, Version 2.0"
    assert found(f"x y {apache}. The the the") == [("Apache-2.0", 1.0, 2)]
    assert found(f"{apache}\n{apache}") == [("Apache-2.0", 1.0, 0), ("Apache-2.0", 1.0, 8)]
    assert found("licensed, as agreed, under the APACHE license version 2.0") == [("Apache-2.0", 1.0, 0)]
    assert found("reserved rights all") == [] and found(None) == [] and found("") == []
    assert found("version 2 0 license apache the under licensed") == []


@pytest.mark.parametrize(
    "text,names",
    [
        ("Licensed under CC BY 4.0", ["CC-BY-4.0"]),
        ("Licensed under CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
        ("Licensed under CC BY-NC-SA 2.5", ["CC-BY-NC-SA-2.5"]),
        ("This work is licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
        ("This work is licensed under the GNU General Public License (GPL), version 3", ["GPL-3.0"]),
        ("This work is licensed under the GNU Lesser General Public License, version 2.1", ["LGPL-2.1"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", ["CC-BY-SA-4.0"]),
        ("This work is licensed under a Creative Commons Attribution-Share Alike 3.0 Unported License", ["CC-BY-SA-3.0"]),
        ("Licensed under the Apache License, Version 1.1. See part 2.0", ["Apache-1.1"]),
        ("Released under the XYZ License", []),
        ("Released under the MIT License or the Apache License, Version 2.0", ["Apache-2.0", "MIT"]),
    ],
)
def test_notices_of_similar_licences(text, names):
    found = license_scan.Wordings(license_scan.WORDINGS).find(text, 0.8)
    assert sorted(name for name, *_ in found) == names


GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""


@pytest.mark.parametrize(
    "text,name",
    [
        (GNU_HEADER, "GPL-3.0"),
        (GNU_HEADER.replace("General", "Lesser General"), "LGPL-3.0"),
        (GNU_HEADER.replace("General", "Affero General"), "AGPL-3.0"),
        (GNU_HEADER.replace("and/or", " ".join(WORDS) + " and/or"), "GPL-3.0"),
        (MOZILLA_HEADER, "MPL-2.0"),
        (license_scan.WORDINGS["ISC"][1], "ISC"),
        (license_scan.WORDINGS["BSD-3-Clause"][1], "BSD-3-Clause"),
        ("This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish, "
         "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
         "purpose, commercial or non-commercial, and by any means.", "Unlicense"),
        ("To the extent possible under law, A. Writer has waived all copyright and related or neighboring rights to this "
         "work.", "CC0-1.0"),
    ],
)
def test_standard_headers(text, name):
    found = list(license_scan.Wordings(license_scan.WORDINGS).find(f"x {text} y", 0.8))
    assert [name for name, *_ in found] == [name]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 9), max_size=30), st.lists(st.integers(0, 9), max_size=30))
def test_alignment_keeps_the_order(a, b):
    pairs = license_scan.align(np.array(a, int), np.array(b, int))
    assert all(a[i] == b[j] for i, j in pairs)
    assert all(x < y and i < j for (x, i), (y, j) in zip(pairs, pairs[1:], strict=False))


@pytest.mark.parametrize("seed", range(40))
def test_tiles_equal_the_plain_method(seed):
    rng = random.Random(seed)
    item = [rng.choice(WORDS) for _ in range(24)]
    parts = [item[:8], item[8:15], item[15:]]
    rng.shuffle(parts)
    document = [w for part in parts for w in [*part, rng.choice(WORDS)]] * rng.randint(1, 2) + item[2:9]
    items = tiling.Items([(1, " ".join(item)), (2, " ".join(WORDS[:30])), (3, None), (4, "too short")], 3)
    expected = brute.plain_tiles(document, item, 3) / len(item)
    found = {i: coverage for i, coverage, _ in items.leaks(" ".join(document), 0.01)}
    assert found.get(1, 0) == pytest.approx(expected)
    assert not list(items.leaks(None, 0.01)) and not list(items.leaks("", 0.01))


def test_repetitive_texts_share_few_runs():
    """One run for each shift by a period, however many equal places there are."""
    seeds = np.arange(6000) % 6
    runs = tiling.shared_runs(seeds, seeds[:3000])
    assert len(runs) == 1499 and max(runs, key=lambda r: r[2]) in [(6 * k, 0, 3000) for k in range(501)]
    assert sum(n for *_, n in runs) == 6000 * 3000 // 6


def test_leaks_and_clean_documents(spark):
    rng = random.Random(5)
    item = text_of(rng, 40).split()
    moved = " ".join(item[20:] + item[:20]).upper()
    docs = [(1, text_of(rng, 300) + " " + moved + ". " + text_of(rng, 9)), (2, text_of(rng, 500)), (None, moved), (4, None), (1, moved)]
    docs = spark.createDataFrame(docs, DOCS).withColumn("tiles", F.lit(0))
    benchmark = spark.createDataFrame([(9, " ".join(item)), (None, " ".join(item))], "item_id long, text string")
    found = tiling.benchmark_leaks(docs, benchmark)
    assert sorted(((r.doc_id, r.item_id, r.coverage) for r in found.collect()), key=repr) == sorted(
        [(i, j, 1.0) for i in (1, 1, None) for j in (9, None)], key=repr
    )
    assert sorted(r.doc_id for r in tiling.without_leaks(docs, benchmark).collect()) == [2, 4]


def test_bundles_are_seekable(spark):
    path = folder() + "/archive"
    html = "<p>é</p>" * 50
    pages = [(3, "http://a/\r\nX: y", html), (1, "http://b/ c", html), (2, None, "short"), (5, "u", "short"), (None, "n", html), (1, "again", html)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    web_archive.write_archive(pages, path)
    index = web_archive.read_archive(spark, path).collect()
    kinds = sorted(((r.page_id, r.record_type, r.refers_to) for r in index), key=repr)
    full = [(i, "response", None) for i in (1, 1, 2, 5, None)]
    assert kinds == sorted([*full, (3, "revisit", 1)], key=repr)
    for row in index:
        bundle = open(row.bundle.removeprefix("file:"), "rb").read()
        fields, payload = web_archive.read_page(bundle, row.frame, row.offset)
        assert fields["WARC-Record-ID"] == row.record_id and "X" not in fields
        if row.record_type == "response":
            assert len(payload) == row.payload_bytes and payload.decode() in (html, "short")
        whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(bundle), read_across_frames=True).read()
        assert whole.count(b"WARC/1.1\r\n") == struct.unpack_from("<I", bundle, len(bundle) - 9)[0] or len(index) > 1


def test_records_are_found_by_their_identifiers(spark, monkeypatch):
    """Bundles of many small frames; the rows share no identifier, though one id comes twice."""
    path = folder() + "/archive"
    monkeypatch.setattr(web_archive, "FRAME_BYTES", 2000)
    pages = [(i // 2, f"http://a/{i}", f"<p>{i}</p>" * (i % 50)) for i in range(300)]
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), path)
    index = web_archive.read_archive(spark, path).collect()
    assert len({row.record_id for row in index}) == len(pages)
    bundles = {row.bundle: open(row.bundle.removeprefix("file:"), "rb").read() for row in index}
    for row in index:
        assert web_archive.read_by_id(bundles[row.bundle], row.record_id)[0]["WARC-Target-URI"] == row.url
    missing = web_archive.record_id(1000, "")
    assert not any(web_archive.read_by_id(bundle, missing) for bundle in bundles.values())


def test_pages_that_repeat_an_id_keep_their_payloads(spark):
    path = folder() + "/archive"
    first, second, own = "<p>a</p>" * 50, "<p>b</p>" * 50, "<p>c</p>" * 50
    pages = [(1, first), (2, second), (3, first), (3, second), (4, first), (4, own), (4, "short")]
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, html string").withColumn("url", F.lit("u")), path)
    found = [(r.page_id, r.payload_bytes, r.refers_to) for r in web_archive.read_archive(spark, path).collect()]
    expected = [(1, 400, None), (2, 400, None), (3, 400, 1), (3, 400, 2), (4, 400, 1), (4, 400, None), (4, 5, None)]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_short_benchmark_items():
    items = tiling.Items([(1, "One two, three!"), (2, "four"), (3, "")], 5)
    assert list(items.leaks("Zero one two three.", 0.6)) == [(1, 1.0, [(1, 0, 3)])]
    assert list(items.leaks("one two or three", 0.6)) == [] and list(items.leaks(None, 0.6)) == []


def test_one_of_each_group_stays(spark):
    rng = random.Random(2)
    text = text_of(rng, 200)
    rows = [(4, text), (2, text), (9, text.upper()), (7, text_of(rng, 200)), (None, text), (1, None), (3, ""), (7, text_of(rng, 50)), (2, text)]
    docs = spark.createDataFrame(rows, DOCS).withColumns({"component_id": F.lit("x"), "fingerprint": F.lit(0)})
    found = simhash.one_of_each(docs, 3, 2)
    assert found.columns == docs.columns
    assert sorted((r.doc_id for r in found.collect()), key=repr) == sorted([2, 7, 7, None, 1], key=repr)


def test_scores_never_rise_with_constrained_statistics():
    rng = np.random.default_rng(3)
    rows = rng.random((3000, 3))
    good = (rows[:, 0] + 0.4 * np.sin(9 * rows[:, 1]) + 0.2 * rng.random(3000) > 0.7).astype(float)
    trees = quality.fit_trees(rows, good, [0, -1, 1])
    assert ((trees.scores(rows) > 0.5) == good).mean() > 0.8
    for feature, sign in ((1, -1), (2, 1)):
        steps = np.repeat(rng.random((50, 3)), 40, axis=0)
        steps[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        change = np.diff(trees.scores(steps).reshape(50, 40), axis=1)
        assert (sign * change >= -1e-12).all()


def test_folded_words():
    assert folded_words("A-b, É!\tc") == [b"a", b"b", "é".encode(), b"c"]
    assert Vocabulary(["b a", None]).read("a x b").tolist() == [1, -1, 0]


def test_pipeline_stages_keep_the_columns(spark):
    import corpus_pipeline

    from tests.conftest import data_dir

    docs = spark.read.parquet(data_dir("odd/documents.parquet"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir("odd"))
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes, name
        docs = spark.createDataFrame(kept.toArrow())
    assert 0.5 * before < docs.count() < before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir("odd"))
    assert packed.where("piece = 0").count() == docs.count()
