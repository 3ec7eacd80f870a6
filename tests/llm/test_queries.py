"""The corpus queries over whole tables, against plain versions run one document at a time."""

import hashlib
import os

import pyarrow.parquet as pq
import pytest
from tests.conftest import data_dir
from tests.llm import brute
from tokenizers import Tokenizer

from tidewell.llm import queries
from tidewell.llm.words import folded_words

FOLDERS = ["sf0.01", "odd"]


def rows_of(folder, table):
    return pq.read_table(data_dir(f"{folder}/{table}.parquet")).to_pylist()


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def in_order(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_token_shards(spark, folder):
    encode = tokenizer("word_bpe_49k.json")
    docs = sorted(rows_of(folder, "documents"), key=lambda d: (d["doc_id"] is not None, d["doc_id"] or 0, d["text"] or ""))
    expected, start = [], 0
    for doc in docs:
        ids = brute.encode(encode, doc["text"], 1)
        expected.append((doc["doc_id"], start, len(ids), brute.crc(ids)))
        start += len(ids)
    assert in_order(map(tuple, queries.token_shards(spark, data_dir(folder)).collect())) == in_order(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_secrets(spark, folder):
    expected = [(d["doc_id"], *brute.secrets(d["text"])) for d in rows_of(folder, "documents")]
    found = queries.secrets(spark, data_dir(folder)).drop("spans").collect()
    assert in_order(map(tuple, found)) == in_order(expected)
    assert any(row.n_assign for row in found)


@pytest.mark.parametrize("folder", FOLDERS)
def test_packed_sequences(spark, folder):
    encode, size = tokenizer("byte_bpe_50k.json"), queries.SEQUENCE_TOKENS
    expected, total = [], 0
    for doc in rows_of(folder, "documents"):
        ids, start, piece = brute.encode(encode, doc["text"], 0), 0, 0
        total += len(ids)
        while start < len(ids):
            end = start + ((len(ids) - start) % size or size)
            expected.append((doc["doc_id"], piece, start, end - start, brute.crc(ids[start:end])))
            start, piece = end, piece + 1
    found = queries.packed_sequences(spark, data_dir(folder)).collect()
    assert in_order(tuple(r)[:5] for r in found) == in_order(expected)
    ends = {}
    for row in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= size
    assert len(ends) <= 1.01 * total / size + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_shared_line_removal(spark, folder):
    docs = [(r["doc_id"], r["source"], r["text"]) for r in rows_of(folder, "documents")]
    found = queries.shared_line_removal(spark, data_dir(folder)).select("doc_id", "text").collect()
    assert in_order(map(tuple, found)) == in_order(brute.without_shared_lines(docs, queries.MIN_SITES))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_benchmark_leaks(spark, folder):
    items = [(r["item_id"], folded_words(r["text"])) for r in rows_of(folder, "benchmark")]
    expected = []
    for row in rows_of(folder, "documents"):
        words = folded_words(row["text"])
        fives = set(zip(*(words[k:] for k in range(5)), strict=False))
        for item_id, item in items:
            if not fives.isdisjoint(zip(*(item[k:] for k in range(5)), strict=False)):
                coverage = brute.plain_tiles(words, item, 5) / len(item)
                expected += [(row["doc_id"], item_id, round(coverage, 9))] if coverage >= 0.6 else []
    found = queries.benchmark_leaks(spark, data_dir(folder)).collect()
    assert expected and in_order((r.doc_id, r.item_id, round(r.coverage, 9)) for r in found) == in_order(expected)


def test_short_lines_of_many_sites_go(spark, tmp_path):
    import corpus_pipeline

    menu = "Log in\nHome\n\n版权所有，未经许可不得转载。"
    rows = [(i, f"s{i}", f"{menu}\nown{i}", 0) for i in range(queries.MIN_SITES)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = {i: f"\nown{i}" if i else f"{menu}\nown0" for i in range(queries.MIN_SITES)}
    found = queries.shared_line_removal(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.text for r in found} == expected
    assert {r.doc_id: r.removed_lines for r in found} == {i: 3 if i else 0 for i in expected}
    assert {r.doc_id: r.text for r in corpus_pipeline.remove_boilerplate(spark, docs, "").collect()} == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_verdicts(spark, folder):
    found = queries.page_verdicts(spark, data_dir(folder)).collect()
    expected = []
    for page in rows_of(folder, "pages"):
        host, path = brute.url_parts(page["url"])
        expected.append((page["page_id"], host, path, *brute.url_rule(host, path, queries.URL_RULES)))
    assert in_order((*r[:4], r.verdict if r.rule else None) for r in found) == in_order(expected)
    assert {r.verdict for r in found} == {"allow", "block"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_archived_pages(spark, folder):
    pages, first = rows_of(folder, "pages"), {}
    for page in pages:
        if page["page_id"] is not None:
            key = page["html"] or ""
            first[key] = min(first.get(key, page["page_id"]), page["page_id"])
    expected = []
    for page in pages:
        html = (page["html"] or "").encode()
        least = first.get(page["html"] or "")
        revisit = len(html) >= 100 and page["page_id"] is not None and least < page["page_id"]
        kind = ("revisit", least) if revisit else ("response", None)
        expected.append((page["page_id"], len(html), hashlib.sha256(html).hexdigest(), *kind))
    found = queries.archived_pages(spark, data_dir(folder)).collect()
    assert in_order(tuple(r)[:5] for r in found) == in_order(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_near_duplicate_groups(spark, folder):
    docs = [(d["doc_id"], brute.fingerprint(d["text"])) for d in rows_of(folder, "documents")]
    least = {}
    for doc_id, print_ in docs:
        known = [i for i in (doc_id, least.get(print_)) if i is not None]
        least[print_] = min(known) if known else None
    known = [p for p in least if least[p] is not None]
    links = [(least[p], least[q]) for p in known for q in known if (p ^ q).bit_count() <= 2]
    groups = brute.components(links)
    expected = [(i, f"{p:016x}", groups.get(least[p])) for i, p in docs]
    found = queries.near_duplicate_groups(spark, data_dir(folder)).collect()
    assert in_order(map(tuple, found)) == in_order(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_document_quality(spark, folder):
    found = queries.document_quality(spark, data_dir(folder)).collect()
    expected = []
    for doc in rows_of(folder, "documents"):
        counts = brute.counts(doc["text"])
        expected.append((doc["doc_id"], *counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0]))
    assert in_order(tuple(r)[:7] for r in found) == in_order(expected)
    assert not any(r.kept and r.base_failed for r in found)


def test_quality_agrees_with_labels_of_documents_not_trained_on(spark):
    """Trees fitted to small tables, tried on the larger one's labels."""
    from tidewell.llm.quality import judge_quality, train
    from tidewell.sources.tables import read_table

    small, large = data_dir("sf0.01"), data_dir("sf0.1")
    trees = train(read_table(spark, small, "documents"), read_table(spark, small, "labels"))
    judged = judge_quality(read_table(spark, large, "documents").where("doc_id >= 1000"), trees)
    rows = judged.join(read_table(spark, large, "labels"), "doc_id").where("not base_failed").collect()
    assert len(rows) > 1000
    assert sum(r.kept == bool(r.quality) for r in rows) > 0.97 * len(rows)
