"""Corpus operators against brute-force versions on small tables with odd rows:
null, empty and long texts, copies, rows without id, extra columns, no rows at all."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexigraph.llm import decontamination, fingerprints, jaccard_join, license_scan, line_dedup, packing, sharding, substring_dedup, suffix_dedup, toxicity
from lexigraph.llm.repeats import repeats

SCHEMA = "doc_id long, text string, kept string, n_words long, lang string"


def make_texts() -> list[tuple]:
    """Invented documents made up for these tests, with every odd case."""
    draw = random.Random(5)
    prose = lambda n: " ".join(draw.choice("ab éo ux tri Lom sa ne ko wi".split()) + str(draw.randrange(400)) for _ in range(n))
    passage, long = prose(70), prose(3000)
    texts = [None, "", " \t\n", "one", "one two", "x" * 5000, long, long + " end", passage, passage, prose(30) + " " + passage + " " + prose(20), prose(12) + "\n" + passage[40:] + "\nlast"]
    near = passage.split()
    texts += [" ".join([*near[:60], "changed", *near[61:]]), "\n".join(["first", "", "second line", "third"] * 2), "a\nfirst\n\nsecond line \nthird", "ab" * 200]
    texts += ["It is Under the MIT License. Apache License, version 2! CC BY-NC", "under the mit\x00license CC-BY-NC cc by nc"]
    return [(i * 3 + 1, t, "clash", 7, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([*rows, (None, "row without an id", None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r[0]: r for r in df.collect()}


def removed_units(rows, units, length):
    """Units covered by a window that also starts in a smaller document."""
    first, out = {}, {}
    for doc, text in sorted((r[0], r[1]) for r in rows):
        own, gone = units(text or ""), set()
        keys = [tuple(own[i : i + length]) for i in range(len(own) - length + 1)]
        for i, key in enumerate(keys):
            if first.setdefault(key, doc) < doc:
                gone |= set(range(i, i + length))
        out[doc] = (own, gone)
    return out


def test_repeated_passages_go(docs, rows, empty):
    got = by_id(substring_dedup.remove_repeated_passages(docs))
    spaced = lambda t: [w for w in re.split(r"[\x20\x09-\x0D]+", t) if w]
    for doc, (words, gone) in removed_units(rows, spaced, 50).items():
        assert got[doc][1:] == (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    assert got[None].n_removed == 0 and got[None].kept == "row without an id"
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_a_run_of_all_documents_fills_no_task(spark):
    """Every document starts with the same run; its repeats are dealt over many tasks."""
    docs = spark.range(6400).selectExpr("id as doc_id", "'text' as text").repartition(64)

    def runs(data, offsets, lists):
        n = len(offsets) - 1
        return np.full(n, 1 << 60, np.uint64), np.zeros(n, np.uint32), np.arange(n), np.zeros(n, np.int64), np.ones(n, bool)

    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = repeats(docs, runs, 6, later_only=True, exact=True)
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset(setting)
    assert sum(sizes) == 6399
    assert max(sizes) < 2.5 * 6399 / 8


def test_repeated_strings_go(docs, rows, empty):
    got = by_id(suffix_dedup.remove_repeated_strings(docs))
    for doc, (data, gone) in removed_units(rows, str.encode, 50).items():
        spans = sum(i - 1 not in gone for i in gone)
        assert got[doc][1:4] == (len(data), len(gone), spans)
        assert bytes(got[doc].kept) == bytes(b for i, b in enumerate(data) if i not in gone)
    assert suffix_dedup.remove_repeated_strings(empty).count() == 0


def test_repeated_lines_go(docs, rows, empty):
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    seen = set()
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        bare, gone = [x.strip(" \t\r") for x in lines], set()
        windows = [(i, n) for n in (1, 2, 3) for i in range(len(lines) - n + 1) if n == 3 or len(" ".join(lines[i : i + n]).split()) >= 50]
        keys = [(range(i, i + n), tuple(bare[i : i + n])) for i, n in windows]
        keys += [(range(len(lines)), ("whole text", bare))] if len(lines) < 3 else []
        for places, key in [(p, str(k)) for p, k in keys if any(bare[i] for i in p)]:
            gone |= set(places) if key in seen else set()
            seen.add(key)
        assert got[doc].n_removed == len(gone)
        assert got[doc].text == (text if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone))
        assert got[doc].kept == "clash"
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_long_lines_and_short_copies_go(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    half, rest = passage[: passage.index(" word30")], passage[passage.index("word30") :]
    texts = ["start\n" + passage, passage + "\nother end", f"{half}\n{rest}\nx\ny", f"a\n{half}\n{rest}", "short note", "short note", "short note\nand more", f"new\n{half}"]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == dict(enumerate(texts)) | {1: "other end", 3: "a", 5: ""}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_copies_are_grouped(docs, rows, empty, words, percent):
    sets = {}
    for doc, text, *_ in rows:
        own = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").replace("L", "l")) if w]
        sets[doc] = {tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()
    group = {d: d for d in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {d: new if g == old else g for d, g in group.items()}
    got = by_id(jaccard_join.near_copies(docs, words, percent))
    assert {d: tuple(got[d][1:]) for d in sets} == {d: (len(sets[d]), group[d]) for d in sets}
    assert got[None].component_id is None
    if words == 3:
        assert jaccard_join.near_copies(empty, words, percent).count() == 0


def test_benchmark_windows_are_found(spark, docs, rows, empty):
    passage = rows[8][1]
    items = spark.createDataFrame([("b", passage), ("short", "one Two"), ("none", None), ("blank", "..."), (None, "x" * 5000), ("far", "nobody wrote this")], "item_id string, text string")
    got = by_id(decontamination.find_items(docs, items))
    assert got[rows[8][0]].item_ids == ["b"] and len(got[rows[8][0]].hit_words) == got[rows[8][0]].n_words == 70
    assert got[rows[4][0]].item_ids == ["short"] and got[rows[4][0]].hit_words == [0, 1]
    assert got[rows[5][0]].item_ids == [] and got[rows[5][0]].hit_words == [0]
    assert got[rows[0][0]].n_words == 0 and got[rows[6][0]].hit_words == []
    left = {r.doc_id for r in decontamination.without_items(docs, items).collect()}
    assert rows[8][0] not in left and {rows[0][0], rows[6][0], None} <= left
    assert decontamination.find_items(empty, items).count() == 0
    assert decontamination.without_items(docs, items.limit(0)).count() == len(rows) + 1


def test_licences_are_found(docs, rows, empty):
    got = by_id(license_scan.find_licenses(docs))
    both = got[rows[16][0]]
    assert (both.n_base, both.first_word, both.last_word, both.base_labels) == (3, 2, 10, "apache-2,cc-by-nc,mit")
    assert got[rows[17][0]].n_base == 3 and got[rows[17][0]].last_word == 7
    assert got[rows[0][0]].n_words == 0 and got[rows[0][0]].score == 0 and len(got) == len(rows) + 1
    assert license_scan.find_licenses(empty).count() == 0


def test_a_changed_notice_is_still_found(spark):
    notice = "This program is free software: you can now redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"
    assert license_scan.find_licenses(spark.createDataFrame([(1, notice)], "doc_id long, text string")).first().labels == "gpl"


def test_related_licences_are_told_apart(spark):
    commons = "This work is licensed under a Creative Commons Attribution{} License"
    gnu = "This work is licensed under the GNU {}General Public License, version {}"
    notices = {
        commons.format(" 4.0 International"): "cc-by",
        commons.format(" 3.0 Unported"): "cc-by",
        commons.format("-ShareAlike 4.0 International"): "cc-by-sa",
        commons.format("-NonCommercial 4.0 International"): "cc-by-nc",
        commons.format("-NoDerivatives 4.0 International"): "cc-by-nd",
        commons.format("-NonCommercial-ShareAlike 4.0 International"): "cc-by-nc-sa",
        commons.format("-NonCommercial-NoDerivs 3.0 Unported"): "cc-by-nc-nd",
        commons.format("-Non-Commercial-Share Alike 3.0 Unported"): "cc-by-nc-sa",
        commons.format("-Non-Commercial-No Derivatives 4.0 International"): "cc-by-nc-nd",
        gnu.format("", 3): "gpl-3",
        gnu.format("", 2): "gpl-2",
        gnu.format("Lesser ", 3): "lgpl-3",
        gnu.format("Affero ", 3): "agpl-3",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License": "apache-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    }
    got = license_scan.find_licenses(spark.createDataFrame([(n, f"Some words before. {n}. And more words after it.") for n in notices], "doc_id string, text string"))
    assert {r.doc_id: r.labels for r in got.collect()} == notices


def test_shards_are_even(docs, rows, empty, tmp_path):
    got = sharding.shard_by_size(docs, str(tmp_path / "map"), shards=3).collect()
    assert len(got) == len(rows) + 1
    for shard in range(3):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert {r.doc_id: r.text_crc32 for r in got}[4 * 3 + 1] == zlib.crc32(b"one two")
    sizes = np.random.default_rng(1).integers(1, 1000, 4096).astype(float)
    loads = np.bincount(sharding.rebalanced(np.arange(4096) % 24, sizes, 24), sizes)
    assert loads.max() - loads.min() <= loads.mean() * 1e-3
    assert sharding.shard_by_size(empty, str(tmp_path / "none")).count() == 0


def test_sequences_are_packed_without_gaps(docs, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    placed = packing.pack(packing.token_pieces(docs, path, length=256), capacity=256).collect()
    for doc, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in placed if r.doc_id == doc), key=lambda r: r.piece)
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))] and sum(r.length for r in own) == len(ids)
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    for _, group in itertools.groupby(sorted(placed, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= 256
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


def test_no_sequence_is_opened_while_one_has_room():
    sequence, _ = packing.sum_of_squares(np.array([4, 9, 5]), 10)
    assert sequence[0] == sequence[2] and len(set(sequence)) == 2


def test_fingerprints_estimate_similarity(docs, rows, empty):
    got = by_id(fingerprints.fingerprint_edits(docs))
    assert set(got) == {r[0] for r in rows}
    assert got[rows[8][0]].fingerprint == got[rows[9][0]].fingerprint and got[rows[8][0]].near_next == 1
    assert got[rows[6][0]].near_next > 0.9 and 0.3 < got[rows[6][0]].near_edited < 0.9
    assert got[rows[0][0]].n_chars == 0 and got[rows[0][0]].near_next == 1
    assert fingerprints.fingerprint_edits(empty).count() == 0


def test_toxic_words_are_tagged(spark, docs, empty):
    draw = random.Random(3)
    bad = ["grubbly", "snorfed"]  # stand-ins for insults, made up for this test
    word = lambda: "w" + str(draw.randrange(500))
    texts = [(i, " ".join([*(word() for _ in range(30)), *([draw.choice(bad)] if i % 4 == 0 else []), *(word() for _ in range(30))]), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    tagger = toxicity.train(table.drop("toxic"), table.where("doc_id < 400").select("doc_id", "toxic"))
    scored = toxicity.score(table, tagger).where("doc_id >= 400").collect()
    assert all((r.toxicity >= toxicity.THRESHOLD) == (r.toxic == 1) for r in scored)
    assert all(r.text[s.start : s.end] in bad for r in scored for s in r.toxic_spans)
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score(docs, tagger).collect())
    assert toxicity.score(empty, toxicity.train(empty, table.limit(0).select("doc_id", F.col("toxic")))).count() == 0
