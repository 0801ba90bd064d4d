"""The filter audit against a document-by-document replay of all orders."""

from __future__ import annotations

import itertools
import re
from collections import Counter

from lexigraph.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, part string, failed string"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def invented() -> list[tuple]:
    """Documents made up for this test, most of them failing some filters."""
    plain = " ".join(f"word{i}" for i in range(220))
    texts = [plain, plain, plain + " #", "a " * 250, "A " * 250, None, "", "ABC|", "ABC|", plain.upper(), "é " * 10 + plain, "a\x0bb\xa0c", "a\x0bb\xa0c"]
    texts += ["the same text in many documents"] * 40
    return [(100 - i, text, ["x", "y", None, ""][i % 4], "clash", "E") for i, text in enumerate(texts)]


def failed(text: str, first: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search(r"[#$%&*|]", text)), not first]
    return "".join(letter for letter, fail in zip("ABCDE", fails, strict=True) if fail)


def replay(rows: list[tuple], labels: dict) -> Counter:
    counts, seen = Counter(), set()
    for doc, text, source, *_ in sorted(rows, key=lambda r: r[0]):
        fails = failed(text or "", (text or "") not in seen)
        seen.add(text or "")
        for order in map("".join, itertools.permutations("ABCDE")):
            gone = False
            for step, letter in enumerate(order, 1):
                at = (source or "", order, step)
                falls = letter in fails and not gone
                counts[at, "redundant"] += letter in fails and gone
                counts[at, "unique_fails"] += letter == fails
                counts[at, "removed"] += falls
                counts[at, "good_lost"] += falls and labels.get(doc, (0, 0))[0] == 1
                counts[at, "toxic_lost"] += falls and labels.get(doc, (0, 0))[1] == 1
                counts[(source or "", letter), "shapley"] += falls
                gone |= falls
                counts[at, "kept"] += not gone
    return counts


def test_all_orders_match_a_replay(spark):
    rows = invented()
    labels = {100: (1, 0), 99: (0, 1), 95: (1, 1), 90: (None, 1), 60: (1, None), 7: (1, 1)}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(100, 0, 0)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([*rows, (None, "no id", "x", None, None)], SCHEMA).repartition(5)
    expected = replay(rows, labels)
    got = filter_audit.filter_interactions(docs, table).collect()
    assert len(got) == 3 * 120 * 5
    for row in got:
        at = (row["part"], row["filter_order"], row["step"])
        assert {c: row[c] for c in COUNTS} == {c: expected[at, c] for c in COUNTS}, at
        assert row["shapley"] == expected[(at[0], at[1][at[2] - 1]), "shapley"]


def test_no_documents_give_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(spark.createDataFrame([], SCHEMA), labels).isEmpty()


def test_rows_of_one_id_count_once(spark):
    docs = spark.createDataFrame([(1, "a #", "x"), (1, "a b", "y"), (2, "a b", None)], "doc_id long, text string, source string")
    got = {r["doc_id"]: (r["part"], r["failed"]) for r in filter_audit.failed_filters(docs).collect()}
    assert got == {1: ("y", "AD"), 2: ("", "AE")}
