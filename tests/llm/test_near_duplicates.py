"""Near-duplicate classes against comparing every pair of texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from barlytics.llm import near_duplicates as nd
from barlytics.llm.storage import likely_among
from tests.llm.texts import edited, prose


def bag(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").lower())
    size = min(5, len(words))
    return Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1) if size)


def overlap(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def brute_classes(rows):
    bags = {i: bag(t) for i, t in rows}
    root = {i: i for i in bags}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in bags:
        for b in bags:
            if a < b and (overlap(bags[a], bags[b]) >= 0.8 or not (bags[a] or bags[b])):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in bags}


def classes(spark, rows, schema="doc_id long, text string"):
    return {r.doc_id: r.class_id for r in nd.duplicate_classes(spark.createDataFrame(rows, schema)).collect()}


def test_classes_match_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = prose(rng, rng.randint(60, 200))
        texts.append(base)
        texts += [edited(rng, base, rng.choice([0, 1, 2, 3, 8])) for _ in range(rng.randint(0, 5))]
    loop = prose(rng, 6)
    texts += [loop * 30, loop * 28, loop * 15]  # the same shingles, in other numbers
    shared = prose(rng, 80)
    texts += [shared + prose(rng, 80) for _ in range(6)]
    rng.shuffle(texts)
    rows = list(enumerate(" ".join(t) for t in texts))
    rows += [(900, None), (901, ""), (902, " ..."), (903, "one two"), (904, "One, two!"), (905, "one two three")]
    assert classes(spark, rows) == brute_classes(rows)


def test_chain_of_edits_is_one_class(spark):
    rng = random.Random(5)
    chain = [prose(rng, 150)]
    for _ in range(12):
        chain.append(edited(rng, chain[-1], 2))
    rows = [(i, " ".join(t)) for i, t in enumerate(chain)]
    assert set(classes(spark, rows).values()) == {0}
    assert overlap(bag(rows[0][1]), bag(rows[-1][1])) < 0.8


def test_large_bands_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_ROWS", 16)
    rng = random.Random(11)
    base = prose(rng, 120)
    rows = [(i, " ".join(edited(rng, base, rng.randint(1, 6)))) for i in range(90)]
    assert classes(spark, rows) == brute_classes(rows)


def test_odd_tables(spark):
    assert classes(spark, []) == {}
    rows = [(1, "a b c d e f g", "x", 1), (1, "a b c d e f g", "x", 1), (None, "a b c d e f g", "y", 2), (3, "a b c d e f g", None, None)]
    assert classes(spark, rows, "doc_id long, text string, bands string, words int") == {1: 1, 3: 1}


def test_signatures_agree_as_often_as_bags_overlap():
    rng = random.Random(8)
    base = prose(rng, 5)
    left, right = " ".join(base * 40 + prose(rng, 100)), " ".join(base * 70 + prose(rng, 40))
    texts = pa.array([left, right])
    signed = nd.signatures(*nd.shingles(texts), 2, places=6_000)
    expected = overlap(bag(left), bag(right))
    assert abs(np.mean(signed[0] == signed[1]) - expected) < 0.03
    assert nd.overlaps(texts[:1], texts[1:])[0] == expected


def test_rows_that_can_match_are_found_where_they_are(spark, capsys):
    rows = spark.range(-20_000, 20_000).selectExpr("id AS doc_id", "repeat('text ', 50) AS text")
    keys = rows.where("doc_id % 7 = 0").select("doc_id").union(spark.createDataFrame([(None,), (7,), (2**62,)], "doc_id long"))
    found = likely_among(rows, keys, "doc_id")
    ids = {r.doc_id for r in found.select("doc_id").collect()}
    wanted = {i for i in range(-20_000, 20_000) if i % 7 == 0}
    assert wanted <= ids and len(ids) < len(wanted) + 40
    assert found.columns == rows.columns and found.count() == len(ids)
    found.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
