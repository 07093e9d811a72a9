"""Token files, packing, token counts, shards and benchmark overlap against
plain versions of the same work."""

import hashlib
import os
import random
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barlytics.llm import decontamination, packing, sharding, simple8b, token_counts, token_files
from tests.llm.texts import prose

TEXTS = [None, "", " \n", "Hello, WORLD!!", "x|y %%% don't 12.5 <|endoftext|> é Ünï", "word " * 3_000, "same text", "same text"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)
    rows = list(enumerate(TEXTS + [" ".join(prose(rng, rng.randint(1, 400))) for _ in range(40)]))
    return spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, length string")


def plain_ids(tokenizer_path, docs, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, end_id] for r in docs.collect()}


def crc(ids):
    return zlib.crc32(array("I", ids).tobytes())


def test_simple8b_round_trip():
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.integers(0, 1 << int(b), 50, np.uint64) for b in rng.integers(1, 64, 40)] + [np.zeros(200, np.uint64), np.full(3, 2**64 - 1, np.uint64)])
    ends = np.sort(np.append(rng.integers(0, len(values), 30), len(values)))
    words, word_end = simple8b.encode(values, ends)
    assert (simple8b.decode(words) == values).all()
    for first, last, a, b in zip(np.append(0, ends), ends, np.append(0, word_end), word_end):
        assert (simple8b.decode(words[a:b]) == values[first:last]).all()


def test_token_files_round_trip(spark, docs, tokenizer_path, scratch_dir):
    token_files.write_token_files(docs, tokenizer_path, f"{scratch_dir}/ids", end_id=1, text_bytes_per_part=20_000)
    got = token_files.read_token_files(spark, f"{scratch_dir}/ids").orderBy("doc_id").collect()
    want, start = [], 0
    for doc_id, ids in sorted(plain_ids(tokenizer_path, docs, 1).items()):
        want.append((doc_id, start, len(ids), crc(ids)))
        start += len(ids)
    assert [tuple(r) for r in got] == want


def test_packing_keeps_every_piece(docs, tokenizer_path):
    pieces = packing.token_pieces(docs, tokenizer_path, end_id=0, capacity=256)
    got = packing.pack(pieces, 256).collect()
    ids = plain_ids(tokenizer_path, docs, 0)
    want = {(d, p // 256, p, len(i[p : p + 256]), crc(i[p : p + 256])) for d, i in ids.items() for p in range(0, len(i), 256)}
    assert {tuple(r)[:5] for r in got} == want and len(got) == len(want)
    filled = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256
    assert len(filled) <= 1.05 * sum(map(len, ids.values())) / 256 + 1


def test_token_counts_are_of_the_best_pieces():
    vocabulary = (("▁", -3.0), ("a", -2.0), ("b", -2.5), ("ab", -3.0), ("▁a", -2.2), ("aba", -5.5), ("▁ab", -6.0))
    counts = token_counts.PieceCounts(vocabulary)

    def best(word):
        found = [(0.0, 0)] + [None] * len(word)
        for end in range(1, len(word) + 1):
            options = [(found[end - len(p)][0] + s, found[end - len(p)][1] + 1) for p, s in vocabulary if word[:end].endswith(p) and found[end - len(p)]]
            found[end] = max(options, key=lambda o: o[0])
        return found[-1]

    rng = random.Random(3)
    words = ["".join(rng.choice("ab") for _ in range(rng.randint(1, 12))) for _ in range(100)]
    assert counts.count(pa.array([*words, "", None, "xyz"])).tolist()[-3:] == [0, 0, 2]
    for word in words:
        assert counts.solve("▁" + word) == best("▁" + word)[1]


def test_unknown_characters_count_by_their_bytes():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts.PieceCounts(token_counts.ranked_vocabulary(path))
    texts = ["\n\n\n", "\U00012000\U00012001"]
    assert counts.count(pa.array(texts)).tolist() == [len(SentencePieceProcessor(model_file=path).encode(t)) for t in texts] == [4, 9]


def test_a_stored_map_places_later_records(spark):
    row = "doc_id long, text string"
    sizes = sharding.slot_sizes(sharding.slotted(spark.createDataFrame([(i, "first") for i in range(50)], row), 256), 256)
    slot_map = sharding.balanced_map(sizes, 4).cache()
    later = sharding.slotted(spark.createDataFrame([(i, "later") for i in range(50, 2_050)], row), 256)
    placed = sharding.sharded(later, sharding.slot_sizes(later, 256), slot_map).groupBy("shard").count().collect()
    assert slot_map.count() == 256 and sum(r["count"] for r in placed) == 2_000
    assert len(placed) == 4 and max(r["count"] for r in placed) < 1.5 * min(r["count"] for r in placed)


def test_shards_are_near_equal_and_maps_are_edited(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, rng.choice([None, "é" * rng.randint(0, 300)]), 0) for i in range(4_000)], "doc_id long, text string, shard int")
    rows = sharding.slotted(docs, slots=512).cache()
    sizes = sharding.slot_sizes(rows)
    first = sharding.balanced_map(sizes, 8).cache()
    placed = sharding.sharded(rows, sizes, first).collect()
    by_shard = {}
    for r in placed:
        by_shard.setdefault(r.shard, []).append(r)
    held = [sum(r["size"] for r in shard) for shard in by_shard.values()]
    assert len(placed) == 4_000 and max(held) < 1.02 * min(held)
    assert all(sorted(r.slot for r in shard) == list(range(len(shard))) for shard in by_shard.values())
    grown = dict(sharding.balanced_map(sizes, 9, first).select("virtual_slot", "shard").collect())
    stayed = sum(r["size"] for r in placed if grown[r.virtual_slot] == r.shard)
    assert stayed > 0.85 * sum(held)  # a ninth shard takes a ninth of the bytes


def test_benchmark_overlap_matches_a_plain_search(spark):
    rng = random.Random(7)
    item = lambda n: " ".join(prose(rng, n))
    items = {"a": item(30), "b": item(10), "c": item(4), "d": item(1), "e": "", "f": None, "g": item(12)}
    cut = lambda text, a, b: " ".join(text.split()[a:b])
    texts = [item(50) + " " + cut(items["a"], 5, 25).upper() + "! " + item(20), cut(items["a"], 0, 9), items["b"].replace(" ", ", "), item(9) + " " + items["c"] + " " + items["d"], item(60), None, "", items["g"] + " " + items["g"], items["g"] + " " + items["g"]]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    want = []
    for doc_id, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for name, other in items.items():
            v = words(other)
            size = min(10, len(v))
            windows = {tuple(v[k : k + size]) for k in range(len(v) - size + 1)} if size else set()
            for at in range(len(w) - size + 1):
                if tuple(w[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found.add(name)
        want.append((doc_id, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    assert sorted(map(tuple, decontamination.contamination(docs, benchmark).collect())) == want
    assert not any(r.contaminated for r in decontamination.contamination(docs, benchmark.limit(0)).collect())


def test_rows_of_the_shard_job(spark, small_dir):
    rows = sharding.document_shards(spark, small_dir, 5).collect()
    assert {r.grown_shard for r in rows} == {None} and {r.next_shard for r in rows} == set(range(6))
    assert {r.law for r in rows} == {"bytes"} and len(rows) == len({(r.shard, r.slot) for r in rows})
