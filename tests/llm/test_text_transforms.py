"""Byte-level BPE and fill-in-the-middle examples against plain versions."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from barlytics.llm import byte_bpe, fill_in_middle
from tests.llm.texts import prose

# Invented texts with every kind of boundary that the two jobs treat specially.
TEXTS = [
    None, "", " ", "\n\n  ", "word", " word", "word ", "a  b\t\tc\r\n", "x" * 700, " " * 700, "don't WE'LL it's 123 4,5!?",
    "é" * 300 + " ü ß end", "日本語のテキスト 한국어", "😀👍🏽 \U0001d54f", "a\x1cb\x1f c\x85d", "holds <M> a marker", "same", "same",
]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    mixed = ["".join(rng.choice("ab éñ\t\n日😀'<P>12.") for _ in range(rng.randint(1, 900))) for _ in range(60)]
    return list(enumerate(TEXTS + mixed + [" ".join(prose(rng, rng.randint(1, 500))) for _ in range(30)] + ["long text " * 40_000]))


@pytest.fixture(scope="module")
def docs(spark, rows):
    clash = [(i, text, "x", 0) for i, text in rows]
    return spark.createDataFrame(clash, "doc_id long, text string, output string, ids int")


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_ids_are_those_of_the_library_and_decode_to_the_text(docs, rows, ranks):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.ranks_of(ranks), special_tokens={})
    got = {r.doc_id: r for r in byte_bpe.decoded(byte_bpe.encoded(docs, ranks), ranks).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        assert got[doc_id].ids == library.encode_ordinary(text or ""), repr(text)[:80]
        assert got[doc_id].text == (text or "")


def test_a_full_table_starts_anew(monkeypatch, ranks):
    machine = byte_bpe.Transducer(byte_bpe.ranks_of(ranks))
    pieces = prose(random.Random(2), 300)
    first = [machine[p] for p in pieces]
    monkeypatch.setattr(byte_bpe, "MAX_STATES", 40)
    monkeypatch.setattr(byte_bpe, "MAX_PIECES", 10)
    small = byte_bpe.Transducer(machine.ranks)
    assert [small[p] for p in pieces] == first and len(small) <= 11


def test_characters_spread_over_tokens_are_decoded_when_complete():
    parts = {k: bytes([b]) for k, b in enumerate("é😀".encode())}
    ids = [np.array([k]) for k in (0, 1, 2, 3, 4, 5, 99, 0)]
    assert list(byte_bpe.texts_of(ids, parts)) == ["", "é", "", "", "", "😀", "�", "", "�"]


def test_empty_tables_and_null_ids(spark, ranks):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encoded(none, ranks).collect() == [] == fill_in_middle.examples(none).collect()
    assert byte_bpe.decoded(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>"), ranks).first().text == ""
    assert fill_in_middle.examples(spark.createDataFrame([(None, "a b")], "doc_id long, text string")).first().n == 2


def plain_example(doc_id, text):
    """Number of units, form, characters of prefix and middle, and output."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_a_plain_version_and_can_be_undone(docs, rows):
    got = {r.doc_id: r for r in fill_in_middle.restored(fill_in_middle.examples(docs)).collect()}
    assert len(got) == len(rows) and {r.form for r in got.values()} == {"plain", "psm", "spm"}
    for doc_id, text in rows:
        r = got[doc_id]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_example(doc_id, text)
        assert r.restored == (text or "")


def test_tree_sums_and_finds():
    rng = np.random.default_rng(3)
    for size in (0, 1, 2, 7, 64, 100):
        counts = rng.integers(0, 4, (size, 2))
        tree, sums = fill_in_middle.Fenwick(counts), np.vstack([np.zeros((1, 2), int), np.cumsum(counts, axis=0)])
        assert (tree.before(np.arange(size + 1)) == sums).all()
        wanted = np.arange(1, sums[-1, 0] + 1)
        row, before = tree.find(wanted)
        assert (row == np.searchsorted(sums[:, 0], wanted) - 1).all() and (before == sums[row]).all()
