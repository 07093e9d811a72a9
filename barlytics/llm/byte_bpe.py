"""Byte-level BPE: whole texts to token ids and back.

Merging pairs of bytes by rank has one result for each piece of text, and two
tokens may follow each other in a result only if merging the bytes of the two
gives just these two again.  So a piece is encoded by the one row of tokens in
which each may follow the one before.

A transducer finds that row in one pass.  Its states are sets of rows that the
bytes so far leave open; as soon as all of them begin alike, those tokens go
out, at the latest when the longest token could have ended.  States and steps
are worked out when a text first needs them, and kept.
"""

import base64
import codecs
import functools
import marshal
import os
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.storage import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the vocabulary's texts were cut into pieces before merging."""
MAX_STATES, MAX_PIECES = 250_000, 100_000
"""States and encoded pieces that a worker keeps, in some 200 MB.  It starts
anew when they are full, which costs time but changes no id."""
LONG_PIECE = 64
"""Longer pieces are encoded each time."""
ROWS_AT_ONCE, IDS_AT_ONCE = 500, 1 << 16


class Transducer(dict):
    """The ids of pieces of text, as little-endian 32-bit integers.

    ``ranks`` must be in the order in which training merged the tokens.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.beginnings = {token[:k] for token in ranks for k in range(1, len(token))}
        self.halves, self.edges = functools.cache(self._halves), functools.cache(self._edge)
        self._restart()

    def _restart(self) -> None:
        self.pairs: dict[tuple, bool] = {}
        # A row: its last token, the bytes after it, and its tokens that are not out yet.
        self.rows = [_packed([(None, b"", ())])]
        self.states = {self.rows[0]: 0}
        self.steps: dict[int, int] = {}
        """By state and byte the next state, or its complement if tokens go out."""
        self.out: dict[int, tuple[int, ...]] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self.rows) > MAX_STATES:
            self._restart()
        tokens, state, steps = [], 0, self.steps
        for byte in piece.encode():
            at = state << 8 | byte
            state = steps.get(at)
            if state is None:
                state = steps[at] = self._step(at)
            if state < 0:
                tokens += self.out[at]
                state = ~state
        *_, (_, _, waiting) = marshal.loads(self.rows[state])
        ids = array("i", [*tokens, *waiting]).tobytes()
        if len(piece) <= LONG_PIECE:
            if len(self) > MAX_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def _step(self, at: int) -> int:
        """Take a byte for the first time from a set of open rows.  The row
        that ends with this byte comes last."""
        left, whole, byte = [], (), bytes((at & 255,))
        for last, part, waiting in marshal.loads(self.rows[at >> 8]):
            part += byte
            if part in self.beginnings:
                left.append((last, part, waiting))
            if not whole and (token := self.ranks.get(part)) is not None and (last is None or self._follows(last, token)):
                whole = (*waiting, token)
        left.append((whole[-1], b"", whole))
        certain = len(os.path.commonprefix([waiting for _, _, waiting in left])) if left[0][2] else 0
        key = _packed([(last, part, waiting[certain:]) for last, part, waiting in left])
        state = self.states.setdefault(key, len(self.rows))
        if state == len(self.rows):
            self.rows.append(key)
        if certain:
            self.out[at] = whole[:certain]
        return ~state if certain else state

    def _follows(self, last: int, token: int) -> bool:
        """Whether merging leaves the two tokens apart: at no time does a part
        at the end of the first merge with one at the start of the second."""
        if (known := self.pairs.get((last, token))) is None:
            known = self.pairs[last, token] = not any(
                (joined := self.ranks.get(a + b)) is not None and joined < a_until and joined <= b_until
                for a, a_from, a_until in self.edges(last, 1)
                for b, b_from, b_until in self.edges(token, 0)
                if a_from < b_until and b_from < a_until
            )
        return known

    def _edge(self, token: int, side: int) -> tuple[tuple[bytes, int, float], ...]:
        """The parts that a token has at its start (0) or end (1) while it is
        merged: from which rank on, and until which."""
        parts, until = [], float("inf")
        while len(part := self.bytes_of[token]) > 1:
            parts.append((part, token, until))
            until, token = token, self.halves(token)[side]
        return (*parts, (part, -1, until))

    def _halves(self, token: int) -> tuple[int, int]:
        """The two tokens that were merged into this one."""
        whole = self.bytes_of[token]
        parts = [whole[k : k + 1] for k in range(len(whole))]
        while len(parts) > 2:
            _, k = min((self.ranks.get(a + b, float("inf")), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        left, right = (self.ranks.get(part, token) for part in parts)
        if max(left if len(parts[0]) > 1 else -1, right if len(parts[1]) > 1 else -1) >= token:
            raise ValueError(f"token {token} is not merged from tokens of lower ranks")
        return left, right


def _packed(rows: list[tuple]) -> bytes:
    """Rows in a quarter of the memory; equal ones give equal bytes."""
    return marshal.dumps(rows, 2)


def read_ranks(path: str) -> str:
    """The text of a rank file (base64 token and rank on each line), read where
    the job starts, so that executors need no such file."""
    return Path(path).read_text()


def ranks_of(definition: str) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, definition.splitlines()))}


@functools.lru_cache(maxsize=2)
def transducer(definition: str) -> Transducer:
    """The worker's own transducer for a vocabulary."""
    return Transducer(ranks_of(definition))


def encoded(docs: DataFrame, definition: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """doc_id and ids of every row's whole text, without special tokens.

    A null or empty text has no ids.  Repeated rows are encoded alike; columns
    besides doc_id and text are ignored.
    """
    # The vocabulary's white space is that of Unicode, without the four separators U+001C to U+001F.
    splitter = pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, split = transducer(definition), regex.compile(splitter).findall
        for batch in slices(batches, "text", 1 << 20):
            ids = [b"".join(map(machine.__getitem__, split(text or ""))) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            flat = np.frombuffer(b"".join(ids), np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids array<int>")


def texts_of(ids: Iterable[np.ndarray], token_bytes: dict[int, bytes]) -> Iterator[str]:
    """The text of a stream of ids, as far as each arrival completes it.

    A character may be spread over tokens: the decoder keeps its first bytes
    until the others arrive.  Bytes that are no text, and ids that the
    vocabulary lacks, become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for arrived in ids:
        yield decoder.decode(b"".join([token_bytes.get(i, b"\xff") for i in arrived.tolist()]))
    yield decoder.decode(b"", final=True)


def decoded(tokens: DataFrame, definition: str) -> DataFrame:
    """doc_id, ids and text of rows of doc_id and ids; null ids are none."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = {rank: token for token, rank in ranks_of(definition).items()}
        for batch in (whole.slice(k, ROWS_AT_ONCE) for whole in batches for k in range(0, whole.num_rows, ROWS_AT_ONCE)):
            texts = []
            for ids in batch.column("ids"):
                held = ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else np.empty(0, np.int32)
                arriving = (held[k : k + IDS_AT_ONCE] for k in range(0, len(held), IDS_AT_ONCE))
                texts.append("".join(texts_of(arriving, token_bytes)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all ``documents``, decode the ids, and return digests of both."""
    definition = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    rows = decoded(encoded(spark.read.parquet(f"{sf_dir}/documents.parquet"), definition), definition)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
