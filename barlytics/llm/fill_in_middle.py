"""Fill-in-the-middle examples: a text is cut twice, and its middle moves last.

Cuts fall between units, a word with the white space before it, and are chosen
by a hash of the document's id.  Texts are laid out in blocks of fixed length.
A Fenwick tree over the blocks holds how many units end and how many characters
begin in each, so that the block of any cut is found in a few steps down the
tree, and the cut itself by a look into that block alone.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.hashed_words import WHITE_SPACE, Texts, joined
from barlytics.llm.storage import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 256


class Fenwick:
    """Sums over runs of rows of ``counts``, in a tree of partial sums."""

    def __init__(self, counts: np.ndarray):
        size = 1 << max(0, len(counts) - 1).bit_length()
        self.sums = np.zeros((size + 1, counts.shape[1]), np.int64)
        self.sums[1 : len(counts) + 1] = counts
        self.steps = [1 << k for k in range(size.bit_length() - 1)]
        for step in self.steps:
            self.sums[2 * step :: 2 * step] += self.sums[step :: 2 * step][: len(self.sums[2 * step :: 2 * step])]

    def before(self, rows: np.ndarray) -> np.ndarray:
        """The sum of all rows before each of ``rows``."""
        total = np.zeros((len(rows), self.sums.shape[1]), np.int64)
        while rows.any():
            total += self.sums[rows]
            rows = rows & (rows - 1)
        return total

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row where the running sum of the first column reaches each of
        ``wanted``, and the sum of all rows before that one."""
        row, total = np.zeros(len(wanted), np.int64), np.zeros((len(wanted), self.sums.shape[1]), np.int64)
        for step in reversed(self.steps):
            below = total[:, 0] + self.sums[row + step, 0] < wanted
            total[below] += self.sums[row[below] + step]
            row[below] += step
        return row, total


class Units:
    """The units of many texts."""

    def __init__(self, texts: Texts):
        self.starts, ends = texts.bounds[:-1], texts.bounds[1:]
        space = np.zeros(256, bool)
        space[list(WHITE_SPACE)] = True
        blank = np.append(space[texts.data], True)
        self.flags = np.zeros((len(texts.data) + BLOCK, 2), np.int32)
        self.flags[: len(texts.data), 0] = ~blank[:-1] & blank[1:]  # a unit ends with this byte
        self.flags[ends[ends > self.starts] - 1, 0] = 1
        self.flags[: len(texts.data), 1] = (texts.data & 0xC0) != 0x80  # a character begins with it
        blocks = -(-(ends - self.starts) // BLOCK)
        self.first_block = np.append(0, np.cumsum(blocks))
        text = np.repeat(np.arange(len(texts)), blocks)
        self.block_starts = self.starts[text] + (np.arange(len(text)) - self.first_block[text]) * BLOCK
        counts = np.add.reduceat(self.flags[: len(texts.data)], self.block_starts, axis=0) if len(text) else np.zeros((0, 2))
        self.tree = Fenwick(counts)
        self.earlier = self.tree.before(self.first_block)
        self.held = np.diff(self.earlier[:, 0])
        """Units of each text."""

    def cuts(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many bytes and how many characters the first ``units`` of each
        text take."""
        lengths, characters = np.zeros(len(units), np.int64), np.zeros(len(units), np.int64)
        cut = np.flatnonzero(units)
        wanted = self.earlier[cut, 0] + units[cut]
        block, before = self.tree.find(wanted)
        start = self.block_starts[block]
        inside = np.cumsum(self.flags[start[:, None] + np.arange(BLOCK)], axis=1)
        last = np.argmax(inside[:, :, 0] == (wanted - before[:, 0])[:, None], axis=1)
        lengths[cut] = start + last + 1 - self.starts[cut]
        characters[cut] = before[:, 1] + inside[np.arange(len(cut)), last, 1] - self.earlier[cut, 1]
        return lengths, characters


EXAMPLES = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def examples(docs: DataFrame, seed: int = 42, moved_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """For each row of ``docs`` its number of units, its form, the characters
    of prefix and middle, and the whole output text.

    ==========  =============================================
    form        output
    ==========  =============================================
    ``plain``   the text as it is
    ``psm``     ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    ``spm``     ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
    ==========  =============================================

    Empty texts, null ones too, and texts that hold a marker stay plain.  Each
    part may be empty.  A null id is hashed as an empty one.  Repeated rows get
    the same example, and columns besides doc_id and text are ignored.
    """

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            texts = joined(batch.column("text"))
            units = Units(texts)
            names = ("" if i is None else str(i) for i in batch.column("doc_id").to_pylist())
            digests = b"".join(hashlib.sha256(f"{seed}:{name}".encode()).digest() for name in names)
            drawn = np.frombuffer(digests, ">u4").reshape(-1, 8).astype(np.int64)
            chosen = np.sort(drawn[:, :2] % (units.held[:, None] + 1), axis=1)
            (first, prefix), (second, both) = units.cuts(chosen[:, 0]), units.cuts(chosen[:, 1])
            forms, outputs = [], []
            for row, (start, end) in enumerate(zip(texts.bounds, texts.bounds[1:])):
                text = texts.data[start:end].tobytes()
                form = "spm" if drawn[row, 3] % 100 < suffix_first_percent else "psm"
                if not text or drawn[row, 2] % 100 >= moved_percent or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                    form = "plain"
                forms.append(form)
                outputs.append(_output(form, text, first[row], second[row]))
            plain = np.array([form == "plain" for form in forms], bool)
            columns = [batch.column("doc_id"), pa.array(units.held), pa.array(forms, pa.string()), pa.array(prefix, mask=plain), pa.array(both - prefix, mask=plain), pa.array(outputs, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(move, EXAMPLES)


def _output(form: str, text: bytes, first: int, second: int) -> bytes:
    if form == "plain":
        return text
    prefix, suffix = PREFIX.encode() + text[:first], SUFFIX.encode() + text[second:]
    return b"".join([*((prefix, suffix) if form == "psm" else (suffix, prefix)), MIDDLE.encode(), text[first:second]])


def restored(rows: DataFrame) -> DataFrame:
    """Add ``restored``, the text that the example in ``form`` and ``output``
    was made of."""
    # Moved texts hold no marker, so the three markers cut the output into its parts.
    part = F.split("output", f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    original = (
        F.when(F.col("form") == "psm", F.concat(part[1], part[3], part[2]))
        .when(F.col("form") == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(F.col("output"))
    )
    return rows.withColumn("restored", original)


def document_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill-in-the-middle examples of all ``documents``, as digests of the
    output and of the text rebuilt from it."""
    rows = restored(examples(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    digests = [F.sha2(F.col(name).cast("binary"), 256).alias(f"{name}_sha256") for name in ("output", "restored")]
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
