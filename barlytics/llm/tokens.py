"""Whole texts to token ids, with repeated words encoded once per worker.

The tokenizer splits at white space before it merges anything, so the ids of
a text are the ids of its white-space separated words put together.  Words
repeat a lot, and a table of their ids saves most calls of the tokenizer.
"""

import functools
import os
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
MARKS = ".,;:!?#$%&*"
LETTERS = "a-zÀ-ÖØ-öø-įı-ɏ"
"""Letters that ``MARKS`` never join in a token.  İ is left out, as its lower
case ends in a combining dot, which does; so are other scripts, some of whose
letters are taken apart in the same way."""
LONG_WORD = 64
"""Longer words are not kept in the table."""


class WordIds:
    """Encodes whole texts, a slice of a table at a time.

    Arrow finds a slice's distinct words, and their ids stay in a table from
    slice to slice.  ``max_words`` bounds the memory: a full table starts anew,
    which costs time but changes no result.
    """

    def __init__(self, tokenizer: Tokenizer, max_words: int = 1_000_000):
        self.tokenizer, self.max_words = tokenizer, max_words
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by ``end_id``, and where each
        text ends among them.  A null text is ``end_id`` alone."""
        words, place, last_word = distinct_words(pc.ascii_split_whitespace(_apart(pc.fill_null(texts, ""))))
        ids = self._ids(words)
        held = np.fromiter(map(len, ids), np.int64, len(ids)) // ID_TYPE.itemsize
        first, table = np.cumsum(held) - held, np.frombuffer(b"".join(ids), ID_TYPE)
        held, first = held[place], first[place]
        ends = np.cumsum(held)
        flat = table[np.repeat(first - (ends - held), held) + np.arange(ends[-1] if len(ends) else 0)]
        text_ends = np.append(0, ends)[last_word]
        return np.insert(flat, text_ends, end_id), text_ends + np.arange(1, len(text_ends) + 1)

    def _ids(self, words: list[str]) -> list[bytes]:
        if len(self.known) + len(words) > self.max_words:
            self.known.clear()
        ids = list(map(self.known.get, words))
        new = [at for at, known in enumerate(ids) if known is None]
        encodings = self.tokenizer.encode_batch_fast([words[at] for at in new], add_special_tokens=False)
        for at, encoding in zip(new, encodings, strict=True):
            ids[at] = array("I", encoding.ids).tobytes()
            if len(words[at]) <= LONG_WORD:
                self.known[words[at]] = ids[at]
        return ids


def _apart(texts: pa.Array) -> pa.Array:
    """Texts of the same ids with fewer distinct words: in lower case, marks
    parted from the letters before them.  Special tokens keep their case."""
    lower = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
    return pc.replace_substring_regex(lower, rf"([{LETTERS}])([{MARKS}])", r"\1 \2")


def distinct_words(split: pa.ListArray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of split texts, each word's place among those, and
    for each text the number of words up to its end."""
    coded = split.flatten().dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.cumsum(pc.list_value_length(split).to_numpy())


@functools.lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    """The worker's own table for a tokenizer given by its JSON definition.

    A task has one core.  The tokenizer would start a thread for each core of
    the machine, and every thread keeps memory of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(Tokenizer.from_str(definition))


def read_tokenizer(path: str) -> str:
    """A tokenizer's JSON definition, read where the job starts, so that
    executors need no such file.  It must split at white space and take none
    of it into its tokens, split letters from ``MARKS``, and ignore case."""
    definition = Path(path).read_text()
    probe = Tokenizer.from_str(definition)
    apart = [i for part in ("some", MARKS, "words") for i in probe.encode(part, add_special_tokens=False).ids]
    if probe.encode(f"Some{MARKS} \n WORDS ", add_special_tokens=False).ids != apart:
        raise ValueError(f"{path} does not encode lower-case words and marks on their own")
    return definition
