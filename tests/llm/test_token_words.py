"""Token ids of odd words against the tokenizer itself."""

import os
import random
import subprocess
import sys

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from barlytics.llm.tokens import MARKS, read_tokenizer, word_ids


def test_ids_of_random_characters_are_those_of_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, words = Tokenizer.from_file(path), word_ids(read_tokenizer(path))
    rng = random.Random(17)
    # U+0958 and U+FB2A are letters that normal form takes apart.
    letters = "aZİıßÉñŐΩжЖ日क़שׁ̇́ǅ’'" + MARKS
    texts = ["".join(rng.choice(letters + " 1") for _ in range(rng.randint(1, 12))) for _ in range(4_000)]
    texts += [chr(rng.choice([rng.randrange(0x20, 0x3000), rng.randrange(0xE000, 0x1F000)])) + mark for mark in MARKS for _ in range(300)]
    ids, ends = words.encode(pa.array(texts), 1)
    for text, got in zip(texts, np.split(ids, ends[:-1])):
        assert got.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1], ascii(text)


def test_encoding_starts_no_threads():
    """Counted in a new process, as a worker's threads last as long as it does."""
    code = """
import os, sys
import pyarrow as pa
from barlytics.llm.tokens import read_tokenizer, word_ids
words, threads = word_ids(read_tokenizer(sys.argv[1])), lambda: len(os.listdir("/proc/self/task"))
before = threads()
words.encode(pa.array([" ".join(f"word{i}" for i in range(5_000))]), 1)
print(threads() - before)
"""
    env = {name: value for name, value in os.environ.items() if name != "TOKENIZERS_PARALLELISM"} | {"PYTHONPATH": os.pathsep.join(sys.path)}
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert subprocess.run([sys.executable, "-c", code, path], env=env, check=True, capture_output=True, text=True).stdout == "0\n"
