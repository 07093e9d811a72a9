"""Invented texts that the corpus tests share."""

import random


def prose(rng: random.Random, words: int) -> list[str]:
    """Made-up words; two calls share next to no five-word run."""
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words)]


def edited(rng: random.Random, words: list[str], changes: int) -> list[str]:
    out = list(words)
    for at in rng.sample(range(len(out)), changes):
        out[at] = "edit" + str(rng.randint(0, 999))
    return out
