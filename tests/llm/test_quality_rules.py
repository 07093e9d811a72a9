"""Quality measures against plain counting, and the cascade."""

import random
import re
from collections import Counter

from barlytics.llm import quality_rules as qr
from tests.llm.texts import prose


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {at + k for at in range(len(words) - 2) if windows[tuple(words[at : at + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def sample_rows():
    rng = random.Random(6)
    texts = [None, "", " \n\t ", "one", "a b c a b c", "é ü\x0bß\x1cx y", "same line\n" * 40, "x " * 60_000, "\n".join(" ".join(prose(rng, 9)) for _ in range(9))]
    texts += [" ".join(rng.choices(["ab", "cd", "Ünter", "#tag", "x|y", "\n", "\nab cd\n"], k=rng.randint(1, 200))) for _ in range(60)]
    texts += [" ".join(prose(rng, 90)).upper(), " ".join(w + "%" for w in prose(rng, 90)), " ".join(prose(rng, 90))]
    return [(i, t, "clash") for i, t in enumerate(texts)] + [(3, "one", "clash"), (None, None, None)]


def test_measures_match_plain_counting(spark):
    rows = sample_rows()
    got = qr.measured(spark.createDataFrame(rows, "doc_id long, text string, n_words string")).collect()
    assert sorted(map(repr, [(r[0], *r[1:7]) for r in got])) == sorted(repr((i, *plain_measures(t))) for i, t, _ in rows)
    kept = {r.doc_id for r in got if r.kept}
    assert kept == {8, len(rows) - 3}


def test_cascade_keeps_what_no_rule_rejects(spark):
    docs = spark.createDataFrame(sample_rows(), "doc_id long, text string, kept string")
    passed = qr.passing(docs)
    assert passed.columns == docs.columns
    assert {r.doc_id for r in passed.collect()} == {r.doc_id for r in qr.measured(docs).where("kept").collect()}
    assert qr.passing(docs.limit(0)).collect() == []


def test_rules_that_reject_most_for_their_time_go_first(spark):
    slow = lambda texts: [qr.shouts(texts) for _ in range(200)][0]
    rules = {"slow": slow, "never": lambda texts: qr.word_counts(qr.runs(texts)) < 0, "short": qr.too_short}
    docs = spark.createDataFrame(sample_rows(), "doc_id long, text string, kept string")
    assert qr.ordered(docs, rules) == [rules["short"], slow, rules["never"]]
