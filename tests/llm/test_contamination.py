"""Longest verbatim matches against a brute-force search, on small made-up texts."""

import random
import resource

import numpy as np
import pyarrow as pa

from demandlab.llm import contamination
from demandlab.llm.words import words_of


def _brute(texts, items, window):
    found, base = [], 0
    for text in texts:
        words = (text or "").split()
        for i, item in enumerate(x.split() for x in items):
            least = min(window, len(item))
            for p in range(len(words)):
                for q in range(len(item)):
                    if p and q and words[p - 1] == item[q - 1]:
                        continue
                    n = 0
                    while p + n < len(words) and q + n < len(item) and words[p + n] == item[q + n]:
                        n += 1
                    if n >= least:
                        found.append((base + p, i, q, n))
        base += len(words)
    return sorted(found)


def test_matches_equal_brute_force(monkeypatch):
    monkeypatch.setattr(contamination, "PLACES", 7)
    rnd = random.Random(5)
    for _ in range(60):
        make = lambda n: " ".join(rnd.choice("ab" if n % 2 else "abcde") for _ in range(n))
        texts, items = [None, "", *[make(rnd.randrange(40)) for _ in range(5)]], [make(rnd.randrange(1, 15)) for _ in range(4)]
        found = contamination.Benchmark(["x"] * 4, pa.array(items), 4).search(words_of(pa.array(texts, pa.string())))
        assert sorted(map(tuple, found.tolist())) == _brute(texts, items, 4)


def test_a_word_that_both_sides_repeat_takes_little_memory():
    benchmark = contamination.Benchmark(["x"], pa.array(["no " * 200]), 10)
    words = words_of(pa.array(["no " * 200_000]))
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    found = benchmark.search(words)
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 500_000  # kilobytes
    assert len(found) == 200_000 + 200 - 2 * 10 + 1 and np.sum(found[:, 3] == 200) == 199_801
