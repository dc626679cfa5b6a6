"""Exact and near copies, on small made-up texts."""

import itertools
import random

from demandlab.llm.components import connected_components
from demandlab.llm.exact_copies import drop_exact_copies, exact_copies
from demandlab.llm.near_copies import drop_near_copies, matched_length, near_copies
from tests.llm.conftest import PASSAGE, WORDS


def test_equal_texts_keep_the_smallest_id(documents):
    long = "x" * 5000
    docs = documents("a  b", "a\tb", None, "", " ", long + "1", long + "2", long + "1", "a b c")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies(docs).collect()}
    assert got == {0: (0, 2, True), 1: (0, 2, False), 2: (2, 2, True), 3: (2, 2, False), 4: (4, 1, True),
                   5: (5, 2, True), 6: (6, 1, True), 7: (5, 2, False), 8: (8, 1, True)}
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [0, 2, 4, 5, 6, 8]


def test_repeated_rows_null_ids_and_no_rows(documents):
    docs = documents("a", "a", "b", "b", "c", ids=[1, 1, None, None, 1])
    assert exact_copies(docs).count() == 5
    assert sorted((r.doc_id or 0, r.text) for r in drop_exact_copies(docs).collect()) == [(0, "b"), (1, "a"), (1, "c")]
    assert near_copies(docs).count() == 5
    for job in (exact_copies, near_copies, drop_exact_copies, drop_near_copies):
        assert job(docs.limit(0)).count() == 0


def test_near_copies_match_brute_force(documents):
    rnd = random.Random(7)
    texts = [None, "", "!!", "one two", "One, two!"]
    for _ in range(6):
        base = [rnd.choice(WORDS) for _ in range(80)]
        texts += [" ".join(w if rnd.random() > p else "other" for w in base) for p in (0, 0, 0.01, 0.02, 0.03, 0.1)]
    got = {r.doc_id: r for r in near_copies(documents(*texts)).collect()}

    def shingles(text):
        words = "".join(x if x.isalnum() else " " for x in (text or "").lower()).split()
        return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else None
    sets = list(map(shingles, texts))
    close = lambda a, b: sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    for a in range(len(texts)):
        assert got[a].links == len({sets[b] for b in range(len(texts)) if close(a, b) and sets[a] != sets[b]})
    for a, b in itertools.combinations(range(len(texts)), 2):
        assert not close(a, b) or got[a].class_id == got[b].class_id
    assert [r.doc_id for r in got.values() if r.doc_id < 5 and r.kept] == [0, 1, 2, 3]
    assert drop_near_copies(documents(*texts)).count() == len({r.class_id for r in got.values()})


def test_prefixes_are_as_long_as_the_copies_found_allow(spark):
    rnd = random.Random(3)

    def length(similarity):
        rows = []
        for pair in range(400):  # made-up labels of 10 trees with 8 values each
            label = [rnd.randrange(-30000, 30000) for _ in range(80)]
            rows += [(2 * pair, label), (2 * pair + 1, [x if rnd.random() < similarity else rnd.randrange(-30000, 30000) for x in label])]
        return matched_length(spark.createDataFrame(rows, "text_id long, label array<short>"), 0.8, 10, 8, 0.999)
    assert length(0.99) == 8
    assert 3 < length(0.88) < 8
    assert length(0.8) == length(0) == 3


def test_missing_and_shared_ids_lose_no_link(documents):
    texts = [f"{PASSAGE} {PASSAGE} {PASSAGE} {k}" for k in range(12)]
    assert {r.links for r in near_copies(documents(*texts, ids=[None] * 6 + [7] * 6)).collect()} == {11}
    assert {r.links for r in near_copies(documents(*texts, ids=[None] * 12)).collect()} == {11}


def test_a_crowded_node_loses_no_link(documents, monkeypatch):
    monkeypatch.setattr("demandlab.llm.near_copies.BLOCK", 8)
    docs = documents(*[f"{PASSAGE} {PASSAGE} {PASSAGE} {k}" for k in range(60)])
    assert {(r.class_id, r.links) for r in near_copies(docs).collect()} == {(0, 59)}


def test_a_node_of_long_texts_is_compared_in_parts(documents, monkeypatch):
    monkeypatch.setattr("demandlab.llm.near_copies.BLOCK_WORDS", 200)
    docs = documents(*[f"{PASSAGE} {PASSAGE} {PASSAGE} {k}" for k in range(20)])
    assert {(r.class_id, r.links) for r in near_copies(docs).collect()} == {(0, 19)}


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(k, k + 1) for k in range(200)] + [(1000, 1001 + k) for k in range(50)] + [(None, 5), (5000, 5000)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.component, set()).add(r.node)
    assert sorted(map(len, groups.values())) == [1, 51, 201]
