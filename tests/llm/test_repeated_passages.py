"""Passages that stand earlier in the corpus, against a plain search of all windows."""

import hashlib
import random
import re

import pytest

from conftest import data_dir
from demandlab.llm import jobs, repeated_passages
from tests.llm.conftest import WORDS

PLAIN_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def without_repeats(rows, n):
    """Words, removed words and the text that stays of each (doc_id, text), with all windows in one set."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda x: x[0]):
        words = PLAIN_WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - n + 1):
            window = tuple(words[k:k + n])
            if window in seen:
                gone[k:k + n] = [True] * n
            seen.add(window)
        out[doc_id] = (len(words), sum(gone), " ".join(w for w, x in zip(words, gone) if not x))
    return out


def removed(docs, **options):
    return {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeated_passages.remove_repeated_passages(docs, **options).collect()}


@pytest.mark.parametrize("n", [9, 20, 33])
def test_repeats_match_a_search_of_all_windows(documents, n):
    rnd = random.Random(n)
    passages = [[rnd.choice(WORDS) for _ in range(rnd.randint(n - 3, 3 * n))] for _ in range(12)]
    texts = [None, "", "\t\n", "a " * 90, "a b " * 50, "A\x1cb c\x0bd", " ".join(WORDS)]
    for _ in range(60):
        words = [w for _ in range(rnd.randint(1, 5)) for w in (rnd.choice(passages) if rnd.random() < 0.7 else rnd.choices(WORDS, k=9))]
        words[rnd.randrange(len(words))] = rnd.choice(["other", "River", "é"])
        texts.append(rnd.choice([" ", "  ", "\n"]).join(words))
    ids = list(range(len(texts)))
    rnd.shuffle(ids)
    assert removed(documents(*texts, ids=ids).repartition(3), min_words=n) == without_repeats(zip(ids, texts), n)


def test_common_groups_are_the_last_choice_for_anchors(documents, monkeypatch):
    monkeypatch.setattr(repeated_passages, "HEAVY_SAMPLE", 1)
    line = " ".join(WORDS[:12])
    texts = [f"{k} {k + 1} {line} {k % 7} {line} {WORDS[k % 20]} {line}" for k in range(60)]
    assert removed(documents(*texts)) == without_repeats(enumerate(texts), 20)


def test_shared_and_missing_ids(documents):
    text = " ".join(WORDS)
    docs = documents(text, text + " x", text, "y " + text, ids=[5, 5, None, 7])
    got = sorted((r.n_words, r.n_removed) for r in repeated_passages.remove_repeated_passages(docs).collect())
    assert len(WORDS) == 22 and got in ([(22, 0), (22, 22), (23, 22), (23, 22)], [(22, 22), (22, 22), (23, 0), (23, 22)])
    assert removed(docs.limit(0)) == {}


def test_given_documents(spark):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()]
    want = {k: (n, gone, hashlib.sha256(text.encode()).hexdigest()) for k, (n, gone, text) in without_repeats(rows, 20).items()}
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.documents_without_repeats(spark, data_dir("sf0.001")).collect()} == want
