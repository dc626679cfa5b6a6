"""Ranked search against scores worked out for every document and query."""

import math
import random
import re
from collections import Counter

import pytest

from conftest import data_dir
from demandlab.llm import jobs, ranked_search
from tests.llm.conftest import WORDS

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def best(documents, queries, k=10):
    """All (query, rank, doc_id, score), from every document's own words."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    holding = Counter(x for _, own in counts for x in own)
    n, size = sum(bool(own) for _, own in counts), sum(sum(own.values()) for _, own in counts)
    weight = {x: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for x, df in holding.items()}
    for query, text in queries:
        asked, scores = set(terms(text)) & set(weight), []
        for doc_id, own in counts:
            m = 10 + 90 * sum(own.values()) * n // max(size, 1)
            scores.append((-sum(weight[x] * (10**9 * own[x] // (1000 * own[x] + 8 * m)) for x in asked if x in own), doc_id))
        for rank, (score, doc_id) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1):
            yield query, rank, doc_id, -score


@pytest.mark.parametrize("log", [True, False])
def test_results_are_those_of_scoring_everything(spark, documents, scratch, monkeypatch, log):
    monkeypatch.setattr(ranked_search, "GROUP_BYTES", 400)
    rnd = random.Random(log)
    rare = [f"É{k}" for k in range(40)]
    texts = [None, "", "!?", "river " * 500, *[" ".join(rnd.choices(WORDS + rare, k=rnd.choice([1, 3, 30, 200]))) for _ in range(300)]]
    texts += texts[-20:]
    queries = [(k, " ".join(rnd.choices(WORDS + rare + ["unknown"], k=rnd.randint(1, 25))).title()) for k in range(30)] + [(97, None), (98, "unknown"), (3, "river")]
    asked = spark.createDataFrame(queries, "item_id int, text string")
    index = ranked_search.SearchIndex.build(documents(*texts).repartition(14), f"{scratch}/index", asked if log else asked.limit(0))
    got = sorted(map(tuple, index.search(asked, 5).collect()))
    assert got == sorted(best(enumerate(texts), queries, 5))
    assert index.search(asked.limit(0)).count() == 0


def test_no_documents(spark, documents, scratch):
    asked = spark.createDataFrame([(1, "river")], "item_id int, text string")
    assert ranked_search.SearchIndex.build(documents("a").limit(0), f"{scratch}/index", asked).search(asked).count() == 0


def test_given_tables(spark):
    rows = lambda table: [tuple(r) for r in spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").select("doc_id" if table == "documents" else "item_id", "text").collect()]
    assert sorted(map(tuple, jobs.ranked_documents(spark, data_dir("sf0.001")).collect())) == sorted(best(rows("documents"), rows("benchmark")))
