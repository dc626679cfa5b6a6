"""Ranked lexical search over a stored index, with MaxScore bounds of single terms and of pairs.

The index is cut into blocks of documents. Each holds the documents of every
term. For pairs of terms that a log of queries uses side by side, it also keeps
in which blocks both stand in one document, and the highest score that both
together reach there. A query skips blocks and documents whose terms can't
reach the best scores found so far. What its terms can reach is bounded by
their own maxima or by those of pairs, whichever combination is lower.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlab.llm.batches import runs, slices
from demandlab.llm.words import words_of

GROUP_BYTES = 4 << 20
_POSTINGS = "block long, term long, n_documents long, n_words long, places array<int>, counts array<int>, ids array<long>"


def _lists(values: np.ndarray, cuts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(values))


def _postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block and term; before them one without a term that lists the block's documents."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, "text"):
            words = words_of(part.column("text"))
            order = np.argsort(words.hashes, kind="stable")
            terms, places = words.hashes[order], np.repeat(np.arange(part.num_rows, dtype=np.int32), words.counts)[order]
            new_term = np.concatenate(([True], terms[1:] != terms[:-1]))[:len(terms)]
            first = np.flatnonzero(new_term | np.concatenate(([True], places[1:] != places[:-1]))[:len(terms)])
            cuts = np.append(np.flatnonzero(new_term[first]), len(first))
            counts, n, none = np.diff(np.append(first, len(terms))), len(cuts) - 1, np.zeros(0, np.int64)
            documents = [[block], [None], [int((words.counts > 0).sum())], [int(words.counts.sum())], [None], [words.counts.astype(np.int32)],
                         [part.column("doc_id").to_pylist()]]
            schema = pa.schema([("block", pa.int64()), ("term", pa.int64()), ("n_documents", pa.int64()), ("n_words", pa.int64()),
                                ("places", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())), ("ids", pa.list_(pa.int64()))])
            yield pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(documents, schema)], schema=schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, block)), pa.array(terms[first[cuts[:-1]]].view(np.int64)), pa.array(np.diff(cuts)), pa.nulls(n, pa.int64()),
                 _lists(places[first], cuts), _lists(counts.astype(np.int32), cuts), pa.nulls(n, pa.list_(pa.int64()))], schema=schema)
            block += 1


@dataclass
class Queries:
    """Queries as terms of falling weight.

    Pairs are the neighbours in that order; ``known`` are those with lists in the index. ``least`` is a score that
    enough documents are known to reach.
    """

    terms: list[list[int]]
    weights: dict[int, int]
    documents: int
    words: int
    known: set[tuple[int, int]]
    least: list[int]

    def pairs(self) -> set[tuple[int, int]]:
        return {pair for terms in self.terms for pair in zip(terms, terms[1:])}


class Block:
    """The documents of one block that hold terms of the queries."""

    def __init__(self, rows: pa.Table, queries: Queries):
        self.ids = rows["ids"][0].values
        n = rows["counts"][0].values.to_numpy().astype(np.int64)
        self.length = 10 + 90 * n * queries.documents // max(queries.words, 1)
        lists = rows.slice(1).combine_chunks()
        places, counts = (lists[x].combine_chunks() for x in ("places", "counts"))
        cuts = np.concatenate(([0], np.cumsum(places.value_lengths().to_numpy()))) if len(lists) else np.zeros(1, int)
        places, counts = (x.flatten().to_numpy(zero_copy_only=False) for x in (places, counts))
        self.lists = {term: (places[a:b], counts[a:b]) for term, a, b in zip(lists["term"].to_pylist(), cuts, cuts[1:])}
        self.weights, self.scored = queries.weights, {}

    def scores(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold ``term``, and what it adds to their scores."""
        if term not in self.scored:
            places, counts = self.lists[term]
            counts = counts.astype(np.int64)
            self.scored[term] = places, self.weights[term] * (1_000_000_000 * counts // (1000 * counts + 8 * self.length[places]))
        return self.scored[term]


def _maxima(queries):
    """The highest score of every term in each block, and of every pair where both terms stand in one document."""
    def maxima(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = sorted(queries.value.pairs())
        for rows in runs(batches, "block"):
            block = Block(rows, queries.value)
            found = [(term, term, int(block.scores(term)[1].max())) for term in block.lists]
            own, marked = np.full(len(block.ids), -1), None
            for a, b in pairs:
                if a not in block.lists or b not in block.lists:
                    continue
                if marked != a:
                    own[:] = -1
                    own[block.scores(a)[0]] = block.scores(a)[1]
                    marked = a
                places, scores = block.scores(b)
                both = own[places]
                if (both >= 0).any():
                    found.append((a, b, int((both + scores)[both >= 0].max())))
            if found:
                columns = [[x] for x in zip(*found)]
                yield pa.RecordBatch.from_arrays([rows["block"].combine_chunks().slice(0, 1), *[pa.array(x, pa.list_(pa.int64())) for x in columns]],
                                                 ["block", "a", "b", "most"])
    return maxima


def _reachable(terms: list[int], most: dict, known: set) -> list[int]:
    """The most that the terms from each one on can add to a score: every term alone or with its neighbour, as is lower."""
    bounds = [0, 0]
    for k in range(len(terms) - 1, -1, -1):
        a = terms[k]
        alone = most[a, a] + bounds[-1]
        if k + 1 < len(terms) and (a, terms[k + 1]) in known:
            b = terms[k + 1]
            alone = min(alone, max(most[a, a], most[b, b], most.get((a, b), 0)) + bounds[-2])
        bounds.append(alone)
    return bounds[:0:-1]


def _best(block: Block, terms: list[int], reachable: list[int], least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The block's documents with scores of at least ``least`` among its ``k`` best, and more of equal score."""
    scores = np.zeros(len(block.ids), np.int64)

    def raised() -> int:
        return max(least, int(np.partition(scores, -k)[-k])) if len(scores) >= k else least

    at = 0
    while at < len(terms) and reachable[at] >= least:  # documents that hold none of the terms so far can still get there
        places, more = block.scores(terms[at])
        scores[places] += more
        at += 1
        if at % 4 == 0:
            least = raised()
    least = raised()
    left = np.flatnonzero(scores)
    for term, bound in zip(terms[at:], reachable[at:]):
        left = left[scores[left] + bound >= least]
        places, more = block.scores(term)
        found = np.minimum(np.searchsorted(places, left), len(places) - 1)
        scores[left] += np.where(places[found] == left, more[found], 0)
    left = left[scores[left] >= least]
    if len(left) > k:
        left = left[scores[left] >= np.partition(scores[left], -k)[-k]]
    return left, scores[left]


def _search(queries, k: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        least = list(asked.least)
        for rows in runs(batches, "block"):
            block = Block(rows, asked)
            most = dict(zip(zip(rows["a"][0].as_py() or (), rows["b"][0].as_py() or ()), rows["most"][0].as_py() or ()))
            for term in block.lists:
                if (term, term) not in most:  # no query of the log had it
                    most[term, term] = int(block.scores(term)[1].max())
            found = []
            for number, terms in enumerate(asked.terms):
                terms = [x for x in terms if x in block.lists]
                reachable = _reachable(terms, most, asked.known)
                if not terms or reachable[0] < least[number]:
                    continue
                places, scores = _best(block, terms, reachable, least[number], k)
                if len(scores) >= k:
                    least[number] = max(least[number], int(scores.min()))
                found.append((np.full(len(places), number), places, scores))
            if found:
                number, places, scores = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(number), block.ids.take(pa.array(places)), pa.array(scores)], ["query", "doc_id", "score"])
    return search


class SearchIndex:
    """An index of all words of a corpus in a shared folder.

    Words are runs of letters, digits and characters beyond ASCII; A-Z reads as a-z. The folder must be new to ``build``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    @classmethod
    def build(cls, docs: DataFrame, folder: str, log: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_col: str = "text") -> SearchIndex:
        """Index every document, with lists for the pairs of terms in ``log``.

        Of the log, a first part of about ``GROUP_BYTES`` is read; queries that it lacks are answered alike, with fewer skips.
        Null texts and texts without words are in the index but never found; rows that repeat an id are documents of their own.
        """
        index = cls(docs.sparkSession, folder)
        (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
         .mapInArrow(_postings, _POSTINGS).write.parquet(index.folder + "/postings"))
        texts = next(index._groups(log.select(F.lit(0), F.col(query_col))), [])
        asked = index._weighted([text for _, text in texts])
        shared = index.spark.sparkContext.broadcast(asked)
        (index._blocks(asked).mapInArrow(_maxima(shared), "block long, a array<long>, b array<long>, most array<long>")
         .write.parquet(index.folder + "/maxima"))
        index._frame(list(asked.pairs()), ["a", "b"]).write.parquet(index.folder + "/pairs")
        return index

    @staticmethod
    def _groups(queries: DataFrame) -> Iterator[list]:
        """Rows of id and text, about ``GROUP_BYTES`` of text at a time."""
        held, size = [], 0
        for row in queries.toLocalIterator():
            held.append(tuple(row))
            size += len(row[1] or "")
            if size >= GROUP_BYTES:
                yield held
                held, size = [], 0
        if held:
            yield held

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}")

    def _frame(self, rows: list, columns: list[str]) -> DataFrame:
        return self.spark.createDataFrame(pd.DataFrame(rows, columns=columns, dtype="int64"), ", ".join(f"{c} long" for c in columns))

    def _weighted(self, texts: list) -> Queries:
        """Queries with the weights that the corpus gives their terms; terms that it lacks are left out."""
        words = words_of(pa.array(texts, pa.string()))
        terms = [np.unique(x).view(np.int64).tolist() for x in np.split(words.hashes, words.bounds[1:-1])] if texts else []
        postings = self._read("postings")
        size = postings.where("term is null").agg(F.sum("n_documents"), F.sum("n_words")).first()
        wanted = self._frame(sorted({x for own in terms for x in own}), ["term"])
        weight = F.floor(1000 * F.log(F.lit(2 * (size[0] or 0) + 2) / (2 * F.sum("n_documents") + 1))).alias("weight")
        weights = dict(map(tuple, postings.join(F.broadcast(wanted), "term").groupBy("term").agg(weight).collect()))
        terms = [sorted(filter(weights.__contains__, own), key=lambda x: (-weights[x], x)) for own in terms]
        return Queries(terms, weights, size[0] or 0, size[1] or 0, set(), [1] * len(terms))

    def _blocks(self, asked: Queries, maxima: DataFrame | None = None) -> DataFrame:
        """Every block's documents, and behind them those of each asked term, in one partition."""
        postings = self._read("postings")
        heads = postings.where("term is null")
        if maxima is not None:
            heads = heads.join(maxima, "block", "left")
        wanted = postings.join(F.broadcast(self._frame(list(asked.weights), ["term"])), "term")
        return (heads.unionByName(wanted, allowMissingColumns=True).drop("n_documents", "n_words")
                .repartition("block").sortWithinPartitions("block", F.asc_nulls_first("term")))

    def _start(self, asked: Queries, k: int) -> None:
        """Find which pairs have lists, and for every query a score that ``k`` documents of different blocks reach."""
        pairs = self._frame(list(asked.pairs() | {(x, x) for x in asked.weights}), ["a", "b"])
        asked.known = set(map(tuple, self._read("pairs").join(F.broadcast(pairs), ["a", "b"]).collect()))
        falling = Window.partitionBy("a", "b").orderBy(F.desc("most"))
        reached = (self._read("maxima").select(F.explode(F.arrays_zip("a", "b", "most")).alias("x")).select("x.*").join(F.broadcast(pairs), ["a", "b"])
                   .withColumn("place", F.row_number().over(falling)).where(F.col("place") == k).select("a", "b", "most").collect())
        reached = {(a, b): most for a, b, most in reached}
        asked.least = [max([1, *(reached.get(x, 0) for x in [*zip(terms, terms), *zip(terms, terms[1:])])]) for terms in asked.terms]

    def search(self, queries: DataFrame, k: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
        """The ``k`` documents of highest score for each query, of equal ones those of smallest id.

        Returns the query's id, rank (from 1), doc_id and score. A score sums, over the query's distinct terms, a weight that
        falls with the documents that hold the term times a share that rises with its occurrences and falls with the
        document's length, in whole numbers. Documents without any of the terms are not returned; queries without terms
        have no rows; queries that repeat are answered each.
        """
        found = None
        id_type = queries.select(id_col).schema[0].dataType
        for group in self._groups(queries.select(id_col, text_col)):
            asked = self._weighted([text for _, text in group])
            self._start(asked, k)
            names = self.spark.createDataFrame([(number, name) for number, (name, _) in enumerate(group)], f"query long, `{id_col}` {id_type.simpleString()}")
            shared = self.spark.sparkContext.broadcast(asked)
            best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
            ranked = (self._blocks(asked, self._read("maxima")).mapInArrow(_search(shared, k), "query long, doc_id long, score long")
                      .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                      .join(F.broadcast(names), "query").select(id_col, "rank", "doc_id", "score").checkpoint())
            shared.unpersist()
            found = ranked if found is None else found.unionByName(ranked)
        if found is None:
            return queries.select(id_col, F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
        return found
