"""Passages that stand earlier in the corpus, found with suffix automata of reference shards.

A window is ``min_words`` consecutive words of one document. Every window is
named by its anchor, the group of words in it that a hash ranks first, so equal
windows have equal anchors wherever they stand. Passages around anchors that
occur more than once are dealt to shards by anchor. Each shard streams its
passages, first occurrences first, through a suffix automaton of all passages
before them: the matching statistics tell which windows are new. All other
windows around those anchors are repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.llm.batches import slices
from demandlab.llm.words import UNCHANGED, Words, mix, words_of

MIN_WORDS = 20
ANCHOR_WORDS = 8
FILTER_BITS = 27
HEAVY_SAMPLE = 64
HEAVY_MOST = 100_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each place on; the last places wrap round."""
    out, size = hashes, 1
    for bit in f"{n:b}"[1:]:
        out, size = mix(out * _ODD + np.roll(out, -size)), size * 2
        if bit == "1":
            out, size = mix(out * _ODD + np.roll(hashes, -size)), size + 1
    return out


def _least(values: np.ndarray, n: int) -> np.ndarray:
    """The least of the ``n`` values from each place on; the last places wrap round."""
    out, size = values, 1
    while size < n:
        step = min(size, n - size)
        out, size = np.minimum(out, np.roll(out, -step)), size + step
    return out


def _ranked(words: Words, heavy: np.ndarray) -> np.ndarray:
    """Every place's group of words as a rank; those in ``heavy`` come behind all others."""
    grams = _grams(words.hashes, ANCHOR_WORDS) >> np.uint64(1)
    if len(heavy):
        found = heavy[np.minimum(np.searchsorted(heavy, grams), len(heavy) - 1)] == grams
        grams |= found.astype(np.uint64) << np.uint64(63)
    return grams


class Runs:
    """Neighbouring windows that hold the same anchor: first place, number of windows, anchor and text of each run."""

    def __init__(self, words: Words, min_words: int, heavy: np.ndarray):
        grams = _ranked(words, heavy)
        least = _least(grams, min_words - ANCHOR_WORDS + 1)
        place = np.arange(len(grams))
        window = place + min_words <= np.repeat(words.bounds[1:], words.counts)
        begins = place == np.repeat(words.bounds[:-1], words.counts)
        # The anchor is left behind where it was the first group of the window before.
        moved = (least != np.roll(least, 1)) | (np.roll(grams, 1) == np.roll(least, 1))
        self.first = np.flatnonzero(window & (begins | moved))
        before = np.concatenate(([0], np.cumsum(window)))
        self.windows = np.diff(before[np.append(self.first, len(grams))])
        self.anchor = least[self.first]
        self.text = np.searchsorted(words.bounds, self.first, "right") - 1
        self.start = self.first - words.bounds[self.text]

    def among(self, shared: np.ndarray) -> np.ndarray:
        """Which runs have an anchor that may occur elsewhere too."""
        bit = self.anchor & np.uint64(len(shared) * 64 - 1)
        return (shared[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


class Automaton:
    """A suffix automaton that grows word by word."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length, self.last = [-1], [0], 0

    def add(self, word: int) -> int:
        """Read one more word; returns how many of the last words stood side by side before."""
        following, link, length = self.next, self.link, self.length
        new, at = len(length), self.last
        following.append({})
        length.append(length[at] + 1)
        link.append(0)
        self.last = new
        while at >= 0 and word not in following[at]:
            following[at][word] = new
            at = link[at]
        if at < 0:
            return 0
        to = following[at][word]
        if length[to] > length[at] + 1:
            copy = len(length)
            following.append(following[to].copy())
            length.append(length[at] + 1)
            link.append(link[to])
            link[to] = copy
            while at >= 0 and following[at].get(word) == to:
                following[at][word] = copy
                at = link[at]
            to = copy
        link[new] = to
        return length[to]


def _sliced(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield part, words_of(part.column("text"), UNCHANGED)


def _heavy_groups(docs: DataFrame) -> np.ndarray:
    """Groups of words that a sample of the documents holds most often, ``HEAVY_MOST`` at most.

    They are the last choice for anchors, so that a line which very many documents share doesn't gather all of them in
    one shard. The sample changes how work is dealt out, never the result.
    """
    def groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _sliced(batches):
            inside = np.arange(len(words.hashes)) + ANCHOR_WORDS <= np.repeat(words.bounds[1:], words.counts)
            found, n = np.unique(_ranked(words, np.zeros(0, np.uint64))[inside], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["group", "n"])

    counts = (docs.where(F.pmod("text_hash", F.lit(HEAVY_SAMPLE)) == 0).select("text").mapInArrow(groups, "group long, n long")
              .groupBy("group").agg(F.sum("n").alias("n")).where("n >= 16").checkpoint())
    least = (counts.agg(F.sum("n")).first()[0] or 0) / HEAVY_MOST
    return np.sort(np.array([r.group for r in counts.where(F.col("n") >= least).select("group").collect()], np.uint64))


def _shared_anchors(docs: DataFrame, min_words: int, heavy) -> np.ndarray:
    """A table of 2 ** ``FILTER_BITS`` bits in which every anchor that occurs more than once is marked."""
    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _sliced(batches):
            found, n = np.unique(Runs(words, min_words, heavy.value).anchor, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n > 1)], ["anchor", "again"])

    seen = (docs.select("text").mapInArrow(anchors, "anchor long, again boolean")
            .groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("again")).where("n > 1 or again"))
    bit = F.col("anchor").bitwiseAND((1 << FILTER_BITS) - 1)
    marks = (seen.groupBy(F.shiftright(bit, 6).cast("int").alias("place"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(anchor & 63 as int)))").alias("bits")).toArrow())
    table = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    table[marks["place"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)
    return table


def _passages(min_words: int, heavy, shared):
    """The passages around shared anchors, the first of equal ones in each slice, with 32 bits for each word."""
    def passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _sliced(batches):
            runs = Runs(words, min_words, heavy.value)
            found = np.flatnonzero(runs.among(shared.value))
            ids, hashes = (part.column(x).to_pandas() for x in ("doc_id", "text_hash"))
            rank = np.empty(part.num_rows, np.int64)
            rank[np.lexsort((hashes, ids.fillna(0), ids.isna()))] = np.arange(part.num_rows)
            found = found[np.lexsort((runs.first[found], rank[runs.text[found]]))]
            # The first and the last window of a run hold all its words.
            whole = _grams(words.hashes, min_words)
            first, windows = runs.first[found], runs.windows[found]
            content = mix(whole[first] * _ODD + whole[first + windows - 1]) + windows.astype(np.uint64)
            found = found[np.unique(content, return_index=True)[1]]
            size = runs.windows[found] + min_words - 1
            ends = np.cumsum(size)
            codes = words.hashes.astype(np.uint32)[np.arange(ends[-1] if len(ends) else 0) + np.repeat(runs.first[found] - ends + size, size)]
            offsets = np.concatenate(([0], ends * 4)).astype(np.int32)
            rows = pa.array(runs.text[found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs.anchor[found].view(np.int64)), part.column("doc_id").take(rows), part.column("text_hash").take(rows),
                 pa.array(runs.start[found]), pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(offsets), pa.py_buffer(codes)])],
                ["anchor", "doc_id", "text_hash", "start", "codes"])
    return passages


def _first_windows(min_words: int):
    """Stream passages, sorted by anchor and then by place, through automata; tell which windows are new, as bits."""
    def firsts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen, automaton = None, set(), None

        def read(codes: bytes) -> int:
            new = 0
            automaton.add(-len(seen))  # no match spans two passages
            for k, word in enumerate(np.frombuffer(codes, np.uint32).tolist()):
                if automaton.add(word) < min_words <= k + 1:
                    new |= 1 << k + 1 - min_words
            return new

        for batch in batches:
            new = np.zeros(batch.num_rows, np.int64)
            for row, (anchor, codes) in enumerate(zip(batch.column("anchor").to_pylist(), batch.column("codes").to_pylist())):
                if anchor != current:
                    current, seen, automaton = anchor, {codes}, None
                    new[row] = (1 << len(codes) // 4 - min_words + 1) - 1  # no two windows around one anchor are equal
                elif codes not in seen:
                    if automaton is None:
                        automaton = Automaton()
                        read(*seen)
                    seen.add(codes)
                    new[row] = read(codes)
            some = pa.array(new > 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), batch.column("start"), pa.array(new)],
                                             ["doc_id", "text_hash", "start", "new"]).filter(some)
    return firsts


def _without_repeats(min_words: int, heavy, shared):
    def removed(part: pa.RecordBatch, words: Words) -> np.ndarray:
        """Which words lie in a window that stands earlier."""
        runs = Runs(words, min_words, heavy.value)
        again = np.where(runs.among(shared.value), (1 << runs.windows) - 1, 0)
        lists = part.column("firsts")
        text = np.repeat(np.arange(part.num_rows), lists.value_lengths().fill_null(0).to_numpy())
        firsts = lists.flatten()
        at = words.bounds[text] + firsts.field("start").to_numpy()
        again[np.searchsorted(runs.first, at)] &= ~firsts.field("new").to_numpy()
        change = np.zeros(len(words.hashes) + 1, np.int64)
        for k in range(min_words - ANCHOR_WORDS + 1):
            at = runs.first[again >> k & 1 > 0] + k
            change[at] += 1
            change[at + min_words] -= 1
        return np.cumsum(change[:-1]) > 0

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _sliced(batches):
            gone = removed(part, words)
            n = np.diff(np.concatenate(([0], np.cumsum(gone)))[words.bounds])
            texts = [b" ".join(compress(text.split(), stays)) if text else b"" for text, stays in zip(
                part.column("text").cast(pa.large_binary()).to_pylist(), np.split(~gone, words.bounds[1:-1]))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(words.counts), pa.array(n), pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_words", "n_removed", "text"])
    return keep


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document without the passages of ``min_words`` or more words that stand earlier in the corpus.

    Earlier means in a document of a smaller doc_id, or further up in the same
    one. Words are what white space separates. Returns doc_id, n_words,
    n_removed and text, the words that stay joined by single spaces. Repeats
    are judged on the documents as they are given, so a chain of overlapping
    repeats goes as a whole. A null text has no words and becomes empty. Rows
    without an id come last; rows that share an id are ordered by a hash of
    their texts, and rows that repeat both share one verdict.
    ``min_words`` must be between 9 and 70.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    heavy = spark.sparkContext.broadcast(_heavy_groups(source))
    shared = spark.sparkContext.broadcast(_shared_anchors(source, min_words, heavy))
    passages = source.mapInArrow(_passages(min_words, heavy, shared), "anchor long, doc_id long, text_hash long, start long, codes binary")
    firsts = (passages.repartition("anchor").sortWithinPartitions("anchor", F.asc_nulls_last("doc_id"), "text_hash", "start")
              .mapInArrow(_first_windows(min_words), "doc_id long, text_hash long, start long, new long")
              .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(F.collect_list(F.struct("start", "new")).alias("firsts")))
    return (source.join(firsts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
            .select("doc_id", "text", "firsts")
            .mapInArrow(_without_repeats(min_words, heavy, shared), "doc_id long, n_words long, n_removed long, text string"))
