"""Benchmark decontamination with suffix arrays over the training text.

Training documents are indexed where they lie: every task builds suffix arrays
over the words of its documents. Each word position of the benchmark starts a
search in them, which finds all places of its next words by bisection. Runs of
neighbouring places are the longest verbatim matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.llm.batches import slices
from demandlab.llm.words import Words, words_of

WINDOW = 10
SHORTEST = 5
BLOCK_BYTES = 16 << 20
PLACES = 1 << 20
_RUNS = "array<struct<item_id:string,item_word:long,doc_word:long,n_words:long>>"
_RUN = pa.struct([("item_id", pa.string()), ("item_word", pa.int64()), ("doc_word", pa.int64()), ("n_words", pa.int64())])


def _keys(codes: np.ndarray) -> np.ndarray:
    """The next four 16-bit word codes from each position as one number that sorts like them."""
    padded = np.concatenate((codes, np.zeros(3, np.uint16))).astype(np.uint64)
    n = len(codes)
    return padded[:n] << np.uint64(48) | padded[1:n + 1] << np.uint64(32) | padded[2:n + 2] << np.uint64(16) | padded[3:n + 3]


class SuffixArray:
    """Word positions in the order of their next twelve word codes."""

    def __init__(self, hashes: np.ndarray):
        keys = _keys((hashes >> np.uint64(48)).astype(np.uint16))
        self.order = np.argsort(keys)
        first = keys[self.order]
        same = np.concatenate(([False], first[1:] == first[:-1], [False]))
        tied = np.flatnonzero(same[:-1] | same[1:])
        keys = np.concatenate((keys, np.zeros(8, np.uint64)))
        at = self.order[tied]
        self.order[tied] = at[np.lexsort((keys[at + 8], keys[at + 4], keys[at]))]
        self.keys = [keys[self.order + k] for k in (0, 4, 8)]

    def bisect(self, wanted: list[np.ndarray], right: bool) -> np.ndarray:
        """The first place of each wanted key, or the first one behind it."""
        low = np.searchsorted(self.keys[0], wanted[0], "left")
        high = np.searchsorted(self.keys[0], wanted[0], "right")
        while (low < high).any():
            middle = np.minimum((low + high) // 2, len(self.order) - 1)
            a, b = self.keys[1][middle], self.keys[2][middle]
            before = (a < wanted[1]) | (a == wanted[1]) & ((b <= wanted[2]) if right else (b < wanted[2]))
            open_ = low < high
            low = np.where(open_ & before, middle + 1, low)
            high = np.where(open_ & ~before, middle, high)
        return low


class Benchmark:
    """The test suffixes of a block of benchmark items: ``window`` words each, or a whole item of fewer, ``shortest`` at least."""

    def __init__(self, item_ids: list[str], texts: pa.Array, window: int, shortest: int = 1):
        words = words_of(texts)
        self.ids, self.hashes = item_ids, np.concatenate((words.hashes, np.zeros(window, np.uint64)))
        end = np.repeat(words.bounds[1:], words.counts)
        start = np.repeat(words.bounds[:-1], words.counts)
        at = np.arange(len(words.hashes))
        self.at = np.flatnonzero((at + window <= end) | (at == start) & (end - start >= shortest))
        self.item = np.repeat(np.arange(len(item_ids)), words.counts)[self.at]
        self.word = self.at - start[self.at]
        self.end = end[self.at]
        self.length = np.minimum(self.end - self.at, window)
        codes = (self.hashes >> np.uint64(48)).astype(np.uint16)
        place = np.arange(12)
        taken = codes[np.minimum(self.at[:, None] + place, len(codes) - 1)]
        inside = place < self.length[:, None]
        self.low = self._pack(np.where(inside, taken, 0))
        self.high = self._pack(np.where(inside, taken, 0xFFFF))

    @staticmethod
    def _pack(codes: np.ndarray) -> list[np.ndarray]:
        four = codes.astype(np.uint64).reshape(len(codes), 3, 4) << np.array([48, 32, 16, 0], np.uint64)
        return list(np.bitwise_or.reduce(four, axis=2).T)

    def search(self, words: Words) -> np.ndarray:
        """Longest verbatim matches as rows of document word (over all texts), item, item word and length.

        Places are looked at in parts of about ``PLACES``. Of each part only those stay at which a longest match
        begins or ends, so a word that both sides repeat very often takes little memory.
        """
        if not len(self.at) or not len(words.hashes):
            return np.zeros((0, 4), np.int64)
        index = SuffixArray(words.hashes)
        low, high = index.bisect(self.low, False), index.bisect(self.high, True)
        total = np.concatenate(([0], np.cumsum(np.maximum(high - low, 0))))
        text_start, text_end = (np.repeat(x, words.counts) for x in (words.bounds[:-1], words.bounds[1:]))
        begins, ends = [], []
        first = 0
        while first < len(low):
            last = max(first + 1, int(np.searchsorted(total, total[first] + PLACES, "right")) - 1)
            query = np.repeat(np.arange(first, last), np.diff(total[first:last + 1]))
            place = index.order[np.arange(total[first], total[last]) - total[query] + low[query]]
            first = last
            inside = place + self.length[query] <= text_end[place]
            query, place = query[inside], place[inside]
            for k in range(int(self.length.max())):  # word codes can agree where words differ
                same = (k >= self.length[query]) | (
                    words.hashes[np.minimum(place + k, len(words.hashes) - 1)] == self.hashes[self.at[query] + k])
                query, place = query[same], place[same]
            at, behind = self.at[query], place + self.length[query]
            begin = (self.word[query] == 0) | (place == text_start[place]) | (words.hashes[place - 1] != self.hashes[at - 1])
            after = at + self.length[query]
            end = (after == self.end[query]) | (behind == text_end[place]) | (
                words.hashes[np.minimum(behind, len(words.hashes) - 1)] != self.hashes[np.minimum(after, len(self.hashes) - 1)])
            begins.append((self.item[query[begin]], self.word[query[begin]], place[begin]))
            ends.append((self.item[query[end]], self.word[query[end]], place[end], behind[end]))
        item, word, place = (np.concatenate(x) for x in zip(*begins))
        order = np.lexsort((place, place - word, item))
        last_item, last_word, last_place, behind = (np.concatenate(x) for x in zip(*ends))
        until = behind[np.lexsort((last_place, last_place - last_word, last_item))]
        return np.stack((place[order], item[order], word[order], until - place[order]), axis=1)


def _blocks(spark: SparkSession, benchmark: DataFrame, window: int, shortest: int = 1) -> list:
    """The benchmark's suffixes as broadcasts of about ``BLOCK_BYTES`` of text each, read one after another."""
    blocks, ids, texts, size = [], [], [], 0
    for item_id, text in benchmark.where("text is not null").toLocalIterator():
        ids.append(item_id or "")
        texts.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            blocks.append(spark.sparkContext.broadcast(Benchmark(ids, pa.array(texts, pa.string()), window, shortest)))
            ids, texts, size = [], [], 0
    if ids or not blocks:
        blocks.append(spark.sparkContext.broadcast(Benchmark(ids, pa.array(texts, pa.string()), window, shortest)))
    return blocks


def _items(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    return benchmark.select(F.col(item_col).cast("string"), F.col(text_col).alias("text"))


def _match(block):
    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = block.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part.column("text"))
                found = items.search(words)
                doc = np.searchsorted(words.bounds, found[:, 0], "right") - 1
                order = np.lexsort((found[:, 1], found[:, 0]))
                found, doc = found[order], doc[order]
                runs = pa.StructArray.from_arrays(
                    [pa.array([items.ids[x] for x in found[:, 1]], pa.string()), pa.array(found[:, 2]),
                     pa.array(found[:, 0] - words.bounds[doc]), pa.array(found[:, 3])], fields=list(_RUN))
                new = pa.ListArray.from_arrays(np.searchsorted(doc, np.arange(part.num_rows + 1)).astype(np.int32), runs)
                old = part.column("matches")
                if len(old.flatten()):  # matches of earlier blocks
                    new = pa.array([a + b for a, b in zip(old.to_pylist(), new.to_pylist())], pa.list_(_RUN))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text"), pa.array(words.counts), _covered(words, new), new],
                    ["doc_id", "text", "n_words", "n_hit", "matches"])
    return match


def _covered(words: Words, matches: pa.ListArray) -> pa.Array:
    """How many words of each text lie in its matches."""
    runs = matches.flatten()
    start = runs.field("doc_word").to_numpy() + np.repeat(words.bounds[:-1], matches.value_lengths().to_numpy())
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + runs.field("n_words").to_numpy(), -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(change[:-1]) > 0)))
    return pa.array(np.diff(covered[words.bounds]))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document with its verbatim matches of benchmark items.

    Returns doc_id, n_words, n_hit (words inside a match) and matches: item_id,
    first word in the item, first word in the document and number of words.
    Matches are at least ``window`` words long, or a whole item of fewer words.
    A null text has no words; items without words match nothing; an item
    without an id has the empty id. Rows that repeat are judged alike. The
    benchmark is read and sent to the tasks in blocks of bounded size, and
    every document is searched for every block in one pass.
    """
    found = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                        F.array().cast(_RUNS).alias("matches"))
    for block in _blocks(docs.sparkSession, _items(benchmark, item_col, item_text_col), window):
        found = found.mapInArrow(_match(block), f"doc_id long, text string, n_words long, n_hit long, matches {_RUNS}")
    return found.drop("text")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window: int = WINDOW, shortest: int = SHORTEST) -> DataFrame:
    """The documents, all columns, without those that hold a match of any benchmark item.

    Items of fewer than ``shortest`` words, such as "yes", stand in ordinary text and remove nothing. Null texts and
    texts without words stay; rows that repeat stay or go together.
    """

    def clean(block):
        def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text_col):
                    words = words_of(part.column(text_col))
                    hit = np.searchsorted(words.bounds, block.value.search(words)[:, 0], "right") - 1
                    stays = np.ones(part.num_rows, bool)
                    stays[hit] = False
                    yield part.filter(pa.array(stays))
        return keep

    for block in _blocks(docs.sparkSession, _items(benchmark, item_col, item_text_col), window, shortest):
        docs = docs.mapInArrow(clean(block), docs.schema)
    return docs
