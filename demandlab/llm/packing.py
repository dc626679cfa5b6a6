"""Packing by lexical retrieval: related documents fill a training sequence together.

Documents are sorted by content and cut into shards, each with an inverted
index. Two weighted min-hashes of a document's words are its place in that
order: documents that share rare words tend to have the same ones, however
large the corpus is. Groups of one min-hash that are smaller than a shard lie in
it side by side, larger ones are cut by the second min-hash and then by a salt.

A seed document asks its shard's index for the unused documents that BM25 ranks
nearest, and they fill the seed's sequence in that order. The one that no longer
fits is cut there; its rest opens the next sequence and it becomes the next
seed. So only the last sequence of a shard has free room.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.llm.batches import runs, slices
from demandlab.llm.tokens import encoder
from demandlab.llm.words import mix, words_of

WINDOW = 2048
SHARD_WORDS = 1_000_000
K1, B = 1.2, 0.75
# Words share this many counters of document frequencies.
_BITS = 18
# Documents whose places tell where a shard's range ends.
_SAMPLED = 256
# A word that one in so many documents of a shard holds has a weight for each of them.
_COMMON = 16
# Up to so many documents of a shard are compared in one go by their common words.
_TABLE = 4096
_FEW = 8
_PIECE = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of each text: text, word, times; and the words of each text."""
    words = words_of(texts)
    text = np.repeat(np.arange(len(texts)), words.counts)
    term = (words.hashes >> np.uint64(64 - _BITS)).astype(np.int64)
    pair, times = np.unique(text << _BITS | term, return_counts=True)
    return pair >> _BITS, pair & ((1 << _BITS) - 1), times, words.counts


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            _, term, _, length = _terms(part.column("text"))
            found, n = np.unique(term, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate((found, [-1, -2]))), pa.array(np.concatenate((n, [len(length), length.sum()])))],
                                             ["term", "n"])


def _lateness(frequency: np.ndarray, rarity: np.ndarray, n_docs: float) -> np.ndarray:
    """How late each word comes in the random orders of a min-hash.

    Rare words come early. A word of more documents than a shard has comes later, as they can't all meet, and one of a
    single document last.
    """
    return np.where(frequency > 1, np.maximum(1, frequency / n_docs) / rarity ** 2, 1e9)


def _places(texts: pa.Array, salt: np.ndarray, lateness: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's place in the order by content, and its number of words."""
    words = words_of(texts)
    late, some = lateness[words.hashes >> np.uint64(64 - _BITS)], np.flatnonzero(words.counts)
    place, free = np.zeros(len(texts), np.int64), 63
    for bits in (24, 18):
        first = np.zeros(len(texts), np.int64)
        if len(some):
            least = np.minimum.reduceat(mix(words.hashes + np.uint64(bits)) * late, words.bounds[some])
            first[some] = mix(least.view(np.uint64)) >> np.uint64(64 - bits)
        free -= bits
        place |= first << free
    return place | salt & ((1 << free) - 1), words.counts


def _shard_ends(rows: DataFrame, lateness: Broadcast, shards: int, n_docs: int) -> np.ndarray:
    """The places that cut the order by content into shards of near equal words, from a sample of the documents."""
    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                place, n = _places(part.column("text"), part.column("salt").to_numpy(), lateness.value)
                yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(n + 1)], ["place", "n"])

    part = min(1.0, _SAMPLED * shards / n_docs)
    sampled = rows.where(F.pmod(F.shiftright("salt", 32), F.lit(1 << 20)) < int(part * (1 << 20)))
    found = sampled.mapInArrow(placed, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas().sort_values("place")
    if not len(found):
        return np.zeros(0, np.int64)
    sums = np.cumsum(found["n"].to_numpy())
    return found["place"].to_numpy()[np.searchsorted(sums, sums[-1] * np.arange(1, shards) / shards)]


def _best_first(score: np.ndarray) -> Iterator[int]:
    """All documents with a score, the highest first; the first few are found without sorting."""
    for _ in range(_FEW):
        best = int(np.argmax(score))
        if score[best] <= 0:
            return
        score[best] = 0
        yield best
    near = np.flatnonzero(score)
    yield from near[np.argsort(-score[near], kind="stable")]


def _related_order(texts: pa.Array, lengths: np.ndarray, rarity: np.ndarray, usual: float) -> list[int]:
    """The order in which the documents of a shard follow each other."""
    text, term, times, words = _terms(texts)
    weight = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * words[text] / usual))
    _, term, held = np.unique(term, return_inverse=True, return_counts=True)
    common = held * _COMMON > len(texts)
    row, often = np.cumsum(common) - 1, common[term]
    table = np.zeros((int(common.sum()), len(texts)), np.float32)
    table[row[term[often]], text[often]] = weight[often]
    compared = (table > 0).astype(np.float32).T @ table if len(texts) <= _TABLE else None
    asked = row[term[often]]
    asked_bounds = np.searchsorted(text[often], np.arange(len(texts) + 1))
    rare = np.flatnonzero(~often & (held[term] > 1))
    by_term = rare[np.argsort(term[rare] * len(texts) + text[rare])]
    posted, posted_weight = text[by_term], weight[by_term]
    lists = np.where(common, 0, np.where(held > 1, held, 0))
    low, size = (np.cumsum(lists) - lists)[term[rare]], held[term[rare]]
    bounds = np.searchsorted(text[rare], np.arange(len(texts) + 1))

    shares = (np.diff(bounds) > 0) | (np.diff(asked_bounds) > 0)

    def scores(seed: int) -> np.ndarray:
        """BM25 of every document for all words of the seed."""
        own = slice(bounds[seed], bounds[seed + 1])
        n = size[own]
        at = np.arange(n.sum()) + np.repeat(low[own] - np.cumsum(n) + n, n)
        by_common = table[asked[asked_bounds[seed]:asked_bounds[seed + 1]]].sum(axis=0) if compared is None else compared[seed]
        return np.bincount(posted[at], posted_weight[at], len(texts)) + by_common

    unused, order, filled, following = np.ones(len(texts), bool), [], 0, 0

    def take(doc: int) -> None:
        nonlocal filled
        unused[doc] = False
        order.append(doc)
        filled += int(lengths[doc])

    while len(order) < len(texts):
        while not unused[following]:
            following += 1
        seed = following
        take(seed)
        # A document that shares no word with others has no neighbours to look for.
        while seed is not None and shares[seed] and (room := -filled % WINDOW):
            near = _best_first(scores(seed) * unused)
            seed = None
            for doc in near:
                take(int(doc))
                room -= int(lengths[doc])
                if room <= 0:
                    seed = int(doc)
                    break
    return order


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents' token ids as pieces of sequences of at most ``WINDOW`` ids.

    tokenizer: the content of a tokenizer file. Every text, followed by
    ``end_id``, is cut into one or more pieces: doc_id, start and length (in the
    document's ids), doc_tokens, sequence_id, offset (in the sequence) and ids
    (little-endian unsigned 32-bit integers). Null texts are empty and hold the
    end id alone; rows that repeat, with or without a doc_id, are packed like
    any other. Word frequencies come from all documents; their number of
    counters is fixed. A shard holds about ``SHARD_WORDS`` words of documents
    with similar content.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).withColumn("salt", F.xxhash64("doc_id", "text"))
    counts = rows.select("text").mapInArrow(_count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = dict(zip(counts["term"], counts["n"]))
    n_docs, n_words = counts.pop(-1, 0), counts.pop(-2, 0)
    frequency = np.zeros(1 << _BITS)
    frequency[list(counts)] = list(counts.values())
    rarity = np.log1p((n_docs - frequency + 0.5) / (frequency + 0.5))
    context = docs.sparkSession.sparkContext
    held = context.broadcast(rarity)
    usual, shards = max(1.0, n_words / max(1, n_docs)), max(1, round((n_words + n_docs) / SHARD_WORDS))
    lateness = context.broadcast(_lateness(frequency, rarity, max(1, n_docs / shards)))

    bounds = _shard_ends(rows, lateness, shards, n_docs) if shards > 1 else np.zeros(0, np.int64)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                place, _ = _places(part.column("text"), part.column("salt").to_numpy(), lateness.value)
                yield part.append_column("shard", pa.array(np.searchsorted(bounds, place)))

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for shard in runs(batches, "shard"):
            texts = shard.column("text").combine_chunks()
            ids = known.encode_all(texts, end)
            length = pc.binary_length(ids).to_numpy() // 4
            order = np.array(_related_order(texts, length, held.value, usual))
            length = length[order]
            ends = np.cumsum(length)
            cuts = np.union1d(ends, np.arange(0, ends[-1], WINDOW))
            begin = np.union1d([0], cuts)[:-1]
            doc = np.searchsorted(ends, begin, "right")
            size = np.diff(np.append(begin, ends[-1]))
            stream = ids.take(pa.array(order)).buffers()[2]
            pieces = pa.Array.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(np.append(begin, ends[-1]) * 4), stream])
            made = pa.RecordBatch.from_arrays(
                [shard.column("doc_id").combine_chunks().take(pa.array(order[doc])), pa.array(begin - (ends - length)[doc]), pa.array(size),
                 pa.array(length[doc]), pa.array(begin // WINDOW + (shard.column("shard")[0].as_py() << 32)), pa.array(begin % WINDOW), pieces],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            for at in range(0, made.num_rows, 2000):
                part = made.slice(at, 2000)
                yield part.set_column(6, "ids", part.column("ids").cast(pa.binary()))

    return (rows.mapInArrow(deal, "doc_id long, text string, salt long, shard long").repartition(shards, "shard")
            .sortWithinPartitions("shard", "doc_id", "salt").mapInArrow(fill, _PIECE))
