"""Near copies: n-gram Jaccard join through a MinHash LSH forest.

Every distinct text gets a label of MinHash values per tree of the forest. The
labels of a tree, in sorted order, are the leaves of a prefix trie: texts that
share a prefix meet in a node. Leaves near each other show how similar the
near copies of this corpus are. Matched prefixes start at full depth and are
shortened until such copies share one in some tree with the target
probability; pairs that meet are then compared on their whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.llm.batches import runs, slices
from demandlab.llm.components import connected_components
from demandlab.llm.words import mix, shingles_of, words_of

TREES = 10
DEPTH = 8
RECALL = 0.999
BLOCK = 512
BLOCK_WORDS = 1 << 20
_COLUMNS = 2048


def prefix_length(similarity: np.ndarray, weight: np.ndarray, trees: int, depth: int, recall: float) -> int:
    """The longest prefix that lets a share ``recall`` of weighted pairs of the given similarities meet in some tree."""
    length = depth
    while length > 1 and np.average(1 - (1 - similarity ** length) ** trees, weights=weight) < recall:
        length -= 1
    return length


def _neighbours(depth: int):
    """How many of the other trees' values agree for leaves that share the first value of the sorted tree.

    Leaves are compared at distances 1, 2, 4 and so on; a pair at distance d
    stands for those at d to 2d - 1, so that large nodes count in full.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").flatten().to_numpy().reshape(batch.num_rows, -1)
            apart = 1
            while apart < len(labels):
                at = np.flatnonzero(labels[apart:, 0] == labels[:-apart, 0])
                if not len(at):
                    break
                pairs = np.bincount((labels[at, depth:] == labels[at + apart, depth:]).sum(axis=1)) * apart
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pairs))), pa.array(pairs)], ["agree", "pairs"])
                apart *= 2
    return compare


def matched_length(texts: DataFrame, similarity: float, trees: int, depth: int, recall: float) -> int:
    """How long a prefix near copies must share, from the similarities found in the first tree's sorted labels.

    It is never shorter than pairs of exactly ``similarity`` need, and that
    long where the tree holds no near copies.
    """
    values = (trees - 1) * depth
    least = similarity - (similarity * (1 - similarity) / values) ** 0.5  # values agree by chance; one standard error counts as near
    leaves = texts.select("label", "text_id").orderBy(F.slice("label", 1, depth), "text_id").select("label")
    found = (leaves.mapInArrow(_neighbours(depth), "agree long, pairs long").groupBy("agree").agg(F.sum("pairs").alias("pairs"))
             .where(F.col("agree") >= least * values).toPandas())
    if found.empty:
        return prefix_length(np.array([similarity]), np.ones(1), trees, depth, recall)
    near = found["agree"].to_numpy(float) / values
    # The rarer it is that such a pair shares a first value, the more pairs each one found stands for.
    return max(prefix_length(near, found["pairs"].to_numpy(float) / near, trees, depth, recall),
               prefix_length(np.array([similarity]), np.ones(1), trees, depth, recall))


def _labels(words: int, trees: int, depth: int):
    seeds = mix(np.arange(1, trees * depth + 1, dtype=np.uint64)) | np.uint64(1)

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = words_of(part.column("text"))
                shingles = shingles_of(found, words)
                some = np.flatnonzero(shingles.counts)
                labels = np.zeros((part.num_rows, trees * depth), np.uint16)
                sequence = np.zeros((part.num_rows, 2), np.uint64)
                if len(some):
                    at = shingles.bounds[some]
                    for k, seed in enumerate(seeds):
                        labels[some, k] = mix(np.minimum.reduceat(mix_light(shingles.hashes, seed), at)) & np.uint64(0xFFFF)
                    place = np.arange(len(found.hashes), dtype=np.uint64) - np.repeat(found.bounds[:-1], found.counts).astype(np.uint64)
                    at = found.bounds[some]
                    for k in (0, 1):
                        sequence[some, k] = np.add.reduceat(mix(found.hashes + mix(place * np.uint64(2) + np.uint64(k))), at)
                lists = pa.ListArray.from_arrays(np.arange(0, labels.size + 1, trees * depth, dtype=np.int32), labels.view(np.int16).ravel())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), pa.array(sequence[:, 0].view(np.int64)), pa.array(sequence[:, 1].view(np.int64)),
                     pa.array(found.counts), lists], ["doc_id", "text_hash", "h1", "h2", "n_words", "label"])
    return label


def mix_light(h: np.ndarray, seed: np.uint64) -> np.ndarray:
    """A permutation of 64-bit values for each odd ``seed``; equal to multiplying, folding and multiplying again."""
    h = h * seed
    h ^= h >> np.uint64(32)
    h *= seed
    return h


def _verify(words: int, similarity: float, trees: int):
    """Compare the texts that meet in a node; give each its links and the first text it hangs together with."""

    def spread(linked: np.ndarray) -> np.ndarray:
        label = np.arange(len(linked))
        while True:
            new = np.where(linked, label[None, :], len(linked)).min(axis=1)
            new = np.minimum(new, label)
            new = new[new]
            if (new == label).all():
                return label
            label = new

    def compare(group: pa.Table) -> pa.RecordBatch | None:
        n, tree = group.num_rows, group.column("tree")[0].as_py()
        block = group.column("block").to_numpy()
        nodes = group.column("nodes").combine_chunks().flatten().to_numpy().reshape(n, trees)
        pairs = np.triu(np.ones((n, n), bool), 1)
        if group.column("crossing")[0].as_py():
            pairs &= block[:, None] != block[None, :]
        for k in range(tree):  # met before
            pairs &= nodes[:, None, k] != nodes[None, :, k]
        rows = np.flatnonzero(pairs.any(axis=0) | pairs.any(axis=1))
        if not len(rows):
            return None
        pairs = pairs[np.ix_(rows, rows)]
        shingles = shingles_of(words_of(group.column("text").combine_chunks().take(pa.array(rows))), words)
        _, code = np.unique(shingles.hashes, return_inverse=True)
        owner = np.repeat(np.arange(len(rows)), shingles.counts)
        own = np.unique(code.astype(np.int64) * len(rows) + owner)
        code, owner = own // len(rows), own % len(rows)
        size = np.bincount(owner, minlength=len(rows))
        many = np.bincount(code) > 1
        shared, owner = (np.cumsum(many) - 1)[code[many[code]]], owner[many[code]]
        common = np.zeros((len(rows), len(rows)), np.float32)
        for low in range(0, int(many.sum()), _COLUMNS):
            a, b = np.searchsorted(shared, (low, low + _COLUMNS))
            table = np.zeros((len(rows), _COLUMNS), np.float32)
            table[owner[a:b], shared[a:b] - low] = 1
            common += table @ table.T
        either = size[:, None] + size[None, :] - common
        linked = pairs & (common >= similarity * either - 1e-6)
        if not linked.any():
            return None
        linked |= linked.T
        ids = group.column("text_id").to_numpy()[rows]
        first, links = ids[spread(linked)], linked.sum(axis=1)
        some = links > 0
        return pa.RecordBatch.from_arrays([pa.array(x[some].astype(np.int64)) for x in (ids, first, links)], ["a", "b", "links"])

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "meeting"):
            if (out := compare(group)) is not None:
                yield out
    return verify


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, similarity: float = 0.8,
                trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> DataFrame:
    """One row per document with its class of near copies.

    Returns doc_id, class_id (the smallest doc_id among documents that hang
    together through links), links (how many different texts have a Jaccard
    similarity of at least ``similarity`` with this one on ``words``-word
    shingles), copies (documents with exactly its words), kept (one document
    of each class) and text_hash (Spark's xxhash64 of the text). A text of fewer than ``words`` words has one shingle; a
    null text or one without words is alone in its class. Rows that repeat a
    doc_id are copies like any other and share the verdict of their text.

    Texts of the same words are compared once. The texts of a node are compared
    in blocks of about ``BLOCK`` texts or ``BLOCK_WORDS`` words; larger nodes
    become several blocks and every pair of blocks is compared, so no pair that
    meets is left out, no task holds a whole large node, and no row is made per
    pair.
    """
    row_key = lambda text_hash: F.xxhash64(F.col("doc_id").isNull(), "doc_id", text_hash)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    labelled = source.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _labels(words, trees, depth),
        "doc_id long, text_hash long, h1 long, h2 long, n_words long, label array<short>").checkpoint()
    texts = (labelled.where("n_words > 0").groupBy("h1", "h2")
             .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("n_words").alias("n_words"),
                  F.min(row_key("text_hash")).alias("row_key"))
             .withColumn("text_id", F.monotonically_increasing_id()).checkpoint())
    length = matched_length(texts, similarity, trees, depth, recall)
    texts = texts.withColumn("nodes", F.array(*[F.xxhash64(F.slice("label", k * depth + 1, length)) for k in range(trees)])).drop("label")
    meeting = texts.select("text_id", "n_words", F.posexplode("nodes").alias("tree", "node"))
    crowded = (meeting.groupBy("tree", "node").agg(F.count(F.lit(1)).alias("n"), F.sum("n_words").alias("words")).where("n > 1")
               .select("tree", "node", F.ceil(F.greatest(F.col("n") / BLOCK, F.col("words") / BLOCK_WORDS)).cast("int").alias("blocks"))
               .checkpoint())
    block = F.when(F.col("blocks") == 1, 0).otherwise(F.pmod(F.xxhash64("text_id"), F.col("blocks"))).cast("int")
    places = (meeting.join(crowded, ["tree", "node"]).withColumn("block", block)
              .groupBy("text_id").agg(F.collect_list(F.struct("tree", "node", "block", "blocks")).alias("places")))
    # The text of one row of each text that meets others; ids alone may be missing or shared by different texts.
    wanted = texts.join(places, "text_id").select("row_key", "text_id", "nodes", "places")
    other = F.explode(F.sequence(F.lit(0), F.col("place.blocks") - 1))
    compared = (source.withColumn("row_key", row_key(F.xxhash64("text"))).join(wanted, "row_key").dropDuplicates(["row_key", "text_id"])
                .withColumn("place", F.explode("places")).drop("places", "row_key").withColumn("other", other)
                .select("text_id", "text", "nodes", "place.tree", "place.block",
                        (F.col("place.block") != F.col("other")).alias("crossing"),
                        F.xxhash64("place.tree", "place.node", F.least("place.block", "other"),
                                   F.greatest("place.block", "other")).alias("meeting")))
    links = (compared.repartition("meeting").sortWithinPartitions("meeting", "text_id")
             .mapInArrow(_verify(words, similarity, trees), "a long, b long, links long").checkpoint())
    classes = (texts.select("text_id", "h1", "h2", "first_id", "copies")
               .join(links.groupBy(F.col("a").alias("text_id")).agg(F.sum("links").alias("links")), "text_id", "left")
               .join(connected_components(links).withColumnRenamed("node", "text_id"), "text_id", "left")
               .withColumn("component", F.coalesce("component", "text_id")))
    named = classes.groupBy("component").agg(F.min("first_id").alias("class_id"))
    classes = (classes.join(named, "component")
               .select("h1", "h2", "class_id", F.coalesce("links", F.lit(0).cast("long")).alias("links"), "copies").checkpoint())
    alone = F.col("copies").isNull()
    return labelled.drop("label").join(classes, ["h1", "h2"], "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0).cast("long")).alias("links"), F.coalesce("copies", F.lit(1).cast("long")).alias("copies"),
        (alone | F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("kept"), "text_hash")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents, all columns, with one document left of each class of near copies.

    Takes the options of ``near_copies``. Rows that repeat both doc_id and text
    share one verdict; drop exact copies first to be rid of them.
    """
    dropped = (near_copies(docs, id_col, text_col, **options).where("not kept")
               .select(F.col("doc_id").alias("near_copies.id"), F.col("text_hash").alias("near_copies.hash")))
    same = (F.col(f"`{id_col}`").eqNullSafe(F.col("`near_copies.id`"))
            & (F.xxhash64(F.col(f"`{text_col}`")) == F.col("`near_copies.hash`")))
    return docs.join(dropped, same, "left_anti")
