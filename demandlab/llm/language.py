"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language in order of frequency.
A document gets the language whose profile is nearest to its own list, by the
sum of the distances between the places of its n-grams in both lists.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.llm.batches import slices
from demandlab.llm.words import text_bytes

DEPTH = 300
UNDETERMINED = "und"

# Bytes of letters, with A-Z read as a-z; every other ASCII byte separates words.
_LETTER = np.full(256, 0x20, np.uint8)
_LETTER[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTER[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTER[0x80:] = np.arange(0x80, 0x100)


def _grams(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three UTF-8 bytes and their counts; none spans two separators."""
    padded = np.concatenate(([np.uint8(0x20)], _LETTER[text], [np.uint8(0x20)])).astype(np.uint32)
    space = padded == 0x20
    keep = ~(space[:-1] & space[1:])
    one = padded[~space]
    two = (padded[:-1] << 8 | padded[1:])[keep]
    three = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[keep[:-1] & keep[1:]]
    return np.unique(np.concatenate((one, two, three)), return_counts=True)


def _ranked(grams: np.ndarray, counts: np.ndarray, depth: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by their bytes."""
    order = counts.astype(np.int64) * -(1 << 24) + grams
    if len(order) > depth:
        order = np.partition(order, depth)[:depth]
    return np.sort(order) & ((1 << 24) - 1)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 2 << 20):
            lang = pd.Series(part.column("lang").to_pandas())
            for value, rows in lang.groupby(lang).groups.items():
                joined = pa.array([" ".join(part.column("text").take(pa.array(rows)).fill_null("").to_pylist())])
                grams, counts = _grams(text_bytes(joined)[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value] * len(grams), pa.string()), pa.array(grams.astype(np.int32)), pa.array(counts)],
                    ["lang", "gram", "n"])


def language_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", depth: int = DEPTH) -> DataFrame:
    """lang, gram, place: the ``depth`` most frequent n-grams of each language over all rows that name one."""
    named = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    counts = (named.mapInArrow(_count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    # The n-grams of a language are at most 2 ** 24, whatever the corpus; each task keeps its own first ones.
    part = F.pmod(F.xxhash64("gram"), F.lit(16))
    first = Window.partitionBy("lang", "part").orderBy(F.desc("n"), "gram")
    place = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (counts.withColumn("part", part).withColumn("place", F.row_number().over(first)).where(F.col("place") <= depth)
            .withColumn("place", F.row_number().over(place) - 1).where(F.col("place") < depth).select("lang", "gram", "place"))


class Profiles:
    """The place of every n-gram in every language's profile; the depth where it has none."""

    def __init__(self, rows: pd.DataFrame, depth: int):
        self.langs, self.depth = sorted(rows["lang"].unique()), depth
        self.grams, column = np.unique(rows["gram"].to_numpy(int), return_inverse=True)
        # The last column stands for n-grams that no profile holds.
        self.places = np.full((len(self.langs), len(self.grams) + 1), depth, np.int32)
        self.places[np.searchsorted(self.langs, rows["lang"].to_numpy(str)), column] = rows["place"]

    def _places(self, grams: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.grams[:-1], grams)
        return self.places[:, np.where(self.grams[at] == grams, at, len(self.grams))]

    def judge(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        data, offsets = text_bytes(texts)
        found, scores = [], []
        for row, (at, to) in enumerate(zip(offsets, offsets[1:])):
            text = data[at:to]
            letters = _LETTER[text] != 0x20
            if not self.langs or not letters.any() or not (
                    (letters & (text < 0x80)).any() or any(map(str.isalpha, texts[row].as_py()))):
                found.append(UNDETERMINED)
                scores.append(0.0)
                continue
            own = _ranked(*_grams(text), self.depth)
            places = self._places(own)
            away = np.where(places == self.depth, self.depth, np.abs(places - np.arange(len(own)))).sum(axis=1)
            best = int(away.argmin())
            found.append(self.langs[best])
            scores.append(1 - float(away[best]) / (self.depth * len(own)))
        return found, scores


def _broadcast(profiles: DataFrame, depth: int):
    return profiles.sparkSession.sparkContext.broadcast(Profiles(profiles.toPandas(), depth))


def identify_language(docs: DataFrame, profiles: DataFrame, id_col: str = "doc_id", text_col: str = "text", depth: int = DEPTH) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1, higher is nearer) for every document, from its whole text.

    A text that is null or has no letter, and any text when there are no
    profiles, is ``und`` with score 0. Ties go to the language that sorts first.
    The profiles, ``depth`` rows for each language, are gathered into a table.
    """
    held = _broadcast(profiles, depth)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = held.value.judge(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        judge, f"doc_id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double")


def drop_undetermined(docs: DataFrame, profiles: DataFrame, text_col: str = "text", depth: int = DEPTH) -> DataFrame:
    """The documents, all columns, without those whose language cannot be told."""
    held = _broadcast(profiles, depth)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = held.value.judge(batch.column(text_col))[0]
            yield batch.filter(pa.array([x != UNDETERMINED for x in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column, parts: int = 5) -> Column:
    """Whether a document is kept from training: a fixed part of all, told by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts)) == 0, F.lit(False))
