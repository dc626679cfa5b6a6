"""Document quality by hierarchical empirical Bayes.

A linear classifier weighs what a document's words say. How good a host's and
a path's labelled documents are is estimated by grouped aggregation: a path
with few labels leans on its host and a host with few labels on the whole
corpus, as far as hosts and paths were found to differ. Both sources of
evidence are added up as log-odds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.llm.batches import slices
from demandlab.llm.words import Words, beginnings_of, text_bytes, words_of

LABELLED_ROWS = 20_000
# On the sum of absolute weights, so that few telling words decide and rare words have no say.
PENALTY = 0.0005
# Words of one stem share their first bytes.
_BEGINNINGS = (5, 7)
_BITS = 16
_LEVELS = 32
_FEATURES = (1 << _BITS) + 4 * _LEVELS
_MARK = np.zeros(256, np.int64)
_MARK[[x for x in range(0x21, 0x7F) if not chr(x).isalnum() and chr(x) not in ".,"]] = 1


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _prepared(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    return docs.select(*[F.col(name).alias(x) for x, name in columns.items()])


def _distinct(words: Words) -> np.ndarray:
    """The different words of each text: the text's number, then the word's feature."""
    text = np.repeat(np.arange(len(words.bounds) - 1), words.counts)
    return np.unique(text << _BITS | (words.hashes >> np.uint64(64 - _BITS)).astype(np.int64))


def _evidence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features that each text has, and where each text's features end.

    Features are words and their beginnings, by hash, and the level of some
    shares: marks among all characters, letters and digits of a word, different
    words among all, and the number of words.
    """
    words, (data, offsets) = words_of(texts), text_bytes(texts)
    own = _distinct(words)
    different = np.bincount(own >> _BITS, minlength=len(texts))
    marks = np.concatenate(([0], np.cumsum(_MARK[data])))[offsets]
    size, n = np.maximum(np.diff(offsets), 1), np.maximum(words.counts, 1)
    shares = [np.sqrt(np.diff(marks) / size), size / n / 20, different / n ** 0.8 / 2, np.log1p(words.counts) / 12]
    rows = np.arange(len(texts)) << _BITS + 1 | 1 << _BITS
    levels = [rows | k * _LEVELS + np.minimum(x * _LEVELS, _LEVELS - 1).astype(np.int64) for k, x in enumerate(shares)]
    own = np.unique(np.concatenate((own, *[_distinct(beginnings_of(texts, size)) for size in _BEGINNINGS])))
    every = np.sort(np.concatenate(((own >> _BITS) << _BITS + 1 | own & ((1 << _BITS) - 1), *levels)))
    return every & ((2 << _BITS) - 1), np.searchsorted(every >> _BITS + 1, np.arange(1, len(texts) + 1))


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found, ends = _evidence(part.column("text"))
            lists = pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), pa.array(found.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([lists, part.column("label")], ["found", "label"])


@dataclass
class QualityModel:
    """weights: of the features of a text, the last is for any text. rate: the share of good documents; paths, hosts: theirs."""

    weights: np.ndarray | None
    rate: float
    paths: DataFrame
    hosts: DataFrame


def _strength(groups: DataFrame, mean: Column) -> float:
    """How many labelled documents the parent's rate is worth, from how far groups differ beyond chance."""
    chance = F.sum(mean * (1 - mean))
    spread = F.sum((F.col("good") - F.col("n") * mean) ** 2 / F.col("n"))
    found = groups.agg(chance.alias("chance"), spread.alias("spread"), F.sum((F.col("n") - 1) * mean * (1 - mean)).alias("more")).first()
    if not found.more:
        return 100.0
    shared = max(0.0, (found.spread - found.chance) / found.more)  # correlation within a group
    return min(10_000.0, 1 / shared - 1) if shared > 0 else 10_000.0


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "host",
                path_col: str = "path", good_col: str = "good", labelled_rows: int = LABELLED_ROWS) -> QualityModel:
    """Learn from ``labels`` (id and whether the document is good).

    The classifier is fitted on about ``labelled_rows`` labelled documents at
    most, drawn by a hash of their id. Rates of hosts and paths count all
    labels. Labels that are null or name no document are not used.
    """
    good = labels.select(F.col(id_col).alias("id"), F.col(good_col).cast("double").alias("label")).where("label is not null").distinct()
    sites = _prepared(docs, {"id": id_col, "host": host_col, "path": path_col}).join(good, "id")
    paths = sites.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("good")).checkpoint()
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).checkpoint()
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    n = total.n or 0
    rate = (total.good + 1) / (n + 2) if n else 0.5
    shrunk = lambda strength, parent: (F.col("good") + strength * parent) / (F.col("n") + strength)
    hosts = hosts.select("host", shrunk(_strength(hosts, F.lit(rate)), F.lit(rate)).alias("host_rate"))
    under = paths.join(hosts, F.expr("1 = 1") & paths["host"].eqNullSafe(hosts["host"])).drop(hosts["host"])
    paths = under.select("host", "path", shrunk(_strength(under, F.col("host_rate")), F.col("host_rate")).alias("path_rate"))
    drawn = good.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30) < labelled_rows / max(1, n))
    weights = None
    if 0 < (total.good or 0) < n:
        vector = F.udf(lambda found: Vectors.sparse(_FEATURES, found, [1.0] * len(found)), VectorUDT())
        rows = (_prepared(docs, {"id": id_col, "text": text_col}).join(drawn, "id").select("text", "label")
                .mapInArrow(_features, "found array<int>, label double").select(vector("found").alias("features"), "label"))
        fitted = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=60).fit(rows)
        weights = np.append(fitted.coefficients.toArray(), fitted.intercept)
    return QualityModel(weights, rate, paths.checkpoint(), hosts.checkpoint())


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text", host_col: str = "host",
                  path_col: str = "path", threshold: float = 0.5) -> DataFrame:
    """doc_id, text_score, site_rate, quality (0 to 1) and kept of every document.

    Null texts are empty. Documents of a path, or host, without labels have the
    rate of their host, or of the corpus; so have those with a null host or
    path that no label shares. If labels were absent or all alike, the text
    says nothing and the site decides. Repeated rows are scored alike.
    """
    held, rate = docs.sparkSession.sparkContext.broadcast(model.weights), model.rate

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                if held.value is None:
                    chance = np.full(part.num_rows, rate)
                else:
                    found, ends = _evidence(part.column("text"))
                    sums = np.concatenate(([0.0], np.cumsum(held.value[found])))[np.concatenate(([0], ends))]
                    chance = 1 / (1 + np.exp(-np.diff(sums) - held.value[-1]))
                yield pa.RecordBatch.from_arrays([*(part.column(x) for x in ("id", "host", "path")), pa.array(chance)],
                                                 ["id", "host", "path", "text_score"])

    rows = _prepared(docs, {"id": id_col, "host": host_col, "path": path_col, "text": text_col})
    types = ", ".join(f"{x} {rows.schema[x].dataType.simpleString()}" for x in ("id", "host", "path"))
    scored = rows.mapInArrow(score, f"{types}, text_score double")
    hosts = model.hosts.withColumnRenamed("host", "h")
    paths = model.paths.withColumnsRenamed({"host": "ph", "path": "pp"})
    found = (scored.join(paths, F.col("host").eqNullSafe(F.col("ph")) & F.col("path").eqNullSafe(F.col("pp")), "left")
             .join(hosts, F.col("host").eqNullSafe(F.col("h")), "left")
             .withColumn("site_rate", F.coalesce("path_rate", "host_rate", F.lit(model.rate))))
    odds = _logit(F.col("text_score")) + _logit(F.col("site_rate")) - _logit(F.lit(model.rate))
    quality = 1 / (1 + F.exp(-odds))
    return found.select(F.col("id").alias("doc_id"), "text_score", "site_rate", quality.alias("quality"), (quality >= threshold).alias("kept"))
