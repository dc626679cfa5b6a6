"""Token ids in ORC files, in ascending order of document id.

ORC keeps integers run-length encoded in stripes with row indexes, and a Bloom
filter on the document id. Readers take the stripes in parallel and skip those
that cannot hold a wanted document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlab.llm.batches import slices
from demandlab.llm.tokens import encoder

SCHEMA = "part int, place long, doc_id long, ids array<int>"
ROW_INDEX_STRIDE = 1000


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, end it with ``end_id`` and write the ids to a new folder.

    tokenizer: the content of a tokenizer file. Null texts are empty, so they
    hold the end id alone. Null ids come first. Rows that repeat a doc_id are
    all kept, next to each other. Files are ranges of doc_id (and of the text's
    hash, should one id have very many rows): ``part`` numbers them in order
    and ``place`` the rows inside.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, place = encoder(tokenizer), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch, "text"):
                ids = known.encode_all(part.column("text"), end)
                bounds = (np.frombuffer(ids.buffers()[1], np.int64) // 4).astype(np.int32)
                values = pa.array(np.frombuffer(ids.buffers()[2], np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("part"), pa.array(np.arange(place, place + len(ids))), part.column("doc_id"),
                     pa.ListArray.from_arrays(bounds, values)], ["part", "place", "doc_id", "ids"])
                place += len(ids)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    key = ["doc_id", F.xxhash64("text")]
    (rows.repartitionByRange(*key).sortWithinPartitions(*key).withColumn("part", F.spark_partition_id())
     .mapInArrow(encode, SCHEMA)
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", str(ROW_INDEX_STRIDE)).orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """part, place, doc_id, ids. A filter on doc_id reads only the row groups that may hold it."""
    return spark.read.schema(SCHEMA).orc(path)


def token_positions(tokens: DataFrame, checksum) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of every stored document.

    checksum: from the bytes of a document's ids, as little-endian unsigned
    32-bit integers, to a number. Ids are counted inside each file and the
    files' totals, one row for each file, are summed up over the files.
    """
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            data = memoryview(ids.flatten().to_numpy().astype("<u4", copy=False)).cast("B")
            to = np.cumsum(ids.value_lengths().to_numpy())
            sums = [checksum(data[4 * a:4 * b]) for a, b in zip([0, *to[:-1]], to)]
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in ("part", "place", "doc_id")),
                                              ids.value_lengths().cast(pa.int64()), pa.array(sums, pa.int64())],
                                             ["part", "place", "doc_id", "n_tokens", "ids_crc32"])

    rows = tokens.mapInArrow(measure, "part int, place long, doc_id long, n_tokens long, ids_crc32 long").checkpoint()
    before = lambda window, column: F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    files = files.select("part", before(Window.orderBy("part"), "total").alias("file_start"))
    inside = before(Window.partitionBy("part").orderBy("place"), "n_tokens")
    return (rows.withColumn("inside", inside).join(files, "part")
            .select("doc_id", (F.col("file_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))
