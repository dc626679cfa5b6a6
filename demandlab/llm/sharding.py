"""Shards of near equal size by sampled splitters.

Records are drawn with a chance that grows with their size; quantiles of the
drawn keys split the key's range. Ranges that turn out overfull are drawn from
again and split further. Shards are runs of ranges, cut where the bytes before
a record reach the next shard's part.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_SHARD = 8
RANGE_ROWS = 500_000
DRAWN_PER_RANGE = 32
_STEP = 32


def _range_of(splitters: list, key_type: str, point: Column) -> Column:
    """The number of splitters at or before the point, looked up in two steps."""
    item = f"struct<key:{key_type},row:bigint>"
    blocks = [splitters[k:k + _STEP] for k in range(0, len(splitters), _STEP)] or [[]]
    table = lambda value, kind: F.from_json(F.lit(json.dumps(value, default=str)), kind)
    passed = lambda points: F.size(F.filter(points, lambda s: s <= point))
    block = passed(table([x[0] for x in blocks[1:]], f"array<{item}>"))
    return block * _STEP + passed(F.element_at(table(blocks, f"array<array<{item}>>"), block + 1))


def assign_shards(records: DataFrame, key: str, size: str, shards: int) -> DataFrame:
    """The records with ``shard`` (0 to shards - 1) and ``slot``, gapless from 0 in each shard.

    ``size`` is a positive number. Shards differ by about one record's size.
    They are ranges of ``key``; null keys come first, and records of one key
    are told apart by their place in the stored table, so a key that holds a
    third of all rows is split like any other range. Other columns come along
    unchanged, but for the names ``shard`` and ``slot``, which are replaced.
    Only drawn keys, their number a multiple of the number of ranges, and one
    total for each range pass through the driver.
    """
    names = [x for x in records.columns if x not in ("shard", "slot")]
    stored = records.select(F.struct(*names).alias("record"), F.col(key).alias("key"), F.col(size).cast("long").alias("size"),
                            F.monotonically_increasing_id().alias("row")).checkpoint()
    rows, total = stored.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(shards * RANGES_PER_SHARD, -(-rows // RANGE_ROWS))
    weight = F.col("size") / max(1, total) / 2 + 1 / max(1, rows) / 2
    key_type, point = stored.schema["key"].dataType.simpleString(), F.struct("key", "row")
    chance = F.pmod(F.xxhash64("row", F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    splitters: list = []
    overfull, rate = None, ranges * DRAWN_PER_RANGE
    while True:
        place = _range_of(splitters, key_type, point)
        drawn = stored if overfull is None else stored.where(place.isin(overfull))
        drawn = drawn.where(chance < weight * rate).select("key", "row").orderBy("key", "row").collect()
        new = [[x.key, x.row] for x in drawn[DRAWN_PER_RANGE // 2::DRAWN_PER_RANGE]]
        known = {x["row"] for x in splitters}
        splitters += [{"key": k, "row": r} for k, r in new if r not in known]
        splitters.sort(key=lambda x: (x["key"] is not None, x["key"] if x["key"] is not None else 0, x["row"]))
        placed = stored.withColumn("range", _range_of(splitters, key_type, point))
        totals = {x["range"]: x for x in placed.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes")).collect()}
        overfull = [k for k, x in totals.items() if x["n"] > 3 and max(x["n"] / rows, x["bytes"] / total / 2) * ranges > 3]
        if not overfull or rate > 64 * ranges * DRAWN_PER_RANGE:
            break
        rate *= 4
    before_rows, before_bytes = [0], [0]
    for k in range(len(splitters) + 1):
        before_rows.append(before_rows[-1] + (totals[k]["n"] if k in totals else 0))
        before_bytes.append(before_bytes[-1] + (totals[k]["bytes"] if k in totals else 0))
    start = lambda sums: F.element_at(F.from_json(F.lit(json.dumps(sums)), "array<bigint>"), F.col("range") + 1)
    inside = Window.partitionBy("range").orderBy("key", "row")
    middle = start(before_bytes) + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    numbered = placed.select("record", F.least(F.lit(shards - 1), F.floor(middle * shards / max(1, total))).cast("int").alias("shard"),
                             (start(before_rows) + F.row_number().over(inside) - 1).alias("place")).checkpoint()
    first = numbered.groupBy("shard").agg(F.min("place").alias("first"))  # one row for each shard
    return (numbered.join(F.broadcast(first), "shard")
            .select("record.*", "shard", (F.col("place") - F.col("first")).cast("long").alias("slot")))
