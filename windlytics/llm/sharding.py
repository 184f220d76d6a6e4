"""Uniform shuffle of a table into shards of exact sizes.

A matrix says how many rows each source part sends to each bucket of a shard. It is drawn from
the distribution that a uniform permutation of all rows would give (sequential hypergeometric
draws with fixed row and column sums), so the table can be shuffled in one exchange: every part
permutes its rows and deals them out by its matrix row, and every bucket permutes what it got.
Only DataFrame functions touch the rows; the matrix itself is a bounded number of integers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windlytics.llm.tables import read_corpus_table

# Most entries of the communication matrix, which the session draws and broadcasts.
MAX_MATRIX_ENTRIES = 1 << 19


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken without replacement are among the ``good`` ones.

    Inverts the distribution over its mode +- 12 deviations, from exact neighbour ratios, so
    totals beyond a billion rows work too.
    """
    total = good + bad
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    mode = min(high, max(low, (draws + 1) * (good + 1) // (total + 2)))
    spread = (draws * (good / total) * (bad / total) * ((total - draws) / max(total - 1, 1))) ** 0.5
    reach = int(12 * spread) + 30
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    ratio = (good - k[:-1]) * (draws - k[:-1]) / ((k[:-1] + 1) * (bad - draws + k[:-1] + 1))
    weight = np.concatenate(([0.0], np.cumsum(np.log(ratio))))
    share = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(share, rng.random() * share[-1], side="right").clip(max=k.size - 1)])


def communication_matrix(part_sizes: list[int], bucket_sizes: list[int], seed: int) -> np.ndarray:
    """Rows that part ``i`` sends to bucket ``j`` under a uniform permutation of all rows."""
    rng = np.random.default_rng(seed)
    left = [int(n) for n in bucket_sizes]
    matrix = np.zeros((len(part_sizes), len(left)), dtype=np.int64)
    for i, size in enumerate(part_sizes):
        need, rest = int(size), sum(left)
        for j, room in enumerate(left):
            rest -= room
            got = draw_hypergeometric(rng, room, rest, need) if need else 0
            matrix[i, j] = got
            left[j] -= got
            need -= got
    return matrix


def even_sizes(total: int, n: int) -> list[int]:
    """``total`` split into ``n`` sizes that differ by one at most, the larger ones first."""
    return [total // n + (i < total % n) for i in range(n)]


def shuffle_into_shards(rows: DataFrame, shards: int = 24, seed: int = 20) -> DataFrame:
    """Deal all rows uniformly at random into ``shards`` shards whose sizes differ by at most one.

    Returns the columns of ``rows`` with ``shard`` (from 0) and ``slot``, the row's place in its
    shard (gapless from 0); input columns of these names are replaced. Nulls are ordinary
    values. Repeated rows each get a place of their own. An empty table gives an empty result.
    Rows are told apart by a hash over all their columns, so the result doesn't depend on how
    the input is split, and a task that runs again repeats its choice.
    """
    spark = rows.sparkSession
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_shard = max(1, min(-(-width // shards), int(MAX_MATRIX_ENTRIES**0.5) // shards))
    buckets = shards * per_shard
    parts = max(1, min(2 * width, MAX_MATRIX_ENTRIES // buckets))
    # The row is kept in one struct, so helper columns can't clash with its names.
    keyed = rows.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")).withColumn(
        "first", F.xxhash64(F.lit(seed), "row")).withColumn(
        "part", F.pmod(F.xxhash64(F.lit(seed + 1), "row"), F.lit(parts)).cast("int"))

    sizes = dict.fromkeys(range(parts), 0) | {r["part"]: r["count"] for r in keyed.groupBy("part").count().collect()}
    shard_sizes = even_sizes(sum(sizes.values()), shards)
    bucket_sizes = [n for size in shard_sizes for n in even_sizes(size, per_shard)]
    matrix = communication_matrix([sizes[p] for p in range(parts)], bucket_sizes, seed)
    dealt = spark.createDataFrame([(p, ends.tolist()) for p, ends in enumerate(matrix.cumsum(axis=1))],
                                  "part int, ends array<bigint>")
    offsets = [sum(bucket_sizes[b - b % per_shard:b]) for b in range(buckets)]

    sent = (keyed.withColumn("rank", F.row_number().over(Window.partitionBy("part").orderBy("first")))
            .join(F.broadcast(dealt), "part")
            .withColumn("bucket", F.expr("size(filter(ends, e -> e < rank))")))
    placed = sent.select("row", "bucket", F.xxhash64(F.lit(seed + 2), "row").alias("second")).withColumn(
        "place", F.row_number().over(Window.partitionBy("bucket").orderBy("second")))
    start = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("bucket") + 1)
    return placed.select("row.*", F.floor(F.col("bucket") / per_shard).cast("int").alias("shard"),
                         (start + F.col("place") - 1).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 uniformly shuffled shards.

    ``size`` is the UTF-8 length of the text (none for a null text) plus 8, ``text_crc32`` its
    unsigned checksum. Shard sizes follow the ``rows`` law: counts at most one apart.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    documents = read_corpus_table(spark, tables_dir, "documents").select(
        "doc_id", (F.length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
