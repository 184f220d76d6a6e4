"""Uniform shuffle: exact sizes, whole results and the right distribution."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from windlytics.llm.sharding import communication_matrix, draw_hypergeometric, shuffle_into_shards


def check_places(rows, shards):
    by = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(shards)}
    assert all(slots == list(range(len(slots))) for slots in by.values())
    sizes = [len(slots) for slots in by.values()]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


def test_every_row_gets_one_place(spark):
    rows = [(i, None if i % 7 == 0 else f"t{i % 5}", 1) for i in range(1000)] + [(3, "t3", 1)] * 40 + [(None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, slot int")
    got = shuffle_into_shards(frame, shards=24).collect()
    check_places(got, 24)
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter((a, b) for a, b, _ in rows)


def test_fewer_rows_than_shards_and_none(spark):
    check_places(shuffle_into_shards(spark.range(5), shards=24).collect(), 24)
    assert shuffle_into_shards(spark.range(0), shards=24).count() == 0


def test_result_does_not_depend_on_the_split(spark):
    place = lambda n: {r["id"]: (r["shard"], r["slot"]) for r in
                       shuffle_into_shards(spark.range(0, 500, 1, n), shards=6).collect()}
    assert place(1) == place(7)


def test_matrix_sums_are_exact():
    parts, buckets = [100, 0, 57, 43], [50, 50, 51, 49]
    matrix = communication_matrix(parts, buckets, seed=1)
    assert matrix.sum(axis=1).tolist() == parts and matrix.sum(axis=0).tolist() == buckets


def test_draws_follow_the_hypergeometric_law():
    rng = np.random.default_rng(4)
    own = np.array([draw_hypergeometric(rng, 300, 700, 50) for _ in range(6000)])
    assert abs(own.mean() - 15) < 0.2
    assert abs(own.var() - 50 * 0.3 * 0.7 * 950 / 999) < 0.6
    assert draw_hypergeometric(rng, 10**11, 23 * 10**11, 10**6) in range(35_000, 50_000)


def test_neighbours_part_as_often_as_chance(spark):
    shard = {r["id"]: r["shard"] for r in shuffle_into_shards(spark.range(4000), shards=8).select(
        "id", F.col("shard")).collect()}
    together = sum(shard[i] == shard[i + 1] for i in range(3999))
    assert abs(together - 3999 / 8) < 90
