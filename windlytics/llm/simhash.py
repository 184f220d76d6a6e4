"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Two fingerprints within four of 64 bits differ by one bit at most in one of three bit bands.
So each band has a vantage-point tree over band values: an inner node parts them by
Hamming distance from its vantage value, and the triangle inequality says which side can hold
neighbours within one bit. Leaves are the shards. A fingerprint lives in one leaf per band and
visits the later leaves that its radius reaches, where full fingerprints are compared exactly.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlytics.llm.components import connected_components
from windlytics.llm.tables import map_columns, read_corpus_table, stored

BANDS = ((0, 21), (21, 21), (42, 22))  # first bit and width
LEAF_SIZE = 2048  # distinct fingerprints aimed at per leaf
SAMPLE_SIZE = 1 << 16  # most fingerprints that the trees are fitted on
CELLS = 1 << 21  # distances computed at once


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles.

    Words are parted by ASCII white space, A-Z count as a-z. A text with fewer words than a
    shingle has one shingle of them all; without words the fingerprint is zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42)
                          for a, b in zip(starts[:n].tolist(), (ends[-n:] - 1).tolist(), strict=True)), np.uint64, n)
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        votes += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = 4, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``simhash``, the fingerprint as a signed 64-bit integer."""
    def compute(batch):
        prints = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], dtype=np.uint64)
        return [prints.view(np.int64)]
    return map_columns(docs, compute, "simhash bigint", drop)


def grow_tree(values: np.ndarray, leaves: int, rng: np.random.Generator) -> list[tuple[int, int, int, int]]:
    """A vantage-point tree over band values: nodes (vantage, distance, near child, far child).

    A child ``-1 - k`` is leaf ``k``. Nodes are halved at the median distance until the asked
    number of leaves is reached or no distance parts the values.
    """
    nodes: list[tuple[int, int, int, int]] = []
    count = 0

    def grow(some: np.ndarray, wanted: int) -> int:
        nonlocal count
        if wanted > 1 and some.size > 1:
            vantage = rng.choice(some)
            away = np.bitwise_count(some ^ vantage)
            cut = int(np.median(away))
            near = away <= cut
            if near.all():
                cut -= 1
                near = away <= cut
            if near.any() and not near.all():
                at = len(nodes)
                nodes.append((0, 0, 0, 0))
                nodes[at] = (int(vantage), cut, grow(some[near], wanted // 2), grow(some[~near], wanted - wanted // 2))
                return at
        count += 1
        return -count

    grow(values, leaves)
    return nodes


def reached_leaves(nodes: list, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and leaves such that the leaf can hold a value within ``radius`` of the row's value."""
    rows, leaves = [], []
    todo = [(0 if nodes else -1, np.arange(values.size))]
    while todo:
        at, some = todo.pop()
        if at < 0:
            rows.append(some)
            leaves.append(np.full(some.size, -1 - at, dtype=np.int64))
        elif some.size:
            vantage, cut, near, far = nodes[at]
            away = np.bitwise_count(values[some] ^ np.uint64(vantage)).astype(np.int64)
            todo += [(near, some[away - radius <= cut]), (far, some[away + radius > cut])]
    return np.concatenate(rows), np.concatenate(leaves)


def linked_stars(values: np.ndarray, home: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect all fingerprints of a leaf linked within ``distance``, through its own.

    A group is grown from one of its members, and what has joined a group is compared no more,
    so a dense group of n fingerprints gives n - 1 pairs and isn't compared pair by pair.
    """
    alive = np.ones(values.size, dtype=bool)
    found, roots = [], []

    def near(rows: np.ndarray, live: np.ndarray) -> np.ndarray:
        return np.bitwise_count(values[rows][:, None] ^ values[live]) <= distance

    seeds = np.flatnonzero(home)
    while seeds.size:
        live = np.flatnonzero(alive)
        step = max(1, CELLS // max(1, live.size))
        block, seeds = seeds[:step], seeds[step:]
        block = block[alive[block]]
        for root in block[near(block, live).sum(axis=1) > 1]:
            if not alive[root]:
                continue
            alive[root] = False
            edge = np.array([root])
            while edge.size:
                live = np.flatnonzero(alive)
                step = max(1, CELLS // max(1, live.size))
                joined = live[near(edge[:step], live).any(axis=0)]
                alive[joined] = False
                found.append(values[joined])
                roots.append(np.full(joined.size, values[root]))
                edge = np.concatenate((edge[step:], joined))
        alive[block] = False
    empty = np.empty(0, dtype=np.uint64)
    return np.concatenate([empty, *found]), np.concatenate([empty, *roots])


def link_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Pairs ``a, b`` that connect all distinct values of ``simhash`` within ``distance`` bits.

    Complete for distances up to five: one band then holds at most one differing bit. The trees
    are fitted on a bounded sample; every fingerprint is indexed and searched.
    """
    if distance > 2 * len(BANDS) - 1:
        raise ValueError(f"bands of radius 1 find distances up to {2 * len(BANDS) - 1}")
    total = prints.count()
    luck = F.pmod(F.xxhash64(F.lit(3), "simhash"), F.lit(1 << 30))
    sample = prints.where(luck <= int((1 << 30) * min(1.0, SAMPLE_SIZE / max(1, total)))).limit(2 * SAMPLE_SIZE)
    known = np.array([r[0] for r in sample.collect()], dtype=np.int64).view(np.uint64)
    rng = np.random.default_rng(5)
    leaves = max(1, -(-total // LEAF_SIZE))
    trees = [grow_tree(known >> np.uint64(at) & np.uint64((1 << width) - 1), leaves, rng) for at, width in BANDS]

    def route(batches):
        import pyarrow as pa
        for batch in batches:
            values = batch["simhash"].to_numpy(zero_copy_only=False).view(np.uint64)
            for band, (at, width) in enumerate(BANDS):
                part = values >> np.uint64(at) & np.uint64((1 << width) - 1)
                own, home = reached_leaves(trees[band], part, 0)
                lives = np.empty(values.size, dtype=np.int64)
                lives[own] = home
                rows, leaf = reached_leaves(trees[band], part, 1)
                # A pair meets where its later leaf is; that is enough.
                ahead = leaf >= lives[rows]
                rows, leaf = rows[ahead], leaf[ahead]
                yield pa.RecordBatch.from_pydict({
                    "leaf": leaf * len(BANDS) + band, "simhash": values[rows].view(np.int64), "home": leaf == lives[rows]})

    def compare(table):
        import pyarrow as pa
        values = table["simhash"].to_numpy().view(np.uint64)
        a, b = linked_stars(values, table["home"].to_numpy(), distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    routed = prints.select("simhash").mapInArrow(route, "leaf bigint, simhash bigint, home boolean")
    return routed.groupBy("leaf").applyInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4, carry: tuple[str, ...] = ()) -> DataFrame:
    """Fingerprint and group of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``simhash``, ``group`` (one fingerprint of the group) and
    ``component_id``, the smallest ``doc_id`` reachable over links of at most ``distance``
    bits. Null and wordless texts share fingerprint zero and so a group. A repeated ``doc_id``
    gives a row each; null ids are linked too, but name a group only if it has no other.
    Columns named in ``carry`` are returned too.
    """
    prints, _ = stored(with_fingerprints(docs.select("doc_id", "text", *carry), shingle, drop=("text",)), "fingerprints")
    # Copies share a fingerprint, so only distinct ones are indexed, compared and linked.
    distinct, _ = stored(prints.groupBy("simhash").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(distinct, distance)).withColumnRenamed("node", "simhash")
    grouped = distinct.join(roots, "simhash", "left").select(
        "simhash", "least", F.coalesce("root", "simhash").alias("group"))
    named = grouped.join(grouped.groupBy("group").agg(F.min("least").alias("component_id")), "group")
    return prints.join(named.select("simhash", "group", "component_id"), "simhash").select(
        "doc_id", *carry, "simhash", "group", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` without near duplicates: the row with the smallest ``doc_id`` of each group stays.

    Where rows of a group repeat that id, one of them stays; so does one row of a group that
    has null ids only.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = near_duplicate_groups(keyed, shingle, distance, carry=("_key",))
    chosen = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("group").agg(F.min("_key").alias("_key"))
    return keyed.join(chosen.select("_key"), "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_corpus_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
