"""Collocations by dynamic itemset counting: phrases of all lengths in the same cyclic scans.

The corpus is cut into shards that are scanned in turn, over and over. Words are counted from the
start. A longer phrase is counted as soon as both phrases of one word less are found to have reached
the threshold, and until it has seen every shard once. So scans of different lengths
overlap, and a phrase is only counted if it can be frequent.

Which phrases have reached the threshold is passed to the tasks as a bit set of fixed size. Phrases
that share a bit are counted needlessly, or in one shard twice; sums per shard put that right.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windlytics.llm.tables import read_corpus_table, stored

UNKNOWN_LANGUAGE = "und"
BITS = 1 << 26  # 8 MB for each length
BLOCK_WORDS = 1 << 21  # words of a block, which holds at least one text
COUNTED_PLACES = 1 << 18  # places of a block whose phrases are counted at once, about
_TURN = 17  # bits by which a phrase's hash is turned before the next word's is added
_BREAKS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


class _Numbers(dict):
    """Numbers of words in the order of their first appearance; 0 parts pieces, blanks have none."""

    def __init__(self):
        super().__init__({b"\n": 0, b"": -1})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) - 1
        return number


def _blocks(docs: DataFrame, shards: int) -> DataFrame:
    """Texts as word numbers: ``shard, lang, words`` (joined by blanks) and ``numbers`` (32-bit)."""
    schema = pa.schema([("lang", pa.string()), ("words", pa.binary()), ("numbers", pa.binary())])

    def encode(batches):
        known: dict[str, _Numbers] = defaultdict(_Numbers)
        parts: dict[str, list[np.ndarray]] = defaultdict(list)
        held = 0

        def blocks():
            rows = [(lang, b" ".join(list(known[lang])[2:]), np.concatenate(some).tobytes()) for lang, some in parts.items()]
            known.clear()
            parts.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
                words = (text.as_py() or "").encode().translate(_BREAKS).replace(b"\n", b" \n ").split(b" ")
                numbers = np.fromiter(map(known[lang].__getitem__, words), np.int32, len(words))
                parts[lang] += [numbers[numbers >= 0], np.zeros(1, np.int32)]
                held += len(words)
                if held >= BLOCK_WORDS:
                    yield blocks()
                    held = 0
        if parts:
            yield blocks()

    lang = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    rows = docs.select("text", lang).mapInArrow(encode, "lang string, words binary, numbers binary")
    return rows.select(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)).cast("int").alias("shard"), "*")


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _count_block(lang: str, words: list[bytes], numbers: np.ndarray, lengths: list[int], reached: dict, fresh: dict):
    """``length, phrases, counts`` for each of ``lengths`` in one block, in parts that each hold other phrases."""
    names = pa.array([b""] + words, pa.binary()).cast(pa.string())
    start = f"{lang}\0".encode()
    hashed = np.array([0] + [xxhash.xxh64_intdigest(start + word, 42) for word in words], np.uint64)
    inside, hashes = numbers > 0, hashed[numbers]
    for length in range(1, max(lengths) + 1):
        if length > 1:
            # Phrases from each place on, while all their words are of one piece.
            known, new = _has(reached[length - 1], hashes) & inside, _has(fresh[length - 1], hashes) & inside
            wanted = known[:-1] & known[1:] & (new[:-1] | new[1:])
            inside = inside[:-1] & (numbers[length - 1:] > 0)
            hashes = (hashes[:-1] << np.uint64(_TURN) | hashes[:-1] >> np.uint64(64 - _TURN)) ^ hashed[numbers[length - 1:]]
        else:
            wanted = inside
        if length not in lengths:
            continue
        places = np.flatnonzero(wanted & inside)
        # Equal phrases have equal hashes, so each part holds all occurrences of its phrases.
        parts = places.size // COUNTED_PLACES + 1
        part_of = (hashes[places] % np.uint64(parts)).astype(np.uint16)
        for part in range(parts):
            some = places[part_of == part]
            codes = numbers[some].astype(np.int64)
            for more in range(1, length):
                if more > 1:
                    codes = np.unique(codes, return_inverse=True)[1]
                codes = codes * len(hashed) + numbers[some + more]
            _, first, counts = np.unique(codes, return_index=True, return_counts=True)
            phrase = [names.take(pa.array(numbers[some[first] + i])) for i in range(length)]
            yield length, pc.binary_join_element_wise(*phrase, " ") if length > 1 else phrase[0], counts


def _scan(blocks: DataFrame, lengths: list[int], reached: dict, fresh: dict) -> DataFrame:
    """``length, lang, phrase, n`` of one shard, summed within blocks only, stored."""
    schema = pa.schema([("length", pa.int32()), ("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])
    pack = lambda sets: {k: zstandard.compress(bits.tobytes()) for k, bits in sets.items()}
    shared = blocks.sparkSession.sparkContext.broadcast((pack(reached), pack(fresh)))

    def count(batches):
        sets = [{k: np.frombuffer(zstandard.decompress(bits), np.uint8) for k, bits in packed.items()} for packed in shared.value]
        for batch in batches:
            for lang, words, numbers in zip(batch["lang"].to_pylist(), batch["words"], batch["numbers"], strict=True):
                listed = words.as_py().split(b" ") if len(words.as_py()) else []
                found = _count_block(lang, listed, np.frombuffer(numbers.as_py(), np.int32), lengths, *sets)
                for length, phrases, counts in found:
                    same = [pa.array([x], t).take(pa.array(np.zeros(len(counts), np.int8))) for x, t in ((length, pa.int32()), (lang, pa.string()))]
                    made = pa.RecordBatch.from_arrays([*same, phrases, pa.array(counts, pa.int64())], schema=schema)
                    yield from (made.slice(at, 1 << 16) for at in range(0, made.num_rows, 1 << 16))
            pa.default_memory_pool().release_unused()

    counts, _ = stored(blocks.select("lang", "words", "numbers").mapInArrow(count, "length int, lang string, phrase string, n bigint"),
                       "phrase-counts")
    shared.destroy()
    return counts


def _totals(scans: dict[int, DataFrame], length: int, shards: int, min_count: int, checks: list[int]) -> DataFrame:
    """``lang, phrase, n, reached`` over all ``scans`` so far; a shard that was scanned twice counts once.

    ``reached`` is the scan after the first of ``checks`` at which ``min_count`` were counted, null if there is none.
    """
    rows = [df.where(F.col("length") == length).select("lang", "phrase", "n", F.lit(t).alias("scan")) for t, df in scans.items()]
    sums = functools.reduce(DataFrame.unionByName, rows).groupBy("lang", "phrase").agg(
        *[F.sum(F.when(F.col("scan") == t, F.col("n")).otherwise(0)).alias(f"s{t}") for t in scans])
    of_shard = [[F.col(f"s{t}") for t in scans if t % shards == shard] for shard in range(shards)]
    n = sum((F.greatest(*some, F.lit(0)) for some in of_shard if some), F.lit(0))
    so_far = dict(zip(scans, accumulate(F.col(f"s{t}") for t in scans), strict=True))
    reached = F.coalesce(*[F.when(so_far[t] >= min_count, t + 1) for t in checks])
    return sums.select("lang", "phrase", n.alias("n"), reached.alias("reached"))


def _phrase_hash(lang: Column, phrase: Column) -> Column:
    """The hash that :func:`_count_block` gives a phrase."""
    add = lambda h, word: F.shiftleft(h, _TURN).bitwiseOR(F.shiftrightunsigned(h, 64 - _TURN)).bitwiseXOR(
        F.xxhash64(F.concat(lang, F.lit("\0"), word)))
    return F.aggregate(F.split(phrase, " "), F.lit(0).cast("bigint"), add)


def _bit_sets(totals: DataFrame) -> dict[int, np.ndarray]:
    """For each value of ``reached`` the bits of its phrases, put together from pieces of 4 KB."""
    at = _phrase_hash(F.col("lang"), F.col("phrase")).bitwiseAND(F.lit(BITS - 1))
    pieces = (totals.where("reached is not null").select("reached", at.alias("at")).groupBy("reached", F.shiftright("at", 15).alias("piece"))
              .agg(F.call_function("bitmap_construct_agg", F.col("at").bitwiseAND(F.lit(32767))).alias("bits")))
    sets: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(BITS // 8, np.uint8))
    for row in pieces.toLocalIterator():
        sets[row["reached"]][row["piece"] * 4096:][:4096] = np.frombuffer(row["bits"], np.uint8)
    return dict(sets)


def _union(sets: dict[int, np.ndarray], first: int) -> np.ndarray:
    """The bits of all phrases that reached the threshold at scan ``first`` or later."""
    return functools.reduce(np.bitwise_or, [bits for scan, bits in sets.items() if scan >= first], np.zeros(BITS // 8, np.uint8))


def count_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, shards: int = 2) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases and words, ``lang, phrase, n, length``, and the words of each language, ``lang, n``.

    A phrase is up to ``max_words`` words in a row within a piece; pieces end at ``.,;:!?`` and line ends.
    Exact: every phrase with at least ``min_count`` occurrences is there with all of them.
    """
    blocks, _ = stored(_blocks(docs, shards), "phrase-blocks")
    sets: dict[int, dict[int, np.ndarray]] = {length: {} for length in range(1, max_words)}
    scans: dict[int, DataFrame] = {}
    frequent = []
    for scan in range(max_words * shards):
        lengths = [k for k in range(1, max_words + 1) if k - 1 <= scan < k * shards]
        reached = {k: _union(some, 0) for k, some in sets.items()}
        # A phrase whose parts were frequent a whole cycle ago has seen this shard since.
        fresh = {k: _union(some, scan - shards + 1) for k, some in sets.items()}
        scans[scan] = _scan(blocks.where(F.col("shard") == scan % shards), lengths, reached, fresh)
        for length in lengths:
            # Totals are taken after a length's first shard, after each cycle from there, and at its end.
            checks = [t for t in range(length - 1, scan + 1) if (t - length + 1) % shards == 0 or t == length * shards - 1]
            if scan not in checks:
                continue
            totals = _totals({t: df for t, df in scans.items() if t >= length - 1}, length, shards, min_count, checks)
            if scan == length * shards - 1:
                totals, _ = stored(totals.where(F.col("n") >= min_count).withColumn("length", F.lit(length)), "phrases")
                frequent.append(totals.drop("reached"))
            if length < max_words:
                sets[length] = _bit_sets(totals)
    single = functools.reduce(DataFrame.unionByName, [scans[t] for t in range(shards)]).where("length = 1")
    return functools.reduce(DataFrame.unionByName, frequent), single.groupBy("lang").agg(F.sum("n").alias("n"))


def score_phrases(phrases: DataFrame) -> DataFrame:
    """Phrases of two words and more with their weakest cut: ``lang, phrase, length, a, l, r, score``.

    Cut into a first part and a rest with l and r occurrences, a phrase with a occurrences scores
    a million times a * a / (l * r), rounded down. Of equal cuts the first counts.
    """
    known = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    whole = phrases.where("length > 1").withColumnRenamed("n", "a")
    cuts = whole.select("lang", "phrase", "length", "a", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    words = F.split("phrase", " ")
    cuts = cuts.select("*", F.array_join(F.slice(words, 1, F.col("cut")), " ").alias("left"),
                       F.array_join(F.slice(words, F.col("cut") + 1, F.col("length")), " ").alias("right"))
    cuts = cuts.join(known.withColumnsRenamed({"part": "left", "part_n": "l"}), ["lang", "left"])
    cuts = cuts.join(known.withColumnsRenamed({"part": "right", "part_n": "r"}), ["lang", "right"])
    score = F.expr("(cast(a AS decimal(38, 0)) * a * 1000000) div (cast(l AS decimal(38, 0)) * r)")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return (cuts.groupBy("lang", "phrase", "length", "a").agg(weakest)
            .select("lang", "phrase", "length", "a", "weakest.l", "weakest.r", "weakest.score"))


def drop_fragments(scored: DataFrame, share: int = 50) -> DataFrame:
    """``scored`` without phrases that stand in a longer one in at least ``share`` of 100 cases.

    Looking one word further is enough: what lies in between occurs at least as often as the longer one.
    """
    words = F.split("phrase", " ")
    shorter = F.array(*[F.array_join(F.slice(words, i, F.col("length") - 1), " ") for i in (1, 2)])
    around = (scored.where("length > 2").select("lang", F.explode(shorter).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("_around")))
    joined = scored.join(around, ["lang", "phrase"], "left")
    return joined.where(F.col("_around").isNull() | (100 * F.col("_around") < share * F.col("a"))).drop("_around")


def find_collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000, shards: int = 2) -> DataFrame:
    """Each language's strongest phrases of ``text``: ``lang, rank, phrase, a, l, r, n, score``.

    See :func:`score_phrases` for the counts and the score; n is the number of words in the language.
    Ordered by score, count and phrase. A null ``lang`` is ``und``, null and empty texts have no words,
    repeated rows count each time, other columns are not read, and an empty table gives an empty result.
    """
    phrases, words = count_phrases(docs, max_words, min_count, shards)
    kept = drop_fragments(score_phrases(phrases))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # First the best of each part of a language, so that no task orders all of a large one.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = kept.withColumn("_rank", F.row_number().over(parts)).where(F.col("_rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") <= top).join(F.broadcast(words), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in each language of the documents."""
    return find_collocations(read_corpus_table(spark, tables_dir, "documents"))
