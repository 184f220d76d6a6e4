"""Exact removal of long passages that repeat anywhere in the corpus, by suffix sorting.

A window is any ``length`` bytes of a text. Windows that follow one another mostly share an
anchor: the string of a quarter of their length inside them with the smallest hash, which depends
on the window's content only. Such a run of windows is a block. Equal windows have equal anchors, so
 * an anchor string that occurs once rules out its whole block;
 * a block that occurs twice byte for byte is repeated as a whole;
 * only where different blocks share an anchor are suffixes sorted: one copy of each such block
   goes to a bucket by its leading bytes, with splitters from a sample; a bucket sorts its
   suffixes by multikey quicksort. An anchor with very many blocks is split over buckets, and
   its windows are then compared across their boundaries too.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlytics.llm.tables import hold, map_columns, read_corpus_table, slices, stored

SEGMENT = 1 << 18  # window starts handled at once
BUCKET_BYTES = 4 << 20  # bytes of blocks sorted at once, but for a larger group
GROUP_BLOCKS = 1 << 14  # most blocks with one anchor that are sorted together
SMALL = 1024  # suffixes that are compared directly
_POSITION = np.uint64((1 << 19) - 1)


def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    both = []
    for number in (base, pow(base, -1, 1 << 64)):
        steps = np.full(1 << 19, number, dtype=np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def anchor_blocks(data: bytes, length: int) -> list[tuple[int, int, int]]:
    """Blocks of a text: first window start, number of windows, anchor position."""
    blocks, core = [], length // 4
    power, inverse = hold("repeated text", _powers)
    for base in range(0, max(0, len(data) - length + 1), SEGMENT):
        part = np.frombuffer(data, np.uint8)[base:base + SEGMENT + length - 1]
        windows = part.size - length + 1
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * power[:part.size], dtype=np.uint64)))
        grams = (total[core:] - total[:-core]) * inverse[:part.size - core + 1]
        grams = (grams ^ grams >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
        least = grams & ~_POSITION | np.arange(grams.size, dtype=np.uint64)
        wide, width = 1, length - core + 1
        while 2 * wide <= width:
            least = np.minimum(least[:-wide], least[wide:])
            wide *= 2
        if wide < width:
            least = np.minimum(least[:windows], least[width - wide:width - wide + windows])
        anchor = (least[:windows] & _POSITION).astype(np.int64)
        starts = np.concatenate(([0], np.flatnonzero(np.diff(anchor)) + 1, [windows]))
        blocks += zip((starts[:-1] + base).tolist(), np.diff(starts).tolist(), (anchor[starts[:-1]] + base).tolist(), strict=True)
    return blocks


def suffix_classes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A number per suffix, equal for those with the same first ``length`` bytes.

    Multikey quicksort: suffixes are parted by one eight-byte key into smaller, equal and larger
    ones, and only the equal ones go on to the next key.
    """
    views = np.lib.stride_tricks.sliding_window_view(text, length)
    classes = np.arange(starts.size)
    todo = [(classes.copy(), 0)]
    while todo:
        some, depth = todo.pop()
        if some.size < 2:
            continue
        if depth >= length:
            classes[some] = some[0]
        elif some.size <= SMALL:
            rows = np.ascontiguousarray(views[starts[some], depth:])
            _, first, group = np.unique(rows.view(np.dtype((np.void, rows.shape[1]))).ravel(),
                                        return_index=True, return_inverse=True)
            classes[some] = some[first][group]
        else:
            at = min(depth, length - 8)
            key = np.ascontiguousarray(views[starts[some], at:at + 8]).view(">u8").ravel()
            pivot = key[key.size // 2]
            todo += [(some[key < pivot], depth), (some[key > pivot], depth), (some[key == pivot], depth + 8)]
    return classes


def _sort_bucket(rows: list[tuple[int, int, int, bytes, bool]], length: int) -> list[tuple]:
    """Repeated windows among blocks (core, block, number of windows, bytes, split).

    Returned are ``core, block, from, to, window``: a range of repeated windows of a block, or
    with ``window`` set, one window of a core that is split over buckets; without a block it
    only bears witness.
    """
    text = np.frombuffer(b"".join(r[3] for r in rows), np.uint8)
    sizes = np.array([r[2] for r in rows])
    offsets = np.concatenate(([0], np.cumsum([len(r[3]) for r in rows])))[:-1]
    owner = np.repeat(np.arange(len(rows)), sizes)
    place = np.arange(owner.size) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts = offsets[owner] + place
    classes = suffix_classes(text, starts, length)
    repeated = np.bincount(classes, minlength=classes.size)[classes] > 1
    out = []
    marks = np.concatenate(([False], repeated, [False]))
    # A run of repeated windows ends with its block.
    edge = np.concatenate(([True], owner[1:] != owner[:-1], [True]))
    begins = np.flatnonzero(marks[1:-1] & (~marks[:-2] | edge[:-1]))
    ends = np.flatnonzero(marks[1:-1] & (~marks[2:] | edge[1:]))
    for a, b in zip(begins.tolist(), ends.tolist(), strict=True):
        core, block = rows[owner[a]][:2]
        out.append((core, block, int(place[a]), int(place[b]), None))
    split = np.array([r[4] for r in rows])[owner]
    for i in np.flatnonzero(split & (~repeated | (classes == np.arange(classes.size)))).tolist():
        at, (core, block, *_) = int(starts[i]), rows[owner[i]]
        window = xxhash.xxh64_intdigest(text[at:at + length].tobytes()) - (1 << 63)
        out.append((core, None if repeated[i] else block, int(place[i]), int(place[i]), window))
    return out


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``row, text_key, spans`` for texts with a repeated window: the byte ranges they cover.

    ``docs`` has ``row`` and ``text_key``, hashes that together name a row's id and text.
    """
    spark = docs.sparkSession

    def cut(batches):
        for batch in slices(batches):
            out: dict[str, list] = {c: [] for c in ("row", "text_key", "at", "windows", "core", "block")}
            for row, key, text in zip(batch["row"].to_pylist(), batch["text_key"].to_pylist(), batch["text"], strict=True):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                for at, windows, anchor in anchor_blocks(data, length):
                    out["row"].append(row)
                    out["text_key"].append(key)
                    out["at"].append(at)
                    out["windows"].append(windows)
                    out["core"].append(xxhash.xxh64_intdigest(data[anchor:anchor + length // 4]) - (1 << 63))
                    out["block"].append(xxhash.xxh64_intdigest(data[at:at + windows + length - 1], 1) - (1 << 63))
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [(c, pa.int32() if c in ("at", "windows") else pa.int64()) for c in out]))

    schema = "row bigint, text_key bigint, at int, windows int, core bigint, block bigint"
    blocks, _ = stored(docs.select("row", "text_key", "text").mapInArrow(cut, schema), "text-blocks")
    place = F.xxhash64("row", "at")
    cores = blocks.groupBy("core").agg(
        F.min(place).alias("a"), F.max(place).alias("b"), F.min("block").alias("c"), F.max("block").alias("d")).where(
        "a <> b").select("core", F.expr("c <> d").alias("contested"))
    cores, _ = stored(cores, "repeated-anchors")
    shared, _ = stored(blocks.join(cores, "core"), "shared-blocks")

    # One copy of each contested block is cut out of its text and sorted.
    copies = shared.where("contested").groupBy("core", "block").agg(
        F.min(F.struct("row", "text_key", "at", "windows")).alias("copy"), (F.min(place) != F.max(place)).alias("twice"))
    # An anchor's blocks stay together up to a bound; more are dealt into parts by their hash.
    parts = copies.groupBy("core").agg(F.ceil(F.count("*") / GROUP_BLOCKS).alias("parts"))
    copies, _ = stored(copies.join(parts, "core"), "contested-blocks")
    wanted, _ = stored(copies.groupBy("copy.row", "copy.text_key").agg(
        F.collect_list(F.struct("core", "block", "parts", "copy.at", "copy.windows")).alias("blocks")), "contested-texts")

    def take(batches):
        for batch in slices(batches):
            out: dict[str, list] = {c: [] for c in ("core", "block", "windows", "parts", "lead", "bytes")}
            for text, blocks in zip(batch["text"], batch["blocks"].to_pylist(), strict=True):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                for b in blocks:
                    part = data[b["at"]:b["at"] + b["windows"] + length - 1]
                    # Leading bytes of the suffix that starts at the anchor.
                    anchor = anchor_blocks(part, length)[0][2] if b["windows"] else 0
                    out["core"].append(b["core"])
                    out["block"].append(b["block"])
                    out["windows"].append(b["windows"])
                    out["parts"].append(b["parts"])
                    out["lead"].append(part[anchor:anchor + 16])
                    out["bytes"].append(part)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("core", pa.int64()), ("block", pa.int64()), ("windows", pa.int32()), ("parts", pa.int64()),
                ("lead", pa.binary()), ("bytes", pa.binary())]))

    def sort(batches):
        rows, held, last, group = [], 0, None, None
        schema = pa.schema([("core", pa.int64()), ("block", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("window", pa.int64())])
        pack = lambda found: pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)], schema=schema)
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("core", "block", "windows", "bytes", "parts", "part"))
            for core, block, windows, data, parts, part in zip(*columns, strict=True):
                if (core, block) == last:
                    continue  # repeated rows of one document bring a block twice
                if held >= BUCKET_BYTES and (core, part) != group:
                    if found := _sort_bucket(rows, length):
                        yield pack(found)
                    rows, held = [], 0
                last, group = (core, block), (core, part)
                rows.append((core, block, windows, data, parts > 1))
                held += len(data)
        if rows and (found := _sort_bucket(rows, length)):
            yield pack(found)

    texts = docs.join(wanted, ["row", "text_key"])
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (texts.select("text", "blocks").mapInArrow(take, "core bigint, block bigint, windows int, parts bigint, lead binary, bytes binary")
                   .withColumn("part", F.pmod("block", "parts"))
                   .repartitionByRange(tasks, "lead", "core", "part").sortWithinPartitions("lead", "core", "part", "block")
                   .mapInArrow(sort, "core bigint, block bigint, first int, last int, window bigint"))
    found, _ = stored(sorted_rows, "sorted-suffixes")
    edges = found.where("window is not null")
    across = edges.groupBy("core", "window").count().where("count > 1").select("core", "window")
    runs = found.where("window is null").select("core", "block", "first", "last").unionByName(
        edges.where("block is not null").join(across, ["core", "window"]).select("core", "block", "first", "last")).unionByName(
        copies.where("twice").select("core", "block", F.lit(0).alias("first"), (F.col("copy.windows") - 1).alias("last")))
    ranges, _ = stored(runs.groupBy("core", "block").agg(F.collect_set(F.struct("first", "last")).alias("runs")), "repeated-ranges")

    span = lambda first, last: F.struct((F.col("at") + first).alias("start"), (F.col("at") + last + length).alias("end"))
    whole = shared.where("not contested").select("row", "text_key", span(F.lit(0), F.col("windows") - 1).alias("span"))
    partly = shared.where("contested").join(ranges, ["core", "block"]).select(
        "row", "text_key", "at", F.explode("runs").alias("run")).select(
        "row", "text_key", span(F.col("run.first"), F.col("run.last")).alias("span"))
    return whole.unionByName(partly).groupBy("row", "text_key").agg(F.collect_list("span").alias("spans"))


def remove_repeated_text(docs: DataFrame, length: int = 400, as_text: bool = False) -> DataFrame:
    """``docs`` with ``kept``, the UTF-8 bytes of ``text`` outside all repeated passages.

    With ``as_text`` these bytes replace ``text``, without characters that were cut in half, and
    there is no ``kept``.

    Removed is every byte of a ``length``-byte string that also starts anywhere else in the
    corpus, in the same text too; nothing is spared as a first copy. Added are ``n_bytes``,
    ``n_removed`` and ``n_spans``; input columns of these names are replaced. A null text is empty. Rows
    repeated in full are copies of each other. Shorter texts are left as they are.
    """
    names = [c for c in docs.columns if c not in ("row", "text_key", "spans", "copies")]
    keyed = docs.select(*names, F.xxhash64("doc_id", "text").alias("row"), F.xxhash64(F.lit(1), "text").alias("text_key"))
    twice = keyed.groupBy("row", "text_key").agg(F.count("*").alias("copies")).where("copies > 1")
    removed, _ = stored(repeated_windows(keyed, length).join(twice, ["row", "text_key"], "full"), "repeated-spans")
    marked = keyed.join(removed, ["row", "text_key"], "left")

    def cut(batch):
        out: list[tuple] = []
        for text, spans, copies in zip(batch["text"], batch["spans"].to_pylist(), batch["copies"].to_pylist(), strict=True):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            ranges = sorted((s["start"], s["end"]) for s in spans or ())
            if copies and len(data) >= length:
                ranges = [(0, len(data))]
            kept, at, count = [], 0, 0
            for start, end in ranges:
                if start > at or not count:
                    kept.append(data[at:start])
                    count += 1
                at = max(at, end)
            kept = b"".join([*kept, data[at:]])
            out.append((kept.decode("utf-8", "ignore") if as_text else kept, len(data), len(data) - len(kept), count))
        return [list(c) for c in zip(*out, strict=True)] or [[], [], [], []]

    return map_columns(marked, cut, ("text string" if as_text else "kept binary") + ", n_bytes bigint, n_removed bigint, n_spans bigint",
                       drop=("row", "text_key", "spans", "copies"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte passages that repeat in the corpus."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_text(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
