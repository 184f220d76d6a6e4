"""Compact token files: ids coded by an adaptive mix of order-0 to order-2 predictions.

A file is a sequence of blocks of at most ``BLOCK`` ids. Each block starts with a fresh model
and carries a checksum, so blocks are read, checked and lost independently. For every id the
model first asks whether it is the one that last followed the two ids before, then whether it
is the one that last followed the id before; both chances are mixed from how often either
prediction held. What is left is coded with adaptive order-0 counts, four bits at a time.
Up to 2,048 blocks are coded side by side, one id of each per step, in numpy arrays.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windlytics.llm.tables import map_columns, read_corpus_table
from windlytics.llm.tokens import text_ids
from windlytics.session import new_work_path

BLOCK = 4096  # ids in a block
LANES = 2048  # blocks coded side by side
SLOTS = 4096  # remembered successors per order
STEP = 14  # what an id adds to its order-0 counts; a block's total stays below 2^16
DIGIT = 16  # bits the coder writes at once
ONE = 1 << DIGIT  # a certain chance
FULL, LOW = 1 << 3 * DIGIT, 1 << 2 * DIGIT  # the coder's range stays between these
ADDED = np.where(np.arange(16) >= np.arange(16)[:, None], STEP, 0).astype(np.uint16)  # to running totals, by symbol
SHARE = np.array([ONE // max(n, 1) for n in range(17)])


class _Writer:
    """Range coder over many blocks. A digit keeps the carries into it until the end."""

    reads = False

    def __init__(self, lanes: int):
        self.low, self.range = np.zeros(lanes, np.int64), np.full(lanes, FULL)
        self.digits, self.at = np.zeros((lanes, BLOCK), np.int32), np.zeros(lanes, np.int64)

    def narrow(self, lanes, unit: np.ndarray, begin: np.ndarray, end: np.ndarray) -> None:
        """Go on with the part from ``begin`` to ``end``, in units, of each lane's range."""
        low, size = self.low[lanes] + begin * unit, (end - begin) * unit
        short = np.flatnonzero(size < LOW)
        if short.size:
            rows = short if isinstance(lanes, slice) else lanes[short]
            at, part = self.at[rows], low[short]
            if at.max() + 2 > self.digits.shape[1]:
                self.digits = np.pad(self.digits, ((0, 0), (0, self.digits.shape[1])))
            self.digits[rows, at] = part >> 2 * DIGIT
            self.at[rows] = at + 1
            low[short] = (part & LOW - 1) << DIGIT
            size[short] <<= DIGIT
        self.low[lanes], self.range[lanes] = low, size

    def written(self) -> list[bytes]:
        self.digits[np.arange(self.at.size), self.at] = self.low + LOW - 1 >> 2 * DIGIT  # zeros follow
        while (carry := self.digits >> DIGIT).any():
            self.digits &= ONE - 1
            self.digits[:, :-1] += carry[:, 1:]
        return [row[:n + 1].astype("<u2").tobytes() for row, n in zip(self.digits, self.at.tolist(), strict=True)]


class _Reader:
    """The reverse of :class:`_Writer`; ``ahead`` is how far into its range each lane's data points."""

    reads = True

    def __init__(self, data: list[bytes]):
        self.digits = np.zeros((len(data), max(map(len, data), default=0) // 2 + 4), np.uint16)
        for row, part in zip(self.digits, data, strict=True):
            row[:len(part) // 2] = np.frombuffer(part, "<u2")
        self.ahead = self.digits[:, :3].astype(np.int64) @ np.array([LOW, ONE, 1])
        self.range, self.at = np.full(len(data), FULL), np.full(len(data), 3)

    def narrow(self, lanes, unit: np.ndarray, begin: np.ndarray, end: np.ndarray) -> None:
        ahead, size = self.ahead[lanes] - begin * unit, (end - begin) * unit
        short = np.flatnonzero(size < LOW)
        if short.size:
            rows = short if isinstance(lanes, slice) else lanes[short]
            at = self.at[rows]
            ahead[short] = ahead[short] << DIGIT | self.digits[rows, np.minimum(at, self.digits.shape[1] - 1)]
            self.at[rows] = at + 1
            size[short] <<= DIGIT
        self.ahead[lanes], self.range[lanes] = ahead, size


def _run(coder: _Writer | _Reader, sizes: np.ndarray, ids: np.ndarray) -> None:
    """Code all blocks, the longest first; ``ids`` (place, block) is read or filled in."""
    lanes = sizes.size
    # Running totals of 16 counts for every prefix of 0, 4 and 8 bits; those of 12 bits share 1,024 places.
    prefixes = 1 + 16 + 256 + 1024
    counts = np.tile(np.arange(1, 17, dtype=np.uint16), lanes * prefixes).view("V32")
    after = np.zeros((2, lanes * SLOTS), np.uint32)  # by order: 8 * the id that last followed + how often in a row it did
    # By question and order: the chance that a prediction holds, for each trust in it and whether both orders agree.
    chance = np.full((2, 2, lanes * 16), ONE // 2)
    lane = np.arange(lanes)
    one, two = np.zeros((2, lanes), np.int64)
    ends = np.searchsorted(-sizes, -np.arange(int(sizes.max(initial=0))), side="left")

    for place, n in enumerate(ends.tolist()):
        live, one, two = slice(0, n), one[:n], two[:n]
        slots = [lane[live] * SLOTS + ((one * 40503 + two * 30011 >> 3) & SLOTS - 1), lane[live] * SLOTS + (one & SLOTS - 1)]
        known = [after[o].take(slots[o]).astype(np.int64) for o in (0, 1)]
        guess, sure = [k >> 3 for k in known], [k & 7 for k in known]
        agree = guess[0] == guess[1]
        cells = [lane[live] * 16 + agree * 8 + s for s in sure]
        share = SHARE.take(sure[0] + sure[1] + 2)
        each = [[chance[q, o].take(cells[o]) for o in (0, 1)] for q in (0, 1)]
        mixed = [np.minimum(np.maximum((e[0] * (sure[0] + 1) + e[1] * (sure[1] + 1)) * share >> DIGIT, 64), ONE - 64) for e in each]
        # The id is the order-2 guess below `first`, else the order-1 guess below `second`, else neither.
        first = mixed[0]
        second = first + ((ONE - first) * mixed[1] >> DIGIT) * ~agree
        unit = coder.range[live] >> DIGIT
        if coder.reads:
            found = coder.ahead[live] // unit
            held, other = found < first, found < second
        else:
            truth = ids[place, live].astype(np.int64)
            held = truth == guess[0]
            other = held | (truth == guess[1])
        coder.narrow(live, unit, np.where(held, 0, np.where(other, first, second)),
                     np.where(held, first, np.where(other, second, ONE)))
        asked = ~(held | agree)
        for o in (0, 1):
            chance[0, o][cells[o]] = each[0][o] + (held * ONE - each[0][o] >> 4)
            chance[1, o][cells[o]] = each[1][o] + (other * ONE - each[1][o] >> 4) * asked
        value = np.where(held, guess[0], guess[1])
        rows = np.flatnonzero(~other)
        if rows.size:
            prefix = np.zeros(rows.size, np.int64)
            row_starts, at = rows * prefixes, np.arange(rows.size) * 16
            for shift, level in ((12, 0), (8, 1), (4, 17), (0, 273)):
                cell = row_starts + level + (prefix & 1023)
                totals = counts.take(cell).view(np.uint16).reshape(-1, 16)
                unit = coder.range[rows] // totals[:, 15]
                if coder.reads:
                    found = np.minimum(coder.ahead[rows] // unit, totals[:, 15] - 1).astype(np.uint16)
                    below = np.bitwise_count((totals <= found[:, None]).view(np.uint64))
                    bits = (below[:, 0] + below[:, 1]).astype(np.int64)
                else:
                    bits = truth[rows] >> shift & 15
                flat = totals.ravel()
                coder.narrow(rows, unit, flat.take(at + bits - 1).astype(np.int64) * (bits > 0), flat.take(at + bits).astype(np.int64))
                counts[cell] = (totals + ADDED.take(bits, axis=0)).view("V32").ravel()
                prefix = prefix << 4 | bits
            value[rows] = prefix
        if coder.reads:
            ids[place, live] = value
        for o in (0, 1):
            after[o][slots[o]] = (value << 3 | np.minimum(sure[o] + 1, 7) * (guess[o] == value)).astype(np.uint32)
        one, two = value, one


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Each block of ids, coded on its own. Ids must be below 65,536."""
    if any(block.max(initial=0) > 0xFFFF for block in blocks):
        raise ValueError("token files hold ids below 65,536 only")
    order = sorted(range(len(blocks)), key=lambda i: -blocks[i].size)
    sizes = np.array([blocks[i].size for i in order], np.int64)
    ids = np.zeros((len(blocks), int(sizes.max(initial=0))), np.uint16)
    for row, i in zip(ids, order, strict=True):
        row[:blocks[i].size] = blocks[i]
    coder = _Writer(len(blocks))
    _run(coder, sizes, np.ascontiguousarray(ids.T))
    return [data for _, data in sorted(zip(order, coder.written(), strict=True))]


def decode_blocks(data: list[bytes], lengths: list[int]) -> list[np.ndarray]:
    order = sorted(range(len(data)), key=lambda i: -lengths[i])
    sizes = np.array([lengths[i] for i in order], np.int64)
    ids = np.zeros((int(sizes.max(initial=0)), len(data)), np.uint16)
    _run(_Reader([data[i] for i in order]), sizes, ids)
    out: list = [None] * len(data)
    for row, i in zip(np.ascontiguousarray(ids.T), order, strict=True):
        out[i] = row[:lengths[i]]
    return out


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write the ids of every row of ``docs`` (``doc_id``, ``text``), each ended by ``end_id``.

    Files follow one another in ascending ``doc_id``, null ids first; rows that repeat an id stay
    together. A null text has the end id only. A block row holds ``part``, ``block``, ``begin``
    (ids before it in its part), ``n``, ``crc32`` of the ids as little-endian 32-bit integers,
    ``data``, and the ``docs`` in it (row number in the part, id, number of ids here).
    """
    end = int(end_id).to_bytes(4, "little")
    schema = ("part int, block int, begin bigint, n int, crc32 bigint, data binary, "
              "docs array<struct<row: bigint, doc_id: bigint, n: int>>")

    def encode(batches):
        part = TaskContext.get().partitionId()
        held, docs, number, begin, row = bytearray(), [], 0, 0, 0

        def flush(last: bool):
            nonlocal number, begin, docs
            size = len(held) // 4 if last else len(held) // 4 // BLOCK * BLOCK
            ids = np.frombuffer(bytes(held[:4 * size]), "<u4")
            del held[:4 * size]
            blocks = [ids[i:i + BLOCK] for i in range(0, size, BLOCK)]
            rows = []
            for ids, data in zip(blocks, encode_blocks(blocks), strict=True):
                inside, left = [], ids.size
                while left:
                    at, doc_id, n = docs[0]
                    taken = min(n, left)
                    inside.append({"row": at, "doc_id": doc_id, "n": taken})
                    left -= taken
                    if taken == n:
                        docs.pop(0)
                    else:
                        docs[0] = (at, doc_id, n - taken)
                rows.append({"part": part, "block": number, "begin": begin, "n": ids.size, "crc32": zlib.crc32(ids.tobytes()),
                             "data": data, "docs": inside})
                number, begin = number + 1, begin + ids.size
            return pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("part", pa.int32()), ("block", pa.int32()), ("begin", pa.int64()), ("n", pa.int32()), ("crc32", pa.int64()),
                ("data", pa.binary()), ("docs", pa.list_(pa.struct([("row", pa.int64()), ("doc_id", pa.int64()), ("n", pa.int32())])))]))

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = text_ids(text.as_py(), tokenizer) + end
                held += ids
                docs.append((row, doc_id, len(ids) // 4))
                row += 1
                if len(held) >= 4 * BLOCK * LANES:
                    yield flush(False)
        if held:
            yield flush(True)

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs.select("doc_id", "text").repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id").mapInArrow(
        encode, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """The documents of token files: ``doc_id, start, n_tokens, ids_crc32``, or, with
    ``with_ids``, one row per document and block with its ``ids``.

    ``start`` counts the ids of all documents before. A block that fails its checksum fails the read.
    """
    fields = [("part", pa.int32()), ("row", pa.int64()), ("doc_id", pa.int64()), ("begin", pa.int64()), ("n", pa.int64()),
              ("crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * with_ids

    def decode(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, LANES):
                rows, out = whole.slice(at, LANES).to_pylist(), []
                for r, ids in zip(rows, decode_blocks([r["data"] for r in rows], [r["n"] for r in rows]), strict=True):
                    ids, first = ids.astype("<u4"), 0
                    if zlib.crc32(ids.tobytes()) != r["crc32"]:
                        raise ValueError(f"damaged block {r['block']} of part {r['part']}")
                    for doc in r["docs"]:
                        own = ids[first:first + doc["n"]]
                        out.append((r["part"], doc["row"], doc["doc_id"], r["begin"] + first, doc["n"], zlib.crc32(own.tobytes()),
                                    *([own.tolist()] if with_ids else [])))
                        first += doc["n"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*out, strict=True), fields, strict=True)],
                                                 schema=pa.schema(fields))

    blocks = spark.read.parquet(path)
    pieces = blocks.mapInArrow(decode, "part int, row bigint, doc_id bigint, begin bigint, n bigint, crc32 bigint"
                               + ", ids array<int>" * with_ids)
    # One row per written part, so their running total is small.
    parts = blocks.groupBy("part").agg(F.sum("n").alias("total"))
    offsets = F.broadcast(parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("offset")))
    if with_ids:
        return pieces.join(offsets, "part").select("doc_id", (F.col("offset") + F.col("begin")).alias("start"), "ids")
    docs = pieces.groupBy("part", "row").agg(
        F.first("doc_id").alias("doc_id"), F.min("begin").alias("begin"), F.sum("n").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("begin", "n", "crc32"))).alias("pieces"))

    def join_checksums(batch):
        # The checksum of two strings: that of the first carried over as many zeros, and the second's.
        zeros, sums = bytes(4 * BLOCK), []
        for pieces in batch["pieces"].to_pylist():
            total = pieces[0]["crc32"]
            for p in pieces[1:]:
                gap = memoryview(zeros)[:4 * p["n"]]
                total = zlib.crc32(gap, total) ^ zlib.crc32(gap) ^ p["crc32"]
            sums.append(total)
        return [sums]

    return map_columns(docs.join(offsets, "part"), join_checksums, "ids_crc32 bigint", drop=("pieces",)).select(
        "doc_id", (F.col("offset") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and list where each one lies."""
    path = new_work_path(spark, "token-files")
    write_token_files(read_corpus_table(spark, tables_dir, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, path)
