"""Packing tokenised documents into as few fixed-length sequences as possible.

Pieces are dealt into groups of bounded size. In each group a best-fit pass fills sequences, then
a local search moves and swaps pieces between those not full, always towards the fuller one, so
that the sum of squared fills rises until the emptiest sequences have no piece left.
"""

from __future__ import annotations

import os
import zlib
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlytics.llm.tables import read_corpus_table, slices, stored
from windlytics.llm.tokens import text_ids

GROUP_SIZE = 1 << 15  # pieces aimed at per group


def tokenised_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """One row per piece of every row of ``docs`` (``doc_id``, ``text``).

    A document's ids, then ``end_id``, make one piece, or if they are more than ``length``,
    pieces of that length of which the first may be shorter. Columns: ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32`` and, if asked for, the ``ids`` as little-endian 32-bit bytes. A null
    text is empty and so has the end id only.
    """
    end = int(end_id).to_bytes(4, "little")
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64())] + [("ids", pa.binary())] * with_ids

    def cut(batches):
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = memoryview(text_ids(text.as_py(), tokenizer) + end)
                total = len(ids) // 4
                edges = [0, *range(total % length or length, total + 1, length)] if total > length else [0, total]
                for piece, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    row = (doc_id, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                    rows.append((*row, bytes(ids[4 * a:4 * b])) if with_ids else row)
            columns = list(zip(*rows, strict=True)) or [[] for _ in fields]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields, strict=True)],
                                             schema=pa.schema(fields))

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of indices: each length, the longest first, goes where it leaves least room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # bit r is set if a bin has room r
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size = lengths[i]
        fitting = some >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                some ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(i)
        by_room[room - size].append(at)
        some |= 1 << room - size
    return bins


def _takeable(some: list[int], lengths: list[int]) -> int:
    """Bit n is set if one piece or two of ``some`` are n long together."""
    one = two = 0
    for i in some:
        two |= one << lengths[i]
        one |= 1 << lengths[i]
    return one | two


def _take(some: list[int], amount: int, lengths: list[int]) -> list[int]:
    """Remove one piece or two that are ``amount`` long together; the pieces."""
    seen: dict[int, int] = {}
    taken: list[int] = []
    for i in some:
        if lengths[i] == amount:
            taken = [i]
            break
        if not taken and amount - lengths[i] in seen:
            taken = [seen[amount - lengths[i]], i]
        seen[lengths[i]] = i
    for i in taken:
        some.remove(i)
    return taken


def _search_once(bins: list[list[int]], lengths: list[int], capacity: int, needed: int) -> bool:
    """Fill each bin, the fullest first, from all that are no fuller; whether anything moved.

    One piece or two come in, for one or none that goes out. The best gain is taken, from the
    emptiest bin that offers it. Ends early when only ``needed`` bins are left.
    """
    bins.sort(key=lambda b: sum(lengths[i] for i in b))
    fills = [sum(lengths[i] for i in b) for b in bins]
    left, moved = len(bins), False
    leaves = 1 << (left - 1).bit_length()
    # A tree over the bins; each node has what can be taken from one of the bins below it.
    tree = [0] * leaves + [_takeable(b, lengths) for b in bins] + [0] * (leaves - left)
    for node in range(leaves - 1, 0, -1):
        tree[node] = tree[2 * node] | tree[2 * node + 1]

    def offer(at: int, amounts: int) -> None:
        node = leaves + at
        tree[node] = amounts
        while node > 1:
            node >>= 1
            tree[node] = tree[2 * node] | tree[2 * node + 1]

    waiting = [(-fill, at) for at, fill in enumerate(fills)]
    heapify(waiting)
    while waiting and left > needed:
        fill, full = heappop(waiting)
        if fill != -fills[full] or not fill:
            continue  # it has given pieces since and waits with its new fill, or is empty
        offer(full, 0)
        while left > needed and (room := capacity - fills[full]):
            gain, leaving = 0, None
            for out in [None, *bins[full]]:
                more = (tree[1] >> (lengths[out] if out is not None else 0) + 1 & (1 << room) - 1).bit_length()
                if more > gain:
                    gain, leaving = more, out
                    if gain == room:
                        break
            if not gain:
                break
            amount, node = gain + (lengths[leaving] if leaving is not None else 0), 1
            while node < leaves:
                node = 2 * node + (not tree[2 * node] >> amount & 1)
            poor = node - leaves
            bins[full] += _take(bins[poor], amount, lengths)
            if leaving is not None:
                bins[full].remove(leaving)
                bins[poor].append(leaving)
            fills[full] += gain
            fills[poor] -= gain
            left -= not bins[poor]
            moved = True
            offer(poor, _takeable(bins[poor], lengths))
            heappush(waiting, (-fills[poor], poor))
    return moved


def local_search(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty the least filled bins into the room of the others, by moves and swaps among all.

    Every exchange raises the sum of squared fills. Ends when as few bins are left as their total
    needs, or when no exchange is possible any more.
    """
    done = [b for b in bins if sum(lengths[i] for i in b) == capacity]
    left = [list(b) for b in bins if sum(lengths[i] for i in b) < capacity]
    needed = -(-sum(lengths[i] for b in left for i in b) // capacity)
    while len(left) > needed and _search_once(left, lengths, capacity, needed):
        left = [b for b in left if b]
    return done + [b for b in left if b]


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` (``length`` from 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Pieces of a sequence lie one after the other from offset 0. Full pieces have a sequence of
    their own. All other columns are kept; input columns of the two names are replaced.
    ``pieces`` must give the same rows in the same order when read again, as a stored table does.
    """
    rows = pieces.drop("sequence_id", "offset", "_group", "_row").withColumn("_row", F.monotonically_increasing_id())
    short = F.col("length") < capacity
    groups = max(1, -(-rows.where(short).count() // GROUP_SIZE))
    parted = rows.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_pylist()
        bins = local_search(best_fit(lengths, capacity), lengths, capacity)
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        first = table["_group"][0].as_py() << 32
        for number, some in enumerate(bins):
            at = 0
            for i in some:
                sequence[i], offset[i] = first + number, at
                at += lengths[i]
        return pa.table({"_row": table["_row"], "sequence_id": sequence, "offset": offset})

    # Only lengths travel to the packing tasks; whatever else a piece carries stays where it is.
    placed = parted.where(short).select("_group", "_row", "length").groupBy("_group").applyInArrow(
        pack, "_row bigint, sequence_id bigint, offset bigint")
    whole = rows.where(~short).withColumn("sequence_id", -1 - F.col("_row")).withColumn("offset", F.lit(0).cast("bigint"))
    return rows.where(short).join(placed, "_row").select(*whole.columns).unionByName(whole).drop("_row")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Tokenise ``docs`` and pack their pieces into sequences of at most ``capacity`` ids."""
    pieces, _ = stored(tokenised_pieces(docs, tokenizer, capacity), "token-pieces")
    return pack_pieces(pieces, capacity)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 ids."""
    return pack_documents(read_corpus_table(spark, tables_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
