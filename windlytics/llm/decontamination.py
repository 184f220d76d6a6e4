"""Finding benchmark passages in documents with an FM-index per shard of documents.

The word ids of a shard are sorted into a Burrows-Wheeler transform held in a wavelet tree. All
benchmark windows are searched backwards through it at once; their occurrences are located by
walking to sampled suffix positions and merged into spans to remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlytics.llm.tables import map_columns, read_corpus_table, stored

SHARD_WORDS = 1 << 20  # words indexed at once
BLOCK_BYTES = 16 << 20  # benchmark text searched in one pass over the documents
SAMPLING = 32  # every so many suffix positions are kept
# Bytes outside words become blanks, A-Z become a-z; words are ASCII letters, digits and all other characters.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Phrases:
    """The different windows of a block of benchmark items, as word ids."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int):
        self.ids: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.ids.setdefault(w, len(self.ids) + 1) for w in words_of(text)]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                names = found.setdefault(tuple(words[i:i + window]), set())
                if item is not None:
                    names.add(str(item))
        self.items = list(found.values())
        self.lengths = np.array([len(w) for w in found], dtype=np.int64)
        # Right-aligned, as they are searched from their last word.
        self.words = np.zeros((len(found), window), dtype=np.int64)
        for row, words in enumerate(found):
            self.words[row, window - len(words):] = words


class WaveletTree:
    """Ranks of symbols in a sequence, one bit level after the other."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones, dtype=np.int32))), int(symbols.size - ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        start = np.zeros_like(end)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit & 1).astype(bool)
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Index of a sequence of word ids in which 0 ends a run; no search crosses a 0."""

    def __init__(self, text: np.ndarray, symbols: int):
        n = text.size
        stops = text == 0
        # Ends of runs are told apart by position, so sorting never looks past them.
        rank = np.where(stops, np.cumsum(stops) - 1, stops.sum() + text).astype(np.int64)
        step = 1
        while True:
            after = np.zeros(n, dtype=np.int64)
            after[:-step] = rank[step:] + 1
            key = rank * (int(max(rank.max(), after.max())) + 2) + after
            order = np.argsort(key, kind="stable")
            new = np.concatenate(([0], np.cumsum(key[order[1:]] != key[order[:-1]])))
            rank[order] = new
            if new[-1] == n - 1 or step >= n:
                break
            step = min(2 * step, n)
        before = text[order - 1]
        before[order == 0] = 0
        self.before, self.tree = before, WaveletTree(before, int(symbols).bit_length())
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols + 1))))
        self.size = n
        # The start of each run is sampled too, so walking back never leaves a run.
        self.sampled = (order % SAMPLING == 0) | (before == 0)
        self.sample_at = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of sorted suffixes that start with each phrase."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for back in range(phrases.shape[1]):
            some = np.flatnonzero((lengths > back) & (low < high))
            symbol = phrases[some, phrases.shape[1] - 1 - back]
            low[some] = self.first[symbol] + self.tree.rank(symbol, low[some])
            high[some] = self.first[symbol] + self.tree.rank(symbol, high[some])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of sorted suffixes."""
        found, walked = np.empty(rows.size, np.int64), 0
        left = np.arange(rows.size)
        while left.size:
            there = self.sampled[rows]
            found[left[there]] = self.samples[self.sample_at[rows[there]]] + walked
            left, rows = left[~there], rows[~there]
            symbol = self.before[rows]
            rows = self.first[symbol] + self.tree.rank(symbol, rows)
            walked += 1
        return found


def find_phrases(docs: list[np.ndarray], phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every occurrence in a shard of documents: document, first word, phrase."""
    none = np.empty(0, np.int64)
    if not docs or not len(phrases.words):
        return none, none, none
    starts = np.cumsum([0] + [d.size + 1 for d in docs])
    text = np.zeros(starts[-1], dtype=np.int64)
    for at, doc in zip(starts.tolist(), docs, strict=False):
        text[at:at + doc.size] = doc
    # A word that no benchmark has ends a run, and shorter runs than any phrase hold none.
    edges = np.flatnonzero(np.diff(np.concatenate(([0], text > 0, [0]))))
    begin, end = edges[::2], edges[1::2]
    long = end - begin >= phrases.lengths.min()
    begin, end = begin[long], end[long]
    if not begin.size:
        return none, none, none
    sizes = end - begin + 1
    place = np.repeat(begin - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
    index = FMIndex(text[place], len(phrases.ids))
    low, high = index.search(phrases.words, phrases.lengths)
    count = high - low
    which = np.repeat(np.arange(low.size), count)
    rows = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(which.size)
    at = place[index.locate(rows)]
    doc = np.searchsorted(starts, at, side="right") - 1
    return doc, at - starts[doc], which


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [(a, b) for a, b in merged]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"] or "")
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with the benchmark passages in ``text``.

    A passage is ``window`` consecutive words of a benchmark item, or a shorter item whole.
    Added are ``n_words``, ``spans`` (merged ranges of word numbers inside a passage) and
    ``items`` (ids, as sorted strings, of the items with a passage here); input columns of these names
    are replaced. Null texts have no words; null item ids are searched but not listed. The
    benchmark is read in blocks of bounded size, each searched in one pass over all documents. What
    a pass found is written before the next one, so that workers hold one block at a time.
    """
    columns = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, items array<string>"
    result = None
    for block in _blocks(benchmark):
        if result is not None:
            result, _ = stored(result, "contamination")
        search = _searcher(Phrases(block, window), earlier=result is not None)
        result = map_columns(docs if result is None else result, search, columns)
    return map_columns(docs, _searcher(Phrases([], window), False), columns) if result is None else result


def _searcher(phrases: Phrases, earlier: bool):
    """Search one block of phrases in a batch; with ``earlier``, add to what the batch has."""
    def search(batch):
        texts, ids = batch["text"], phrases.ids.get
        rows = batch.num_rows
        spans = [[(s["start"], s["end"]) for s in r] for r in batch["spans"].to_pylist()] if earlier else [[] for _ in range(rows)]
        items = [set(r) for r in batch["items"].to_pylist()] if earlier else [set() for _ in range(rows)]
        sizes, shard, first, held = [], [], 0, 0
        for row in range(rows):
            words = words_of(texts[row].as_py())
            sizes.append(len(words))
            shard.append(np.fromiter(map(ids, words, repeat(0)), np.int64, len(words)))
            held += len(words)
            if held >= SHARD_WORDS or row == rows - 1:
                for doc, at, which in zip(*map(np.ndarray.tolist, find_phrases(shard, phrases)), strict=True):
                    spans[first + doc].append((at, at + int(phrases.lengths[which])))
                    items[first + doc] |= phrases.items[which]
                shard, first, held = [], row + 1, 0
        return [sizes, [[{"start": a, "end": b} for a, b in merge_spans(s)] for s in spans], [sorted(i) for i in items]]
    return search


def remove_contamination(found: DataFrame) -> DataFrame:
    """``found`` with its ``spans`` cut out of ``text``, from their first word to their last."""
    def cut(batch):
        texts = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            if spans:
                words = [m.span() for m in _WORD.finditer(text)]
                kept, at = [], 0
                for span in spans:
                    kept.append(text[at:words[span["start"]][0]])
                    at = words[span["end"] - 1][1]
                text = "".join([*kept, text[at:]])
            texts.append(text)
        return [texts]
    return map_columns(found, cut, "text string")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is made of benchmark passages, and of which items."""
    found = find_contamination(read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text"),
                               read_corpus_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
