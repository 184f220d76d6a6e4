"""Quality rules: fixed limits first, then gradient-boosted trees over document statistics.

The trees learn from labelled documents. They are flattened into plain node arrays, so a batch
of documents is scored by a few array operations per tree level. For chosen statistics the score
may only fall as the statistic rises, whatever the labels suggest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlytics.llm.tables import map_columns, read_corpus_table, stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Shares that the trees see; +1/-1: the quality may only rise/fall with it, 0: free.
SHARES = {"symbols_per_word": -1, "dup_line_share": -1, "repeat_word_share": -1, "mean_word_chars": 0,
          "distinct_word_share": 0, "upper_share": -1, "digit_share": 0, "punctuation_per_word": 0, "log_words": 0}
# Per byte: 1 an upper-case letter, 2 a digit, 3 a stop.
_KINDS = np.zeros(256, dtype=np.uint8)
for _kind, _members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?"), 1):
    _KINDS[list(_members)] = _kind


def repeated_words(words: list, window: int = 5) -> int:
    """Words inside a ``window``-word sequence that the text holds at least twice."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(n, dtype=np.uint64)
    for i in range(window):
        keys = (keys ^ keys >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + ids[i:i + n]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    starts = np.union1d(order[1:][same], order[:-1][same])
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    edge[starts] += 1
    np.subtract.at(edge, starts + window, 1)
    return int((np.cumsum(edge) > 0).sum())


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts and shares of one text; all zero for a null or wordless one."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    if not n:
        return [0, 0, sum(map(text.count, SYMBOLS)), 0, 0], [0.0] * len(SHARES)
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    duplicates = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    _, upper, digits, stops = np.bincount(_KINDS[np.frombuffer(data, np.uint8)], minlength=4).tolist()
    return [n, chars, symbols, duplicates, repeats], [
        symbols / n, duplicates / len(lines), repeats / n, chars / n, len(set(words)) / n, upper / chars,
        digits / chars, stops / n, float(np.log1p(n))]


def with_statistics(docs: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with the counts and shares of ``text``; input columns of these names are replaced."""
    def compute(batch):
        rows = [text_statistics(t.as_py()) for t in batch["text"]]
        counts = np.array([c for c, _ in rows], dtype=np.int64).reshape(len(rows), len(COUNTS))
        shares = np.array([s for _, s in rows], dtype=np.float64).reshape(len(rows), len(SHARES))
        return [*map(pa.array, counts.T.copy()), *map(pa.array, shares.T.copy())]
    columns = ", ".join([f"{c} bigint" for c in COUNTS] + [f"{s} double" for s in SHARES])
    return map_columns(docs, compute, columns, drop)


@dataclass
class Trees:
    """All trees in one set of node arrays; a leaf's children are the leaf itself."""
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: list[int]
    base: float
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of statistics."""
        total, each = np.full(len(rows), self.base), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(self.depth):
                at = np.where(rows[each, self.feature[at]] <= self.cut[at], self.left[at], self.right[at])
            total += self.value[at]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, good: np.ndarray, signs: list[int], trees: int = 60, depth: int = 4,
              rate: float = 0.2, least: int = 20, bins: int = 64, ridge: float = 1.0) -> Trees:
    """Boost logistic trees on quantile bins.

    A split on a signed feature is taken only if its sides' values are in the asked order, and
    both sides' subtrees keep to their side of the middle value, so whole trees are monotonic.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T, strict=True)], axis=1)
    share = float(np.clip(good.mean(), 1e-3, 1 - 1e-3))
    model = Trees(*(np.zeros(0) for _ in range(5)), roots=[], base=float(np.log(share / (1 - share))), depth=depth)
    nodes: list[list] = []
    total = np.full(len(rows), model.base)

    def grow(some: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = slope[some], curve[some]
        value = float(np.clip(g.sum() / (h.sum() + ridge), low, high))
        at = len(nodes)
        nodes.append([0, 0.0, at, at, rate * value])
        best = (1e-6, None)
        if level < depth and some.size >= 2 * least:
            whole = g.sum() ** 2 / (h.sum() + ridge)
            for f, sign in enumerate(signs):
                size = len(cuts[f]) + 1
                ng, nh, n = (np.cumsum(np.bincount(binned[some, f], w, size))[:-1] for w in (g, h, None))
                a, b = ng / (nh + ridge), (g.sum() - ng) / (h.sum() - nh + ridge)
                gain = ng * a + (g.sum() - ng) * b - whole
                gain[(n < least) | (some.size - n < least) | (sign * (np.clip(b, low, high) - np.clip(a, low, high)) < 0)] = 0
                if gain.size and gain.max() > best[0]:
                    cut = int(gain.argmax())
                    middle = float(np.clip((a[cut] + b[cut]) / 2, low, high))
                    best = (gain[cut], (f, cut, sign, middle))
        if best[1] is None:
            total[some] += rate * value
            return at
        f, cut, sign, middle = best[1]
        near = binned[some, f] <= cut
        first = (low, middle) if sign > 0 else (middle, high) if sign < 0 else (low, high)
        second = (middle, high) if sign > 0 else (low, middle) if sign < 0 else (low, high)
        nodes[at][:4] = f, cuts[f][cut], grow(some[near], level + 1, *first), grow(some[~near], level + 1, *second)
        return at

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = good - chance, chance * (1 - chance)
        model.roots.append(grow(np.arange(len(rows)), 0, -np.inf, np.inf))
    feature, cut, left, right, value = zip(*nodes, strict=True)
    model.feature, model.cut, model.left, model.right, model.value = map(np.array, (feature, cut, left, right, value))
    return model


def learn_quality(statistics: DataFrame, labels: DataFrame, sample: int = 20_000) -> Trees | None:
    """Fit on at most about ``sample`` labelled documents, chosen by a hash of their id.

    Rows with a null id or label teach nothing; None when no labelled document remains.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, sample / max(1, known.count()))
    luck = F.pmod(F.xxhash64(F.lit(13), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    taken = statistics.join(known.where(luck <= share), "doc_id").select(*SHARES, "quality").limit(2 * sample).collect()
    if not taken:
        return None
    table = np.array([tuple(r) for r in taken], dtype=np.float64)
    return fit_trees(table[:, :-1], table[:, -1], list(SHARES.values()))


def apply_quality_rules(statistics: DataFrame, trees: Trees | None, threshold: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``quality_score`` and ``kept`` to rows that have the statistics.

    The base rules refuse texts of under 10 words and those of which over a fifth repeats.
    Without trees the base rules decide alone and the score is 1.
    """
    def score(batch):
        rows = np.stack([batch[s].to_numpy(zero_copy_only=False) for s in SHARES], axis=1)
        return [trees.score(rows) if trees and len(rows) else np.ones(len(rows))]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return map_columns(statistics, score, "quality_score double").withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality_score") >= threshold))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base rules and verdict for every document, learned from the ``labels`` table."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    statistics, _ = stored(with_statistics(docs, drop=("text",)), "text-statistics")
    trees = learn_quality(statistics, read_corpus_table(spark, tables_dir, "labels"))
    return apply_quality_rules(statistics, trees).select("doc_id", *COUNTS, "base_failed", "kept", "quality_score")
