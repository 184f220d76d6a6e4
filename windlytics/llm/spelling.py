"""Grouping spelling variants: words one edit apart, each hung onto its most frequent neighbour.

Neighbours are found with pivotal grams. A word's bigrams are ordered by rarity over the vocabulary;
its gram prefix holds the three rarest, and two disjoint ones of them, chosen by dynamic
programming, are its pivots. One edit leaves a pivot whole, together with everything on its far
side, so a word probes the other words' prefixes with the text from a pivot to the end of the word.
Of two neighbours, the pivots of the one whose prefix ends with the rarer gram lie in the prefix of
the other, so probing both ways misses none.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlytics.llm.tables import stored

# Letters in Latin-1, with A-Z already lowered.
_RUNS = re.compile(rb"[a-z\xc0-\xff]+")
# Words that a task counts before it sends their counts on.
MAX_COUNTED = 1 << 18


def word_runs(text: str | None) -> list[bytes]:
    """The runs of letters (A-Z and U+00C0 to U+00FF) of ``text`` in Latin-1, A-Z lowered."""
    return _RUNS.findall((text or "").encode("latin-1", "replace").lower())


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n`` of the words of ``text`` that are long and frequent enough.

    Counts are summed where the texts lie before they are exchanged, so a very frequent word is no hot spot.
    """
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches):
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(word_runs(text.as_py()))
                if len(seen) > MAX_COUNTED:
                    yield _counts(seen, min_length, schema)
                    seen.clear()
        yield _counts(seen, min_length, schema)

    return (docs.select("text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _counts(seen: Counter[bytes], min_length: int, schema: pa.Schema) -> pa.RecordBatch:
    kept = [(word.decode("latin-1"), n) for word, n in seen.items() if len(word) >= min_length]
    return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())],
                                      schema=schema)


def gram_prefix(word: str, counts: dict[str, int]) -> list[int]:
    """Places of the three rarest bigrams of ``word``, and of others equal to the last of them."""
    order = sorted((counts[word[i:i + 2]], word[i:i + 2], i) for i in range(len(word) - 1))
    return sorted(i for *gram, i in order if gram <= list(order[min(2, len(order) - 1)][:2]))


def pivots(word: str, places: list[int], counts: dict[str, int]) -> tuple[int, int]:
    """The two places of disjoint bigrams among ``places`` with the smallest sum of counts.

    ``best`` is the rarest bigram that ends before the current one, carried from left to right.
    """
    weight = [counts[word[i:i + 2]] for i in places]
    best, ended, chosen = None, 0, (float("inf"), 0, 0)
    for at, place in enumerate(places):
        while places[ended] + 2 <= place:
            if best is None or weight[ended] < weight[best]:
                best = ended
            ended += 1
        if best is not None:
            chosen = min(chosen, (weight[best] + weight[at], places[best], place))
    return chosen[1:]


def untouched_parts(word: str, before: Iterable[int], after: Iterable[int], lengths: Iterable[int]) -> Iterator[str]:
    """What an edit leaves of ``word``, for edits behind a bigram in ``before`` or ahead of one in ``after``.

    The bigram and all on its far side stay. Of the side with the edit, the edit spares what lies beyond
    the middle of the probing word, whose length is one of ``lengths``: two parts for each bigram.
    """
    for length in lengths:
        half = length // 2
        for place in before:
            yield word[:max(place + 2, half)] + "|"
            if place + 2 < half:
                yield f"{word[:place + 2]}|{word[len(word) - length + half:]}"
        for place in after:
            rest = len(word) - place
            yield "|" + word[len(word) - max(rest, length - half):]
            if length - rest > half:
                yield f"{word[:half]}|{word[place:]}"


def signatures(words: DataFrame) -> DataFrame:
    """``word, n`` with the parts it probes with (``probes``) and is found by (``entries``)."""
    bigrams = F.array_distinct(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))"))
    # At most one row for each pair of the 90 letters.
    counts = {r["gram"]: r["count"] for r in words.select(F.explode(bigrams).alias("gram")).groupBy("gram").count().collect()}
    parts = pa.list_(pa.string())
    schema = pa.schema([("word", pa.string()), ("n", pa.int64()), ("probes", parts), ("entries", parts)])

    def sign(batches):
        for batch in batches:
            probes, entries = [], []
            for word in batch["word"].to_pylist():
                places = gram_prefix(word, counts)
                left, right = pivots(word, places, counts)
                size = len(word)
                probes.append(sorted(set(untouched_parts(word, [left], [right], [size]))))
                entries.append(sorted(set(untouched_parts(word, places, places, [size - 1, size, size + 1]))))
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(probes, parts), pa.array(entries, parts)], schema=schema)

    return words.select("word", "n").mapInArrow(sign, "word string, n bigint, probes array<string>, entries array<string>")


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every ordered pair of ``words`` that are one edit apart, once.

    ``words`` has distinct ``word`` of at least five letters, with their ``n``.
    """
    signed, _ = stored(signatures(words), "word-signatures")
    size = F.length("word")
    probing = signed.select("word", "n", F.explode("probes").alias("part"), size.alias("size")).select(
        "word", "n", "part", F.explode(F.array(F.col("size") - 1, "size", F.col("size") + 1)).alias("size"))
    found = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode("entries").alias("part"), size.alias("size"))
    one_edit = (F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    pairs = probing.join(found, ["part", "size"]).where(one_edit).select("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    both = pairs.select(F.explode(F.array(F.struct("word", "near", "near_n"), back)).alias("pair"))
    return both.select("pair.*").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for every ``word, form``: the last word reached by going from form to form.

    Forms must not run in a circle. Each pass doubles the steps taken, so passes are few.
    """
    roots, _ = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved, _ = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                    F.col("next").isNotNull().alias("_moved")), "word-roots")
        roots = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return roots


def group_spellings(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """The words of ``text`` with their likely intended form, ``word, form, root, n, n_near, form_n``.

    A word's form is its most frequent neighbour at one edit (ties: the first in code-point order) if
    that is at least twice as frequent, else null; its root is where the forms lead, itself without
    one. ``n_near`` counts its neighbours. Null and empty texts have no words, repeated rows count each
    time, other columns are not read, and an empty table gives an empty result. ``min_length`` is at least 5.
    """
    words, _ = stored(count_words(docs, min_length, min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                                     F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))
    known = F.col("form_n") >= 2 * F.col("n")
    formed, _ = stored(joined.withColumn("form", F.when(known, F.col("form"))).withColumn("form_n", F.when(known, F.col("form_n"))),
                       "word-forms")
    roots = follow_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
