"""Language identification with hyperdimensional profiles.

Every letter has a random +-1 vector. Three neighbouring letters are bound into one vector by
rotating each letter's vector by its place and multiplying them; a text's vector is the sum of
those of all its letter triples. A language's prototype is the sum over its training texts, and a text
takes the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windlytics.llm.tables import hold, map_columns, read_corpus_table, slices

DIMENSIONS = 1024
UNDETERMINED = "und"


def _letters() -> np.ndarray:
    """For every code point: itself if it is a letter, else a blank."""
    table = np.full(0x110000, 32, dtype=np.uint64)
    letters = [c for c in range(0x110000) if chr(c).isalpha()]
    table[letters] = letters
    return table


class TripleVectors:
    """Vectors of letter triples, made on demand; the memory they take is bounded."""

    MAX_ROWS = 1 << 14

    def __init__(self, seed: int = 7):
        self.seed, self.letters = seed, {}
        self.rows: dict[int, int] = {}
        self.matrix = np.empty((self.MAX_ROWS, DIMENSIONS), dtype=np.int8)

    def letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            rng = np.random.default_rng([self.seed, code])
            self.letters[code] = rng.choice(np.float32([-1, 1]), DIMENSIONS)
        return self.letters[code]

    def bound(self, triple: int) -> np.ndarray:
        a, b, c = triple >> 42, triple >> 21 & 0x1FFFFF, triple & 0x1FFFFF
        return np.roll(self.letter(a), 2) * np.roll(self.letter(b), 1) * self.letter(c)

    def bundle(self, triples: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum of the triples' vectors, each taken as often as counted."""
        total = np.zeros(DIMENSIONS, dtype=np.float32)
        for start in range(0, triples.size, self.MAX_ROWS):
            some = triples[start:start + self.MAX_ROWS].tolist()
            new = [t for t in some if t not in self.rows]
            if len(self.rows) + len(new) > self.MAX_ROWS:
                self.rows, self.letters, new = {}, {}, some
            for t in new:
                self.matrix[len(self.rows)] = self.bound(t)
                self.rows[t] = len(self.rows)
            at = np.fromiter(map(self.rows.__getitem__, some), np.int64, len(some))
            total += counts[start:start + self.MAX_ROWS].astype(np.float32) @ self.matrix[at].astype(np.float32)
        return total


def text_vector(text: str | None) -> np.ndarray | None:
    """The text's vector; None without a letter. Case is ignored, other characters part words."""
    if not text:
        return None
    codes = hold("language", _letters)[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    if codes.size < 3:
        return None
    triples, counts = np.unique(codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:],
                                return_counts=True)
    return hold("language", TripleVectors).bundle(triples, counts)


def train_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """One unit vector per ``lang`` from the rows of ``labelled`` (``text``, ``lang``).

    Texts are bundled where they lie; only one vector per language and batch is sent on. Rows
    with a null language or no letter teach nothing.
    """
    def bundle(batches):
        import pyarrow as pa
        for batch in slices(batches):
            sums: dict[str, np.ndarray] = {}
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                if (vector := text_vector(text)) is not None:
                    # Every text counts alike, however long it is.
                    sums[lang] = sums.get(lang, 0) + vector / np.linalg.norm(vector).clip(min=1e-9)
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "vector": [v.tolist() for v in sums.values()]},
                                             schema=pa.schema([("lang", pa.string()), ("vector", pa.list_(pa.float32()))]))

    parts = labelled.where("lang is not null").select("text", "lang").mapInArrow(bundle, "lang string, vector array<float>")
    total: dict[str, np.ndarray] = {}
    for row in parts.toLocalIterator():
        total[row["lang"]] = total.get(row["lang"], 0) + np.array(row["vector"], dtype=np.float64)
    return {lang: v / np.linalg.norm(v).clip(min=1e-9) for lang, v in sorted(total.items())}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language (at least 0).

    Input columns of these names are replaced. Null texts and texts without a letter get
    ``und`` with score 0, as does every text when there is no prototype. Equal cosines go to
    the first language in alphabetical order.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], dtype=np.float32).reshape(len(names), DIMENSIONS)

    def predict(batch):
        langs, scores = [], []
        for text in batch["text"]:
            vector = text_vector(text.as_py()) if names else None
            if vector is None:
                langs.append(UNDETERMINED)
                scores.append(0.0)
                continue
            cosines = matrix @ vector / np.linalg.norm(vector).clip(min=1e-9)
            best = int(cosines.argmax())
            langs.append(names[best])
            scores.append(float(cosines[best].clip(0, 1)))
        return [langs, scores]

    return map_columns(docs, predict, "lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, per_language: int = 2000) -> DataFrame:
    """About ``per_language`` labelled documents of each language, none of them held out.

    Chosen by a hash of the id, so the choice is spread over the table and repeatable. The
    counts read ids and languages only.
    """
    usable = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")))
    rates = [(r["lang"], min(1.0, per_language / r["count"])) for r in usable.groupBy("lang").count().collect()]
    if not rates:
        return usable.select("text", "lang")
    rate = F.element_at(F.create_map(*[F.lit(x) for pair in rates for x in pair]), F.col("lang"))
    luck = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    return usable.where(luck < rate).select("text", "lang")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, by prototypes of its labelled, not held-out texts."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    prototypes = train_prototypes(training_sample(docs))
    marked = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    return identify_languages(marked, prototypes).drop("text")
