"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps, with the columns of the
``documents`` table; the last returns the packed pieces. Results are written between stages, so
a stage reads finished files and can be run again on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlytics.llm.decontamination import find_contamination, remove_contamination
from windlytics.llm.language_id import UNDETERMINED, identify_languages, train_prototypes, training_sample
from windlytics.llm.packing import pack_documents
from windlytics.llm.repeated_text import remove_repeated_text
from windlytics.llm.simhash import keep_one_of_each_group
from windlytics.llm.tables import map_columns, read_corpus_table, stored

#: Bytes of a passage that is cut where it repeats: shorter than fifty words of prose.
PASSAGE_BYTES = 200


def _carried(docs: DataFrame, *read: str, new_text: bool = False) -> DataFrame:
    """The columns that a stage reads beside whole rows in ``document``, so that no name can clash with its own.

    With ``new_text`` the rows are without their text, which the stage replaces, so that each text is held only once.
    """
    names = [c for c in docs.columns if not new_text or c != "text"]
    return docs.select(*read, F.struct(*[F.col(f"`{c}`") for c in names]).alias("document"))


def _given_back(rows: DataFrame, docs: DataFrame, new_text: bool = False) -> DataFrame:
    """The documents in ``rows`` with the columns of ``docs``; with ``new_text``, their text and its length are new."""
    new = {"text": F.col("text"), "n_chars": F.length("text")} if new_text else {}
    return rows.select(*[new[f.name].cast(f.dataType).alias(f.name) if f.name in new else F.col("document")[f.name].alias(f.name)
                         for f in docs.schema])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.

    Without a label to learn from, languages stay unknown and all texts with a letter are kept.
    Repeated rows are judged alike, and all columns come back as they were.
    """
    prototypes = train_prototypes(training_sample(docs))
    if prototypes:
        return _given_back(identify_languages(_carried(docs, "text"), prototypes).where(F.col("lang_pred") != UNDETERMINED), docs)
    lettered = lambda batch: [[any(map(str.isalpha, text.as_py() or "")) for text in batch["text"]]]
    return _given_back(map_columns(_carried(docs, "text"), lettered, "lettered boolean").where("lettered"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Of rows that repeat an id and text one stays. Texts without a word, null ones too, are near duplicates
    of each other. All columns come back as they were.
    """
    return _given_back(keep_one_of_each_group(_carried(docs, "doc_id", "text")), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of :data:`PASSAGE_BYTES` or more that repeat in the corpus out of the texts.

    A character cut in half goes too.

    No row is dropped. A null text becomes empty, as does that of rows repeated in full, if it is as long
    as a passage. All columns but the text and its length come back as they were.
    """
    return _given_back(remove_repeated_text(_carried(docs, "doc_id", "text", new_text=True), PASSAGE_BYTES, True), docs, new_text=True)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts.

    No row is dropped, repeated rows are treated alike and null texts stay null. All columns but the text
    and its length come back as they were.
    """
    found = find_contamination(_carried(docs, "text", new_text=True), read_corpus_table(spark, tables_dir, "benchmark"))
    # Written before it is cut: each Python step of a task has a process of its own, which stays in memory.
    found, _ = stored(found, "benchmark-passages")
    return _given_back(remove_contamination(found), docs, new_text=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences of 2048 ids.

    A null text is empty and has an end id only. Repeated rows are packed each time; other columns are not read.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; the packed pieces."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs, _ = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
