"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)``, where ``docs`` is what the stage before
it kept and ``root`` the folder with the other tables, and returns a table with
the columns of ``documents``; the last one returns the packed pieces. ``run``
applies the stages in order and keeps every stage's result in the shared folder,
so that a lost executor never sends the work back past the last stage.

Null and empty texts are rejected by the first stage. Every stage accepts an
empty table and passes further columns on, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import jobs, language, quality
from shelfline.llm.repeats import without_repeats
from shelfline.llm.simhash import near_duplicates
from shelfline.llm.tables import read, stored

#: Least language score of a document that stays. Prose scores above 0.9 as a rule
#: and short or mixed texts around 0.5.
MIN_LANGUAGE_SCORE = 0.3


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no known language; a missing ``lang`` is filled in."""
    model = language.train(docs)

    def recognize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            found, scores = model.score(texts)
            known = (scores >= MIN_LANGUAGE_SCORE) & model.familiar(texts)
            yield pa.array([x if k and x != language.UNKNOWN else None for x, k in zip(found, known)], pa.string())

    # Spark would evaluate a deterministic function again for the filter, in a Python process of its own.
    found = F.arrow_udf(recognize, "string").asNondeterministic()
    rows = docs.select(F.struct("*").alias("row"), found("text").alias("found")).where("found is not null")
    return rows.select(F.col("row").withField("lang", F.coalesce("row.lang", "found")).alias("row")).select("row.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules or whose statistics are out of the ordinary."""
    measured = stored(quality.with_statistics(docs.select(F.struct("*").alias("row")), "row.text"), "quality")
    model = quality.train(measured.select("row.doc_id", "rules"), read(spark, root, "labels"))
    return quality.judged(measured, model).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that share an id one stays; rows without an id all stay.
    """
    groups = near_duplicates(docs.where("doc_id is not null"), shingle=3, distance=3)
    first = groups.where("doc_id = component_id").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id is null")).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages of over 50 words, or of 400 bytes or more, that occur twice; ``n_chars`` follows the text."""
    others = F.struct(*(docs[c] for c in docs.columns if c != "text"))
    left = without_repeats(docs.select("doc_id", "text", others.alias("row")), length=400, words=51, whole_characters=True)
    texts = left.select("row.*", F.decode("kept", "UTF-8").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every piece of the remaining documents in a sequence of at most 1024 tokens."""
    return jobs.pack_documents(docs, capacity=1024)


STAGES = [
    ("language identification", identify_languages),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root), "corpus")
    return docs
