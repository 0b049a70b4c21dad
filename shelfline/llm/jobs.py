"""The language-model data jobs over a folder of tables.

Each job takes ``(spark, root)``, applies one operator to its whole table and
returns one row per document with digests of the result, so that two runs can
be compared without moving the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import new_run_dir
from . import language, quality, simhash, toxicity
from .bpe import decoded, with_token_ids
from .lm_scores import difference_scores
from .packing import pack, token_pieces
from .repeats import without_repeats
from .tables import read, stored
from .token_files import read_token_files, write_token_files


def _remainder(of: int) -> Column:
    """A document's fold: the CRC-32 of its id in decimal, modulo ``of``."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode its tokens again.

    ``decoded_sha256`` equals the hash of the text's UTF-8 bytes if nothing was lost.
    """
    docs = with_token_ids(read(spark, root, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decoded("token_ids"), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity; a third of the documents is held out from training."""
    docs = read(spark, root, "documents")
    labels = read(spark, root, "labels").where(_remainder(3) != 1)
    model = toxicity.train(docs, labels)
    return docs.select("doc_id", (_remainder(3) == 1).alias("held_out"), model.score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document; a fifth of the documents is held out from training."""
    docs = read(spark, root, "documents")
    model = language.train(docs.where(_remainder(5) != 0))
    return docs.select("doc_id", (_remainder(5) == 0).alias("held_out"), model.predict("text").alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Apply the quality rules to every document."""
    measured = stored(quality.with_statistics(read(spark, root, "documents").select("doc_id", "text")).drop("text"), "quality")
    verdicts = quality.judged(measured, quality.train(measured, read(spark, root, "labels")))
    return verdicts.select(
        "doc_id", "rules.n_words", "rules.word_chars", "rules.n_symbols", "rules.n_dup_lines", "rules.n_repeat_words",
        "base_failed", "kept", "anomaly",
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles differ in at most three bits."""
    found = simhash.near_duplicates(read(spark, root, "documents"), shingle=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove every byte covered by 400 bytes that occur twice in the documents."""
    left = without_repeats(read(spark, root, "documents").select("doc_id", "text"), length=400)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return left.select(
        "doc_id", size.alias("n_bytes"), (size - F.length("kept")).alias("n_removed"),
        F.col("gaps").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most 1024."""
    return pack_documents(read(spark, root, "documents"))


def pack_documents(docs: DataFrame, capacity: int = 1024) -> DataFrame:
    """Where every piece of ``docs`` belongs, with a checksum of its tokens instead of the tokens."""
    pieces = token_pieces(docs, capacity=capacity)
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return pack(stored(slim, "pieces"), capacity)


def target_likeness(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by how much it resembles those labelled good and not toxic."""
    good = read(spark, root, "labels").where("quality = 1 and toxic = 0")
    return difference_scores(read(spark, root, "documents"), good)


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the tokens of all documents to packed files and report each document as it reads back."""
    path = new_run_dir(spark, "token_files")
    write_token_files(read(spark, root, "documents").select("doc_id", "text"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )
