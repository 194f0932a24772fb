"""The operators applied to whole tables, each as a job of (session, folder).

``folder`` holds the tables as ``<table>.parquet``. The vocabulary file is
taken from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, fingerprints, language_model, line_rules, merkle, packing, quality, secret_scan, simhash, toxicity, vector_codes, vectors, warc
from ledgerlens.llm.components import with_group_value

VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in windows of 2048 tokens: where each piece lies, with a
    checksum of its tokens."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), vocabulary_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "source")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = vocabulary_file()
    tokens = bpe.encode_documents(table(spark, folder, "documents"), path)
    return bpe.decode_documents(tokens, path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def fingerprints_under_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their resemblance."""
    return fingerprints.compare_with_edits(table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind, a digest of the plain ones, and all spans."""
    found = secret_scan.scan_documents(table(spark, folder, "documents"))

    def count(kind):
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in secret_scan.KINDS],
                        F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors: links, groups and the one to keep of each group."""
    return vectors.link_vectors(table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    path = warc.write_archives(table(spark, folder, "pages"))
    return warc.read_archives(spark, path)


def held_out(parts: int, part: int) -> Column:
    """Documents whose labels no model may see."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    docs, hidden = table(spark, folder, "documents"), held_out(5, 0)
    model = quality.train(docs, table(spark, folder, "labels"), ~hidden)
    return quality.score_quality(docs, model).select(
        "doc_id", hidden.alias("held_out"), "score", (F.col("score") >= quality.KEEP).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs, hidden = table(spark, folder, "documents"), held_out(4, 2)
    model = toxicity.train(docs, table(spark, folder, "labels"), ~hidden)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", hidden.alias("held_out"), "score", (F.col("score") >= toxicity.REJECT).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of nine tenths of the documents."""
    docs, hidden = table(spark, folder, "documents"), held_out(10, 0)
    return language_model.score_documents(docs, ~hidden).select("doc_id", hidden.alias("held_out"), "n_tokens", "n_known",
                                                                "train_tokens", "base_score", "score")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of the documents, proved against a copy in which some rows were altered.

    In the copy every row whose id has a checksum divisible by 7 counts one character too many, so
    ``verified`` is false exactly there, but for rows whose count is null.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    copy = F.when(altered, merkle.leaf(columns, {"n_chars": F.try_add("n_chars", F.lit(1))}))
    rows = merkle.build_manifest(table(spark, folder, "documents"), columns, "lang", "doc_id", {"copy": copy})
    return rows.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root",
                       F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"),
                       merkle.fold(F.coalesce("copy", "leaf"), F.col("path")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of eight codebook entries, with its error and that of its label."""
    codes = vector_codes.encode_vectors(table(spark, folder, "embeddings"), carry=("label",))
    return with_group_value(codes, "label", F.sum, "error", "vec_id", "label_error").select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")


def line_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of words, symbols and repeats of every document, and whether it has enough content."""
    docs = table(spark, folder, "documents")
    model = line_rules.train(docs, table(spark, folder, "labels"))
    return line_rules.judge_documents(docs, model)
