"""Ready-made runs of the corpus operators over a folder of tables.

Each function takes ``(spark, data_dir)`` and applies one operator to its whole
table (``documents``, ``pages`` or ``embeddings``) with the settings used in
production. Language and toxicity models learn only from documents outside the
held-out quarter: those whose ``crc32`` of the id leaves 2 when divided by 4.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import (decontamination, language, licenses, mixing, near_duplicates, pieces, quality, search,
                            sharding, toxicity, warc)
from stockpulse.llm.tables import read_table, small_side
from stockpulse.session import work_path


def _held_out() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weight takes from each document."""
    documents, _ = mixing.mix(read_table(spark, data_dir, "documents"))
    return documents.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of each document, the limit of its language, and whether it stays."""
    docs = read_table(spark, data_dir, "documents")
    trusted = trusted_documents(docs, read_table(spark, data_dir, "labels"))
    return quality.judge(docs, trusted, "verdict").select(
        "doc_id", "lang", "verdict.perplexity", F.col("verdict.limit").alias("perplexity_limit"),
        F.col("verdict.keep").alias("kept"))


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that readers labelled as good."""
    return docs.join(small_side(labels.where("quality = 1").select("doc_id")), "doc_id", "left_semi")


def license_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of each document, with labels and a score."""
    found = licenses.find_licenses(read_table(spark, data_dir, "documents"), name="found")
    phrases, notices = F.col("found.phrases"), F.col("found.notices")
    labels = lambda *lists: F.array_join(F.array_sort(F.array_distinct(F.concat(
        *(F.transform(one, lambda x: x["label"]) for one in lists)))), ",")
    places = F.transform(phrases, lambda x: x["first"])
    share = F.coalesce(F.array_max(F.transform(notices, lambda x: x["share"])), F.lit(0.0))
    return found.select(
        "doc_id", "found.n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(phrases, notices).alias("labels"),
        F.when(F.size(phrases) > 0, 1.0).otherwise(share).alias("score"), notices.alias("notices"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report the records read back."""
    pages = read_table(spark, data_dir, "pages")
    path = work_path(spark, "archives")
    warc.write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return warc.read_archives(spark, path).select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "intact")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document along the Hilbert curve; shards have equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", "text", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return sharding.shard(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "placement.shard", "placement.slot",
        F.lit(None).cast("int").alias("grown_shard"), "placement.curve")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document by compression."""
    docs = read_table(spark, data_dir, "documents")
    dictionaries = language.learn_dictionaries(docs.where(~_held_out()))
    return docs.select("doc_id", _held_out().alias("held_out"),
                       language.identify(dictionaries, F.col("text")).alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score", "guess.sure")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in a passage of a benchmark item."""
    found = decontamination.find_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("passages.spans", F.lit(0).cast("long"), lambda n, span: n + span["words"])
    return found.select(
        "doc_id", "passages.n_words", hit.alias("n_hit"), F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("passages.spans") > 0).alias("contaminated"), "passages.spans")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document; 0.3 and above is called toxic."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~_held_out())
    model = toxicity.learn(docs, labels)
    return docs.select("doc_id", _held_out().alias("held_out"),
                       toxicity.toxicity(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Number and digest of each document's pieces, and digest of the text decoded from them.

    ``model_file`` is a SentencePiece BPE model; by default that of 32,000 pieces in the folder ``TOKENIZER_DIR``.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode_pieces(docs, model_file).select(
        "doc_id", F.size("encoded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("encoded.ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("encoded.decoded").cast("binary"), 256).alias("decoded_sha256"), "encoded.agrees")
