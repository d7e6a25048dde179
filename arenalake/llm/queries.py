"""The corpus operators applied to a folder of tables.

Every function takes a session and a folder that holds Parquet tables:
``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings``
(vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.llm import (
    clustering,
    decontamination,
    filter_audit,
    html_text,
    language_model,
    line_dedup,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    repeats,
    sharding,
    warc,
)
from arenalake.sources.storage import new_folder

# Of the documents, one in this many is held out from language-model training.
HELD_OUT_FOLDS = 7
HELD_OUT_FOLD = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in passages of benchmark items, and a digest of the items found."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a trigram model that has not seen the held-out ones."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS == HELD_OUT_FOLD, F.lit(False))
    model = language_model.train(documents.where(~held_out), order=3)
    return language_model.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates and the number of documents it is linked with."""
    return near_duplicates.group_near_duplicates(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and slot, now and with one more shard."""
    directory = sharding.shard_directory(_table(spark, folder, "documents"))
    return directory.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, equal ones once, and report what reading the archives gives back."""
    pages = _table(spark, folder, "pages")
    archive = new_folder(spark, "archives")
    warc.write_warc(warc.with_revisits(pages, "page_id", "url", "html"), archive)
    stored = F.col("record_type") == "response"
    kind = pages.schema["page_id"].dataType
    return warc.read_warc(spark, archive).select(
        F.col("record_id").cast(kind).alias("page_id"),
        "payload_bytes",
        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    texts = html_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because many documents have them, and a digest of the rest."""
    return line_dedup.drop_shared_lines(_table(spark, folder, "documents")).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether the weighed rules keep it."""
    judged = quality.judge_quality(_table(spark, folder, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes each document loses to long strings that occur elsewhere too, and a digest of the rest."""
    return repeats.cut_repeats(_table(spark, folder, "documents")).drop("kept")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's cluster and its distance from the centroid, with a digest of the centroid."""
    clusters = clustering.cluster_vectors(_table(spark, folder, "embeddings"))
    return clusters.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, plain or disguised, and a digest of the plain finds."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("found", lambda s: ~s["disguised"])
    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each filter removes in each language, for every order of the filters."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
