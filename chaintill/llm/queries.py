"""Queries that run each corpus operator on a full table in a folder, with production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from chaintill.llm import html_text, jaccard, mixing, packing, pii, quality, sharding
from chaintill.llm.boosting import BoostedTrees
from chaintill.llm.embedding_dedup import near_duplicate_vectors
from chaintill.llm.frames import ScratchSpace
from chaintill.llm.neighbours import nearest_neighbours
from chaintill.llm.suffix_dedup import remove_duplicate_substrings
from chaintill.sources.tables import table_path

QUALITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 2048
# Balance the sources as evenly as possible without exceeding 1.3 epochs of the smallest.
MIX_TARGET = mixing.MixTarget(entropy=1.0, max_epochs=1.3, budget=1.0)
_COUNTED_KINDS = ("email", "ip", "card", "phone")


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary under `TOKENIZER_DIR`."""
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(docs: DataFrame, folder: str) -> BoostedTrees:
    """Train a quality model on the labels in `folder`, excluding the holdout set."""
    labels = read(docs.sparkSession, folder, "labels")
    return quality.fit_quality_model(docs, labels.filter(~is_held_out()))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at a cosine similarity threshold of 0.98."""
    result = near_duplicate_vectors(
        read(spark, folder, "embeddings"), 0.98, group_column="label"
    )
    return result.select("vec_id", "n_links", "component_id", "kept")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return PII spans per document, with counts and a digest for emails, IPs, cards and phones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        entries = transform(
            spans, lambda span: concat_ws(":", *[span[name] for name in fields])
        )
        return array_join(entries, ",")

    return pii.find_personal_data(read(spark, folder, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _COUNTED_KINDS
        ],
        sha2(format_spans(filter_spans(*_COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics after removing duplicate substrings of at least 400 bytes."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return remove_duplicate_substrings(read(spark, folder, "documents"), 400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return quality.score_quality(docs, train_quality_model(docs, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each whose id is divisible by 50."""
    vectors = read(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 50 == 0), 5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = html_text.extract_main_text(read(spark, folder, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a position (`slot`) in one of 24 shards of roughly equal byte size."""
    docs = read(spark, folder, "documents")
    slot_map = sharding.update_slot_map(
        docs, ScratchSpace(spark, "slot-maps").path, shards=24
    )
    with_checksum = docs.withColumn("text_crc32", crc32(coalesce("text", lit(""))))
    return sharding.assign_shards(with_checksum, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a source-balanced mixture with a token budget equal to the corpus size."""
    docs = read(spark, folder, "documents")
    token_counts = docs.select(
        "doc_id", "source", mixing.word_count("text").alias("n_tokens")
    )
    return mixing.mix_sources(
        ScratchSpace(spark, "token-counts").keep(token_counts), MIX_TARGET
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents on four-word shingles at a Jaccard similarity threshold of 0.85."""
    clustered = jaccard.cluster_by_jaccard(
        read(spark, folder, "documents"), jaccard.SimilarityConfig(4, 0.85)
    )
    return clustered.select("doc_id", "n_shingles", "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's placement."""
    docs = read(spark, folder, "documents")
    chunks = packing.tokenize_and_chunk(docs, default_tokenizer_file(), SEQUENCE_TOKENS)
    with_checksum = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(with_checksum, SEQUENCE_TOKENS)
