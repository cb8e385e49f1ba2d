"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from chaintill.llm import jaccard, mixing, packing, pii, quality, queries
from chaintill.llm.frames import AliasedTable, ScratchSpace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in `sf_dir`."""
    aliased = AliasedTable(docs)
    texts = aliased.rows.withColumn("text", aliased["text"])
    scored = quality.score_quality(texts, queries.train_quality_model(docs, sf_dir))
    return aliased.restore(scored.filter(col("score") >= queries.QUALITY_THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the document with the smallest ID."""
    return jaccard.deduplicate_by_jaccard(
        docs, jaccard.SimilarityConfig(words=5, threshold=0.8)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    return pii.redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row per sample."""
    aliased = AliasedTable(docs)
    with_counts = aliased.rows.withColumn(
        "n_tokens", mixing.word_count(aliased["text"])
    )
    columns = {
        "id_column": aliased.name("doc_id"),
        "source_column": aliased.name("source"),
    }
    return aliased.restore(
        mixing.mix_sources(with_counts, queries.MIX_TARGET, **columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks and their token IDs into sequences."""
    chunks = packing.tokenize_and_chunk(
        docs, queries.default_tokenizer_file(), queries.SEQUENCE_TOKENS
    )
    with_checksums = chunks.withColumn("ids_crc32", crc32("ids"))
    return packing.pack_pieces(with_checksums, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    scratch = ScratchSpace(spark, "pipeline")
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
