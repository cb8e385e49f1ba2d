"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Chunks are hash-partitioned into streams, which tasks pack independently with a fixed number of
open sequences. Each chunk goes into the open sequence with the tightest fit. When the limit is
exceeded, the fullest sequence is closed. Each stream is processed in waves sorted by descending
length, so that short chunks can fill the gaps left by long ones.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from chaintill.llm.batches import iter_sorted_groups
from chaintill.llm.frames import AliasedTable, ScratchSpace, hash_bucket
from chaintill.llm.tokenizing import Encoder, load_vocabulary
from chaintill.session import overridden

_ID_BYTES = 4
_TEXT_BATCH_SIZE = 512
_WAVES_PER_STREAM = 4


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    *,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split into chunks of up to `capacity`.

    Returns one row per chunk: the document id, the zero-based chunk index `piece`, its `start`
    token offset, its `length`, and its token `ids` as little-endian uint32 values. Only the first
    chunk can be shorter than `capacity`. Null or empty text yields just the EOS token. Each input
    row is treated as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    vocabulary = load_vocabulary(docs.sparkSession, tokenizer_file)
    eos_bytes = eos_token_id.to_bytes(_ID_BYTES, "little")

    def iter_chunks(rows: pa.RecordBatch, encoder: Encoder) -> Iterator[tuple]:
        for row, text in enumerate(rows["text"].to_pylist()):
            ids = (
                encoder.encode(text or "").astype("<u4", copy=False).tobytes()
                + eos_bytes
            )
            count = len(ids) // _ID_BYTES
            for chunk_idx, end in enumerate(
                range((count - 1) % capacity + 1, count + 1, capacity)
            ):
                start = max(end - capacity, 0)
                yield row, chunk_idx, start, end - start, ids[
                    start * _ID_BYTES : end * _ID_BYTES
                ]

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for offset in range(0, len(batch), _TEXT_BATCH_SIZE):
                rows = batch.slice(offset, _TEXT_BATCH_SIZE)
                row_indices, chunk_indices, *other_columns = zip(
                    *iter_chunks(rows, encoder)
                )
                columns = [
                    rows["id"].take(list(row_indices)),
                    pa.array(chunk_indices, pa.int32()),
                ]
                names = ["id", "piece", "start", "length", "ids"]
                yield pa.record_batch([*columns, *map(pa.array, other_columns)], names)

    texts = docs.select(id_column, text_column).toDF("id", "text")
    schema = (
        f"id {texts.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    )
    return texts.mapInArrow(chunk_partition, schema).withColumnRenamed("id", id_column)


class OpenSequences:
    """Tracks up to `limit` open sequences. Bit n of a bitset is set if one has n tokens free."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.begun = self.open = self._rooms = 0
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk in the best-fitting sequence and return the sequence index and offset."""
        if fit_mask := self._rooms >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            sequence = self._take(free_space)
        else:
            free_space, sequence = self.capacity, self.begun
            self.begun += 1
        if remaining := free_space - length:
            self._with_room[remaining].append(sequence)
            self._rooms |= 1 << remaining
            self.open += 1
        if self.open > self.limit:
            self._take(_lowest_set_bit(self._rooms))
        return sequence, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        sequence = self._with_room[free_space].pop()
        if not self._with_room[free_space]:
            self._rooms ^= 1 << free_space
        self.open -= 1
        return sequence


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_pieces(
    chunks: DataFrame,
    capacity: int = 2048,
    *,
    open_limit: int = 2048,
    length_column: str = "length",
) -> DataFrame:
    """Add each chunk's `sequence_id` and `offset`. Chunks are laid out contiguously from 0.

    Every row is treated as a chunk, including duplicates. Rows whose length is null or outside
    1 to `capacity` get nulls. Other columns are preserved unless they share a name with an added
    column. Chunks are numbered on read and then materialized, so task retries are deterministic.
    """
    aliased = AliasedTable(chunks)
    length = aliased[length_column]
    numbered = aliased.rows.withColumns(
        {
            "draw": xxhash64(monotonically_increasing_id()),
            "needs": when(length.between(1, capacity), length).otherwise(0).cast("int"),
        }
    )
    # The default codec compresses token ids poorly.
    with overridden(
        chunks.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        materialized, metrics = ScratchSpace(
            chunks.sparkSession, "pieces"
        ).keep_measured(numbered)
    # Usually fewer than half of a wave's chunks are long enough to open a new sequence.
    num_waves = metrics["count"] // (2 * open_limit) + 1
    partitioned = (
        materialized.withColumn("wave", hash_bucket(num_waves, "draw"))
        .withColumn("stream", floor(col("wave") / _WAVES_PER_STREAM))
        .repartitionById(
            math.ceil(num_waves / _WAVES_PER_STREAM), col("stream").cast("int")
        )
        .sortWithinPartitions("stream", "wave", desc("needs"), "draw")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stream in iter_sorted_groups(batches, ["stream"]):
            sequences = OpenSequences(capacity, open_limit)
            for rows in stream:
                sizes = rows["needs"].to_numpy()
                placements = [
                    sequences.place(size) if size else (0, 0) for size in sizes.tolist()
                ]
                seq_idx, offset = np.array(placements, np.int64).T
                added = {
                    "sequence_id": rows["stream"].to_numpy() << 32 | seq_idx,
                    "offset": offset,
                }
                for name, values in added.items():
                    rows = rows.append_column(name, pa.array(values, mask=sizes == 0))
                yield rows

    null_bigint = lit(None).cast("bigint")
    schema = partitioned.withColumns(
        {"sequence_id": null_bigint, "offset": null_bigint}
    ).schema
    return aliased.restore(
        partitioned.mapInArrow(pack, schema), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids` and chunk `lengths` for attention masks."""
    chunks = array_sort(collect_list(struct("offset", "length", "ids"))).alias("all")
    grouped = (
        packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id").agg(chunks)
    )
    ids = aggregate("all.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids))
    return grouped.select(
        "sequence_id", ids.alias("ids"), col("all.length").alias("lengths")
    )
