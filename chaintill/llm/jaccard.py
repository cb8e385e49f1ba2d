"""An exact Jaccard self-join on word shingles, prefix-filtered under multiple global orderings.

Two sufficiently similar sets share a shingle in their short prefixes under *any* global ordering
(Rong et al., "Efficient and scalable processing of string similarity join", 2013). A pair is
therefore verified only if it passes the prefix filter under each of these orderings:

1. By hash. A document whose extended prefix is mostly unique to it cannot have a match. This
   prunes most of a corpus before any pairs are generated.
2. By ascending frequency. Shared prefix shingles generate the candidate pairs, subject to the
   usual length and positional filters. Boilerplate sorts last, so it generates no candidates.
3. By additional independent hashes, each of which is likely to reject a chance overlap.

Documents with identical sets are joined as one *node*. Shingles are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chaintill.llm.batches import to_list_array, splitmix64_finalize
from chaintill.llm.frames import (
    AliasedTable,
    ScratchSpace,
    find_skewed_keys,
    replicate_across_salts,
    salt_rows,
)
from chaintill.llm.words import shingle_sets
from chaintill.operators.graph import connected_components

# Prefix length under the first ordering, as a multiple of the minimum that misses no pairs.
_LENGTHENING = 1.5
# Postings of a skewed shingle are salted across tasks in partitions of this size.
_POSTINGS_PER_PART = 256
# Shingles with more than _CROWD unconnected nodes get another pivot, as long as each new pivot
# leaves at most the _WORTHWHILE_SHRINKAGE fraction of the unconnected postings.
_CROWD, _WORTHWHILE_SHRINKAGE = 64, 0.9
_POSTING = ("node", "size", "place")


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching `words`-word shingle sets at exact Jaccard similarity >= `threshold`.

    `extra_orders` is the number of additional hash orderings used to filter candidates.
    """

    words: int = 5
    threshold: float = 0.8
    extra_orders: int = 2

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def spare(self, size: Column | np.ndarray) -> Column | np.ndarray:
        """Return how many of a set's shingles a matching set may lack, before rounding down."""
        numerator, denominator = self.ratio
        return size * (denominator - numerator) / denominator

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets sharing `overlap` shingles meet the similarity threshold."""
        numerator, denominator = self.ratio
        return denominator * overlap.cast("bigint") >= numerator * (
            size + other_size - overlap
        )


def cluster_by_jaccard(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest id in each row's connected component.

    No match is missed, but pairs that are already connected are skipped. Nodes sharing a prefix
    shingle are first compared with one pivot, which merges a cluster of near-duplicates in linear
    time. Only nodes left outside the shingle's largest component are compared with all others.

    A-Z are lowercased. A text with too few words forms one shingle. A null or wordless text has no
    shingles and matches nothing. Duplicate rows match each other. A row with a null id is matched
    normally but never supplies the component id. Other columns pass through, unless they share a
    name with an added column.
    """
    aliased = AliasedTable(docs)
    clustered = _assign_components(aliased, similarity, id_column, text_column)
    return aliased.restore(clustered, "n_shingles", "component_id")


def deduplicate_by_jaccard(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_by_jaccard` cluster, dropping duplicates.

    If every id in a cluster is null, one row is kept per distinct text.
    """
    aliased = AliasedTable(docs)
    clustered = _assign_components(aliased, similarity, id_column, text_column)
    representatives = clustered.filter(
        aliased[id_column].eqNullSafe(col("component_id"))
    )
    return aliased.restore(representatives.dropDuplicates(["row_key"]))


def _assign_components(
    aliased: AliasedTable,
    similarity: SimilarityConfig,
    id_column: str,
    text_column: str,
) -> DataFrame:
    spark = aliased.rows.sparkSession
    key_columns = (aliased[id_column], aliased[text_column])
    with ScratchSpace(spark, "jaccard") as scratch:
        join = _SimilarityJoin(
            aliased.rows.select(*key_columns).toDF("id", "text"), similarity, scratch
        )
        components = join.nodes.select("set_key", "node").join(
            _find_components(join), "node"
        )
        group_key = coalesce(col("component").cast("string").cast("binary"), "set_key")
        members = (
            join.members.filter("size > 0")
            .distinct()
            .join(components, "set_key", "left")
        )
        members = scratch.keep(
            members.select("row_key", "id", "size", group_key.alias("group"))
        )
        component_ids = members.groupBy("group").agg(F.min("id").alias("component_id"))
        labelled = members.join(component_ids.hint("rebalance"), "group")
        assignments = ScratchSpace(spark, "groups").keep(labelled.drop("group", "id"))
    rows = aliased.rows.withColumn("row_key", _row_key(*key_columns))
    return rows.join(assignments.hint("shuffle_hash"), "row_key", "left").withColumns(
        {
            "n_shingles": coalesce("size", lit(0)),
            "component_id": coalesce("component_id", aliased[id_column]),
        }
    )


def find_jaccard_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the document-to-set membership.

    Pairs have `first_id`, `second_id` and `jaccard`, with each set identified by its smallest
    document id. The membership maps each row's id to that `class_id`. Rows without shingles are
    excluded from both. The number of pairs is quadratic in the size of a near-duplicate cluster;
    `cluster_by_jaccard` avoids enumerating them.
    """
    scratch = ScratchSpace(docs.sparkSession, "jaccard")
    join = _SimilarityJoin(
        docs.select(id_column, text_column).toDF("id", "text"), similarity, scratch
    )
    edges = join.verified(
        join.meetings(join.postings, join.postings).filter("node < other_node")
    )
    members = join.members.filter("size > 0")
    classes = scratch.keep(
        members.groupBy("set_key").agg(F.min("id").alias("class_id"))
    )
    class_ids = join.nodes.join(classes, "set_key").select("node", "class_id")
    labelled = edges.join(class_ids.toDF("source", "one"), "source").join(
        class_ids.toDF("target", "two"), "target"
    )
    endpoints = [
        least("one", "two").alias("first_id"),
        greatest("one", "two").alias("second_id"),
    ]
    membership = members.join(classes, "set_key").select(
        col("id").alias(id_column), "class_id"
    )
    return labelled.select(*endpoints, "jaccard"), membership


def _row_key(*key_columns: Column | str) -> Column:
    """Hash an id and text to a 128-bit key, so duplicates with different ids spread across tasks."""
    hashes = [
        xxhash64(lit(salt), *key_columns).alias(f"half_{salt}") for salt in range(2)
    ]
    return struct(*hashes)


def _with_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    return df.toDF(
        *[name if name in join_keys else f"other_{name}" for name in df.columns]
    )


class _SimilarityJoin:
    """Intermediate tables for one similarity self-join.

    - `members`: each document's `id`, `row_key`, `set_key` and `size`.
    - `nodes`: each distinct set that may have a match, with its `shingles` and `prefix_N`.
    - `postings`: each `shingle` in a node's rarest-first prefix that also occurs in another node,
      with its position (`place`) in that prefix.
    """

    def __init__(
        self, texts: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
    ):
        self.similarity, self.work = similarity, scratch
        self._prefixes = [f"prefix_{order}" for order in range(similarity.extra_orders)]
        texts = texts.withColumn("row_key", _row_key("id", "text"))
        with ScratchSpace(scratch.spark, "screening") as prefilter_scratch:
            sketches = prefilter_scratch.keep(
                texts.select(
                    "id", "row_key", _sketch(similarity).alias("sketch")
                ).select("id", "row_key", "sketch.*")
            )
            self.members = scratch.keep(sketches.drop("prefix"))
            sets = prefilter_scratch.keep(self._distinct_sets(sketches))
            candidate_sets = prefilter_scratch.keep(self._screened(sets))
            self.nodes = scratch.keep(self._with_shingles(candidate_sets, texts))
        self.postings = scratch.keep(self._rarest_first_prefixes())

    @staticmethod
    def _distinct_sets(sketches: DataFrame) -> DataFrame:
        sets = sketches.filter("size > 0").drop("id").dropDuplicates(["set_key"])
        return sets.withColumn("node", monotonically_increasing_id())

    def _screened(self, sets: DataFrame) -> DataFrame:
        """Drop sets whose prefix has more unmatched shingles than a matching set may lack.

        Of any two prefixes, one ends first in the ordering, and each of its shingles that the sets
        share appears in both prefixes. A set with a match therefore has at least as many matched
        shingles as the prefix extension of its smallest possible match.
        """
        entries = sets.select("node", explode("prefix").alias("shingle"))
        sole_node = when(count("*") == 1, F.min("node")).alias("node")
        unmatched_counts = (
            entries.groupBy("shingle").agg(sole_node).dropna().groupBy("node").count()
        )
        matched_count = col("prefix") - coalesce("count", lit(0))
        max_missing = self.similarity.spare(col("size"))
        min_matched = floor(
            max_missing * self.similarity.threshold * (_LENGTHENING - 1)
        )
        with_counts = sets.withColumn("prefix", F.size("prefix")).join(
            unmatched_counts, "node", "left"
        )
        return with_counts.filter(matched_count >= greatest(min_matched, lit(1))).drop(
            "prefix", "count"
        )

    def _with_shingles(self, sets: DataFrame, texts: DataFrame) -> DataFrame:
        candidate_texts = texts.drop("id").join(sets.hint("shuffle_hash"), "row_key")
        full_set = _full_shingle_set(self.similarity, self._prefixes).alias("whole")
        deduplicated = candidate_texts.dropDuplicates(["row_key"]).select(
            "set_key", "node", "size", full_set
        )
        return deduplicated.select("set_key", "node", "size", "whole.*")

    def _rarest_first_prefixes(self) -> DataFrame:
        entries = self.nodes.select("node", explode("shingles").alias("shingle"))
        counts = self.work.keep(entries.groupBy("shingle").count().filter("count > 1"))
        rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
        ordered = (
            entries.join(counts, "shingle")
            .groupBy("node")
            .agg(rarest_first.alias("shared"))
        )
        # Shingles unique to a node sort first, so they occupy prefix positions but never match.
        unique_count = col("size") - F.size("shared")
        remaining_length = floor(self.similarity.spare(col("size"))) + 1 - unique_count
        prefix = F.slice("shared", 1, greatest(remaining_length, lit(0)).cast("int"))
        return (
            ordered.join(self.nodes.select("node", "size"), "node")
            .select("node", "size", unique_count.alias("own"), prefix.alias("prefix"))
            .select(
                "node", "size", "own", posexplode("prefix").alias("after", "shingle")
            )
            .select(
                "shingle", "node", "size", (col("own") + col("after")).alias("place")
            )
        )

    def within_reach(self) -> Column:
        """Build the positional filter: whether two nodes can match assuming no earlier overlap."""
        size = col("size")
        other_size = col("other_size")
        max_overlap = least(size - col("place"), other_size - col("other_place"))
        return self.similarity.reached(max_overlap, size, other_size)

    def with_leaders(self, postings: DataFrame, pivot_order: Column) -> DataFrame:
        """Pair each posting with its shingle's pivot (`other_*`) and apply the positional filter."""
        pivot = F.min(struct(pivot_order, *_POSTING))
        pivots = postings.groupBy("shingle").agg(
            *[pivot[name].alias(name) for name in _POSTING]
        )
        pairs = postings.join(
            _with_other_prefix(self.work.keep(pivots), "shingle"), "shingle"
        )
        return pairs.filter("node != other_node").filter(self.within_reach())

    def meetings(self, probes: DataFrame, postings: DataFrame) -> DataFrame:
        """Join `probes` to `postings` (`other_*`) on shingle and apply the positional filter.

        At least one side must be `early` enough in its prefix to match a set of its own size.
        """
        size = col("size")
        is_early = self.similarity.reached(size - col("place"), size, size)
        early_key = explode(array_distinct(array(lit(True), ~is_early)))
        probes = probes.withColumn("early", early_key)
        postings = postings.withColumn("early", is_early)
        skewed_keys = self.work.keep(
            find_skewed_keys(postings, ["shingle", "early"], _POSTINGS_PER_PART)
        )
        join_keys = ["shingle", "early", "part"]
        salted = _with_other_prefix(
            salt_rows(postings, skewed_keys, "node"), *join_keys
        )
        return (
            replicate_across_salts(probes, skewed_keys)
            .join(salted, join_keys)
            .filter(self.within_reach())
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return `source`, `target` edges that pass the extra prefix filters and the threshold."""

        def join_node_columns(pairs: DataFrame, *columns: str) -> DataFrame:
            attributes = self.nodes.select("node", *columns)
            return pairs.join(attributes, "node").join(
                _with_other_prefix(attributes), "other_node"
            )

        endpoints = ("node", "other_node")
        pairs = (
            candidates.select(least(*endpoints), greatest(*endpoints))
            .toDF(*endpoints)
            .distinct()
        )
        filtered = join_node_columns(pairs, *self._prefixes)
        for prefix in self._prefixes:
            filtered = filtered.filter(arrays_overlap(prefix, f"other_{prefix}"))
        overlap = F.size(array_intersect("shingles", "other_shingles")).alias("common")
        with_shingles = join_node_columns(
            filtered.select(*endpoints), "size", "shingles"
        )
        with_overlap = self.work.keep(
            with_shingles.select(*endpoints, "size", "other_size", overlap)
        )
        sizes = (col("size"), col("other_size"))
        overlap = col("common")
        edges = with_overlap.filter(self.similarity.reached(overlap, *sizes))
        jaccard = overlap / (sizes[0] + sizes[1] - overlap)
        return edges.select(*endpoints, jaccard).toDF("source", "target", "jaccard")


def _find_components(join: _SimilarityJoin) -> DataFrame:
    """Return each matched `node` with its connected `component`."""
    # The node where a shingle appears earliest is usually the most similar to the others with it.
    pivot_order = col("place") / col("size")
    probes = join.postings
    edge_dfs, min_unconnected = [], math.inf
    while True:
        new_edges = join.verified(join.with_leaders(probes, pivot_order)).drop(
            "jaccard"
        )
        if edge_dfs and new_edges.isEmpty():
            break
        edge_dfs.append(new_edges)
        components = connected_components(reduce(DataFrame.union, edge_dfs))
        labelled = join.postings.join(components, "node", "left")
        labelled = join.work.keep(
            labelled.withColumn("component", coalesce("component", "node"))
        )
        unconnected, metrics = join.work.keep_measured(
            _exclude_largest_component(labelled)
        )
        if not metrics["count"]:
            return components
        # A pivot may have been an outlier. Retry with new pivots while they make enough progress.
        skewed_keys = find_skewed_keys(unconnected, ["shingle"], _CROWD)
        if (
            metrics["count"] > _WORTHWHILE_SHRINKAGE * min_unconnected
            or skewed_keys.isEmpty()
        ):
            break
        pivot_order = xxhash64(lit(len(edge_dfs)), "node")
        probes = unconnected.join(skewed_keys, "shingle", "left_semi")
        min_unconnected = metrics["count"]

    cross_component_pairs = join.meetings(unconnected, labelled).filter(
        "component != other_component"
    )
    remaining_edges = join.verified(cross_component_pairs).drop("jaccard")
    if remaining_edges.isEmpty():
        return components
    return connected_components(reduce(DataFrame.union, edge_dfs, remaining_edges))


def _exclude_largest_component(postings: DataFrame) -> DataFrame:
    """For each shingle, drop the postings in the component where it occurs most often."""
    sizes = postings.groupBy("shingle", "component").count()
    largest = F.max(struct("count", "component"))["component"].alias("component")
    return postings.join(
        sizes.groupBy("shingle").agg(largest), ["shingle", "component"], "anti"
    )


def _prefix_lengths(
    sets: list[np.ndarray], similarity: SimilarityConfig, factor: float
) -> np.ndarray:
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    return (similarity.spare(sizes) * factor).astype(int) + 1


def _sketch(similarity: SimilarityConfig) -> Column:
    """Compute the 128-bit key, size and extended hash-ordered prefix of a text's shingle set."""

    @arrow_udf("struct<set_key: binary, size: bigint, prefix: array<bigint>>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, similarity.words))
        lengths = _prefix_lengths(sets, similarity, _LENGTHENING)
        columns = {
            "set_key": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "size": pa.array(map(len, sets), pa.int64()),
            "prefix": to_list_array(
                [shingles[:length] for shingles, length in zip(sets, lengths)], np.int64
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    return compute_sketches("text")


def _full_shingle_set(
    similarity: SimilarityConfig, prefix_columns: list[str]
) -> Column:
    """Compute a text's `shingles` and their prefixes under the additional hash orderings."""

    def iter_prefixes(sets: list[np.ndarray], order: int) -> Iterator[np.ndarray]:
        for shingles, length in zip(sets, _prefix_lengths(sets, similarity, 1)):
            hashes = splitmix64_finalize(
                shingles.view(np.uint64) + np.uint64(order)
            ).view(np.int64)
            yield np.sort(hashes)[:length]

    field_names = ["shingles", *prefix_columns]

    @arrow_udf(f"struct<{', '.join(f'{name}: array<bigint>' for name in field_names)}>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, similarity.words))
        columns = [
            sets,
            *[list(iter_prefixes(sets, order)) for order in range(len(prefix_columns))],
        ]
        return pa.StructArray.from_arrays(
            [to_list_array(rows, np.int64) for rows in columns], field_names
        )

    return compute_shingles("text")
