"""Temperature-based source mixing, using only built-in DataFrame functions.

A source's weight is its token share raised to an exponent, then normalised. An exponent of 1
preserves the original shares, and 0 gives uniform weights. The exponent is found by bisection.

A source's token quota is its weight times the budget. Its documents are hashed into blocks, and
each pass over the source, an *epoch*, reads the blocks in a new pseudo-random order until the
quota is met. Only block totals are sorted per source, so no task has to hold an entire source.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    regexp_count,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from chaintill.llm.frames import AliasedTable, ScratchSpace, hash_bucket

# Each Spark job evaluates every midpoint reachable within this many bisection steps.
_HALVINGS_PER_JOB = 6
_BISECTION_JOBS = 4


@dataclass(frozen=True)
class MixTarget:
    """Flatten the weights until they reach `entropy`, or a source reaches `max_epochs`.

    `entropy` is a fraction of the entropy of uniform weights. `budget` is the size of the mix as a
    multiple of the total token count.
    """

    entropy: float = 1.0
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self):
        if not 0 <= self.entropy <= 1:
            raise ValueError("entropy must be from 0 to 1")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("budget must be above 0 and at most max_epochs")


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words as a cheap token estimate; null text counts as 0."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint")


def temperature_weights(
    sources: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add `exponent`, `weight` and `quota` to a table of `tokens` totals, one row per source.

    Sources without tokens are dropped.
    """
    sources = sources.filter("tokens > 0")
    num_sources, total_tokens = sources.agg(count("*"), F.sum("tokens")).first()
    share = col("tokens") / (total_tokens or 1)
    exponent = (
        _bisect_exponent(sources.select(share.alias("share")), num_sources, target)
        if num_sources > 1
        else 1.0
    )
    raw_weight = F.pow(share, exponent)
    weight = raw_weight / (
        sources.agg(_deterministic_sum(raw_weight)).first()[0] or 1.0
    )
    quota = F.round(weight * target.budget * (total_tokens or 0)).cast("bigint")
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so the result doesn't depend on task completion order."""
    return F.sum(values.cast("decimal(28,24)")).cast("double")


def _bisect_exponent(shares: DataFrame, num_sources: int, target: MixTarget) -> float:
    """Find the exponent at which flattening first reaches the target entropy or the epoch limit.

    Lowering the exponent increases both the entropy and the smallest source's epoch count.
    """
    low, high, steps = 0.0, 1.0, 2**_HALVINGS_PER_JOB
    raw_weight = F.pow("share", "exponent")
    total = _deterministic_sum(raw_weight)
    entropy = (
        log(total)
        - col("exponent") * _deterministic_sum(raw_weight * log("share")) / total
    )
    epochs = target.budget * F.max(raw_weight / col("share")) / total
    should_lower = (entropy < target.entropy * math.log(num_sources)) & (
        epochs <= target.max_epochs
    )
    for _ in range(_BISECTION_JOBS):
        grid = shares.withColumn("step", explode(sequence(lit(1), lit(steps - 1))))
        candidates = grid.withColumn(
            "exponent", low + col("step") * ((high - low) / steps)
        )
        should_lower_at = dict(
            candidates.groupBy("exponent").agg(should_lower).collect()
        )
        for _ in range(_HALVINGS_PER_JOB):
            mid = (low + high) / 2
            low, high = (low, mid) if should_lower_at[mid] else (mid, high)
    return high


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    tokens_column: str = "n_tokens",
    blocks: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return one row for each time a document is sampled, with `weight`, `epoch` and `progress`.

    `progress` runs from 0 to 1 over each source's quota, so sorting by it interleaves the sources
    by weight. A document is sampled in full if its midpoint falls within the quota. A source
    therefore deviates from its quota by at most half a document, and its documents' sample counts
    differ by at most one. Increase `blocks` until a block of the largest source fits in one task.

    A null source is treated as a separate source, and a null id like any other id. Documents with
    a null or zero token count are never sampled. Duplicate rows count as separate documents. Other
    columns pass through, unless they share a name with an added column.
    """
    aliased = AliasedTable(docs)
    tokens = aliased[tokens_column].cast("bigint")
    sample_hash = xxhash64(lit(seed), aliased[id_column], tokens)
    rows = aliased.rows.withColumns(
        {
            "origin": to_json(array(aliased[source_column])),
            "tokens": greatest(tokens, lit(0)),
            "draw": sample_hash,
        }
    ).withColumn("block", hash_bucket(blocks, "draw"))

    scratch = ScratchSpace(docs.sparkSession, "mix")
    token_sum = F.sum("tokens").alias("tokens")
    block_totals = scratch.keep(rows.groupBy("origin", "block").agg(token_sum))
    weights = temperature_weights(
        scratch.keep(block_totals.groupBy("origin").agg(token_sum)), target
    )
    schedule = scratch.keep(_block_schedule(block_totals, weights, seed))

    block_window = Window.partitionBy("origin", "block").orderBy("draw")
    cum_tokens = F.sum("tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    sampled = (
        rows.join(schedule, ["origin", "block"])
        .withColumn("middle", cum_tokens - col("tokens") / 2)
        .select("*", inline(when(col("tokens") > 0, col("visits"))))
        .withColumn("progress", (col("before") + col("middle")) / col("quota"))
        .filter("progress < 1")
    )
    return aliased.restore(sampled, "weight", "epoch", "progress")


def _block_schedule(
    block_totals: DataFrame, weights: DataFrame, seed: int
) -> DataFrame:
    """Compute each block's `visits`: the `epoch` and per-source token offset (`before`) per read."""
    sources = weights.withColumnRenamed("tokens", "epoch_tokens")
    last_epoch = floor(col("quota") / col("epoch_tokens")).cast("int")
    epoch_window = Window.partitionBy("origin", "epoch").orderBy(
        xxhash64(lit(seed), "origin", "epoch", "block"), "block"
    )
    offset_in_epoch = F.sum("tokens").over(epoch_window) - col("tokens")
    return (
        block_totals.join(sources, "origin")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("before", col("epoch") * col("epoch_tokens") + offset_in_epoch)
        .filter("before < quota")
        .groupBy("origin", "block", "weight", "quota")
        .agg(collect_list(struct("epoch", "before")).alias("visits"))
    )
