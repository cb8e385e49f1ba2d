"""Product recommendations using item-to-item collaborative filtering.

Products are compared by the cosine similarity of their buyer sets. A candidate's score is the sum
of its similarities to the products the buyer has already purchased (Sarwar et al., 2001).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    arrays_overlap,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    size,
    sqrt,
)

from chaintill.operators.ordered import Ordering, RunningSum
from chaintill.operators.products import shared_buyers

NUM_SUGGESTIONS = 3
# Store similarities as integer millionths so that scores don't depend on summation order.
_SIMILARITY_SCALE = 1_000_000
_PAIR_KEY = ("product_a", "product_b")


def fit(baskets: DataFrame) -> DataFrame:
    """Compute `similarity` for each product pair that shares a buyer (`product_a` < `product_b`)."""
    cooccurrences = shared_buyers(baskets)
    norms = cooccurrences.filter("product_a = product_b").select(
        "product_a", sqrt("shared_buyers")
    )
    cosine = col("shared_buyers") / (col("norm_a") * col("norm_b"))
    return (
        cooccurrences.filter("product_a < product_b")
        .join(norms.toDF("product_a", "norm_a"), "product_a")
        .join(norms.toDF("product_b", "norm_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            ceil(cosine * _SIMILARITY_SCALE).alias("similarity"),
        )
    )


def suggest(
    baskets: DataFrame,
    model: DataFrame,
    products: DataFrame,
    top_n: int = NUM_SUGGESTIONS,
) -> DataFrame:
    """Return each buyer's `top_n` unpurchased products by score, breaking ties by lowest ID."""
    # A saved model may reference products that have since been removed from the catalog.
    for product_col in _PAIR_KEY:
        model = model.join(products, col(product_col) == col("product_id"), "left_semi")
    symmetric_pairs = model.union(model.select("product_b", "product_a", "similarity"))
    similar_candidates = (
        baskets.withColumn("bought", explode("basket"))
        .join(symmetric_pairs.toDF("bought", "product_id", "score"), "bought")
        .filter(~array_contains("basket", col("product_id")))
        .select("buyer_address", "product_id", "score")
    )
    fallback_candidates = suggest_in_order(baskets, products, ["product_id"], top_n)
    scores = (
        similar_candidates.union(
            fallback_candidates.select("buyer_address", "product_id", lit(0))
        )
        .groupBy("buyer_address", "product_id")
        .agg(F.sum("score").alias("score"))
    )
    return _top_n_per_buyer(scores, [desc("score"), "product_id"], top_n)


def suggest_in_order(
    baskets: DataFrame, products: DataFrame, order_by: list[str], top_n: int
) -> DataFrame:
    """Return each buyer's first `top_n` unpurchased products from a single global ranking."""
    ranked = Ordering.fit(products, [], order_by).running(
        products, {"place": RunningSum(lit(1))}
    )
    candidate_ranks = sequence(lit(1), size("basket") + top_n).cast("array<bigint>")
    candidates = baskets.withColumn("place", explode(candidate_ranks)).join(
        ranked, "place"
    )
    unpurchased = candidates.filter(~array_contains("basket", col("product_id")))
    return _top_n_per_buyer(unpurchased, ["place"], top_n)


def _top_n_per_buyer(candidates: DataFrame, order_by: list, top_n: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("buyer_address").orderBy(*order_by))
    ranked = candidates.select(
        "buyer_address", rank.alias("suggestion_rank"), "product_id"
    )
    return ranked.filter(col("suggestion_rank") <= top_n)


def suggest_popular(
    baskets: DataFrame, products: DataFrame, top_n: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Return the popularity baseline: each buyer's unpurchased products with the most buyers."""
    buyer_counts = (
        baskets.select(explode("basket").alias("product_id"))
        .groupBy("product_id")
        .count()
    )
    catalog = products.join(buyer_counts, "product_id", "left").select(
        "product_id", (-coalesce("count", lit(0))).alias("rarity")
    )
    return suggest_in_order(baskets, catalog, ["rarity", "product_id"], top_n)


def evaluate(
    baskets: DataFrame, holdout_baskets: DataFrame, **methods: DataFrame
) -> DataFrame:
    """Return one row with each method's hit rate among buyers who later bought a new product."""
    new_products = array_except("later", "basket").alias("novelties")
    returning_buyers = baskets.join(
        holdout_baskets.toDF("buyer_address", "later"), "buyer_address"
    )
    outcomes = returning_buyers.select("buyer_address", new_products).filter(
        size("novelties") > 0
    )
    for name, suggestions in methods.items():
        suggested_ids = collect_list("product_id").alias(name)
        buyer_suggestions = suggestions.groupBy("buyer_address").agg(suggested_ids)
        outcomes = outcomes.join(buyer_suggestions, "buyer_address")
    hit_rates = [
        avg(arrays_overlap("novelties", name).cast("double")).alias(f"{name}_hit_rate")
        for name in methods
    ]
    return outcomes.agg(count("*").alias("testable_buyers"), *hit_rates)
