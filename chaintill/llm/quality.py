"""Document quality classifier: gradient-boosted trees using only text statistics as features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from chaintill.llm.batches import to_list_array
from chaintill.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from chaintill.llm.text_statistics import statistic_names, text_statistics
from chaintill.llm.vectors import to_matrix


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Fit the classifier on at most `max_examples` labelled documents, sampled by id hash.

    The limit bounds both the broadcast labels and the collected features; no text is shuffled.
    Null ids and labels other than 0 and 1 are ignored. Multiple labels for an id are averaged, and
    duplicate rows count once. With no training examples, the model always predicts 0.5.
    """

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(text_statistics(texts), np.float32)

    raw_labels = labels.select(id_column, label_column).toDF("id", "label")
    sampled_labels = (
        raw_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .join(docs.select(col(id_column).alias("id")), "id", "left_semi")
        .orderBy(xxhash64("id"))
        .limit(max_examples)
    )
    examples = (
        docs.select(id_column, text_column)
        .toDF("id", "text")
        .join(broadcast(sampled_labels), "id")
        .select(
            xxhash64("id").alias("draw"),
            extract_features("text").alias("features"),
            "label",
        )
        .distinct()
        .orderBy("draw", "features")
        .limit(max_examples)
        .toArrow()
    )
    features = to_matrix(examples["features"], len(statistic_names()))
    return fit_trees(features, examples["label"].to_numpy(), config)


def score_quality(
    docs: DataFrame, model: BoostedTrees, text_column: str = "text"
) -> DataFrame:
    """Add a `score` column: the predicted probability that the full text is high quality.

    Null text is scored as empty, and identical texts get the same score. Other columns are
    preserved, except that an existing `score` column is replaced.
    """

    @arrow_udf("double")
    def predict_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(text_statistics(texts)))

    # Mark the UDF nondeterministic so that a filter on the score doesn't evaluate it again.
    return docs.withColumn("score", predict_score.asNondeterministic()(text_column))
