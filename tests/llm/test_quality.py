"""Tests for the quality classifier, including its accuracy on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from chaintill.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from chaintill.llm.quality import fit_quality_model, score_quality
from chaintill.llm.queries import read
from chaintill.llm.text_statistics import statistic_names, text_statistics
from tests.builders import listed, table
from tests.llm.corpora import generate_low_quality_text, generate_prose

DOCS = "doc_id bigint, text string, score string"
LABELS = "doc_id bigint, quality int"


def test_text_statistics_are_independent_of_adjacent_rows():
    rows = text_statistics(pa.array(["go go", "go go GO.\ngo go GO.", None, "go"]))
    actual = dict(zip(statistic_names(), rows[1]))
    expected = {
        "bytes": 19,
        "words": 6,
        "lines": 2,
        "repeated_lines": 1 / 2,
        "upper_case": 4 / 19,
    }
    expected |= {
        "commonest_word": 4 / 6,
        "repeated_pairs": 2 / 6,
        "words_ending_in_stop": 2 / 6,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not rows[2].any()


def test_trees_learn_feature_interaction_and_round_trip_through_json():
    features = np.random.default_rng(9).uniform(-1, 1, (3000, 4))
    labels = (features[:, 0] > 0.2) ^ (features[:, 1] > -0.1)
    model = fit_trees(
        features[:2000], labels[:2000], BoostingConfig(trees=40, feature_share=1)
    )
    predicted = BoostedTrees.from_json(model.to_json()).predict(features[2000:])
    assert ((predicted > 0.5) == labels[2000:]).mean() > 0.97
    assert (predicted == model.predict(features[2000:])).all()


def test_separates_prose_from_low_quality_text_on_holdout_set(spark):
    rng = random.Random(10)
    labels = [i % 3 > 0 for i in range(400)]
    texts = [
        (
            generate_prose(rng, rng.randint(30, 300))
            if is_good
            else generate_low_quality_text(rng)
        )
        for is_good in labels
    ]
    edge_cases = [
        (None, None),
        (1, texts[1]),
        (500, ""),
        (501, generate_prose(rng, 200_000)),
    ]
    docs_df = table(spark, DOCS, [*enumerate(texts), *edge_cases])
    train_labels = [
        *enumerate(map(int, labels[:300])),
        (1, 1),
        (None, 0),
        (301, None),
        (302, 7),
        (999, 0),
    ]

    model = fit_quality_model(
        docs_df, table(spark, LABELS, train_labels), max_examples=200
    )
    scores = listed(score_quality(docs_df, model), "score")

    correct = [(score >= 0.7) == is_good for score, is_good in zip(scores, labels)]
    assert np.mean(correct[300:]) >= 0.97
    assert (
        scores[400] == scores[402] and scores[401] == scores[1] and scores[403] >= 0.7
    )
    assert all(0 <= score <= 1 for score in scores)


def test_high_quality_text_scores_high_after_truncation(spark, data_root):
    docs_df, labels_df = [
        read(spark, f"{data_root}/sf0.01", name) for name in ("documents", "labels")
    ]
    high_quality_df = docs_df.join(labels_df, "doc_id").filter(
        "quality = 1 AND n_chars > 500"
    )
    scored_df = score_quality(
        high_quality_df.selectExpr("left(text, 500) AS text"),
        fit_quality_model(docs_df, labels_df),
    )
    assert np.mean([score >= 0.7 for score in listed(scored_df, "score")]) >= 0.98


def test_score_defaults_to_one_half_without_labels(spark):
    docs_df = table(spark, DOCS, [(1, "Some text.")])
    model = fit_quality_model(docs_df, table(spark, LABELS, []))
    assert listed(score_quality(docs_df, model), "score") == [0.5]
    assert score_quality(docs_df.limit(0), model).collect() == []
