"""Tests for the models, using synthetic data with known patterns and a holdout set."""

import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from chaintill.jobs import learning
from chaintill.models import recommendations
from chaintill.operators.products import baskets
from chaintill.sources.published import read_published
from tests.builders import (
    ANN,
    MILLI_ETH,
    at,
    listed,
    poll,
    purchase,
    table,
    values,
    wallet,
)

HOUR, DAY = 3600, 86_400
CUTOFF = at(28 * DAY)


def before_cutoff(rows: list[dict]) -> list[dict]:
    """Return the training rows (those before the cutoff) in reverse order."""
    return [row for row in reversed(rows) if row["event_timestamp"] < CUTOFF]


def test_segmentation_recovers_four_buyer_profiles(spark, folder):
    rng = random.Random(10)
    profiles = [(1, 1, 1), (3, 4, 40), (10, 9, 900), (30, 50, 50_000)]
    rows = [
        purchase(
            0,
            wallet(buyer),
            amount=rng.randint(8, 12) * price * MILLI_ETH,
            quantity=quantity,
        )
        for buyer, (count, quantity, price) in enumerate(profiles * 30)
        for _ in range(count)
    ]
    rows.append(purchase(0, wallet(120), amount=-5, quantity=-1))

    actual = values(
        learning.segment_buyers(table(spark, "purchases", rows), None, folder)
    )

    assert [segment for *_, segment in actual] == [buyer % 4 for buyer in range(121)]
    assert read_published(spark, folder, "model").count() == 4


def test_identical_buyers_share_one_segment(spark, folder):
    purchases_df = table(
        spark, "purchases", [purchase(0, wallet(buyer)) for buyer in range(3)]
    )
    assert listed(learning.segment_buyers(purchases_df, None, folder), "segment") == [
        0,
        0,
        0,
    ]


def area_under_roc(scores: dict[str, float], repeat_buyers: set[str]) -> float:
    negative_scores = [
        score for buyer, score in scores.items() if buyer not in repeat_buyers
    ]
    return fmean(
        (scores[buyer] > negative_score) + (scores[buyer] == negative_score) / 2
        for buyer in repeat_buyers & scores.keys()
        for negative_score in negative_scores
    )


def test_repeat_buyer_model_is_no_worse_than_recency_baseline(spark, folder):
    rng, rows = random.Random(11), []
    for buyer in range(900):
        day = rng.uniform(0, 28)
        purchase_rate = rng.uniform(0.1, 0.8)
        churn_day = min(day + rng.expovariate(1 / 20), 45)
        while day < churn_day:
            rows.append(purchase(0, wallet(buyer), seconds=day * DAY))
            day += rng.expovariate(purchase_rate)
    repeat_buyers = {
        row["buyer_address"]
        for row in rows
        if CUTOFF <= row["event_timestamp"] < at(42 * DAY)
    }
    last_seen = {
        row["buyer_address"]: row["event_timestamp"]
        for row in before_cutoff(rows)[::-1]
    }

    def score_buyers(purchases: list[dict]) -> dict[str, float]:
        scored_df = learning.score_repeat_buyers(
            table(spark, "purchases", purchases), CUTOFF, folder
        )
        return dict(listed(scored_df, "buyer_address", "probability"))

    train_only_scores = score_buyers(before_cutoff(rows))
    scores = score_buyers(rows)

    assert scores == train_only_scores
    assert scores.keys() == last_seen.keys()
    auc = area_under_roc(scores, repeat_buyers)
    assert auc >= area_under_roc(last_seen, repeat_buyers) - 0.02
    assert (
        fmean(
            (score - (buyer in repeat_buyers)) ** 2 for buyer, score in scores.items()
        )
        < 0.25
    )
    evaluation = read_published(spark, folder, "evaluation").first()
    assert evaluation.area_under_roc == pytest.approx(auc, abs=1e-3)


def test_repeat_probability_defaults_to_half_without_training_labels(spark, folder):
    purchases_df = table(spark, "purchases", [purchase(1, seconds=27 * DAY)])
    assert listed(learning.score_repeat_buyers(purchases_df, CUTOFF, folder)) == [
        (ANN, 1, False, 0.5)
    ]


def test_ranks_buyers_by_recency_when_history_is_short(spark, folder):
    rows = [
        purchase(0, wallet(buyer), seconds=(18 + buyer / 10) * DAY)
        for buyer in range(100)
    ]
    rows += [purchase(0, wallet(buyer), seconds=30 * DAY) for buyer in range(50, 100)]
    scored_df = learning.score_repeat_buyers(
        table(spark, "purchases", rows), CUTOFF, folder
    )
    _, _, labels, scores = zip(*values(scored_df))
    assert list(scores) == sorted(set(scores))
    assert fmean((score - label) ** 2 for score, label in zip(scores, labels)) < 0.2


def test_forecast_learns_seasonality_without_data_leakage(spark, folder):
    rng = random.Random(12)
    counts = [
        rng.binomialvariate(
            (12 if 9 <= hour % 24 < 18 else 2) * (1 + hour // 24 % 7 // 5), 0.5
        )
        for hour in range(35 * 24)
    ]
    rows = [
        purchase(0, seconds=hour * HOUR)
        for hour, n in enumerate(counts)
        for _ in range(n)
    ]

    def run_forecast(purchases: list[dict]) -> list[tuple]:
        history_df = table(spark, "purchases", purchases)
        return values(learning.forecast_demand(history_df, CUTOFF, folder))

    hours, actuals, predictions = zip(*run_forecast(rows))

    assert list(hours) == [at(hour * HOUR) for hour in range(28 * 24, 35 * 24)]
    assert list(actuals) == counts[28 * 24 :]
    mean_baseline = fmean(counts[: 28 * 24])
    mse = fmean(
        (predicted - actual) ** 2 for predicted, actual in zip(predictions, actuals)
    )
    assert mse < 0.3 * fmean((mean_baseline - actual) ** 2 for actual in actuals)
    assert run_forecast(before_cutoff(rows)) == [
        (hour, 0, predicted) for hour, predicted in zip(hours, predictions)
    ]
    assert run_forecast([]) == [(hour, 0, 0.0) for hour in hours]


def test_write_time_model_is_robust_to_timeouts(spark, folder):
    rng = random.Random(13)
    rows = [poll(second, events_seen=rng.randint(1, 300)) for second in range(600)]
    for row in rows:
        row["write_seconds"] = (0.02 + 0.004 * row["events_seen"]) * rng.gauss(1, 0.05)
    for row in rows[:400:50]:
        row["write_seconds"] = 30.0
    invalid_rows = [
        poll(700, events_seen=5, write_seconds=float("inf")),
        poll(701, events_seen=0, write_seconds=1.0),
        poll(702, events_seen=5, write_seconds=1.0, error="timeout"),
    ]
    polls_df = table(spark, "indexer_polls", rows * 2 + invalid_rows)

    predictions = learning.predict_write_times(polls_df, at(400), folder).collect()

    assert len(predictions) == 200
    mae = fmean(abs(row.predicted_seconds - row.write_seconds) for row in predictions)
    assert mae < 0.04
    assert read_published(spark, folder, "evaluation").first().mae == pytest.approx(mae)
    untrained_predictions_df = learning.predict_write_times(polls_df, at(0), folder)
    assert set(listed(untrained_predictions_df, "predicted_seconds")) == {0.0}


def test_write_time_model_handles_durations_over_one_day(spark, folder):
    rows = [
        poll(n, events_seen=n % 50 + 1, write_seconds=DAY * (n % 50 + 3.0))
        for n in range(300)
    ]
    predictions_df = learning.predict_write_times(
        table(spark, "indexer_polls", rows), at(150), folder
    )
    assert all(
        row.predicted_seconds == pytest.approx(row.write_seconds)
        for row in predictions_df.collect()
    )
    assert read_published(spark, folder, "model").first().mean_seconds == 27.5 * DAY


@pytest.fixture(scope="module")
def tastes() -> list[dict]:
    """Purchases where each buyer picks from one of three six-product groups. ANN buys all but one product."""
    rng = random.Random(14)
    rows = [
        purchase(
            0, wallet(buyer), product=buyer % 3 * 6 + item, seconds=visit * 10 * DAY
        )
        for buyer in range(150)
        for visit, item in enumerate(rng.sample(range(6), 4))
    ]
    return rows + [purchase(0, ANN, product=product) for product in [*range(18), 99]]


@pytest.fixture
def catalog(spark):
    return table(spark, "products", [(product, "Item", 1) for product in range(19)])


def test_recommendations_exclude_purchased_products_and_beat_popularity_baseline(
    spark, tastes, catalog, folder
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in tastes:
        split = train if row["event_timestamp"] < CUTOFF else holdout
        split[row["buyer_address"]].add(row["product_id"])
    popularity = Counter(product for basket in train.values() for product in basket)
    best_sellers = sorted(range(19), key=lambda product: -popularity[product])

    result_df = learning.recommend_products(
        table(spark, "purchases", tastes), catalog, CUTOFF, folder
    )

    recommended = defaultdict(set)
    for buyer, _, product in listed(result_df):
        recommended[buyer].add(product)
    assert recommended.pop(ANN) == {18}
    assert all(len(recommended[buyer] - train[buyer]) == 3 for buyer in holdout)
    hit_rate = fmean(bool(recommended[buyer] & holdout[buyer]) for buyer in holdout)
    baseline_hit_rate = fmean(
        not holdout[buyer].isdisjoint(
            [item for item in best_sellers if item not in train[buyer]][:3]
        )
        for buyer in holdout
    )
    assert hit_rate > 0.9 > baseline_hit_rate
    evaluation = listed(read_published(spark, folder, "evaluation"))
    assert evaluation == [
        (150, pytest.approx(hit_rate), pytest.approx(baseline_hit_rate))
    ]


def test_recommendations_rank_catalog_products_by_summed_similarity(
    spark, tastes, catalog
):
    baskets_df = baskets(table(spark, "purchases", tastes), catalog)
    model = recommendations.fit(baskets_df)
    similarity = Counter()
    expected = []
    for item_a, item_b, score in listed(model):
        similarity[item_a, item_b] = similarity[item_b, item_a] = score * (
            4 not in (item_a, item_b)
        )
    for buyer, basket in values(baskets_df):
        candidates = sorted(set(range(19)) - {4, *basket})
        candidates.sort(
            key=lambda item: -sum(similarity[purchased, item] for purchased in basket)
        )
        expected += [(buyer, rank, item) for rank, item in enumerate(candidates[:3], 1)]

    active_catalog_df = catalog.filter("product_id != 4")
    assert (
        values(recommendations.suggest(baskets_df, model, active_catalog_df))
        == expected
    )
