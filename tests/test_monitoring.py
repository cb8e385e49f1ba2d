"""Tests for scrape parsing and the rates, quantiles and panels derived from samples and polls."""

import math
import random
from itertools import pairwise

import pytest

from chaintill.jobs import dashboard
from chaintill.operators import metrics, polls
from chaintill.sources.scrapes import SampleStore, parse_scrapes, format_sample_line
from chaintill.sources.published import read_published
from tests.builders import at, listed, poll, scrape, series, table, values

NAN, INFINITY = float("nan"), float("inf")
FETCH_BUCKETS = f"{metrics.FETCH_SECONDS}_bucket"


def samples(spark, *all_series: list[dict]):
    return table(spark, "metric_samples", [row for rows in all_series for row in rows])


def test_scrapes_are_parsed_per_line_and_loaded_idempotently(spark, folder):
    valid_lines = [
        "# HELP up Whether it is up",
        "",
        "up 1",
        "up 2",
        "\tlag\t-1.5e+1 1700000000 ",
        "limit{} +Inf",
        r'info { z="a, \"b\" {c}" , job="own",a="d:\\", } .5',
    ]
    # Deliberately malformed lines.
    malformed_lines = [
        "up",
        "up one",
        'cut{le="0.',
        "<html>",
        "9x 1",
        'two{a="1" b="2"} 1',
        "up 1 2.5",
    ]
    scrape_row = scrape(0, *valid_lines, *malformed_lines, instance=None)
    scrapes_df = table(
        spark,
        "metric_scrapes",
        [scrape_row, scrape_row, scrape(15, body=None), scrape(30)],
    )
    store = SampleStore(spark, folder)

    assert store.load(scrapes_df) == (4, len(malformed_lines))
    assert store.load(scrapes_df) == (0, 0)

    assert values(store.samples.read(), "metric", "labels", "value", "instance") == [
        ("info", r'a="d:\\",exported_job="own",z="a, \"b\" {c}"', 0.5, "one:8000"),
        ("lag", "", -15.0, "one:8000"),
        ("limit", "", INFINITY, "one:8000"),
        ("up", "", 1.0, "one:8000"),
    ]
    quarantined_lines = values(store.malformed_lines.read(), "line_number", "line")
    assert quarantined_lines == list(enumerate(malformed_lines, len(valid_lines) + 1))
    late_and_duplicate_df = table(
        spark, "metric_scrapes", [scrape(-15, "up 0"), scrape_row]
    )
    assert store.load(late_and_duplicate_df) == (1, 0)


def test_sample_formatting_and_parsing_round_trip(spark):
    numbers = [-INFINITY, -0.1, 5e-324, 3_020_400.0, 1e22, INFINITY]
    expected = [
        (f"m{n}", 'le="+Inf"' if n % 2 else "", value)
        for n, value in enumerate(numbers)
    ]
    samples_df = table(spark, "metric string, labels string, value double", expected)
    scrapes_df = table(
        spark, "metric_scrapes", [scrape(0, *listed(samples_df, format_sample_line()))]
    )
    assert (
        values(
            parse_scrapes(scrapes_df).selectExpr("inline(samples)"), *samples_df.columns
        )
        == expected
    )


def reference_rate(
    points: list[tuple[int, float]], end: int, window_seconds: int
) -> float | None:
    window = [
        (time, value) for time, value in points if end - window_seconds <= time <= end
    ]
    if len(window) < 2:
        return None
    (first_time, first_value), (last_time, last_value) = window[0], window[-1]
    increase = (
        last_value
        - first_value
        + sum(prev for (_, prev), (_, curr) in pairwise(window) if curr < prev)
    )
    span = last_time - first_time
    intervals = len(window) - 1
    gaps = [first_time - (end - window_seconds), end - last_time]
    if increase > 0 and first_value >= 0:
        gaps[0] = min(gaps[0], span * first_value / increase)
    extrapolated_gaps = [
        span / intervals / 2 if 10 * gap * intervals >= 11 * span else gap
        for gap in gaps
    ]
    return increase * (span + sum(extrapolated_gaps)) / span


def test_event_rate_matches_reference_across_counter_resets_and_outages(spark):
    rng, points, time, value = random.Random(6), [], -4000, 0.0
    while time < 8000:
        time += rng.choice([15, 15, 15, 14, 17, 1, 45, 400])
        value = rng.choice([value + rng.randrange(9)] * 9 + [0.0, 3.0])
        points.append((time, value))
    counter = series(metrics.EVENTS_TOTAL, dict(points))
    invalid_samples = series(metrics.EVENTS_TOTAL, {0.1: NAN, 0.2: None, 0.3: INFINITY})

    rates_df = metrics.event_rate(
        samples(spark, counter, counter[:50], invalid_samples)
    )

    expected = {
        at(end): reference_rate(points, end, 60) for end in range(-4005, 9000, 15)
    }
    assert dict(listed(rates_df, "ts", "events_per_minute")) == pytest.approx(
        {time: rate for time, rate in expected.items() if rate is not None}
    )


@pytest.mark.parametrize(
    ("counts", "p95"),
    [
        ({"0.1": 50, "0.25": 90, "0.5": 100, "+Inf": 100}, [pytest.approx(0.375)]),
        ({"2": 100, "+Inf": 100}, [pytest.approx(1.9)]),
        ({"1": 40, "1.0": 60, "2": 10, "+Inf": 100}, [pytest.approx(0.95)]),
        ({"0.1": 5, "0.5": 10, "+Inf": 100}, [0.5]),
        ({"0.1": 0, "+Inf": 0}, [None]),
        ({"0.1": 5, "0.5": 10}, []),
        ({"0": 5, "soon": 5, "+Inf": 10}, []),
    ],
)
def test_quantile_is_interpolated_within_bucket(spark, counts, p95):
    buckets = [
        series(FETCH_BUCKETS, {0: 1000, 300: 1000 + count}, labels=f'le="{bound}"')
        for bound, count in counts.items()
    ]
    actual = listed(
        metrics.compute_latency_p95(samples(spark, *buckets)),
        "ts",
        "stage",
        "p95_seconds",
    )
    assert actual == [(at(300), "fetch", value) for value in p95]


def test_gauge_is_forward_filled_for_five_minutes_without_lookahead(spark):
    chain_head = series(metrics.CHAIN_HEAD, {3585: 10, 3601: 20, 3610: NAN})
    current_block = series(metrics.CURRENT_BLOCK, {3600: 8})
    progress_df = metrics.block_progress(samples(spark, chain_head, current_block))
    assert values(progress_df, "ts", "chain_head", "blocks_behind") == [
        (at(3585), 10, None),
        (at(3600), 10, 2),
        *[(at(seconds), 20, 12) for seconds in range(3615, 3901, 15)],
    ]


def test_latest_metrics_assign_lag_severity_and_exclude_stale_series(spark):
    severity_by_lag = {-1: "green", 4: "green", 5: "yellow", 9.5: "yellow", 10: "red"}
    lag_series = [
        series(metrics.LAG_BLOCKS, {0: 99, 100: lag, 200: NAN}, instance=str(lag))
        for lag in severity_by_lag
    ]
    stale_series = series(metrics.LAG_BLOCKS, {99: 50}, instance="stale")
    latest_df = metrics.get_latest_metrics(
        samples(spark, *lag_series, stale_series), now=at(1000)
    )
    assert dict(listed(latest_df, "value", "severity")) == severity_by_lag


@pytest.mark.usefixtures("tiny_slices")
def test_lag_incident_ends_on_recovery_or_sample_gap(spark):
    readings = {
        0: 3,
        15: 10,
        30: 25,
        40: None,
        330: 11,
        345: 9,
        360: 2,
        400: 12,
        701: 14,
        1002: 0,
    }
    lag_series = series(metrics.LAG_BLOCKS, readings)
    incidents_df = metrics.detect_lag_incidents(samples(spark, lag_series, lag_series))
    assert values(incidents_df.drop("job", "instance", "labels")) == [
        (at(15), at(330), 3, 25, at(345)),
        (at(400), at(400), 1, 12, None),
        (at(701), at(701), 1, 14, None),
    ]


def test_dashboard_computes_panels_as_of_given_time(spark, folder):
    def build_scrape_lines(step: int) -> list[str]:
        return [
            f"{metrics.EVENTS_TOTAL} {[10, 14, 18, 2, 6][step]}",
            f"{metrics.CHAIN_HEAD} {100 + step}",
            f"{metrics.LAG_BLOCKS} {step * 2}",
            f'{FETCH_BUCKETS}{{le="2"}} {step}',
            f'{FETCH_BUCKETS}{{le="+Inf"}} {step}',
        ]

    rows = [scrape(7 + 15 * step, *build_scrape_lines(step)) for step in range(5)]
    excluded_rows = [
        scrape(99, f"{metrics.CHAIN_HEAD} 1"),
        scrape(60, "peers 3", target="node:6060"),
    ]

    dashboard_df = dashboard.build_dashboard(
        table(spark, "metric_scrapes", rows + excluded_rows), folder, at(67)
    )

    p95 = pytest.approx(1.9)
    assert listed(dashboard_df) == [
        ("one:8000", 104, None, 8, "yellow", 6, None, 14, p95, None)
    ]
    progress_df = read_published(spark, folder, "block_progress")
    assert values(progress_df, "ts", "chain_head") == [
        (at(7 + 15 * n), 100 + n) for n in range(5)
    ]


POLLS = [
    poll(0, head=None, next_block=1, error="no answer"),
    poll(
        2,
        head=150,
        next_block=1,
        events_seen=4,
        fetch_seconds=0.005,
        error="write failed",
    ),
    poll(
        16, head=150, next_block=1, events_seen=4, fetch_seconds=0.3, write_seconds=NAN
    ),
    poll(18, head=150, next_block=102, events_seen=1, fetch_seconds=11.0),
    poll(30, head=150, next_block=151),
]


@pytest.fixture
def run(spark):
    return table(spark, "indexer_polls", POLLS * 2)


def test_lag_is_measured_before_batch_is_processed(run):
    assert values(polls.compute_indexer_lag(run).drop("run_id"))[1:] == [
        (at(16), 149, 101, 49, "red"),
        (at(18), 48, 150, 0, "red"),
        (at(30), -1, None, None, "green"),
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_failed_poll_counts_events_but_not_blocks(run):
    assert values(polls.compute_ingest_counters(run).drop("run_id")) == [
        (at(0), 0, 0, None),
        (at(2), 4, 0, None),
        (at(16), 8, 101, 101),
        (at(18), 9, 150, 150),
        (at(30), 9, 150, 150),
    ]


def test_histogram_buckets_are_cumulative_with_inclusive_upper_bounds(run):
    histogram_df = polls.compute_latency_histogram(run)
    counts = dict(listed(histogram_df, "le", "bucket_count"))
    assert [counts[le] for le in ("0.005", "0.25", "0.5", "10.0", "+Inf")] == [
        1,
        1,
        2,
        2,
        3,
    ]
    assert (
        listed(histogram_df, "stage", "total_seconds")
        == [("fetch", pytest.approx(11.305))] * 15
    )


def test_builds_dashboard_from_polls_only(run, folder):
    (dashboard_row,) = dashboard.build_dashboard_from_polls(run, folder).collect()
    assert dashboard_row[:7] == ("one", 150, 150, -1, "green", 9, 150)
    event_counts = [(2, 4.0), (18, 9.0), (30, 9.0)]
    assert dashboard_row.events_per_minute == pytest.approx(
        reference_rate(event_counts, 30, 60)
    )
    assert (dashboard_row.fetch_p95_seconds, dashboard_row.write_p95_seconds) == (
        10.0,
        None,
    )


def test_approximate_percentile_rank_error_is_within_half_a_percent(spark):
    rng = random.Random(7)
    durations = sorted(rng.lognormvariate(-3, 1.5) for _ in range(20_000))
    rows = [
        poll(n, fetch_seconds=seconds)
        for n, seconds in enumerate([*durations, NAN, None])
    ]
    rows += [*rows[-3000:], poll(86_400, write_seconds=2.5)]

    actual = values(
        polls.compute_latency_percentiles(table(spark, "indexer_polls", rows))
    )

    (_, stage, count, *estimates), write_row = actual
    assert (stage, count, write_row[1:]) == (
        "fetch",
        20_000,
        ("write", 1, 2.5, 2.5, 2.5),
    )
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
        min_rank, max_rank = [
            math.floor((quantile + offset) * count) for offset in (-0.005, 0.005)
        ]
        assert durations[min_rank] <= estimate <= durations[max_rank - 1]


def test_large_counter_reset_outside_window_does_not_affect_rate(spark):
    def compute_rate(points: dict) -> list:
        rates_df = metrics.event_rate(
            samples(spark, series("indexer_events_indexed_total", points))
        )
        return [row for row in listed(rates_df) if at(660) in row]

    window = {600: 10.0, 615: 14.0, 630: 2.0, 645: 6.0, 660: 10.0}
    assert compute_rate({0: 1e18, 15: 0.0} | window) == compute_rate(window)
    assert compute_rate(window)[0][-1] == pytest.approx(14)
