"""DuckDB SQL equivalents of the indexer health plans."""

from chaintill.plans.common_sql import severity

_SAMPLES = "(SELECT DISTINCT * FROM metric_samples WHERE isfinite(value))"
_POLLS = """(
    SELECT DISTINCT *,
           if(next_block <= chain_head, least(next_block + 100, chain_head), NULL) AS to_block
    FROM indexer_polls
)"""


def _samples_in_grid_windows(window_seconds: int) -> str:
    """Build SQL pairing each sample with every grid time `t` whose lookback window contains it.

    Both `t` and the sample time `micros` are in epoch microseconds.
    """
    return f"""(
        SELECT * FROM (
            SELECT *, epoch_us(ts) AS micros,
                   (epoch_us(ts) // 15000000 + unnest(range(-1, {window_seconds // 15 + 2}))) * 15000000
                       AS t
            FROM {_SAMPLES}
        ) WHERE micros BETWEEN t - {window_seconds}000000 AND t
    )"""


def _increases(samples_sql: str, series_keys: str, window_seconds: int) -> str:
    return f"""(
        SELECT {series_keys}, t, rise * (
            span + if(10 * opening * steps >= 11 * span, span / steps / 2, opening)
                 + if(10 * closing * steps >= 11 * span, span / steps / 2, closing)
        ) / span AS increase
        FROM (
            SELECT {series_keys}, t, count(*) - 1 AS steps, max(micros) - min(micros) AS span,
                   arg_min(value, micros) AS earliest,
                   arg_max(value, micros) - earliest
                       + coalesce(sum(prior) FILTER (prior > value), 0) AS rise,
                   least(min(micros) - t + {window_seconds}000000,
                         CASE WHEN rise > 0 AND earliest >= 0 THEN span * earliest / rise END)
                             AS opening,
                   t - max(micros) AS closing
            FROM (SELECT *, lag(value) OVER (PARTITION BY {series_keys}, t ORDER BY micros) AS prior
                  FROM {samples_sql})
            GROUP BY {series_keys}, t HAVING count(*) > 1
        )
    )"""


def _event_rates(samples_sql: str, group_keys: str) -> str:
    counters = f"(FROM {samples_sql} WHERE metric = 'indexer_events_indexed_total')"
    return _increases(counters, f"{group_keys}, labels", 60)


def _p95(samples_sql: str, group_keys: str) -> str:
    buckets = f"""(
        SELECT *, CASE metric WHEN 'indexer_index_duration_seconds_bucket' THEN 'fetch'
                              WHEN 'indexer_db_write_duration_seconds_bucket' THEN 'write' END
                                  AS stage,
               TRY_CAST(regexp_extract(labels, '^le="([-+0-9.eE]+|\\+Inf)"$', 1) AS DOUBLE) AS bound
        FROM {samples_sql} WHERE stage IS NOT NULL AND bound > 0
    )"""
    return f"""(
        SELECT {group_keys}, stage, t, CASE
            WHEN rates[-1] = 0 THEN NULL
            WHEN hit = len(bounds) THEN bounds[-2]
            ELSE bounds[hit - 1]
                 + (bounds[hit] - bounds[hit - 1]) * (goal - rates[hit - 1])
                     / (rates[hit] - rates[hit - 1])
        END AS p95_seconds
        FROM (
            SELECT *, len(list_filter(rates, lambda rate: rate < goal * (1 - 1e-9))) + 1 AS hit
            FROM (
                SELECT {group_keys}, stage, t, [0.0] || list(bound ORDER BY bound) AS bounds,
                       [0.0] || list(rate ORDER BY bound) AS rates, 0.95 * max(rate) AS goal
                FROM (
                    SELECT {group_keys}, stage, t, bound,
                           max(sum(increase)) OVER (PARTITION BY {group_keys}, stage, t ORDER BY bound)
                               AS rate
                    FROM {_increases(buckets, f"{group_keys}, stage, labels, bound", 300)}
                    GROUP BY {group_keys}, stage, t, bound
                )
                GROUP BY {group_keys}, stage, t HAVING isinf(max(bound)) AND count(*) > 1
            )
        )
    )"""


_LABEL = r'([a-zA-Z_][a-zA-Z0-9_]*)[ \t]*=[ \t]*("(?:[^"\\]|\\.)*")'
_LABEL_LIST = rf"\{{[ \t]*(?:{_LABEL}[ \t]*(?:,[ \t]*{_LABEL}[ \t]*)*,?[ \t]*)?\}}"
_NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|NaN|[-+]Inf"
_LINE = (
    rf"^[ \t]*([a-zA-Z_:][a-zA-Z0-9_:]*)(?:[ \t]*{_LABEL_LIST}[ \t]*|[ \t]+)"
    rf"({_NUMBER})(?:[ \t]+[-+]?[0-9]+)?[ \t]*$"
)

SCAN_METRICS = f"""
    SELECT target, ts, regexp_extract(line, '{_LINE}', 1) AS metric,
           coalesce(array_to_string(list_transform(
               list_sort(list_zip(
                   list_transform(
                       regexp_extract_all(line, '{_LABEL}', 1),
                       lambda name: if(name IN ('job', 'instance'), 'exported_' || name, name)),
                   regexp_extract_all(line, '{_LABEL}', 2))),
               lambda pair: pair[1] || '=' || pair[2]), ','), '') AS labels,
           job, coalesce(instance, target) AS instance,
           arg_min(TRY_CAST(regexp_extract(line, '{_LINE}', 6) AS DOUBLE), position) AS value
    FROM metric_scrapes, unnest(string_split(body, chr(10))) WITH ORDINALITY AS cut (line, position)
    WHERE regexp_matches(line, '{_LINE}')
    GROUP BY ALL
"""


def _samples_in_current_window(window_seconds: int) -> str:
    return f"(FROM scraped WHERE micros >= t - {window_seconds}000000)"


def _latest_metric_value(metric: str) -> str:
    return f"arg_max(value, ts) FILTER (metric = 'indexer_{metric}' AND labels = '')"


DASHBOARD_PANELS = f"""
    WITH scraped AS MATERIALIZED (
        SELECT *, epoch_us(ts) AS micros, (SELECT epoch_us(max(ts)) FROM metric_scrapes) AS t
        FROM ({SCAN_METRICS}) WHERE isfinite(value)
    ),
    stats AS (
        SELECT target, {_latest_metric_value("chain_head")} AS chain_head,
               {_latest_metric_value("current_block")} AS current_block,
               {_latest_metric_value("lag_blocks")} AS lag_blocks, {severity("lag_blocks")} AS lag_severity,
               {_latest_metric_value("events_indexed_total")} AS events_total,
               {_latest_metric_value("blocks_processed_total")} AS blocks_total
        FROM {_samples_in_current_window(900)} WHERE starts_with(metric, 'indexer_') GROUP BY target
    ),
    rates AS (
        SELECT target, increase AS events_per_minute
        FROM {_event_rates(_samples_in_current_window(60), "target")} WHERE labels = ''
    ),
    latencies AS (
        SELECT target, max(p95_seconds) FILTER (stage = 'fetch') AS fetch_p95_seconds,
               max(p95_seconds) FILTER (stage = 'write') AS write_p95_seconds
        FROM {_p95(_samples_in_current_window(300), "target")} GROUP BY target
    )
    SELECT * FROM stats LEFT JOIN rates USING (target) LEFT JOIN latencies USING (target)
"""

LATEST_METRICS = f"""
    SELECT *, CASE WHEN metric = 'indexer_lag_blocks' THEN {severity("value")} END AS severity
    FROM {_SAMPLES}
    WHERE ts >= (SELECT max(ts) FROM metric_samples) - INTERVAL 15 MINUTE AND metric IN (
        'indexer_chain_head', 'indexer_lag_blocks', 'indexer_events_indexed_total',
        'indexer_blocks_processed_total')
    QUALIFY row_number() OVER (PARTITION BY metric, job, instance, labels ORDER BY ts DESC) = 1
"""

COUNTER_RATE = f"""
    SELECT job, instance, labels, make_timestamp(t) AS ts, increase AS events_per_minute
    FROM {_event_rates(_samples_in_grid_windows(60), "job, instance")}
"""

LATENCY_QUANTILE = f"""
    SELECT job, instance, stage, make_timestamp(t) AS ts, p95_seconds
    FROM {_p95(_samples_in_grid_windows(300), "job, instance")}
"""

BLOCK_PROGRESS = f"""
    SELECT job, instance, labels, make_timestamp(t) AS ts,
           arg_max(value, micros) FILTER (metric = 'indexer_chain_head') AS chain_head,
           arg_max(value, micros) FILTER (metric = 'indexer_current_block') AS current_block,
           chain_head - current_block AS blocks_behind
    FROM {_samples_in_grid_windows(300)} WHERE metric IN ('indexer_chain_head', 'indexer_current_block')
    GROUP BY job, instance, labels, t
"""

LAG_INCIDENTS = f"""
    SELECT job, instance, labels, min(ts) AS started_at, max(ts) AS ended_at,
           count(*) AS sample_count,
           max(value) AS peak_lag,
           arg_max_null(CASE WHEN next_ts <= ts + INTERVAL 300 SECOND THEN next_ts END, ts)
               AS recovered_at
    FROM (
        SELECT *, count(*) FILTER (continues IS NOT TRUE)
                      OVER (PARTITION BY job, instance, labels ORDER BY ts) AS incident
        FROM (
            SELECT *, lead(ts) OVER series AS next_ts,
                   lag(value) OVER series >= 10
                     AND ts <= lag(ts) OVER series + INTERVAL 300 SECOND AS continues
            FROM {_SAMPLES} WHERE metric = 'indexer_lag_blocks'
            WINDOW series AS (PARTITION BY job, instance, labels ORDER BY ts)
        )
    )
    WHERE value >= 10 GROUP BY job, instance, labels, incident
"""

_LATENCY_BOUNDS = (
    "0.005 0.01 0.025 0.05 0.075 0.1 0.25 0.5 0.75 1.0 2.5 5.0 7.5 10.0 +Inf".split()
)

LATENCY_HISTOGRAM = f"""
    SELECT run_id, stage, le, count(*) FILTER (seconds <= le::DOUBLE) AS bucket_count,
           count(*) AS total_count, sum(seconds) AS total_seconds
    FROM (
        SELECT *, unnest({_LATENCY_BOUNDS}) AS le
        FROM (SELECT run_id, unnest(['fetch', 'write']) AS stage,
                     unnest([fetch_seconds, write_seconds]) AS seconds FROM {_POLLS})
    )
    WHERE isfinite(seconds) GROUP BY ALL
"""

INDEXER_LAG = f"""
    SELECT run_id, ts, chain_head - next_block AS lag_blocks, to_block,
           chain_head - to_block AS remaining_blocks, {severity("lag_blocks")} AS severity
    FROM {_POLLS} WHERE chain_head IS NOT NULL
"""

LAG_SEVERITY = f"""
    SELECT run_id, severity, count(*) AS poll_count, max(lag_blocks) AS max_lag_blocks
    FROM ({INDEXER_LAG}) GROUP BY ALL
"""

INGEST_COUNTERS = f"""
    SELECT run_id, ts, coalesce(sum(events_seen) OVER so_far, 0)::BIGINT AS events_total,
           coalesce(sum(to_block - next_block + 1) FILTER (error IS NULL) OVER so_far, 0)::BIGINT
               AS blocks_total,
           arg_max(to_block, ts) FILTER (error IS NULL) OVER so_far AS current_block
    FROM {_POLLS}
    WINDOW so_far AS (PARTITION BY run_id ORDER BY ts)
"""

POLL_METRICS = f"""
    WITH polls AS (
        SELECT *, CASE WHEN error IS NULL THEN to_block END AS reached,
               ts = max(ts) OVER (PARTITION BY run_id, instance, floor(epoch(ts) / 15)) AS sampled
        FROM {_POLLS}
    ),
    timings AS (
        SELECT run_id, ts, unnest(['index', 'db_write']) AS stage,
               unnest([if(isfinite(fetch_seconds), fetch_seconds, NULL),
                       if(isfinite(write_seconds), write_seconds, NULL)]) AS seconds
        FROM polls
    ),
    readings (run_id, ts, name, labels, reading) AS (
        SELECT run_id, ts, 'events_indexed_total', '', events_seen::DOUBLE FROM polls
        UNION ALL SELECT run_id, ts, 'blocks_processed_total', '', reached - next_block + 1
                  FROM polls
        UNION ALL SELECT run_id, ts, 'chain_head', '', chain_head FROM polls
        UNION ALL SELECT run_id, ts, 'lag_blocks', '', chain_head - next_block FROM polls
        UNION ALL SELECT run_id, ts, 'current_block', '', reached FROM polls
        UNION ALL SELECT run_id, ts, stage || '_duration_seconds_sum', '', seconds FROM timings
        UNION ALL SELECT run_id, ts, stage || '_duration_seconds_count', '',
                         (seconds IS NOT NULL)::INT FROM timings
        UNION ALL SELECT run_id, ts, stage || '_duration_seconds_bucket', 'le="' || le || '"',
                         (seconds <= le::DOUBLE)::INT FROM timings, unnest({_LATENCY_BOUNDS}) AS bounds (le)
    )
    SELECT run_id, 'indexer_' || name AS metric, 'indexer' AS job, instance, labels, ts,
           CASE WHEN name IN ('chain_head', 'lag_blocks', 'current_block')
                THEN arg_max(reading, ts) OVER so_far
                ELSE coalesce(sum(reading) OVER so_far, 0) END AS value
    FROM readings JOIN polls USING (run_id, ts)
    WINDOW so_far AS (PARTITION BY run_id, name, labels ORDER BY ts)
    QUALIFY sampled AND value IS NOT NULL
"""

TARGET_AVAILABILITY = f"""
    WITH states AS (
        SELECT DISTINCT target, ts, job, epoch_us(ts) AS t, epoch_us(max(ts) OVER ()) AS t_now,
               body IS NOT NULL AND len(list_filter(
                   string_split(body, chr(10)),
                   lambda line: NOT regexp_matches(line, '^[ \\t]*(#|$)|{_LINE}')
               )) = 0 AS is_up
        FROM metric_scrapes
    ),
    gaps AS (
        SELECT *, coalesce(lead(t) OVER onward, t_now) - t AS gap,
               coalesce(min(t) FILTER (is_up) OVER (
                   onward ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), t_now) - t AS silence
        FROM states WINDOW onward AS (PARTITION BY target ORDER BY t)
    )
    SELECT target, arg_max(job, t) AS job, count(*) AS scrape_count,
           count(*) FILTER (NOT is_up) AS failed_scrapes,
           sum(greatest((gap + 7500000) // 15000000 - 1, 0))::BIGINT AS missed_scrapes,
           (scrape_count - failed_scrapes) / (scrape_count + missed_scrapes) AS availability,
           max(ts) FILTER (is_up) AS last_up, max(silence) / 1e6 AS longest_silence_seconds,
           CASE WHEN min(t_now - t) > 300000000 THEN 'stale'
                WHEN arg_max(is_up, t) THEN 'up' ELSE 'down' END AS status
    FROM gaps GROUP BY target
"""
