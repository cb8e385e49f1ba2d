"""Parse saved scrapes in the Prometheus text format into labelled samples, and serialize them."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    inline,
    instr,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from chaintill.session import run_concurrently
from chaintill.sources.tables import AppendTable

SCRAPE_KEY = ["target", "ts"]
LINE_KEY = [*SCRAPE_KEY, "line_number"]
SAMPLE_KEY = [*SCRAPE_KEY, "metric", "labels"]
SAMPLES_SCHEMA = """
    target string, ts timestamp_ntz, metric string, labels string, job string, instance string,
    value double
"""
MALFORMED_LINES_SCHEMA = "target string, ts timestamp_ntz, line_number int, line string"

# All quantifiers are possessive, so a line of any length is matched in a single pass.
_WHITESPACE = r"[ \t]*+"
_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_LABEL = rf"[a-zA-Z_]\w*+{_WHITESPACE}={_WHITESPACE}{_QUOTED}"
_LABELS = rf"{_WHITESPACE}(?:{_LABEL}{_WHITESPACE}(?:,{_WHITESPACE}|(?=\}})))*+"
_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|NaN|[+-]Inf"
_SAMPLE_LINE = (
    rf"(?s)^{_WHITESPACE}([a-zA-Z_:][\w:]*+)(?:{_WHITESPACE}\{{({_LABELS})\}}{_WHITESPACE}|[ \t]++)"
    rf"({_NUMBER})(?:[ \t]++[+-]?+\d++)?+{_WHITESPACE}\z"
)
# Fast path for the common case: a single label that needs no reformatting or renaming.
_CANONICAL_LABEL = r'^(?!job=|instance=)\w++="[^"\\]*+"\z'


def _normalize_labels(raw_labels: Column) -> Column:
    """Sort labels by name, renaming `job` and `instance` so they don't clash with the scrape's."""

    def parse_label(label: Column) -> Column:
        name = regexp_extract(label, r"^\w+", 0)
        return struct(
            regexp_replace(name, r"^(job|instance)\z", "exported_$1").alias("name"),
            substr(label, instr(label, '"')).alias("quoted"),
        )

    labels = regexp_extract_all(raw_labels, lit(f"(?s){_LABEL}"), 0)
    sorted_labels = sort_array(transform(labels, parse_label))
    formatted = transform(
        sorted_labels, lambda x: concat_ws("=", x["name"], x["quoted"])
    )
    is_canonical = (raw_labels == "") | raw_labels.rlike(_CANONICAL_LABEL)
    return when(is_canonical, raw_labels).otherwise(array_join(formatted, ","))


def _parse_line(line: Column) -> Column:
    """Return [metric, labels, value], [line] if malformed, or null for a blank or comment line."""
    first_char = substring(ltrim(line, lit(" \t")), 1, 1)
    # Lines never contain a newline, so it can safely delimit the three groups of a single match.
    fields = split(regexp_replace(line, _SAMPLE_LINE, "$1\n$2\n$3"), "\n")
    return when(~line.startswith("#") & ~first_char.isin("", "#"), fields)


def _to_sample(fields: Column, position: Column) -> Column:
    sample = struct(
        fields[0].alias("metric"),
        _normalize_labels(fields[1]).alias("labels"),
        position.alias("position"),
        fields[2].cast("double").alias("value"),
    )
    return when(size(fields) == 3, sample)


def _to_malformed_line(fields: Column, position: Column) -> Column:
    line = struct((position + 1).alias("line_number"), fields[0].alias("line"))
    return when(size(fields) == 1, line)


def _is_first_in_series(sample: Column, at: Column) -> Column:
    previous = get("samples", at - 1)
    return (
        (at == 0)
        | (sample.labels != previous.labels)
        | (sample.metric != previous.metric)
    )


def parse_scrapes(scrapes_df: DataFrame) -> DataFrame:
    """Deduplicate scrapes and parse each into arrays of `samples` and `malformed` lines.

    If a series appears on several lines, the first is kept. Samples are deduplicated within each
    scrape's row, which is much cheaper than grouping all samples.
    """
    return (
        scrapes_df.dropDuplicates(SCRAPE_KEY)
        .withColumn("lines", transform(split("body", "\n"), _parse_line))
        .withColumn(
            "samples", sort_array(array_compact(transform("lines", _to_sample)))
        )
        .select(
            *SCRAPE_KEY,
            "job",
            coalesce("instance", "target").alias("instance"),
            F.filter("samples", _is_first_in_series).alias("samples"),
            array_compact(transform("lines", _to_malformed_line)).alias("malformed"),
        )
    )


def format_sample_line() -> Column:
    """Format a sample as a Prometheus text line that round-trips through `parse_scrapes`."""
    label_set = when(col("labels") != "", format_string("{%s}", "labels")).otherwise("")
    value = col("value")
    infinity = when(value == math.inf, "+Inf").when(value == -math.inf, "-Inf")
    return concat(
        "metric", label_set, lit(" "), infinity.otherwise(value.cast("string"))
    )


class SampleStore:
    """A directory containing the loaded `samples` and the quarantined `malformed_lines`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.samples = AppendTable(spark, folder, "samples", SAMPLES_SCHEMA)
        self.malformed_lines = AppendTable(
            spark, folder, "malformed_lines", MALFORMED_LINES_SCHEMA
        )

    def load(self, scrapes_df: DataFrame) -> tuple[int, int]:
        """Load scrapes idempotently. Return the counts of new samples and new malformed lines."""
        parsed_df = parse_scrapes(scrapes_df).persist()
        samples_df = parsed_df.select(*SCRAPE_KEY, "job", "instance", inline("samples"))
        malformed_df = parsed_df.select(*SCRAPE_KEY, inline("malformed"))
        try:
            sample_count, malformed_count = run_concurrently(
                self.spark,
                lambda: self.samples.append_absent(samples_df, SAMPLE_KEY, clock="ts"),
                lambda: self.malformed_lines.append_absent(
                    malformed_df, LINE_KEY, clock="ts"
                ),
            )
            return sample_count, malformed_count
        finally:
            parsed_df.unpersist()
