"""Contract ABI registry and ABI-based event decoding."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc_nulls_last,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    struct,
    substring,
    transform,
    when,
)

from chaintill.functions import hexadecimal as hx
from chaintill.functions import words
from chaintill.functions.keccak import keccak256
from chaintill.operators.dedupe import first_per_key
from chaintill.schemas import LOG_KEY

_EVENT_KEY = ["contract_address", "topic0"]


def abi_entries(manifests: DataFrame) -> DataFrame:
    """Return one row per ABI entry in each contract's latest manifest. Expects valid manifests."""
    window = Window.partitionBy("contract_address").orderBy(
        desc_nulls_last("deployed_at"), "file_path"
    )
    latest_manifests = manifests.withColumn("age", row_number().over(window)).filter(
        "age = 1"
    )
    entries = latest_manifests.select(
        "*", posexplode("abi").alias("entry_index", "entry")
    )
    input_types = concat_ws(",", "entry.inputs.type")
    return entries.select(
        "contract_address",
        "entry_index",
        col("entry.type").alias("entry_type"),
        col("entry.name").alias("entry_name"),
        concat("entry.name", lit("("), input_types, lit(")")).alias("signature"),
        "deployed_at",
        col("entry.inputs").alias("inputs"),
    )


def registered_events(entries: DataFrame) -> DataFrame:
    """Return each contract's events with their `topic0`, keeping the first entry per signature."""
    events = entries.filter(
        (col("entry_type") == "event") & col("signature").isNotNull()
    )
    deduplicated = first_per_key(
        events,
        ["contract_address", "signature"],
        ["entry_index", "entry_name", "inputs"],
    )
    return deduplicated.withColumn("topic0", keccak256("signature"))


def _with_event_key(logs: DataFrame) -> DataFrame:
    return logs.withColumns(
        {"contract_address": hx.canonical("address"), "topic0": hx.canonical("topic0")}
    )


def event_topics(events: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the delivery count and block range for each registered event."""
    raw_topic_stats = logs.groupBy("address", get("topics", 0).alias("topic0")).agg(
        count("*").alias("deliveries"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )
    return (
        events.join(_with_event_key(raw_topic_stats), _EVENT_KEY, "left")
        .groupBy("contract_address", "signature", "topic0")
        .agg(
            coalesce(F.sum("deliveries"), lit(0)).alias("deliveries"),
            F.min("first_block").alias("first_block"),
            F.max("last_block").alias("last_block"),
        )
    )


def _inputs_with_slots() -> Column:
    """Annotate each event input with `slot`, its position among indexed or non-indexed inputs."""

    def is_indexed(argument: Column) -> Column:
        return argument["indexed"].eqNullSafe(True)

    def annotate_input(argument: Column, position: Column) -> Column:
        preceding = F.slice("inputs", 1, position)
        preceding_in_group = F.filter(
            preceding, lambda other: is_indexed(other) == is_indexed(argument)
        )
        return struct(
            position.alias("arg_index"),
            argument["name"].alias("arg_name"),
            argument["type"].alias("arg_type"),
            argument["type"].rlike(r"^uint\d*\z").alias("is_number"),
            is_indexed(argument).alias("is_indexed"),
            size(preceding_in_group).alias("slot"),
        )

    return transform("inputs", annotate_input)


def decode_events(events: DataFrame, logs: DataFrame) -> DataFrame:
    """Decode logs of registered events into one row per argument, with the value as a string.

    Addresses, unsigned integers and booleans are decoded. Other types return the raw ABI word in
    hex, and a missing or malformed word returns null.
    """
    layouts = events.select(
        *_EVENT_KEY,
        col("entry_name").alias("event_name"),
        _inputs_with_slots().alias("inputs")
    )
    matched_logs = _with_event_key(logs.withColumn("topic0", get("topics", 0))).join(
        layouts, _EVENT_KEY
    )
    arguments = matched_logs.withColumn("payload", hx.digits("data")).select(
        "*", inline("inputs")
    )
    raw_word = when(
        col("is_indexed"), hx.digits(get("topics", col("slot") + 1))
    ).otherwise(substring("payload", col("slot") * hx.WORD_DIGITS + 1, hx.WORD_DIGITS))
    word = col("word")
    decoded_value = (
        when(~words.is_word(word), None)
        .when(col("arg_type") == "address", words.to_address(word))
        .when(col("is_number"), words.to_decimal_text(word))
        .when(col("arg_type") == "bool", (word != "0" * hx.WORD_DIGITS).cast("string"))
        .otherwise(hx.canonical(word))
    )
    return arguments.withColumn("word", raw_word).select(
        *LOG_KEY,
        "event_name",
        "arg_index",
        "arg_name",
        decoded_value.alias("arg_value")
    )
