"""Deployment manifests: JSON files with a contract's address, ABI and deployment time.

Manifests also list wallets with their private keys. The schema omits that field, and the raw
text is dropped during parsing, so keys cannot leak into a table, a query plan or a log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline_outer,
    json_array_length,
    lit,
    schema_of_variant,
    try_variant_get,
    when,
)

from chaintill.functions import hexadecimal as hx
from chaintill.sources.tables import read_table, table_path
from chaintill.storage import exists

# Parse fields as VARIANT first so that a type mismatch in one doesn't invalidate the others.
_ENVELOPE_SCHEMA = """
    manifest struct<contract_address: variant, abi: variant, deployed_at: variant>,
    complete boolean
"""
_ABI_SCHEMA = """array<struct<
    type: string, name: string, inputs: array<struct<name: string, type: string, indexed: boolean>>
>>"""
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_manifest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the JSON files under `folder` as (`file_path`, `manifest`) rows."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.json")
    files = reader.text(folder, wholetext=True)
    return files.select(col("_metadata.file_path"), col("value").alias("manifest"))


def read_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `contract_manifests` table, falling back to the files in `manifests/`."""
    manifests_dir = f"{folder}/manifests"
    if not exists(spark, table_path(folder, "contract_manifests")) and exists(
        spark, manifests_dir
    ):
        return read_manifest_files(spark, manifests_dir)
    return read_table(spark, folder, "contract_manifests")


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Parse each manifest's address, ABI and deployment time, setting `problem` if invalid."""
    # The JSON parser stops after one value, so a sentinel field after the manifest detects trailing
    # text. Trailing text that starts with a comma is caught by the array length check instead.
    is_single_value = json_array_length(concat(lit("["), "manifest", lit("]"))) == 1
    envelope = concat(lit('{"manifest":'), "manifest", lit(',"complete":true}'))
    fields = from_json(
        when(is_single_value, envelope), _ENVELOPE_SCHEMA, STRICT_JSON_OPTIONS
    )
    parsed = manifests.select("file_path", inline_outer(array(fields)))
    address = try_variant_get("manifest.contract_address", "$", "string")
    deployed_at = col("manifest.deployed_at")
    return parsed.select(
        "file_path",
        hx.canonical(address).alias("contract_address"),
        try_variant_get("manifest.abi", "$", _ABI_SCHEMA).alias("abi"),
        when(
            schema_of_variant(deployed_at) == "BIGINT", deployed_at.cast("bigint")
        ).alias("deployed_at"),
        when(col("complete").isNull() | col("manifest").isNull(), "not_a_json_object")
        .when(~hx.is_hex(address, hx.ADDRESS_DIGITS), "bad_contract_address")
        .alias("problem"),
    )


def get_valid_manifests(manifests: DataFrame) -> DataFrame:
    return parse_manifests(manifests).filter(col("problem").isNull()).drop("problem")


def unusable_manifests(manifests: DataFrame) -> DataFrame:
    """Return the file path and validation error of each invalid manifest."""
    return parse_manifests(manifests).select("file_path", "problem").dropna()


def get_watched_contracts(manifests: DataFrame) -> DataFrame:
    """Return the `contract_address` of each valid manifest, without deduplicating."""
    return get_valid_manifests(manifests).select("contract_address")
