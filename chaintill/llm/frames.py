"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from chaintill.session import overridden
from chaintill.storage import Scratch

_WRITE_CONF = {
    # A step's shuffle files are no longer needed once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows contain whole documents, so cap the Arrow batches sent to Python by byte size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class ScratchSpace(Scratch):
    """Scratch space for multi-step jobs that limits shuffle disk usage to one step at a time."""

    def keep(self, df: DataFrame) -> DataFrame:
        with overridden(self.spark, _WRITE_CONF):
            return super().keep(df)


class AliasedTable:
    """An input table with its columns aliased to avoid name collisions with internal columns."""

    def __init__(self, table: DataFrame):
        self._neutral = {name: f"carried_{i}" for i, name in enumerate(table.columns)}
        self.rows = table.toDF(*[f"carried_{i}" for i in range(len(table.columns))])

    def name(self, original_name: str) -> str:
        return self._neutral[original_name]

    def __getitem__(self, original_name: str) -> Column:
        return col(self.name(original_name))

    def restore(self, df: DataFrame, *added: str) -> DataFrame:
        """Restore the original columns and append `added`, replacing any with the same name."""
        originals = [
            self[name].alias(name)
            for name in self._neutral
            if name.lower() not in added
        ]
        return df.select(*originals, *added)


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash `columns` to a deterministic bucket id from 0 to `num_buckets` - 1."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")


def find_skewed_keys(
    df: DataFrame, key_columns: list[str], rows_per_salt: int
) -> DataFrame:
    """Return the keys with more than `rows_per_salt` rows and their salt counts (`parts`)."""
    num_salts = ceil(count("*") / rows_per_salt).cast("int").alias("parts")
    return df.groupBy(*key_columns).agg(num_salts).filter("parts > 1")


def salt_rows(df: DataFrame, skewed_df: DataFrame, column: str) -> DataFrame:
    """Add the key's salt count (`parts`, 1 if unskewed) and a salt (`part`) hashed from `column`."""
    return _with_salt_counts(df, skewed_df).withColumn(
        "part", hash_bucket(col("parts"), column)
    )


def replicate_across_salts(df: DataFrame, skewed_df: DataFrame) -> DataFrame:
    """Replicate each row once per salt value (`part`) of its key."""
    return _with_salt_counts(df, skewed_df).withColumn("part", explode_salts())


def explode_salts() -> Column:
    return explode(sequence(lit(0), col("parts") - 1))


def _with_salt_counts(df: DataFrame, skewed_df: DataFrame) -> DataFrame:
    join_keys = [name for name in skewed_df.columns if name != "parts"]
    return df.join(skewed_df, join_keys, "left").fillna(1, "parts")
