"""Test data builders. All addresses, hashes, keys and payloads are synthetic."""

import json
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chaintill.schemas import PURCHASE_TOPIC, TABLES

START = datetime(2024, 1, 1)
START_EPOCH = 1_704_067_200
MILLI_ETH = 10**15

STORE = "0x" + "a1" * 20
OTHER_STORE = "0x" + "b2" * 20
OWNER = "0x" + "c3" * 20
# Examples of checksummed addresses from EIP-55.
ANN = "0x5aAeb6053F3E94C9b9A09f33669435E7Ef1BeAed"
BO = "0xfB6916095ca1df60bB79Ce92cE3Ea74c37c5d359"
CY = "0xdbF03B407c01E7cD3CBea99509d93f8DDDC8C6FB"

PRODUCTS = [
    {"product_id": 1, "name": "Coffee", "base_price_wei": MILLI_ETH},
    {"product_id": 3, "name": "Pizza", "base_price_wei": 10 * MILLI_ETH},
    {"product_id": 5, "name": "Salad", "base_price_wei": 6 * MILLI_ETH},
    {"product_id": 7, "name": "Water", "base_price_wei": 0},
]
OWNERS = [{"contract_address": STORE, "owner": OWNER}]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def word(number: int) -> str:
    return f"{number:064x}"


def tx(number: int) -> str:
    return "0x" + word(0xABC << 240 | number)


def wallet(number: int) -> str:
    return f"0x{0xFEE << 148 | number:040x}"


def log(
    number, block=10, buyer=ANN, product=1, amount=MILLI_ETH, quantity=1, **overrides
) -> dict:
    """Build a valid purchase log for transaction `number`, with optional column overrides."""
    return {
        "block_number": block,
        "transaction_hash": tx(number),
        "log_index": 0,
        "address": STORE,
        "topics": [PURCHASE_TOPIC, "0x" + word(int(buyer, 16)), "0x" + word(product)],
        "data": "0x" + word(amount) + word(quantity) + word(START_EPOCH + (block or 0)),
        "received_at": at(block or 0),
    } | overrides


def blocks(*numbers: int) -> list[dict]:
    """Build blocks timestamped at `START_EPOCH` plus their block number in seconds."""
    return [
        {"block_number": number, "block_epoch": START_EPOCH + number}
        for number in numbers
    ]


def manifest(path: str = "store.json", **fields) -> dict:
    return {
        "file_path": path,
        "manifest": json.dumps({"contract_address": STORE} | fields),
    }


def event(name: str, *inputs: str) -> dict:
    """Build an ABI event entry from inputs such as "address buyer indexed"."""
    abi_inputs = [
        {"type": input_type, "name": input_name, "indexed": bool(flags)}
        for input_type, input_name, *flags in map(str.split, inputs)
    ]
    return {"type": "event", "name": name, "inputs": abi_inputs}


def purchase(
    number, buyer=ANN, product=1, amount=MILLI_ETH, seconds=10, **overrides
) -> dict:
    """Build a `purchases` row that matches the decoded `log` for the same arguments."""
    return {
        "id": number,
        "buyer_address": buyer,
        "product_id": product,
        "price_wei": amount,
        "quantity": 1,
        "event_timestamp": at(seconds),
        "block_number": 10,
        "transaction_hash": tx(number),
        "log_index": 0,
        "indexed_at": None,
    } | overrides


def raw_log(number: int, **overrides) -> dict:
    source_log = log(number, **overrides)
    metadata = {
        "id": number,
        "contract_address": source_log["address"],
        "indexed_at": None,
    }
    return metadata | {"block_timestamp": at(source_log["block_number"])} | source_log


def call(
    number, method="purchase", product=1, quantity=1, value=MILLI_ETH, **overrides
) -> dict:
    """Build a contract call in its own block. With the defaults, the store accepts it."""
    return {
        "transaction_hash": tx(number),
        "block_number": number,
        "tx_index": 0,
        "contract_address": STORE,
        "sender": OWNER if method == "withdraw" else ANN,
        "method": method,
        "product_id": product,
        "quantity": quantity,
        "value_wei": value,
        "block_timestamp": at(number),
    } | overrides


def transfer(number: int, sender: str, recipient: str | None, amount_eth=1) -> dict:
    return {
        "transaction_hash": tx(number),
        "block_number": number,
        "sender": sender,
        "recipient": recipient,
        "amount_eth": amount_eth,
    }


def poll(
    seconds: float, head: int | None = 100, next_block: int = 100, **overrides
) -> dict:
    position = {"chain_head": head, "next_block": next_block}
    return (
        {"run_id": "run", "instance": "one", "ts": at(seconds)} | position | overrides
    )


def series(metric: str, samples: dict[float, float | None], **overrides) -> list[dict]:
    """Build the rows of one time series from a mapping of seconds since `START` to values."""
    series_key = {
        "metric": metric,
        "job": "indexer",
        "instance": "one",
        "labels": "",
    } | overrides
    return [
        series_key | {"ts": at(seconds), "value": value}
        for seconds, value in samples.items()
    ]


def scrape(seconds: float, *lines: str, **overrides) -> dict:
    target_labels = {"target": "one:8000", "job": "indexer", "instance": "one"}
    return target_labels | {"ts": at(seconds), "body": "\n".join(lines)} | overrides


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame, where `schema` is a known table name or a DDL string."""
    struct_type = StructType.fromDDL(TABLES.get(schema, schema))
    return spark.createDataFrame(_to_arrow_table(struct_type, rows), struct_type)


def append_parquet_files(folder: str, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named table in `folder`, and return `folder`."""
    for name, rows in tables.items():
        path = Path(folder, f"{name}.parquet", f"{uuid.uuid4().hex}.parquet")
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(_to_arrow_table(StructType.fromDDL(TABLES[name]), rows), path)
    return folder


def listed(df: DataFrame, *columns) -> list:
    """Collect rows in DataFrame order as tuples, or as scalars if there is only one column."""
    rows = (df.select(*columns) if columns else df).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def values(df: DataFrame, *columns) -> list:
    """Collect rows like `listed`, then sort them with nulls first."""

    def nulls_first(row) -> list:
        return [
            (cell is not None, cell)
            for cell in (row if isinstance(row, tuple) else [row])
        ]

    return sorted(listed(df, *columns), key=nulls_first)
