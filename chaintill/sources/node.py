"""The JSON-RPC client that each task uses to talk to a node."""

import json
import sys
import time
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from http.client import HTTPException
from itertools import batched, product

import pyarrow as pa
from pyspark import cloudpickle

# Tasks carry this module's code with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a batch of JSON-RPC requests and returns their responses, in any order.
Transport = Callable[[list[dict]], list[dict]]
BlockRange = tuple[int, int]

CONNECTIONS = 64
# Nodes refuse longer address lists, so more contracts than this take several requests.
MAX_FILTER_ADDRESSES = 1000
# The error code that EIP-1474 gives to a request which asks for too much.
_LIMIT_EXCEEDED = -32005
# Sparse ranges are gathered up to this many logs, so that their headers share round trips.
_LOG_BATCH_SIZE = 1000

FETCHED_BLOCKS_SCHEMA = pa.schema(
    {"block_number": pa.int64(), "block_epoch": pa.int64()}
)
FETCHED_LOGS_SCHEMA = pa.schema(
    {
        "block_number": pa.int64(),
        "transaction_hash": pa.string(),
        "log_index": pa.int32(),
        "address": pa.string(),
        "topics": pa.list_(pa.string()),
        "data": pa.string(),
        "block_epoch": pa.int64(),
    }
)


class NodeError(OSError):
    """A request still failed after its last attempt, with the node's error `code` if any."""

    def __init__(self, message: str, code: int | None = None):
        super().__init__(message)
        self.code = code


@dataclass(frozen=True)
class HttpTransport:
    """Posts each batch of requests to a node's HTTP endpoint."""

    url: str
    timeout_seconds: float = 30

    def __call__(self, requests: list[dict]) -> list[dict]:
        body = json.dumps(requests).encode()
        headers = {"Content-Type": "application/json"}
        post = urllib.request.Request(self.url, body, headers)
        with urllib.request.urlopen(post, timeout=self.timeout_seconds) as reply:
            responses = json.load(reply)
        # A node that refuses a whole batch answers with a single error.
        return responses if isinstance(responses, list) else [responses]


def _parse_hex_quantity(quantity: str | None) -> int | None:
    return None if quantity is None else int(quantity, 16)


def _wait(seconds: float) -> None:
    """Even a sleep of no time gives up the processor, which adds up over millions of batches."""
    if seconds:
        time.sleep(seconds)


def _bisect_ranges(ranges: Sequence[BlockRange]) -> list[Sequence[BlockRange]]:
    """The same blocks in two parts; none if there is only one block."""
    if len(ranges) > 1:
        return [ranges[: len(ranges) // 2], ranges[len(ranges) // 2 :]]
    low, high = ranges[0]
    middle = (low + high) // 2
    return [[(low, middle)], [(middle + 1, high)]] if low < high else []


@dataclass(frozen=True)
class Node:
    """A node behind a transport. Requests travel in batches, and failed ones are sent again.

    A cluster can ask for more than a node can serve, so at most `connections` tasks talk to it.
    """

    transport: Transport
    attempts: int = 5
    first_pause_seconds: float = 0.5
    batch_size: int = 50
    connections: int = CONNECTIONS

    def head(self) -> int | None:
        return _parse_hex_quantity(next(self.call("eth_blockNumber", [[]])))

    def call(self, method: str, arguments: Sequence[list]) -> Iterator:
        """The result of one call of `method` per list of arguments, in their order."""
        for batch in batched(arguments, self.batch_size):
            yield from self._call_batch(method, batch)

    def epochs(self, blocks: Sequence[int]) -> dict[int, int]:
        """The epoch seconds of those blocks whose header the node has.

        A node may tell of a block's logs a moment before its header, so it is asked twice.
        """
        found = {}
        for pause in (0, self.first_pause_seconds):
            if missing := [block for block in blocks if block not in found]:
                _wait(pause)
                headers = self.call(
                    "eth_getBlockByNumber", [[hex(n), False] for n in missing]
                )
                found |= {
                    n: _parse_hex_quantity(got["timestamp"])
                    for n, got in zip(missing, headers)
                    if got
                }
        return found

    def fetch_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """The `block_epoch` of each `block_number` that the node has."""
        for batch in batches:
            found = self.epochs(batch["block_number"].to_pylist())
            yield pa.record_batch(
                [list(found), list(found.values())], schema=FETCHED_BLOCKS_SCHEMA
            )

    def fetch_logs(
        self, batches: Iterator[pa.RecordBatch], wanted: dict
    ) -> Iterator[pa.RecordBatch]:
        """The logs that match the filter `wanted` in each block range, with their block's time.

        Rows are only handed on once their request has succeeded, so a retry doubles none.
        """
        addresses = batched(wanted.get("address", ()), MAX_FILTER_ADDRESSES)
        filters = [wanted | {"address": list(some)} for some in addresses] or [wanted]
        gathered = []
        for batch in batches:
            ranges = zip(
                *[batch[end].to_numpy().tolist() for end in ("from_block", "to_block")]
            )
            for some, narrowed in product(batched(ranges, self.batch_size), filters):
                for logs in self._fetch_ranges(some, narrowed):
                    gathered += logs
                    if len(gathered) >= _LOG_BATCH_SIZE:
                        yield self._with_block_times(gathered)
                        gathered = []
        if gathered:
            yield self._with_block_times(gathered)

    def _fetch_ranges(
        self, ranges: Sequence[BlockRange], wanted: dict
    ) -> Iterator[list[dict]]:
        """Ranges with more logs than the node will send at once are fetched in halves."""
        filters = [
            [wanted | {"fromBlock": hex(low), "toBlock": hex(high)}]
            for low, high in ranges
        ]
        try:
            logs = [log for found in self.call("eth_getLogs", filters) for log in found]
        except NodeError as error:
            if error.code != _LIMIT_EXCEEDED or not (halves := _bisect_ranges(ranges)):
                raise
            for half in halves:
                yield from self._fetch_ranges(half, wanted)
        else:
            yield logs

    def _call_batch(self, method: str, arguments: Sequence[list]) -> list:
        results, problem = {}, {"message": "no response"}
        for attempt in range(self.attempts):
            if attempt:
                _wait(self.first_pause_seconds * 2 ** (attempt - 1))
            unanswered = [
                {"jsonrpc": "2.0", "id": number, "method": method, "params": params}
                for number, params in enumerate(arguments)
                if number not in results
            ]
            try:
                responses = self.transport(unanswered)
            except (OSError, HTTPException, json.JSONDecodeError) as error:
                responses, problem = [], {"message": str(error)}
            for response in responses:
                if response.get("error"):
                    problem = response["error"]
                elif "result" in response:
                    results[response["id"]] = response["result"]
            if len(results) == len(arguments):
                return [results[number] for number in range(len(arguments))]
        message = f"{method} failed {self.attempts} times: {problem.get('message')}"
        raise NodeError(message, problem.get("code"))

    def _with_block_times(self, logs: list[dict]) -> pa.RecordBatch:
        blocks = [_parse_hex_quantity(log["blockNumber"]) for log in logs]
        epochs = self.epochs(sorted(set(blocks)))
        columns = [
            blocks,
            [log.get("transactionHash") for log in logs],
            [_parse_hex_quantity(log.get("logIndex")) for log in logs],
            *[
                [log.get(name) for log in logs]
                for name in ("address", "topics", "data")
            ],
            [epochs.get(block) for block in blocks],
        ]
        return pa.record_batch(columns, schema=FETCHED_LOGS_SCHEMA)
