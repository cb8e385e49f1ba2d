"""A fake JSON-RPC transport backed by in-memory logs and blocks."""

import sys
from dataclasses import dataclass, field

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class FakeNode:
    """Fake Ethereum node. `flaky` fails each request once; `down` raises ConnectionError."""

    logs: list[dict]
    blocks: list[dict]
    flaky: bool = False
    down: bool = False
    widest_range: int = 101
    most_logs: int = 1000
    _refused: set[str] = field(default_factory=set)

    def __call__(self, requests: list[dict]) -> list[dict]:
        if self.down:
            raise ConnectionError("made-up outage")
        return [
            {"id": request["id"], **self._answer(request)}
            for request in reversed(requests)
        ]

    def _answer(self, request: dict) -> dict:
        if self.flaky and repr(request) not in self._refused:
            self._refused.add(repr(request))
            return {"error": {"message": "made-up overload"}}
        handlers = {
            "eth_blockNumber": self._head,
            "eth_getBlockByNumber": self._header,
            "eth_getLogs": self._logs,
        }
        result = handlers[request["method"]](*request["params"])
        if isinstance(result, list) and len(result) > self.most_logs:
            return {"error": {"code": -32005, "message": "too many logs"}}
        return {"result": result}

    def _head(self) -> str:
        return hex(max(block["block_number"] for block in self.blocks))

    def _header(self, block_number: str, with_transactions: bool) -> dict | None:
        timestamps = {
            hex(block["block_number"]): block["block_epoch"] for block in self.blocks
        }
        return (
            {"timestamp": hex(timestamps[block_number])}
            if block_number in timestamps
            else None
        )

    def _logs(self, wanted: dict) -> list[dict]:
        block_range = range(
            int(wanted["fromBlock"], 16), int(wanted["toBlock"], 16) + 1
        )
        assert len(block_range) <= self.widest_range
        return [
            {
                "blockNumber": hex(log["block_number"]),
                "transactionHash": log["transaction_hash"],
                "logIndex": hex(log["log_index"]),
                **{name: log[name] for name in ("address", "topics", "data")},
            }
            for log in self.logs
            if log["block_number"] in block_range
            and log["topics"][:1] == wanted["topics"]
            and log["address"] in (wanted.get("address") or [log["address"]])
        ]
