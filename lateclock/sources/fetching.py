"""Ask a web service for game documents, politely, and record every attempt."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from lateclock.schemas import GAME_KEY, RESPONSES_SCHEMA
from lateclock.sources.responses import HTTP_OK

TIMEOUT_SECONDS = 30


def http_get(url: str) -> tuple[int | None, str | None]:
    """The status and body of an answer. Both are missing if none came in time."""
    try:
        with urlopen(url, timeout=TIMEOUT_SECONDS) as answer:
            return answer.status or HTTP_OK, answer.read().decode("utf-8", "replace")
    except HTTPError as refusal:
        return refusal.code, None
    except (HTTPException, OSError):
        return None, None


@dataclass(frozen=True)
class Service:
    """Where documents come from, and how hard it may be pressed.

    `url` contains `{game_id}`. Each of the `connections` waits `pause_seconds` before a request.
    The wait before trying failed games again starts at a second and grows by `backoff`. A service
    that needs headers or a login gets its own `get`.
    """

    url: str
    connections: int = 1
    pause_seconds: float = 0.6
    backoff: float = 2.0
    get: Callable[[str], tuple[int | None, str | None]] = http_get

    def __post_init__(self) -> None:
        if "{game_id}" not in self.url:
            raise ValueError(f"the address must contain {{game_id}}: {self.url}")


def send_requests(requests: DataFrame, service: Service) -> DataFrame:
    """Turn each row of `response_id`, game and `attempt` into a response.

    Every action on the result sends the requests again, so write it before doing anything else.
    """
    layout = to_arrow_schema(RESPONSES_SCHEMA)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                time.sleep(service.pause_seconds)
                status, body = service.get(
                    service.url.replace("{game_id}", request["game_id"])
                )
                answer = {
                    "fetched_at": datetime.now(UTC),
                    "http_status": status,
                    "body": body,
                }
                yield pa.RecordBatch.from_pylist([request | answer], layout)

    queues = requests.select("response_id", *GAME_KEY, "attempt")
    return queues.repartition(service.connections, *GAME_KEY).mapInArrow(
        send, RESPONSES_SCHEMA
    )
