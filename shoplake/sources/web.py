"""Where the content of URLs comes from: the network, or a table of recorded responses."""

from __future__ import annotations

import base64
import gzip
import re
import urllib.error
import urllib.parse
import urllib.request
import zlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType

from shoplake.functions.files import fingerprint
from shoplake.operators.joins import join_aggregate
from shoplake.schemas import extend_schema, build_schema
from shoplake.tasks import Batches, map_batches, repartition_across_cores

# A fetch fails after this long without an answer, and on any status from this one up.
TIMEOUT_SECONDS = 30
MIN_ERROR_STATUS = 400

OK = "ok"
UNREACHABLE = "unreachable"
TIMEOUT = "timeout"
HTTP_ERROR = "http_error"
UNDECODABLE = "undecodable"

_RESPONSES = build_schema(
    url=StringType(),
    http_status=IntegerType(),
    outcome=StringType(),
    body=BinaryType(),
    encoding=StringType(),
)
FETCH_RESULTS = extend_schema(_RESPONSES, bytes=LongType(), checksum=StringType())

# What a URL may hold without being percent-encoded, besides letters and digits.
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"
_URL_CREDENTIALS_PATTERN = r"(?s)([^/]*://)([^/?#]*)@(.*)"


class Fetcher(Protocol):
    """Answers tables of URLs. Every action on a result fetches again, so store it.

    An answer has ``url``, ``http_status`` and ``outcome``, and for the outcome ``ok`` also the
    decoded ``body``, the ``encoding`` it came in, its size in ``bytes`` and its ``checksum``.
    """

    def fetch(self, urls: DataFrame) -> DataFrame:
        """One answer for each of the distinct ``url`` values."""

    def fetch_in_turn(self, calls: DataFrame) -> DataFrame:
        """Try the ``url`` values of each ``queue`` in the order of ``turn``, and none after the first success.

        A URL that several queues reach may be answered more than once.
        """


class Response(NamedTuple):
    """What became of one request."""

    http_status: int | None
    outcome: str
    body: bytes | None = None
    encoding: str | None = None


@dataclass(frozen=True)
class LiveFetcher:
    """GET requests made by the executors, ``connections`` at a time in each task.

    Only ``schemes`` are fetched, so that a table of requests cannot read the executors' own files.
    A ``user:password@`` in a URL is sent as Basic credentials, with that one request only.
    """

    timeout_seconds: float = TIMEOUT_SECONDS
    connections: int = 4
    schemes: tuple[str, ...] = ("http", "https")

    def fetch(self, urls: DataFrame) -> DataFrame:
        """One answer per URL."""
        return self.fetch_in_turn(
            urls.withColumns({"queue": col("url"), "turn": lit(0)})
        )

    def fetch_in_turn(self, calls: DataFrame) -> DataFrame:
        """Work through each queue inside one task, which remembers the outcome of every URL it has tried."""
        ordered = repartition_across_cores(calls, "queue").sortWithinPartitions(
            "queue", "turn"
        )
        return map_batches(ordered, self._work_queues, _RESPONSES).select(
            "*", *fingerprint("body")
        )

    def get(self, url: str, **call: object) -> Response:
        """Make one request and decode its answer. The other columns of the ``call`` are passed to :meth:`send`."""
        address, headers = _split_credentials(url)
        try:
            status, encoding, body = self.send(
                address, {"Accept-Encoding": "gzip, deflate", **headers}, call
            )
        except (OSError, HTTPException, ValueError) as error:
            return Response(
                None,
                (
                    TIMEOUT
                    if isinstance(getattr(error, "reason", error), TimeoutError)
                    else UNREACHABLE
                ),
            )
        if status is not None and status >= MIN_ERROR_STATUS:
            return Response(status, HTTP_ERROR)
        try:
            return Response(status, OK, _decode_body(body, encoding), encoding)
        except (OSError, EOFError, ValueError, zlib.error):
            return Response(status, UNDECODABLE)

    def send(
        self, url: str, headers: dict[str, str], call: dict
    ) -> tuple[int | None, str | None, bytes]:
        """The status, ``Content-Encoding`` and undecoded body that the network gives. Override it to use another."""
        if urllib.parse.urlsplit(url).scheme not in self.schemes:
            raise ValueError("the scheme is not allowed")
        request = urllib.request.Request(urllib.parse.quote(url, safe=_URL_SAFE_CHARS))
        for name, value in headers.items():
            # Credentials must not follow a redirect to another host.
            request.add_unredirected_header(name, value)
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return (
                    response.status,
                    response.headers.get("Content-Encoding"),
                    response.read(),
                )
        except urllib.error.HTTPError as error:
            return error.code, None, b""

    def _work_queues(self, batches: Batches) -> Batches:
        schema = to_arrow_schema(_RESPONSES)
        outcomes = {}
        served = set()

        def work(calls: list[dict]) -> list[dict]:
            answers = []
            for call in calls:
                if call["queue"] in served:
                    break
                if call["url"] not in outcomes:
                    answers.append({"url": call["url"], **self.get(**call)._asdict()})
                    outcomes[call["url"]] = answers[-1]["outcome"]
                if outcomes[call["url"]] == OK:
                    served.add(call["queue"])
            return answers

        with ThreadPoolExecutor(self.connections) as pool:
            for batch in batches:
                queues = [
                    list(calls)
                    for _, calls in groupby(batch.to_pylist(), key=itemgetter("queue"))
                ]
                for start in range(0, len(queues), self.connections):
                    answered = pool.map(work, queues[start : start + self.connections])
                    yield pa.RecordBatch.from_pylist(
                        [answer for answers in answered for answer in answers], schema
                    )


@dataclass(frozen=True)
class RecordedFetcher:
    """A crawl or mirror: one row per ``url`` with its ``http_status``, ``wait_ms`` and ``body``."""

    responses: DataFrame
    timeout_seconds: float = TIMEOUT_SECONDS

    def fetch(self, urls: DataFrame) -> DataFrame:
        """One answer per URL; a URL without a complete recording is unreachable."""
        urls = urls.select("url")
        # Fingerprinting before the join keeps the bodies out of it when only the verdict is read.
        answers = (
            self.responses.withColumns(
                {"outcome": self._outcome(), "encoding": lit(None).cast("string")}
            )
            .withColumn("body", when(col("outcome") == OK, col("body")))
            .select(*_RESPONSES.names, *fingerprint("body"))
        )
        # An outer join could not broadcast a short list of URLs, and would shuffle the whole recording.
        unrecorded = urls.join(self.responses, "url", "left_anti").withColumn(
            "outcome", lit(UNREACHABLE)
        )
        return answers.join(urls, "url").unionByName(
            unrecorded, allowMissingColumns=True
        )

    def fetch_in_turn(self, calls: DataFrame) -> DataFrame:
        """The recording tells beforehand where each queue will end."""
        judged = calls.join(
            self.responses.select("url", self._outcome().alias("outcome")),
            "url",
            "left",
        )
        return self.fetch(take_through_first_success(judged).select("url").distinct())

    def _outcome(self) -> Column:
        status = col("http_status")
        wait_ms = col("wait_ms")
        return (
            when(status.isNull() | wait_ms.isNull() | col("body").isNull(), UNREACHABLE)
            .when(wait_ms > self.timeout_seconds * 1000, TIMEOUT)
            .when(status >= MIN_ERROR_STATUS, HTTP_ERROR)
            .otherwise(OK)
        )


def take_through_first_success(calls: DataFrame) -> DataFrame:
    """The calls of each ``queue`` whose ``turn`` is not after one that has the ``outcome`` ``ok``."""
    ends = (
        calls.where(col("outcome") == OK)
        .groupBy("queue")
        .agg(F.min("turn").alias("last_turn"))
    )
    return (
        join_aggregate(calls, ends, "queue")
        .where(col("turn") <= coalesce("last_turn", "turn"))
        .drop("last_turn")
    )


def _split_credentials(url: str) -> tuple[str, dict[str, str]]:
    """The URL to ask for, and the header that carries the user and password it held, if any."""
    parts = re.fullmatch(_URL_CREDENTIALS_PATTERN, url)
    if not parts:
        return url, {}
    scheme, credentials, rest = parts.groups()
    user, _, password = credentials.partition(":")
    token = base64.b64encode(
        urllib.parse.unquote_to_bytes(f"{user}:{password}")
    ).decode()
    return scheme + rest, {"Authorization": f"Basic {token}"}


def _decode_body(body: bytes, encoding: str | None) -> bytes:
    """Undo the codings that ``Content-Encoding`` lists, and no others: a ``.gz`` file stays compressed."""
    for coding in reversed(re.findall(r"[^\s,]+", (encoding or "").lower())):
        if coding in ("gzip", "x-gzip"):
            body = gzip.decompress(body)
        elif coding == "deflate":
            body = _inflate(body)
        elif coding != "identity":
            raise ValueError(f"unknown content coding {coding}")
    return body


def _inflate(body: bytes) -> bytes:
    try:
        return zlib.decompress(body)
    except zlib.error:
        # Some servers leave out the zlib wrapper that the standard asks for.
        return zlib.decompress(body, -zlib.MAX_WBITS)
