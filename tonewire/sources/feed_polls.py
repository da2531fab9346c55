"""Poll the news feed and read the landed responses as a stream."""

import logging
import secrets
import time
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import count, islice
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

from pyspark.sql import DataFrame

from tonewire.schemas import FEED_POLLS_SCHEMA
from tonewire.settings import FeedSettings
from tonewire.sources.batch_table import BatchTable
from tonewire.sources.batches import MAX_BATCH_BYTES, Batch
from tonewire.sources.local_rows import create_local_dataframe
from tonewire.sources.storage import Folder

log = logging.getLogger(__name__)


def read_poll_stream(folder: Folder) -> DataFrame:
    """Stream polls from all Parquet files under ``folder`` recursively, regardless of writer."""
    reader = folder.spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    return reader.schema(FEED_POLLS_SCHEMA).parquet(
        folder.create().path, recursiveFileLookup=True
    )


def poll_feed(feed: FeedSettings, folder: Folder, polls: int | None = None) -> None:
    """Poll the feed ``polls`` times, or indefinitely if None, and land each raw response.

    Responses are not parsed here, so any that ingestion rejects can still be recovered later.
    """
    if not feed.url:
        raise ValueError("set the feed's url to poll it")
    url = feed.url.replace("{token}", quote(feed.token, safe=""))
    polls_table = BatchTable(folder, FEED_POLLS_SCHEMA)
    session_id = feed.session_id or secrets.randbits(63)
    writer_id = f"poller-{secrets.token_hex(16)}"
    next_poll_time = time.monotonic()
    for batch_number in islice(count(), polls):
        time.sleep(max(0.0, next_poll_time - time.monotonic()))
        next_poll_time = time.monotonic() + feed.interval_s
        polled_at = datetime.now(UTC)
        http_status, body = _request(url, feed.timeout_s)
        poll = {
            "poll_id": time.time_ns(),
            "session_id": session_id,
            "polled_at": polled_at,
            "http_status": http_status,
            "body": body,
        }
        poll_df = create_local_dataframe(folder.spark, [poll], FEED_POLLS_SCHEMA)
        polls_table.append(poll_df, Batch(writer_id, batch_number))


def _request(url: str, timeout_s: float) -> tuple[int | None, str | None]:
    """Return ``(status, body)`` for any HTTP status, or ``(None, None)`` on a transport error."""
    try:
        try:
            response = urlopen(url, timeout=timeout_s)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, HTTPException) as error:
        # Log only the exception type: the message may contain the URL and leak the token.
        log.warning("a poll failed with %s", type(error).__name__)
        return None, None
