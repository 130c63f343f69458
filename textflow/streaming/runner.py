"""Running a stream over what is there, for as long as wanted, and resuming from its checkpoint."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame


class OutOfTime(Exception):
    """Raised before a batch that would begin too late."""


def drain(
    stream: DataFrame,
    checkpoint: str,
    process: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    max_seconds: float | None = None,
) -> bool:
    """Process everything available now, then stop; the next call resumes.

    ``process(batch_df, batch_id)`` runs once per micro-batch and must be idempotent
    for its ``batch_id``: a batch that fails is replayed with the same id. Progress
    lives in ``checkpoint``, so a restart neither repeats nor skips input.

    With ``max_seconds``, no batch begins later than that; one that has begun is finished, so
    limit the files per batch of the stream for a run that ends on time. Returns whether
    all input is processed; if not, the next call goes on with the batch that did not begin.
    """
    begun, late = time.monotonic(), []

    def timed(batch: DataFrame, batch_id: int) -> None:
        if max_seconds is not None and time.monotonic() - begun > max_seconds:
            late.append(batch_id)
            raise OutOfTime(f"batch {batch_id} is left for the next run")
        process(batch, batch_id)

    query = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .foreachBatch(timed).trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not late:
            raise
    return not late
