"""What the operators share: the document columns they read, and keyed batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: str = "text") -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def key_runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Tables that each hold all rows of some keys, from batches sorted by ``column``.

    The rows of the last key of a batch wait for the next batch, so memory is bounded
    by one batch and the rows of one key.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(column)
        last = keys[-1]
        if waiting and waiting[0].column(column)[-1] == last:
            waiting.append(batch)
            continue
        # The last key's first row: keys are sorted, so count its rows from the end.
        tail = pc.sum(pc.equal(keys, last)).as_py()
        cut = batch.num_rows - tail
        if cut:
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
        elif waiting:
            yield pa.Table.from_batches(waiting)
        waiting = [batch.slice(cut)]
    if waiting:
        yield pa.Table.from_batches(waiting)
