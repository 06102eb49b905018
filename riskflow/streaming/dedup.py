"""Streaming deduplication with an event-time watermark and keyed state.

``first_seen`` keeps the first row per key across micro-batches and runs:
Spark drops rows behind the watermark (counted in the query progress as
``numRowsDroppedByWatermark``), the function drops rows exactly at it, and a
per-key state in the checkpoint remembers which keys were already kept. Within one micro-batch the survivor
is the least row in the same order the batch curation uses (arrival time,
file, then values, NULL lowest), so results do not depend on how Spark
happened to order rows inside a partition.

Spark's late-row counter for this operator counts rows strictly before the
watermark; rows exactly at it are dropped by the function itself and are not
in that counter (``streaming.keyed`` counts both).

``within_watermark=True`` bounds the state: a key's memory expires once the
watermark passes its kept row's time plus the delay, after which a repeat is
kept again.

The per-key function receives a key's rows of one micro-batch in Arrow
batches and keeps only the running least row, so even a key holding a large
share of a batch (for instance every row with a NULL id) is streamed through
the task rather than held whole.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

from riskflow.operators.dedup import survivor_order

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_SCHEMA = "kept_ms long"


def _delay_ms(delay: str) -> int:
    amount, unit = delay.split()
    scale = {"second": 1_000, "seconds": 1_000, "minute": 60_000, "minutes": 60_000,
             "hour": 3_600_000, "hours": 3_600_000, "day": 86_400_000, "days": 86_400_000}
    return int(float(amount) * scale[unit])


def _to_ms(series: pd.Series) -> pd.Series:
    if isinstance(series.dtype, pd.DatetimeTZDtype):
        series = series.dt.tz_convert("UTC").dt.tz_localize(None)
    return series.astype("datetime64[ns]").astype("int64") // 1_000_000


def _least(pdf: pd.DataFrame, order: list[str]) -> pd.DataFrame:
    return pdf.sort_values(order, na_position="first", kind="mergesort").head(1)


def _keeper(ts_col: str, order: list[str], delay_ms: int, within_watermark: bool):
    def keep(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        watermark = state.getCurrentWatermarkMs()
        best = None
        for pdf in batches:
            live = pdf[_to_ms(pdf[ts_col]) > watermark]
            if live.empty:
                continue
            cand = _least(live, order)
            best = cand if best is None else _least(pd.concat([best, cand]), order)
        if best is None:
            return
        if state.exists:
            (kept_ms,) = state.get
            if not within_watermark or kept_ms + delay_ms > watermark:
                return
        best_ms = int(_to_ms(best[ts_col]).iloc[0])
        state.update((best_ms,))
        if within_watermark:
            state.setTimeoutTimestamp(best_ms + delay_ms)
        yield best
    return keep


def first_seen(stream: DataFrame, key: str, ts_col: str = "_ingestion_date",
               delay: str = "1 hour", within_watermark: bool = False,
               order: Sequence[str] | None = None) -> DataFrame:
    """Keep the first row per ``key`` (NULL is one key) of a stream, dropping late rows."""
    order = list(order) if order is not None else survivor_order(stream)
    watermarked = stream.withWatermark(ts_col, delay)
    fn = _keeper(ts_col, order, _delay_ms(delay), within_watermark)
    return watermarked.groupBy(key).applyInPandasWithState(
        fn, outputStructType=stream.schema, stateStructType=STATE_SCHEMA,
        outputMode="append", timeoutConf=GroupStateTimeout.EventTimeTimeout)
