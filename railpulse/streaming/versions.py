"""The version filter on a stream, with one small state per disruption id.

State per id: whether the id's first version had a valid time, and the newest
valid time passed so far.  Whole records are not kept (the store of current
disruptions is a query over the unique log instead), so state stays small however
many versions an id has.  Within a micro-batch the rows of an id are sorted by
``seq``; across micro-batches, arrival order is batch order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from railpulse.functions.times import parse_updated_at

# The state function runs in Python workers; ship it by value so that executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MICROS = "_version_micros"
_PAYLOAD = "_record"
# Set in the worker when state expiry is on (see ``keep_newer_versions_stream``).
_EXPIRE_MS: dict[str, int] = {}
STATE_SCHEMA = T.StructType([
    T.StructField("first_valid", T.BooleanType()),
    T.StructField("newest", T.LongType()),
])


def passing_mask(micros: np.ndarray, first_seen: bool, first_valid: bool,
                 newest: float) -> tuple[np.ndarray, bool, float]:
    """Which rows of one id (sorted by seq) pass, given the stored state.

    ``micros`` holds version times with NaN for malformed ones.  Returns the mask,
    the first-valid flag and the newest passed time (NaN when none).
    """
    n = len(micros)
    mask = np.zeros(n, dtype=bool)
    start = 0
    if not first_seen and n:
        mask[0] = True
        first_valid = not np.isnan(micros[0])
        newest = micros[0]
        start = 1
    if first_valid and n > start:
        rest = micros[start:]
        before = np.fmax.accumulate(np.concatenate([[newest], rest]))[:-1]
        mask[start:] = rest > before
        newest = float(np.fmax(newest, np.nanmax(rest))) if not np.all(np.isnan(rest)) else newest
    return mask, first_valid, newest


def _filter_id(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    parts = [c for c in chunks if len(c)]
    if not parts:
        return
    pdf = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
    seq = pdf["seq"].to_numpy()
    order = None if len(seq) < 2 or bool(np.all(seq[1:] >= seq[:-1])) else np.argsort(seq, kind="stable")
    micros = pdf[_MICROS].to_numpy(dtype="float64", na_value=np.nan)
    if order is not None:
        micros = micros[order]
    if state.exists:
        first_valid, newest = state.get
        newest = np.nan if newest is None else float(newest)
        mask, first_valid, newest = passing_mask(micros, True, bool(first_valid), newest)
    else:
        mask, first_valid, newest = passing_mask(micros, False, False, np.nan)
    state.update((bool(first_valid), None if np.isnan(newest) else int(newest)))
    if _EXPIRE_MS.get("value"):
        last_ms = int(pd.Timestamp(pdf["ingest_ts"].max()).value // 1_000_000)
        state.setTimeoutTimestamp(last_ms + _EXPIRE_MS["value"])
    rows = np.flatnonzero(mask)
    if len(rows):
        yield pdf.iloc[rows if order is None else order[rows]]


def keep_newer_versions_stream(stream: DataFrame, expire_after_ms: int | None = None) -> DataFrame:
    """Accepted versions of a raw-log stream (append output, one state per id).

    ``expire_after_ms`` (off by default) drops the state of an id once the ingest-time
    watermark passes its last version by that much; a later version of an expired
    id then counts as a first version again, so only set it when ids are not reused
    after a quiet period.  Expiry follows event time, so results do not depend on
    when micro-batches run; with it on, rows arriving more than the expiry later
    than the newest ingest time seen are left out, as their state would be gone.
    """
    # Only id, seq and the version time matter to the state; the rest of the record
    # travels as one JSON text, so Python never builds the nested stop structures.
    rest = [f for f in stream.schema.fields if f.name not in ("id", "seq", "ingest_ts")]
    packed = T.StructType([T.StructField("id", T.StringType()), T.StructField("seq", T.LongType()),
                           T.StructField("ingest_ts", T.TimestampType()), T.StructField(_PAYLOAD, T.StringType()),
                           T.StructField(_MICROS, T.LongType())])
    keyed = (stream.filter(F.col("id").isNotNull())
             .select("id", "seq", "ingest_ts",
                     F.to_json(F.struct(*[f.name for f in rest]), {"ignoreNullFields": "false"}).alias(_PAYLOAD),
                     F.unix_micros(parse_updated_at("updated_at")).alias(_MICROS)))
    func = _filter_id
    timeout = GroupStateTimeout.NoTimeout
    if expire_after_ms:
        limit = int(expire_after_ms)

        def func(key, chunks, state):
            _EXPIRE_MS["value"] = limit
            yield from _filter_id(key, chunks, state)
        timeout = GroupStateTimeout.EventTimeTimeout
        keyed = keyed.withWatermark("ingest_ts", f"{limit} milliseconds")
    accepted = keyed.groupBy("id").applyInPandasWithState(func, packed, STATE_SCHEMA, "append", timeout)
    record = F.from_json(_PAYLOAD, T.StructType(rest))
    return accepted.select(*[F.col(f.name) if f.name in ("id", "seq", "ingest_ts") else record[f.name].alias(f.name)
                             for f in stream.schema.fields])
