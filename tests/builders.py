"""Builders of small raw-log rows for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from railpulse.schemas import DISRUPTION_LOG

UTC = dt.timezone.utc


def times(bd=None, ba=None, nd=None, na=None, cause="stop cause"):
    return {"base_departure_time": bd, "base_arrival_time": ba, "new_departure_time": nd,
            "new_arrival_time": na, "departure_status": "delayed", "arrival_status": "delayed",
            "cause": cause, "is_detour": False}


def stop(sid, name, t=None, lat="48.1", lon="2.3"):
    return {"id": sid, "name": name, "latitude": lat, "longitude": lon, "times": t or times()}


def version(seq, id_, updated_at="20190701T100000", message="Signal", train=("T1", "6601"), stops=None,
            ingest=None, status="active"):
    ingest = ingest or dt.datetime(2019, 7, 1, 10, 0, tzinfo=UTC) + dt.timedelta(minutes=seq)
    return {"seq": seq, "ingest_ts": ingest, "id": id_, "status": status, "updated_at": updated_at,
            "name": "trip delayed", "message": message, "cause": "top cause", "priority": "42",
            "train": {"id": train[0], "name": train[1], "type": None, "display_name": train[1]},
            "stops": stops if stops is not None else [stop("S1", "North")]}


def log_frame(spark, rows):
    return spark.createDataFrame(rows, DISRUPTION_LOG)
