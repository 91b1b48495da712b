"""Random inputs against plain Python versions of the rules (brute force)."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from railpulse.operators import delays as D
from railpulse.operators import versions as V
from tests.builders import log_frame, stop, times, version

# Version times drawn from a few valid values and malformed forms.
TIMES = st.sampled_from(["20190701T100000", "20190701T110000", "20190701T120000", "20190702T000000",
                         "20190732T100000", "bad", "", None, "20190701T250000"])
IDS = st.sampled_from(["A", "B", "C", None])


def valid(u):
    if u is None or len(u) != 15 or u[8] != "T" or not (u[:8] + u[9:]).isdigit():
        return None
    try:
        return dt.datetime.strptime(u, "%Y%m%dT%H%M%S")
    except ValueError:
        return None


def brute_force(rows):
    """Passed flags by seq, following the rule row by row with stored state."""
    state, out = {}, {}
    for seq, id_, u in sorted(rows, key=lambda r: r[0]):
        if id_ is None:
            out[seq] = False
        elif id_ not in state:
            out[seq] = True
            state[id_] = (valid(u) is not None, valid(u))
        else:
            ok, newest = state[id_]
            t = valid(u)
            out[seq] = bool(ok and t is not None and t > newest)
            if out[seq]:
                state[id_] = (ok, t)
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(IDS, TIMES), min_size=1, max_size=30), st.integers(1, 7))
def test_version_filter_matches_row_by_row_rule(spark, rows, block_rows):
    numbered = [(i * 7 + 3, id_, u) for i, (id_, u) in enumerate(rows)]
    log = log_frame(spark, [version(s, i, u) for s, i, u in numbered])
    want = brute_force(numbered)
    single = {r.seq: r.passed for r in V.version_verdicts(log).collect()}
    blocked = {r.seq: r.passed for r in V.version_verdicts(log, rows_per_block=block_rows).collect()}
    assert single == want and blocked == want


CLOCK = st.one_of(st.none(), st.sampled_from(["bad", "2405", ""]),
                  st.tuples(st.integers(0, 23), st.integers(0, 59), st.integers(0, 59)).map(
                      lambda t: f"{t[0]:02d}{t[1]:02d}{t[2]:02d}"))


def secs(t, twelve):
    h = int(t[:2])
    if twelve and h == 12:
        h = 0
    return h * 3600 + int(t[2:4]) * 60 + int(t[4:])


def six(t):
    return len(t) == 6 and t.isdigit()


def clock_pair(b, n):
    if b is None or n is None:
        return 0
    if not (six(b) and six(n)):
        return None
    m = int((secs(n, True) - secs(b, True)) / 60)
    return int(m - 60 * int(m / 60))


def elapsed_pair(b, n):
    if b is None or n is None or not (six(b) and six(n)):
        return None
    d = (secs(n, False) - secs(b, False) + 43200) % 86400 - 43200
    return int(d / 60)


def bad(b, n):
    return b is not None and n is not None and not (six(b) and six(n))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(CLOCK, CLOCK, CLOCK, CLOCK), min_size=1, max_size=25))
def test_delays_match_plain_arithmetic(spark, quads):
    stops = [stop(f"S{i}", "N", times(bd, ba, nd, na)) for i, (ba, na, bd, nd) in enumerate(quads)]
    log = log_frame(spark, [version(1, "X", stops=stops)])
    clock = {r.stop_pos: r.delay for r in D.stop_delays(log, "clock").collect()}
    elapsed = {r.stop_pos: r.delay for r in D.stop_delays(log, "elapsed").collect()}
    for i, (ba, na, bd, nd) in enumerate(quads):
        a, d = clock_pair(ba, na), clock_pair(bd, nd)
        assert clock[i] == (None if a is None or d is None else max(a, d))
        ea, ed = elapsed_pair(ba, na), elapsed_pair(bd, nd)
        present = [x for x in (ea, ed) if x is not None]
        want = None if bad(ba, na) or bad(bd, nd) or not present else max(present)
        assert elapsed[i] == want
