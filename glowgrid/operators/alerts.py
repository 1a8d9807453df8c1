"""Keyed alerts whose state is a recurrence.

A dead-band alert compares each value with the *last alerted* value, and a
rising alert keeps a timer; neither state combines associatively, so they are
folded per key in order with ``sequential_fold``.  The step functions are
plain Python over one key's consecutive rows and are shared with the
streaming forms.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from glowgrid.operators.ordered import sequential_fold


def deadband_step(values, baseline: float, threshold: float):
    """Baselines before each value and alert flags, under the last-alerted-value rule."""
    before, alerts = [], []
    for x in values:
        before.append(baseline)
        hit = abs(x - baseline) >= threshold
        alerts.append(hit)
        if hit:
            baseline = x
    return before, alerts, baseline


def deadband(df: DataFrame, key: str, order: list[str], value: str, threshold: float,
             carry: list[str], only_alerts: bool, start: float = 0.0) -> DataFrame:
    """Per key: the baseline each row was compared against (``baseline``) and ``alert``.

    ``carry`` columns are passed through.  With ``only_alerts`` only alerting
    rows are returned.
    """
    fields = [df.schema[c] for c in carry] + [
        T.StructField("baseline", T.DoubleType()), T.StructField("current", T.DoubleType()),
        T.StructField("alert", T.BooleanType())]
    schema = T.StructType(fields)

    def fold(chunk: pd.DataFrame, state):
        baseline = start if state is None else state
        before, alerts, baseline = deadband_step(chunk[value].astype(float).tolist(), baseline, threshold)
        out = chunk[carry].copy()
        out["baseline"] = before
        out["current"] = chunk[value].astype(float).values
        out["alert"] = alerts
        if only_alerts:
            out = out[out["alert"]]
        return out, baseline

    return sequential_fold(df.select(*dict.fromkeys([key, *order, value, *carry])), [key], order, fold, schema)


def rising_step(rows, state, interval_ms: int):
    """Fold (event_ms, value) rows; returns fired (armed_at_ms) list and the new state.

    State is (last value, armed_at_ms or None).  Before each row an armed timer
    whose deadline is before the row's time fires; a rise arms a timer if none
    is armed; a fall cancels it; equal values change nothing.
    """
    last, armed = state
    fired = []
    for event_ms, x in rows:
        if armed is not None and armed + interval_ms < event_ms:
            fired.append(armed)
            armed = None
        if x > last:
            if armed is None:
                armed = event_ms
        elif x < last:
            armed = None
        last = x
    return fired, (last, armed)


def rising(df: DataFrame, key: str, time_ms: str, tiebreak: str, value: str, interval_ms: int) -> DataFrame:
    """Per key: one row per fired timer (key, armed_ms); timers armed at the end fire too."""
    schema = T.StructType([df.schema[key], T.StructField("armed_ms", T.LongType())])

    def fold(chunk: pd.DataFrame, state):
        state = (0.0, None) if state is None else state
        rows = zip(chunk[time_ms].tolist(), chunk[value].astype(float).tolist())
        fired, state = rising_step(rows, state[:2], interval_ms)
        return pd.DataFrame({key: [chunk[key].iloc[0]] * len(fired), "armed_ms": fired}), state

    def finish(key_value, state):
        if state is not None and state[1] is not None:
            return pd.DataFrame({key: [key_value[0]], "armed_ms": [state[1]]})
        return None

    return sequential_fold(df.select(key, time_ms, tiebreak, value), [key], [time_ms, tiebreak], fold, schema,
                           finish=finish)
