"""Shares of subjects in each of several states over time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def state_occupancy(stays: DataFrame, state: str = "state") -> DataFrame:
    """The share in each state over time, allowing for follow-up that ends early (Aalen and Johansen 1978).

    ``stays`` has one row per stay: ``state``, ``entered`` and ``left`` (times; the first stay of a subject is
    entered at 0) and ``next``, the state it is left for, null where follow-up ends. Returns a row per
    time of a change (and 0) and state: ``n_at_risk`` just before, ``n_left``, ``n_joined`` and ``share``;
    the shares of one time add up to 1.

    Spark counts stays per state and time. That table, bounded by the days of follow-up and not by the
    number of subjects, is what the driver multiplies out.
    """
    schema = f"time double, {state} int, n_at_risk bigint, n_left bigint, n_joined bigint, share double"
    n = F.count("*").alias("n")
    entered = stays.groupBy(state, F.col("entered").alias("time")).agg(n).toPandas()
    left = stays.groupBy(state, F.col("left").alias("time"), "next").agg(n).toPandas()
    if entered.empty:
        return stays.sparkSession.createDataFrame([], schema)
    states = np.unique(entered[state])
    moves = left[left["next"].notna()]
    times = np.unique(np.append(moves["time"], 0.0))
    start = entered[entered["time"] == 0].groupby(state)["n"].sum().reindex(states, fill_value=0).to_numpy()

    def before(rows: pd.DataFrame) -> np.ndarray:
        """Stays per time and state that began or ended earlier."""
        table = np.zeros((len(times) + 1, len(states)), np.int64)
        np.add.at(table, (np.searchsorted(times, rows["time"], "right"), np.searchsorted(states, rows[state])), rows["n"])
        return table.cumsum(axis=0)[:-1]

    at_risk = before(entered) - before(left)
    flow = np.zeros((len(times), len(states), len(states)), np.int64)
    np.add.at(flow, (np.searchsorted(times, moves["time"]), np.searchsorted(states, moves[state]), np.searchsorted(states, moves["next"].astype(int))), moves["n"])
    share, rows = start / start.sum(), []
    at_risk[0] = start
    for k, time in enumerate(times):
        moved = flow[k] / np.maximum(at_risk[k], 1)[:, None] * share[:, None]
        share = share - moved.sum(axis=1) + moved.sum(axis=0)
        gone, joined = flow[k].sum(axis=1), flow[k].sum(axis=0)
        rows += [(float(time), int(s), int(at_risk[k, i]), int(gone[i]), int(joined[i]), float(share[i])) for i, s in enumerate(states)]
    return stays.sparkSession.createDataFrame(rows, schema)
