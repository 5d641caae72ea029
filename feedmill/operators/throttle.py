"""Throttle alerts to at most one per key and cooldown, measured from the last sent alert.

Each decision depends on the previous one, which no window function can express, and scanning a
key's full history would put a hot key in one task. Events are therefore bucketed into time blocks.
A block's result depends only on which of its earliest events is sent first. These transitions are
computed for all blocks in parallel, a short sequential pass chains them, and then all blocks are
scanned in parallel from their known initial state.

An alert storm would still skew a single block. Hot blocks are pre-aggregated by second, and a scan
over those aggregates prunes nearly all of their events before they reach a grouped UDF.
"""

import heapq
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)

from feedmill.functions.dates import MICROS_PER_SECOND
from feedmill.operators.frames import (
    skew_safe_join,
    materialize,
    materialize_as_table,
    union_all,
)
from feedmill.session import pickle_module_by_value

pickle_module_by_value(__name__)

COOLDOWNS_PER_BLOCK = 24
HOT_BLOCK_THRESHOLD = 50_000

_NEVER = -(2**62)


def _with_sent(table: pa.Table, sent_times: np.ndarray) -> pa.Table:
    return table.drop_columns("_sent").append_column(
        "_sent", pa.array(sent_times, pa.int64())
    )


def _compute_block_transitions(block: pa.Table, wait: int) -> pa.Table:
    """Map each candidate for the block's first alert to the resulting last alert.

    Consecutive candidates with the same last alert are collapsed into the latest candidate.
    """
    block = block.sort_by("_at")
    times = block["_at"].to_numpy()
    first_idx = np.arange(min(np.searchsorted(times, times[0] + wait) + 1, len(times)))
    last_idx = first_idx
    for _ in range(min(COOLDOWNS_PER_BLOCK, len(times)) - 1):
        next_idx = np.searchsorted(times, times[last_idx] + wait)
        last_idx = np.where(next_idx < len(times), next_idx, last_idx)
    is_run_end = np.append(last_idx[1:] != last_idx[:-1], True)
    return _with_sent(block.take(first_idx[is_run_end]), times[last_idx[is_run_end]])


def _follow_transitions(
    times: np.ndarray, outcomes: np.ndarray, last_sent: int, wait: int
) -> np.ndarray:
    """Starting at `last_sent`, repeatedly take the outcome of the first time past the cooldown."""
    sent_times = [last_sent]
    while (index := np.searchsorted(times, sent_times[-1] + wait)) < len(times):
        sent_times.append(outcomes[index])
    return np.array(sent_times)


def _block_starts(endings: pa.Table, wait: int) -> pa.Table:
    """Return one row per block of a key, with the last alert sent before that block."""
    endings = endings.sort_by("_at")
    candidate_times = endings["_at"].to_numpy()
    sent_times = _follow_transitions(
        candidate_times, endings["_sent"].to_numpy(), _NEVER, wait
    )
    block_ids, first_idx = np.unique(endings["_block"].to_numpy(), return_index=True)
    previous_idx = (
        np.searchsorted(sent_times, block_ids * COOLDOWNS_PER_BLOCK * wait) - 1
    )
    return _with_sent(endings.take(first_idx), sent_times[previous_idx])


def _select_sent_events(block: pa.Table, wait: int) -> pa.Table:
    """Return the events in a block that are sent as alerts."""
    block = block.sort_by("_at")
    times = block["_at"].to_numpy()
    sent_times = _follow_transitions(times, times, block["_sent"][0].as_py(), wait)
    return block.take(np.searchsorted(times, sent_times[1:]))


def _find_reachable_intervals(steps: pa.Table, wait: int) -> pa.Table:
    """Return the seconds of hot blocks in which a cooldown may expire, narrowed to that range.

    Each step is either a one-second bucket of a hot block, spanning `_from` to `_at`, or a
    transition of another block (a candidate first alert with its resulting last alert).
    """
    steps = steps.sort_by("_at")
    end_times = steps["_at"].to_numpy()
    is_second = steps["_sent"].is_null().to_numpy()
    start_times, outcomes = (
        steps[name].fill_null(0).to_numpy() for name in ("_from", "_sent")
    )
    expiry_bounds = {0: (_NEVER, _NEVER)}
    pending = [0]
    intervals = []
    while pending:
        step = heapq.heappop(pending)
        earliest, latest = np.clip(
            expiry_bounds.pop(step), start_times[step], end_times[step]
        )
        if is_second[step]:
            intervals.append((step, earliest, latest))
            latest = latest if latest == start_times[step] else end_times[step]
        else:
            earliest = latest = outcomes[step]
        bounds = earliest + wait, latest + wait
        min_step, max_step = np.searchsorted(end_times, bounds)
        for next_step in range(min_step, min(max_step + 1, len(end_times))):
            if next_step not in expiry_bounds:
                heapq.heappush(pending, next_step)
            existing = expiry_bounds.get(next_step, bounds)
            expiry_bounds[next_step] = min(existing[0], bounds[0]), max(
                existing[1], bounds[1]
            )
    indices, earliest, latest = np.array(intervals).reshape(-1, 3).T.astype(np.int64)
    reachable = steps.take(indices).drop_columns(["_from", "_at"])
    return reachable.append_column("_from", [earliest]).append_column("_at", [latest])


def _apply_per_group(
    df: DataFrame, keys: Sequence[str], func: Callable, wait: int
) -> DataFrame:
    # Cost scales with the number of groups, so small partitions must not be coalesced.
    repartitioned = df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *keys
    )
    return repartitioned.groupBy(*keys).applyInArrow(
        lambda group: func(group, wait), df.schema
    )


def find_candidate_times(
    times: DataFrame, keys: Sequence[str], wait: int, hot_block_threshold: int
) -> DataFrame:
    """Return the event times (`_at`) that may be sent. Only hot blocks are pruned."""
    block_keys = [*keys, "_block"]
    hot_blocks = (
        times.groupBy(*block_keys).count().filter(col("count") > hot_block_threshold)
    )
    if (hot_blocks := materialize_as_table(hot_blocks.drop("count"))).isEmpty():
        return times
    cold_events = times.join(hot_blocks, block_keys, "left_anti")
    second = _floor_div("_at", MICROS_PER_SECOND)
    hot_events = times.join(hot_blocks, block_keys, "left_semi").withColumn(
        "_second", second
    )
    second_bounds = hot_events.groupBy(*block_keys, "_second").agg(
        expr("min(_at) _from"), expr("max(_at) _at")
    )
    transitions = _apply_per_group(
        cold_events.join(hot_blocks, list(keys), "left_semi"),
        block_keys,
        _compute_block_transitions,
        wait,
    )
    reachable = _apply_per_group(
        union_all([transitions, second_bounds]), keys, _find_reachable_intervals, wait
    )
    intervals = reachable.selectExpr(*keys, "_second", "_from", "_at AS _until")
    matched = skew_safe_join(hot_events, intervals, [*keys, "_second"]).filter(
        "_at >= _from"
    )
    # Of the events at or after the latest possible cooldown expiry, only the first can be sent.
    candidates = matched.groupBy(*block_keys, least("_at", "_until")).agg(
        F.min("_at").alias("_at")
    )
    return materialize(union_all([cold_events, candidates.select(*block_keys, "_at")]))


def _floor_div(micros_col: str, divisor: int) -> Column:
    return expr(f"({micros_col} - pmod({micros_col}, {divisor})) DIV {divisor}")


def throttle(
    events: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    cooldown_seconds: int,
    hot_block_threshold: int = HOT_BLOCK_THRESHOLD,
) -> DataFrame:
    """Add `sent_at`: the event's own timestamp if sent, otherwise that of the suppressing alert.

    `events` must have one row per key and timestamp. `hot_block_threshold` does not affect the
    result.
    """
    if cooldown_seconds <= 0:
        raise ValueError(f"The cooldown must be positive, not {cooldown_seconds}")
    wait = cooldown_seconds * MICROS_PER_SECOND
    block_keys = [*keys, "_block"]
    timed_events = materialize(events.withColumn("_at", unix_micros(timestamp_col)))
    times = timed_events.select(*keys, "_at", lit(None).cast("bigint").alias("_sent"))
    times = times.withColumn("_block", _floor_div("_at", wait * COOLDOWNS_PER_BLOCK))
    times = find_candidate_times(times, keys, wait, hot_block_threshold)
    transitions = _apply_per_group(times, block_keys, _compute_block_transitions, wait)
    initial_states = _apply_per_group(transitions, keys, _block_starts, wait)
    sent_events = _apply_per_group(
        times.drop("_sent").join(initial_states.drop("_at"), block_keys),
        block_keys,
        _select_sent_events,
        wait,
    )

    # An alert can only suppress events in its own cooldown-sized bucket and the next one.
    bucket = _floor_div("_at", wait)
    alert_buckets = sent_events.select(
        *keys,
        col("_at").alias("_sent"),
        explode(array(bucket, bucket + 1)).alias("_in"),
    )
    matched = skew_safe_join(
        timed_events.withColumn("_in", bucket), alert_buckets, [*keys, "_in"]
    )
    matched = matched.filter(f"_sent <= _at AND _at < _sent + {wait}")
    return matched.select(*events.columns, timestamp_micros("_sent").alias("sent_at"))
