"""Work on whole races within a task, and chances of the first three places."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrank.params import DISCOUNTS

# Runners whose pairings with all others are held at once.
_ROWS_AT_ONCE = 256


def whole_races(frames: Iterable[pd.DataFrame], race: str) -> Iterator[pd.DataFrame]:
    """Regroup frames of rows sorted by race so that none ends within a race.

    A result is never larger than one input frame and one race, whatever the
    size of the partition.
    """
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        ids = frame[race].to_numpy()
        if held and held[-1][race].iloc[-1] != ids[0]:
            yield pd.concat(held, ignore_index=True)
            held = []
        others = np.flatnonzero(ids != ids[-1])
        last = int(others[-1]) + 1 if len(others) else 0
        if last:
            yield pd.concat([*held, frame[:last]], ignore_index=True)
            held = []
        held.append(frame[last:])
    if held:
        yield pd.concat(held, ignore_index=True)


def _log_sum_of_others(values: np.ndarray) -> np.ndarray:
    """For each entry of a row, the log of the summed exponentials of the row's other entries.

    Sums run from both ends and nothing is subtracted, so a dominant entry does
    not hide the others.
    """
    out = np.full(values.shape, -np.inf)
    out[:, 1:] = np.logaddexp.accumulate(values, axis=1)[:, :-1]
    after = np.logaddexp.accumulate(values[:, ::-1], axis=1)[:, ::-1]
    out[:, :-1] = np.logaddexp(out[:, :-1], after[:, 1:])
    return out


def place_chances(utility: np.ndarray, discounts: Sequence[float] = DISCOUNTS) -> np.ndarray:
    """Chances of the first, second and third place of at least three runners, one row for each.

    Each place goes to one of the runners left, in proportion to the exponential of
    its utility times the place's discount.  Later places add up all ways in
    which the earlier ones can fall.
    """
    n = len(utility)
    first, second, third = (d * utility for d in discounts)
    log_first = first - np.logaddexp.reduce(first)
    without = _log_sum_of_others(second[None, :])[0]
    log_second, log_third = np.full(n, -np.inf), np.full(n, -np.inf)
    for at in range(0, n, _ROWS_AT_ONCE):
        winner = np.arange(at, min(at + _ROWS_AT_ONCE, n))
        own = (np.arange(len(winner)), winner)
        # Log chance that the row's runner wins and the column's comes second.
        pair = log_first[winner, None] - without[winner, None] + second
        pair[own] = -np.inf
        log_second = np.logaddexp(log_second, np.logaddexp.reduce(pair, axis=0))
        left = np.tile(third, (len(winner), 1))
        left[own] = -np.inf
        rest = _log_sum_of_others(left)
        rest[own] = 0
        ways = _log_sum_of_others(pair - rest)
        ways[own] = -np.inf
        log_third = np.logaddexp(log_third, third + np.logaddexp.reduce(ways, axis=0))
    return np.exp(np.stack([log_first, log_second, log_third], axis=1))


def forecast_places(scored: DataFrame, utility: str = "utility", race: str = "race_id", discounts: Sequence[float] = DISCOUNTS) -> DataFrame:
    """``runner_id, race, p_first, p_second, p_third`` of every runner; each race needs at least three."""

    def kernel(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in whole_races(frames, race):
            ids = block[race].to_numpy()
            starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            chances = np.concatenate([place_chances(u, discounts) for u in np.split(block[utility].to_numpy(np.float64), starts[1:])])
            yield pd.DataFrame({"runner_id": block["runner_id"], race: ids, "p_first": chances[:, 0], "p_second": chances[:, 1], "p_third": chances[:, 2]})

    kind = scored.schema[race].dataType.simpleString()
    ordered = scored.select("runner_id", race, F.col(utility)).repartition(race).sortWithinPartitions(race)
    return ordered.mapInPandas(kernel, f"runner_id bigint, {race} {kind}, p_first double, p_second double, p_third double")
