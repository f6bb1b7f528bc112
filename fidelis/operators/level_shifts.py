"""Splitting a series of scores into stretches of steady level.

The division with the least squared distance to the mean of each stretch is
found exactly, with a fee for every cut that follows from the noise between
neighbours. A series is read once, in order. Only beginnings that can still be
part of the best division are remembered, so memory does not grow with its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fidelis.functions.joins import small
from fidelis.operators.monitoring import previous_in_order
from fidelis.session import materialize

SHORTEST = 5
STRETCHES = "source_id bigint, stretch int, first_score_id bigint, started_at timestamp, scores bigint, mean_score double, shift double"


class Series:
    """The best divisions of one series so far; ``add`` takes its scores in order.

    A division is a linked list of its stretches' beginnings, the last one first:
    (earlier beginnings, scores before it, their sum, id and time of its first score).
    """

    def __init__(self, scores: int, noise: float, centre: float):
        self.fee, self.centre = 2 * log(scores) * noise, centre
        self.seen, self.total, self.squares = 0, 0.0, 0.0
        self.last, self.equal = None, 0
        self.best = None
        # Of each remembered beginning: scores before it, their sum and squares, cost and cuts up to it, when to forget it.
        self.open = np.empty((6, 0))
        self.lists: list[tuple] = []
        self.young: list[tuple] = []

    def add(self, score: float, score_id: int, time: object) -> None:
        cost, cuts, earlier = self.best or (-self.fee, -1, None)
        if self.seen == 0 or self.seen >= SHORTEST:
            self.young.append(((self.seen, self.total, self.squares, cost, cuts, np.inf), (earlier, self.seen, self.total, score_id, time)))
        self.equal = self.equal + 1 if score == self.last else 1
        self.last = score
        self.seen += 1
        self.total += score - self.centre
        self.squares += (score - self.centre) ** 2
        if self.seen >= SHORTEST:
            self._divide()

    def _divide(self) -> None:
        """Find the best division of all scores seen, by the beginning of its last stretch."""
        if self.young and self.young[0][0][0] <= self.seen - SHORTEST:
            numbers, beginning = self.young.pop(0)
            # A cut deep inside a run of equal scores is never better than one near the run's ends.
            if self.equal < 2 * SHORTEST:
                self.open = np.column_stack([self.open, numbers])
                self.lists.append(beginning)
        if (self.open[5] <= self.seen).any():
            keep = self.open[5] > self.seen
            self.open = self.open[:, keep]
            self.lists = [x for x, kept in zip(self.lists, keep) if kept]
        before, total, squares, cost, cuts, _ = self.open
        reached = cost + (self.squares - squares) - (self.total - total) ** 2 / (self.seen - before)
        same = 1e-9 + 1e-13 * self.squares  # rounding errors make no difference
        ties = np.flatnonzero(reached <= reached.min() + same)
        pick = ties[0] if len(ties) == 1 else min(ties, key=lambda i: (cuts[i], _cuts(self.lists[i])))
        self.best = (reached[pick] + self.fee, int(cuts[pick]) + 1, self.lists[pick])
        # Cutting here instead is at least as good from the time that the next stretch is long enough.
        worse = reached > self.best[0] + same
        self.open[5, worse] = np.minimum(self.open[5, worse], self.seen + SHORTEST)

    def stretches(self) -> list[tuple]:
        """First score's id and time, number of scores and mean of each stretch."""
        beginning = self.best[2] if self.best else self.young[0][1]
        end, total, found = self.seen, self.total, []
        while beginning:
            earlier, before, total_before, score_id, time = beginning
            found.append((score_id, time, end - before, (total - total_before) / (end - before) + self.centre))
            beginning, end, total = earlier, before, total_before
        return found[::-1]


def _cuts(beginning: tuple | None) -> list[int]:
    found = []
    while beginning:
        found.append(beginning[1])
        beginning = beginning[0]
    return found[::-1]


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches of every source; its rows follow one another in order of time, over any number of batches."""
    source, series = None, None

    def rows() -> pd.DataFrame:
        found = series.stretches()
        table = pd.DataFrame(found, columns=["first_score_id", "started_at", "scores", "mean_score"])
        table.insert(0, "source_id", source)
        table.insert(1, "stretch", range(1, len(found) + 1))
        return table.assign(shift=table.mean_score.diff())

    for batch in batches:
        for row in batch.itertuples(index=False):
            if series is None or row.source_id != source:
                if series:
                    yield rows()
                source, series = row.source_id, Series(row.n, row.noise, row.centre)
            series.add(row.overall_score, row.score_id, row.calculated_at)
    if series:
        yield rows()


def steady_stretches(history: DataFrame) -> DataFrame:
    """Stretches of steady ``overall_score`` per source, each with its mean and the shift from the one before.

    A stretch has five scores or more, unless the whole history is shorter.
    The scores of one source pass through one task, as a stream.
    """
    scores = history.select("source_id", "calculated_at", "score_id", "overall_score")
    steps = previous_in_order(scores, ["source_id"], "calculated_at", "score_id", ["overall_score"])
    step = F.col("overall_score") - F.col("prev_overall_score")
    sources = steps.groupBy(F.col("source_id").alias("_source")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.avg(step * step) / 2, F.lit(0.0)).alias("noise"), F.avg("overall_score").alias("centre")
    )
    tasks = 2 * history.sparkSession.sparkContext.defaultParallelism
    ordered = (
        scores.join(small(materialize(sources)), F.col("source_id") == F.col("_source")).drop("_source")
        .repartition(tasks, "source_id").sortWithinPartitions("source_id", "calculated_at", "score_id")
    )
    return ordered.mapInPandas(_split, STRETCHES).withColumn("shift", F.nanvl("shift", F.lit(None).cast("double")))
