"""Funnel flags and conditional aggregates.

A funnel step is a predicate over one event.  A session (or any group) has
reached the step when at least one of its events satisfies it, whatever the
event order.  All steps of a funnel are evaluated in one ``agg`` so the
events are shuffled once and partially aggregated map-side.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def step_flag(pred: Column) -> Column:
    """1 when any row of the group satisfies ``pred``, else 0 (NULL counts as false)."""
    return F.max(F.when(pred, F.lit(1)).otherwise(F.lit(0)))


def step_flags(steps: Mapping[str, Column]) -> list[Column]:
    """One 0/1 aggregate column per named step predicate."""
    return [step_flag(pred).alias(name) for name, pred in steps.items()]


def flag(pred: Column) -> Column:
    """Row-level 0/1 of a predicate (NULL counts as false)."""
    return F.when(pred, F.lit(1)).otherwise(F.lit(0))


def sums(names: Iterable[str], rename: Mapping[str, str] | None = None) -> list[Column]:
    """``sum`` of each column as ``bigint``; ``rename`` maps output name to input column."""
    out = [F.sum(F.col(n)).cast("bigint").alias(n) for n in names]
    for alias, source in (rename or {}).items():
        out.append(F.sum(F.col(source)).cast("bigint").alias(alias))
    return out


def count_where(pred: Column) -> Column:
    """Number of rows of the group that satisfy ``pred``."""
    return F.sum(flag(pred)).cast("bigint")


def funnel_stage(stages: list[tuple[str, Column]], default: str) -> Column:
    """Name of the furthest stage reached: the first ``(label, reached)`` that holds."""
    expr = None
    for label, reached in stages:
        expr = F.when(reached, F.lit(label)) if expr is None else expr.when(reached, F.lit(label))
    return expr.otherwise(F.lit(default))


def dropoff_reason(success: Column, transition: Column, error: Column, state: Column) -> Column:
    """Most specific reason a session ended.

    ``'Success'`` when it succeeded; otherwise ``transition - error`` when both
    are known, the error alone, the transition alone, else the state.
    """
    known_t = transition != F.lit("#")
    known_e = error != F.lit("#")
    return (
        F.when(success, F.lit("Success"))
        .when(known_t & known_e, F.concat(transition, F.lit(" - "), error))
        .when(known_e, error)
        .when(known_t, transition)
        .otherwise(state)
    )
