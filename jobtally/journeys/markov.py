"""Markov chain attribution based on each publisher's removal effect.

Visitors' click paths define a Markov chain over publishers, with success and failure as absorbing
states. Given the fundamental matrix ``N`` of expected visits between states, the probability of
reaching publisher ``k`` is ``N[start, k] / N[k, k]``, and the probability of converting from there
is ``N[k, success]``. Their product is the conversion probability lost by removing ``k``. ``N`` is
never materialized: each publisher's column takes one sparse solve over the observed transitions,
and the publishers are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from jobtally.functions.numbers import or_zero, sum_columns
from jobtally.journeys.funnel import JOURNEY_ORDER
from jobtally.operators.events import (
    CLICK,
    CONVERSION,
    has_visitor,
    is_event_type,
    valid_events,
)
from jobtally.operators.skew import get_shuffle_partitions
from jobtally.operators.timeline import Timeline, along_timelines
from jobtally.sources.datasets import read_table
from jobtally.sources.scratch import materialize, materialize_with_metrics

# Reserved states. All other states are publisher IDs cast to strings.
START = "start"
SUCCESS = "success"
FAILURE = "failure"

_STATES_PER_TASK = 16
_INITIAL_KRYLOV_SIZE = 64
_TOLERANCE = 1e-14


def removal_effects(tracking: DataFrame) -> DataFrame:
    """Compute the path count, removal effect and attributed conversions for each publisher."""
    events_df = (
        valid_events(tracking)
        .filter(has_visitor() & is_event_type(CLICK, CONVERSION))
        .select("uid", *JOURNEY_ORDER, or_zero("publisher_id"))
    )
    is_path_count = col("source").isNull()
    counts_df, metrics = materialize_with_metrics(
        along_timelines(events_df, ["uid"], JOURNEY_ORDER, _count_transitions)
        .groupBy("source", "target")
        .agg(*sum_columns("tally")),
        publishers=count_if(is_path_count),
        successes=or_zero(F.sum(when(col("target") == SUCCESS, col("tally")))),
    )
    transitions_df = _build_transition_matrix(counts_df.filter(~is_path_count))
    success_df = materialize(
        _compute_success_probabilities(transitions_df, metrics["publishers"])
    )
    publishers_df = counts_df.filter(is_path_count).join(success_df, "target", "left")
    baseline_prob = (
        success_df.filter(col("target") == START).agg(F.max("success")).scalar()
    )
    publisher_prob_sum = (
        success_df.filter(~col("target").isin(START, SUCCESS))
        .agg(F.sum("success"))
        .scalar()
    )
    credit = metrics["successes"] * try_divide("success", publisher_prob_sum)
    return publishers_df.select(
        col("target").cast("bigint").alias("publisher_id"),
        col("tally").alias("paths"),
        or_zero(try_divide("success", baseline_prob)).alias("removal_effect"),
        or_zero(credit).alias("credited_conversions"),
    )


def _count_transitions(line: Timeline) -> DataFrame:
    """Count transitions per visitor, plus a count of 1 with null ``source`` per publisher visited.

    A path is the visitor's clicks up to the first conversion.
    """
    line = line.previous("converted", when(is_event_type(CONVERSION), True))
    line = line.previous("before", col("publisher_id")).following(
        "next", col("custom_track")
    )
    state = col("publisher_id").cast("string")
    prev_state = coalesce(col("before").cast("string"), lit(START))
    end_state = when(col("next") == CONVERSION, SUCCESS).when(
        col("next").isNull(), FAILURE
    )
    transitions = [
        struct(source.alias("source"), target.alias("target"))
        for source, target in (
            (prev_state, state),
            (state, end_state),
            (lit(None), state),
        )
    ]
    return (
        line.rows.filter(is_event_type(CLICK) & col("converted").isNull())
        .select("uid", inline(array(*transitions)))
        .filter(col("target").isNotNull())
        .groupBy("uid", "source", "target")
        .agg(greatest(count("source"), lit(1)).alias("tally"))
    )


def _build_transition_matrix(counts_df: DataFrame) -> DataFrame:
    """Build the transition matrix as ``(source, target, value)`` rows, omitting the failure state."""
    outgoing_df = counts_df.groupBy("source").agg(F.sum("tally").alias("leaving"))
    return (
        counts_df.filter(col("target") != FAILURE)
        .join(outgoing_df, "source")
        .select("source", "target", (col("tally") / col("leaving")).alias("value"))
    )


def _compute_success_probabilities(
    transitions_df: DataFrame, num_publishers: int
) -> DataFrame:
    """Compute the probability that a path visits each state (``target``) and then converts."""
    num_tasks = min(
        1 + num_publishers // _STATES_PER_TASK,
        get_shuffle_partitions(transitions_df.sparkSession),
    )

    # Nested functions are pickled by value, so executors do not need this package installed.
    def compute_gmres_correction(
        matvec: Callable, residual: np.ndarray, krylov_size: int
    ) -> np.ndarray:
        """Run one GMRES cycle, minimizing the residual over up to ``krylov_size`` basis vectors."""
        basis = np.array([residual / np.linalg.norm(residual)])
        products = []
        while True:
            products.append(vector := matvec(basis[-1]))
            for _ in range(2):
                vector = vector - basis.T @ (basis @ vector)
            if len(basis) == krylov_size or np.linalg.norm(vector) < _TOLERANCE:
                return basis.T @ np.linalg.lstsq(np.transpose(products), residual)[0]
            basis = np.vstack([basis, vector / np.linalg.norm(vector)])

    def solve_task_states(transitions: pa.Table) -> pa.Table:
        labels = np.r_[
            [START, SUCCESS],
            transitions["source"].to_numpy(),
            transitions["target"].to_numpy(),
        ]
        states, indices = np.unique(labels, return_inverse=True)
        (start, success), (source, target) = indices[:2], indices[2:].reshape(2, -1)
        transition_probs = transitions["value"].to_numpy()
        num_states = len(states)

        def matvec(vector: np.ndarray) -> np.ndarray:
            return vector - np.bincount(
                source, transition_probs * vector[target], num_states
            )

        def solve_visits(state: int) -> np.ndarray:
            # Fixed-point iteration would need as many steps as the longest bot click path.
            rhs = (np.arange(num_states) == state) * 1.0
            visits = np.zeros(num_states)
            for restart in range(num_states.bit_length() + 2):
                residual = rhs - matvec(visits)
                if np.abs(residual).max() <= _TOLERANCE * visits.max():
                    break
                krylov_size = min(num_states, _INITIAL_KRYLOV_SIZE << restart)
                visits += compute_gmres_correction(matvec, residual, krylov_size)
            return visits

        task_states = range(transitions["task"][0].as_py(), num_states, num_tasks)
        success_probs = solve_visits(success)
        hit_probs = [
            visits[start] / visits[state]
            for state, visits in zip(task_states, map(solve_visits, task_states))
        ]
        return pa.table(
            {
                "target": states[task_states],
                "success": np.clip(hit_probs * success_probs[task_states], 0, 1),
            }
        )

    replicated_df = transitions_df.withColumn(
        "task", explode(sequence(lit(0), lit(num_tasks - 1)))
    )
    task_groups = replicated_df.repartition(num_tasks, "task").groupBy("task")
    return task_groups.applyInArrow(solve_task_states, "target string, success double")


def markov_publisher_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute applications to publishers by their removal effect on visitors' click paths."""
    return removal_effects(read_table(spark, data_dir, "tracking"))
