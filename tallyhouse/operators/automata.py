"""Run a finite automaton over sequences of any length using a parallel prefix scan.

Each *step* has a transition table, ``exits``, that maps entry states to exit states. Consecutive transitions compose
into a single transition. The scan composes steps in groups, recursively finds each group's entry state, and then
applies the transitions within each group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    transform,
)


def with_entry_states(
    steps: DataFrame, key: str, max_steps: int, fan_in: int = 256
) -> DataFrame:
    """Add the entry ``state`` of each ``step``, starting from state 0 for each ``key``.

    Step numbers must be in ``[0, max_steps)``. No task needs more than ``fan_in`` steps at a time.
    """
    grouped = steps.withColumn("_group", expr(f"step DIV {fan_in}"))
    if max_steps > fan_in:
        sorted_transitions = sort_array(collect_list(struct("step", "exits")))["exits"]
        groups = grouped.groupBy(key, col("_group").alias("step")).agg(
            sorted_transitions.alias("members")
        )
        exit_states = transform(
            col("members")[0],
            lambda _, state: _apply_transitions(col("members"), state),
        )
        composed = groups.select(key, "step", exit_states.alias("exits"))
        group_states = with_entry_states(composed, key, -(-max_steps // fan_in), fan_in)
        grouped = grouped.join(
            group_states.select(key, col("step").alias("_group"), "state"),
            [key, "_group"],
        )
    else:
        grouped = grouped.withColumn("state", lit(0))
    preceding_window = (
        Window.partitionBy(key, "_group")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prefixes = grouped.withColumn(
        "_earlier", collect_list("exits").over(preceding_window)
    )
    return with_prefixes.select(
        *steps.columns, _apply_transitions(col("_earlier"), col("state")).alias("state")
    )


def _apply_transitions(transitions: Column, initial_state: Column) -> Column:
    return aggregate(
        transitions, initial_state, lambda state, transition: transition[state]
    )
