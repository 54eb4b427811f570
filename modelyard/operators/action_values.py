"""Q-learning (Watkins, 1989) from logged steps of ``state``, ``action``, ``reward`` and ``next_state``."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    inline,
    last,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    struct,
    transform,
    when,
)

from modelyard.operators.joins import LookupTable, lookup
from modelyard.operators.ordering import with_running_lists, with_row_numbers
from modelyard.runtime import materialize, materialize_columns

# Action space size and Q-learning hyperparameters.
NUM_ACTIONS = 4
LEARNING_RATE = 0.8
DISCOUNT_FACTOR = 0.95

NUM_SWEEPS = 30
MAX_MOVES = 100
# Q-values within this tolerance of the maximum are tied. Ties go to the lowest action index.
TIE_TOLERANCE = 1e-9
# Runs with more steps than this are split into blocks of this size and replayed in parallel.
STEPS_PER_TASK = 500_000
# Maps with more distinct transitions than this are swept with joins instead of in a single task's memory.
MOVES_PER_TASK = 1_000_000
# Policies with more states than this are rolled out with joins instead of within a single row.
STATES_PER_ROW = 10_000

STEP_KEY = ("run_id", "episode", "step")


def _distinct_steps(step_log: DataFrame, *extra_cols: str) -> DataFrame:
    reward = coalesce("reward", lit(0.0)).alias("reward")
    return step_log.select(
        *STEP_KEY, "state", "action", reward, "next_state", *extra_cols
    ).distinct()


def _dispatch_by_group_size(
    df: DataFrame,
    group_sizes: DataFrame,
    threshold: int,
    small_fn: Callable[[DataFrame], DataFrame],
    large_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``large_fn`` to groups whose ``count`` exceeds ``threshold``, and ``small_fn`` to the rest."""
    large_keys = group_sizes.filter(col("count") > threshold).drop("count")
    if large_keys.isEmpty():
        return small_fn(df)
    large_groups = LookupTable(large_keys, large_keys.columns)
    return small_fn(large_groups.join(df, "left_anti")).unionByName(
        large_fn(materialize(large_groups.join(df, "left_semi")))
    )


def _replay_blocks(steps: DataFrame, rate: float, discount: float) -> DataFrame:
    """Replay each ``block`` of a run's steps in order. Rows with a null episode sort first and set initial Q-values.

    Returns one row per block and state encountered, with a ``visited`` flag and the final ``q_values``.
    The Q-value is null for any action that the block did not take in that state.
    """

    def replay(rows: Iterator[tuple]) -> Iterator[tuple]:
        q_table = defaultdict(lambda: [0.0] * NUM_ACTIONS)
        actions_taken = defaultdict(set)
        for is_initial_value, state, action, reward, next_state in rows:
            q_values = q_table[state]
            if is_initial_value:
                q_values[action] = reward
                continue
            actions_taken[state].add(action)
            if 0 <= action < NUM_ACTIONS:
                q_values[action] += rate * (
                    reward + discount * max(q_table[next_state]) - q_values[action]
                )
        for state, q_values in q_table.items():
            yield state, state in actions_taken, [
                q if a in actions_taken[state] else None for a, q in enumerate(q_values)
            ]

    return with_running_lists(
        steps.withColumn("is_given", col("episode").isNull()),
        ["run_id", "block"],
        ["episode", "step"],
        ["is_given", "state", "action", "reward", "next_state"],
        replay,
        "state int, visited boolean, q_values array<double>",
    )


def _q_values_array(value_fn: Callable[[Column], Column]) -> Column:
    q_values = [
        coalesce(value_fn(col("q_values")[action]), lit(0.0))
        for action in range(NUM_ACTIONS)
    ]
    return array(*q_values).alias("q_values")


def _replay_sequentially(steps: DataFrame, rate: float, discount: float) -> DataFrame:
    results = _replay_blocks(steps.withColumn("block", lit(0)), rate, discount)
    return results.filter("visited").select(
        "run_id", "state", _q_values_array(lambda q: q)
    )


def _replay_in_parallel(steps: DataFrame, rate: float, discount: float) -> DataFrame:
    """Replay all blocks in parallel, iterating to a fixed point that exactly matches the sequential result.

    Each block starts from the Q-values that earlier blocks produced in the previous iteration. Every iteration
    finalizes at least one more block, and since each update discards most of the old value, long runs converge
    in far fewer iterations than they have blocks. Only blocks whose initial values changed are replayed.
    """
    numbered_steps = with_row_numbers(steps, ["episode", "step"], "block", ["run_id"])
    blocks = materialize_columns(
        numbered_steps.withColumn("block", floor(col("block") / STEPS_PER_TASK))
    )
    prior_window = (
        Window.partitionBy("run_id", "state")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_q_values = _q_values_array(
        lambda q: last(q, ignorenulls=True).over(prior_window)
    )
    initial_values = blocks.limit(0).select(
        "run_id", "block", "state", "next_state", "action", "reward"
    )
    results = materialize_columns(_replay_blocks(blocks, rate, discount))
    while True:
        block_starts = results.select(
            "run_id", "block", "state", col("state").alias("next_state"), prior_q_values
        )
        exploded = block_starts.select(
            "*", posexplode("q_values").alias("action", "reward")
        ).drop("q_values")
        previous_values = initial_values
        initial_values = materialize_columns(exploded.filter(col("reward") != 0))
        changed_values = initial_values.exceptAll(previous_values).union(
            previous_values.exceptAll(initial_values)
        )
        stale_blocks = LookupTable(
            changed_values.select("run_id", "block").distinct(), ["run_id", "block"]
        )
        if not stale_blocks.row_count:
            latest_q_values = _q_values_array(
                lambda q: max_by(q, when(q.isNotNull(), col("block")))
            )
            return (
                results.filter("visited")
                .groupBy("run_id", "state")
                .agg(latest_q_values)
            )
        replay_input = stale_blocks.join(
            blocks.unionByName(initial_values, allowMissingColumns=True), "left_semi"
        )
        unchanged_results = stale_blocks.join(results, "left_anti")
        results = materialize_columns(
            unchanged_results.unionByName(_replay_blocks(replay_input, rate, discount))
        )


def replay_runs(
    step_log: DataFrame, rate: float = LEARNING_RATE, discount: float = DISCOUNT_FACTOR
) -> DataFrame:
    """Replay each run's steps in order and return its final ``q_values`` and ``best_action`` per ``state``."""
    strategies = (
        partial(fn, rate=rate, discount=discount)
        for fn in (_replay_sequentially, _replay_in_parallel)
    )
    q_table = _dispatch_by_group_size(
        _distinct_steps(step_log),
        step_log.groupBy("run_id").count(),
        STEPS_PER_TASK,
        *strategies,
    )
    return q_table.withColumn("best_action", greedy_action(col("q_values")))


def greedy_action(q_values: Column) -> Column:
    """Return the action with the highest Q-value, breaking ties by lowest index."""
    is_best = transform(q_values, lambda q: q >= array_max(q_values) - TIE_TOLERANCE)
    return (array_position(is_best, True) - 1).cast("int")


def _rollout_state(outcome: Column, moves: Column, state: Column) -> Column:
    return struct(
        outcome.alias("outcome"), moves.alias("n_moves"), state.alias("final_state")
    )


def _concat_rollouts(prefix: Column, suffix: Column) -> Column:
    """Extend the ``prefix`` rollout, unless it has ended, with the ``suffix`` that starts from its final state."""
    return (
        when(prefix["outcome"] != "timeout", prefix)
        .when(
            suffix.isNull(),
            _rollout_state(lit("unknown"), prefix["n_moves"], prefix["final_state"]),
        )
        .otherwise(
            _rollout_state(
                suffix["outcome"],
                prefix["n_moves"] + suffix["n_moves"],
                suffix["final_state"],
            )
        )
    )


def _initial_rollout_state() -> Column:
    return _rollout_state(lit("timeout"), lit(0), lit(0))


def _rollout_in_memory(moves: DataFrame, max_moves: int) -> DataFrame:
    runs = moves.groupBy("run_id").agg(
        map_from_entries(collect_list(struct("state", "walk"))).alias("moves")
    )
    iterations = array_repeat(lit(0), max_moves)
    rollout = aggregate(
        iterations,
        _initial_rollout_state(),
        lambda acc, _: _concat_rollouts(acc, col("moves")[acc["final_state"]]),
    )
    return runs.select("run_id", inline(array(rollout)))


def _rollout_by_joins(moves: DataFrame, max_moves: int) -> DataFrame:
    """Roll out by binary lifting: repeatedly double each state's rollout and chain those that sum to ``max_moves``."""

    def extend_rollouts(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
        keyed_prefixes = prefixes.dropna(subset="walk").withColumn(
            "at", col("walk.final_state")
        )
        joined = lookup(
            keyed_prefixes,
            suffixes.toDF("run_id", "at", "further"),
            ["run_id", "at"],
            "left",
        )
        extended = _concat_rollouts(col("walk"), col("further"))
        return materialize_columns(
            joined.select("run_id", "state", extended.alias("walk"))
        )

    rollouts = (
        moves.select("run_id")
        .distinct()
        .withColumns({"state": lit(0), "walk": _initial_rollout_state()})
    )
    for bit in range(max_moves.bit_length()):
        moves = extend_rollouts(moves, moves) if bit else moves
        rollouts = (
            extend_rollouts(rollouts, moves) if max_moves >> bit & 1 else rollouts
        )
    return rollouts.select("run_id", "walk.*")


def evaluate_policies(
    policy: DataFrame, step_log: DataFrame, max_moves: int = MAX_MOVES
) -> DataFrame:
    """Roll out each run's ``best_action`` from state 0, using its latest logged transition per state and action.

    The ``outcome`` is 'won' or 'lost' at a terminal step, 'unknown' if no matching transition was logged, and
    'timeout' after ``max_moves``. Policies up to ``STATES_PER_ROW`` states run in one row; larger ones use joins.
    """
    outcome = (
        when(~col("is_terminal"), "timeout")
        .when(col("reward") == 1, "won")
        .otherwise("lost")
    )
    move = _rollout_state(outcome, lit(1), col("next_state")).alias("move")
    latest_moves = step_log.groupBy(
        "run_id", "state", col("action").alias("best_action")
    ).agg(F.max(struct("episode", "step", move))["move"].alias("walk"))
    policy_moves = policy.join(latest_moves, ["run_id", "state", "best_action"], "left")
    moves = materialize(policy_moves.select("run_id", "state", "walk"))
    strategies = (
        partial(fn, max_moves=max_moves)
        for fn in (_rollout_in_memory, _rollout_by_joins)
    )
    return _dispatch_by_group_size(
        moves, moves.groupBy("run_id").count(), STATES_PER_ROW, *strategies
    )


def _sweep_in_memory(
    moves: DataFrame, sweeps: int, rate: float, discount: float
) -> DataFrame:
    def run_sweeps(table: pa.Table) -> pa.Table:
        columns = {name: table[name].to_numpy() for name in table.column_names}
        states, (state_idx, next_state_idx) = np.unique(
            [columns["state"], columns["next_state"]], return_inverse=True
        )
        pairs, first_idx, pair_idx = np.unique(
            [state_idx, columns["action"]],
            axis=1,
            return_index=True,
            return_inverse=True,
        )
        step_counts = np.bincount(pair_idx, columns["steps"])
        is_valid_action = (pairs[1] >= 0) & (pairs[1] < NUM_ACTIONS)
        q_values = np.zeros(len(step_counts))
        q_table = np.zeros((len(states), NUM_ACTIONS))
        for _ in range(sweeps):
            q_table[*pairs[:, is_valid_action]] = q_values[is_valid_action]
            returns = (
                columns["rewards"]
                + discount * columns["steps"] * q_table.max(axis=1)[next_state_idx]
            )
            q_values += rate * (np.bincount(pair_idx, returns) / step_counts - q_values)
        keys = table.select(["map_id", "state", "action"]).take(first_idx)
        return keys.append_column(
            "n_steps", [step_counts.astype(np.int64)]
        ).append_column("q", [q_values])

    return moves.groupBy("map_id").applyInArrow(
        run_sweeps, "map_id bigint, state int, action int, n_steps bigint, q double"
    )


def _sweep_by_joins(
    moves: DataFrame, sweeps: int, rate: float, discount: float
) -> DataFrame:
    keys = ["map_id", "state", "action"]
    q_table = moves.groupBy(*keys).agg(
        F.sum("steps").alias("n_steps"), lit(0.0).alias("q")
    )
    max_q = greatest(F.max("q"), when(count("*") < NUM_ACTIONS, 0.0)).alias("best")
    returns = col("rewards") + discount * col("steps") * coalesce("best", lit(0.0))
    for _ in range(sweeps):
        valid_actions = q_table.filter(col("action").between(0, NUM_ACTIONS - 1))
        state_values = valid_actions.groupBy(
            "map_id", col("state").alias("next_state")
        ).agg(max_q)
        joined = lookup(moves, state_values, ["map_id", "next_state"], "left")
        targets = joined.groupBy(*keys).agg(
            (F.sum(returns) / F.sum("steps")).alias("target")
        )
        updated_q = col("q") + rate * (col("target") - col("q"))
        # Writing the table gives accurate size statistics. A checkpoint would compound the joins' size estimates.
        q_table = materialize_columns(
            q_table.join(targets, keys).select(*keys, "n_steps", updated_q.alias("q"))
        )
    return q_table


def compute_pooled_q_values(
    step_log: DataFrame,
    sweeps: int = NUM_SWEEPS,
    rate: float = LEARNING_RATE,
    discount: float = DISCOUNT_FACTOR,
) -> DataFrame:
    """Return ``n_steps`` over all runs and ``q`` after synchronous sweeps, per ``map_id``, ``state`` and ``action``.

    The log is scanned once and aggregated to distinct transitions, whose count depends on map size rather than
    log size. Maps with up to ``MOVES_PER_TASK`` transitions are swept in memory; larger ones use joins.
    """
    moves = materialize(
        _distinct_steps(step_log, "map_id")
        .groupBy("map_id", "state", "action", "next_state")
        .agg(count("*").alias("steps"), F.sum("reward").alias("rewards"))
    )
    hyperparams = {"sweeps": sweeps, "rate": rate, "discount": discount}
    strategies = (
        partial(fn, **hyperparams) for fn in (_sweep_in_memory, _sweep_by_joins)
    )
    return _dispatch_by_group_size(
        moves, moves.groupBy("map_id").count(), MOVES_PER_TASK, *strategies
    )


def compute_win_rates(episodes: DataFrame, group_col: str, count_col: str) -> DataFrame:
    """Return each group's episode count, ``n_wins`` and ``win_rate``, given each episode's final ``reward`` row."""
    num_wins = count_if(col("reward") == 1)
    return episodes.groupBy(group_col).agg(
        count("*").alias(count_col),
        num_wins.alias("n_wins"),
        (num_wins / count("*")).alias("win_rate"),
    )
