"""PageRank and path searches using Pregel-style message passing, iterated until convergence.

Edges have ``source`` and ``target`` columns and are read many times, so should be materialized.
Each superstep joins them to their source's state and aggregates by target. For high-degree nodes,
incoming messages are therefore combined before the shuffle, and outgoing edges are salted. The
state is checkpointed every few supersteps to truncate its lineage.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.measures import any_of
from flightmart.operators.joins import HotKeys, find_hot_keys, lookup
from flightmart.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_single_row,
)

# Supersteps chained into one query between checkpoints. They reuse a single shuffle of the edges.
STEPS_PER_PASS = 8
# When pruning, keep the first pass short because it is the only one that reads all the edges.
STEPS_BEFORE_PRUNING = 2

# Sentinel arrival time at the origin, early enough to connect to any leg.
_MIN_TIMESTAMP = -(2**62)

# (hot source keys, state, edges) -> next state
_Step = Callable[[HotKeys, DataFrame, DataFrame], DataFrame]
# (state, edges) -> edges that are still needed
_Prune = Callable[[DataFrame, DataFrame], DataFrame]


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Return the PageRank ``score`` per ``node``. Edges need a ``weight`` and no self-loops.

    Scores sum to 1, and each is within a relative ``tolerance`` of the exact solution.

    Iterates ``score = 1 + damping * received`` and normalizes the result, which is equivalent to
    redistributing the scores of dangling nodes uniformly. The largest absolute change in a step
    bounds each score's relative error. Normalization roughly doubles that error in the worst case.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transition_prob = (F.col("weight") / F.col("total")).alias("share")
    transitions = lookup(edges, out_weights, ["source"]).select(
        "source", "target", transition_prob
    )
    transitions = materialize(_with_self_loops(transitions))

    score = 1 + damping * F.zeroifnull(F.sum(F.col("score") * F.col("share")))
    changed = F.abs(score - _previous_label("score")) > tolerance / 2.5
    # Initialize from weighted in-degree, which is close to the solution even with very large hubs.
    in_weight = F.zeroifnull(F.sum("weight")).alias("inflow")
    in_weights = (
        _with_self_loops(edges).groupBy(F.col("target").alias("node")).agg(in_weight)
    )
    relative_weight = F.try_divide("inflow", in_weights.agg(F.avg("inflow")).scalar())
    initial_score = 1 + damping / (1 - damping) * F.zeroifnull(relative_weight)
    initial_state = in_weights.select("node", initial_score.alias("score"))
    scores = _iterate_until_converged(
        initial_state,
        transitions,
        _make_superstep({"score": score}, changed, sends=F.lit(True)),
    )
    total_score = scores.agg(F.sum("score")).scalar()
    return scores.select("node", (F.col("score") / total_score).alias("score"))


def shortest_paths(edges: DataFrame, origin: str | None) -> DataFrame:
    """Find the shortest paths from ``origin`` over edges with a non-negative ``cost``.

    Returns one row per reachable ``node``, with its minimum ``total`` cost, the minimum hop count
    of any path (``fewest_links``), and the ``previous`` node on a cheapest path. Ties are broken by
    hop count, so ``previous`` leads back to the origin even if there are zero-cost cycles.
    """

    def build_path(total_cost: Column, num_hops: Column, previous: Column) -> Column:
        return F.struct(
            total_cost.alias("total"),
            num_hops.alias("length"),
            previous.alias("previous"),
        )

    empty_path = build_path(F.lit(0.0), F.lit(0), F.lit(None).cast("string"))
    extended_path = build_path(
        F.col("path.total") + F.col("cost"), F.col("path.length") + 1, F.col("source")
    )
    step = _make_relaxation_step(
        path=extended_path, fewest_links=F.col("fewest_links") + 1
    )

    edges = materialize(_with_self_loops(edges))
    initial_state = _initial_state(
        edges, origin, path=empty_path, fewest_links=F.lit(0)
    )
    final_state = _iterate_until_converged(initial_state, edges, step)
    return final_state.select("node", "path.total", "fewest_links", "path.previous")


def earliest_arrival_times(
    legs: DataFrame, origin: str | None, min_layover: int
) -> DataFrame:
    """Return the earliest ``arrival`` at each ``node`` reachable from ``origin``, except itself.

    Legs are edges with ``departs`` and ``arrives`` times. The first leg may depart at any time,
    and each subsequent leg must depart at least ``min_layover`` after the previous arrival.
    """

    def prune_legs(state: DataFrame, legs: DataFrame) -> DataFrame:
        # After the first pass, nearly all legs arrive too late to improve on the best known time.
        best_arrivals = state.select(F.col("node").alias("target"), "arrival")
        too_late = F.coalesce(F.col("arrives") >= F.col("arrival"), F.lit(False))
        return (
            lookup(legs, best_arrivals, ["target"], "left")
            .filter(~too_late)
            .drop("arrival")
        )

    can_connect = F.col("departs") >= F.col("arrival") + min_layover
    step = _make_relaxation_step(arrival=F.when(can_connect, F.col("arrives")))

    legs = _with_self_loops(legs)
    initial_state = _initial_state(legs, origin, arrival=F.lit(_MIN_TIMESTAMP))
    final_state = _iterate_until_converged(initial_state, legs, step, prune=prune_legs)
    return final_state.filter(F.col("arrival") > _MIN_TIMESTAMP).select(
        "node", "arrival"
    )


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Replace any existing self-loops with one per node, with null edge attributes.

    Each node then receives its own value like any other message. A superstep therefore reads the
    state only once, and the query plan grows linearly with the number of chained supersteps.
    """
    self_loops = _nodes(edges).select(
        F.col("node").alias("source"), F.col("node").alias("target")
    )
    return edges.filter(~_is_self_loop()).unionByName(
        self_loops, allowMissingColumns=True
    )


def _is_self_loop() -> Column:
    return F.col("source") == F.col("target")


def _previous_label(label: str) -> Column:
    """Return an aggregate that selects a node's own ``label`` from the previous superstep."""
    return F.min(F.when(_is_self_loop(), F.col(label)))


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("source", "target")).alias("node")).distinct()


def _initial_state(edges: DataFrame, origin: str | None, **labels: Column) -> DataFrame:
    return materialize_single_row(
        edges.sparkSession, node=F.lit(origin).cast("string"), changed=True, **labels
    )


def _make_superstep(
    labels: Mapping[str, Column], changed: Column, sends: Column
) -> _Step:
    """Build a superstep that aggregates new node ``labels`` over edges where ``sends`` is true."""
    agg_exprs = [
        *[label.alias(name) for name, label in labels.items()],
        changed.alias("changed"),
    ]

    def run_superstep(
        hot_keys: HotKeys, state: DataFrame, edges: DataFrame
    ) -> DataFrame:
        messages = lookup(
            edges, state.withColumnRenamed("node", "source"), ["source"], hot=hot_keys
        )
        return (
            messages.filter(sends)
            .groupBy(F.col("target").alias("node"))
            .agg(*agg_exprs)
        )

    return run_superstep


def _make_relaxation_step(**candidates: Column) -> _Step:
    """Build a superstep that keeps the minimum of each current label and its ``candidates``."""
    min_labels = {
        name: F.min(F.when(_is_self_loop(), F.col(name)).otherwise(candidate))
        for name, candidate in candidates.items()
    }
    changed = any_of(
        ~label.eqNullSafe(_previous_label(name)) for name, label in min_labels.items()
    )
    return _make_superstep(
        min_labels, changed, sends=_is_self_loop() | F.col("changed")
    )


def _iterate_until_converged(
    state: DataFrame, edges: DataFrame, step: _Step, prune: _Prune | None = None
) -> DataFrame:
    num_steps = STEPS_BEFORE_PRUNING if prune else STEPS_PER_PASS
    state_checkpointer = IterationCheckpointer(edges.sparkSession)
    edge_checkpointer = IterationCheckpointer(edges.sparkSession)
    salted_step = partial(step, find_hot_keys(edges, ["source"]))
    while True:
        state = state_checkpointer.advance(
            partial(reduce, salted_step, [edges] * num_steps, state)
        )
        num_steps = STEPS_PER_PASS
        if state.filter("changed").isEmpty():
            return state
        if prune:
            edges = edge_checkpointer.advance(partial(prune, state, edges))
