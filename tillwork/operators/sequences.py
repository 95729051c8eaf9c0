"""Determine which steps in a sequence succeed when each depends on the state left by earlier steps.

Each step has requirements on the state of one or more resources (the ``thing`` column). Most steps either share
no resource with another step or require an unreachable state, and two aggregations resolve those. The remaining,
contended steps form groups with disjoint resources. Groups that fit in one task are replayed in parallel in a
single pass, regardless of how many there are.

Larger groups are resolved speculatively: predicted outcomes for all steps can be validated in parallel, and only
the correct outcomes pass. Initially, every step is predicted to succeed. After each validation, the steps before
the first misprediction are finalized and removed, and the remaining predictions are refined in one of two ways:

* Consecutive ranges of steps are replayed in parallel, each from its predicted starting state. Range boundaries
  are fixed and each pass makes one more range correct, so the number of passes is at most the number of ranges.
* A step that depends on its predecessor derives its outcome from it by pointer doubling. This resolves a whole
  dependency chain at once, regardless of how many ranges it spans.
"""

from itertools import count, groupby
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.operators.chains import aggregate_ancestors
from tillwork.operators.components import connected_components
from tillwork.operators.joins import isolated_lookup, lookup, union_all
from tillwork.operators.ordering import OrderedScan, max_aggregate
from tillwork.operators.tasks import pickle_by_value
from tillwork.sources.scratch import materialize

# Number of contended requirements per range. Bounds task memory; larger ranges need fewer passes.
RANGE_SIZE_SETTING = "spark.tillwork.rangeSize"

_BY_RESOURCE = OrderedScan(["step"], within=["thing"])


class StepResolution(NamedTuple):
    """The requirement rows of the steps that ``succeeded``, and the number of ``passes`` needed to resolve them."""

    succeeded: DataFrame
    passes: int


def resolve_steps(needs: DataFrame) -> StepResolution:
    """Evaluate steps in numeric order. ``needs`` has one requirement per ``step`` and resource (``thing``).

    States are small integers, and each resource starts in its ``initial`` state. A step succeeds if the state of
    each of its resources is set in the ``accepts`` bitmask; each resource then transitions to its ``leaves`` state.
    The result adds ``provider``: the previous successful step on the same resource, if any.
    """
    columns = [*needs.columns, "provider"]
    pruned = _prune_steps(needs)
    succeeded_dfs = [pruned.filter("alone").select(*columns)]
    contended = pruned.filter("NOT alone")
    total_rows = contended.count()
    range_size = int(needs.sparkSession.conf.get(RANGE_SIZE_SETTING, "250000"))
    large_group_sizes, passes = {}, 0
    if total_rows > range_size:
        contended = _with_group_id(contended)
        # This collect is bounded: it returns fewer rows than there are ranges.
        large_group_sizes = dict(
            contended.groupBy("group_id")
            .count()
            .filter(F.col("count") > range_size)
            .collect()
        )
    is_large = F.col("group_id").isin(list(large_group_sizes))
    large_group_rows = sum(large_group_sizes.values())
    if large_group_rows:
        succeeded_df, passes = _resolve_speculatively(
            contended.filter(is_large).select(*columns),
            ceil(large_group_rows / range_size),
        )
        succeeded_dfs.append(succeeded_df)
    if large_group_rows < total_rows:
        bucket = F.pmod(
            F.xxhash64("group_id"),
            F.lit(ceil((total_rows - large_group_rows) / range_size)),
        )
        buckets = (
            contended.filter(~is_large)
            .select(*needs.columns, bucket.alias("lot"))
            .groupBy("lot")
        )
        succeeded_dfs.append(
            buckets.applyInArrow(
                pickle_by_value(_replay_groups), succeeded_dfs[0].schema
            )
        )
        passes = max(passes, 1)
    return StepResolution(union_all(succeeded_dfs), passes)


def _with_group_id(contended: DataFrame) -> DataFrame:
    """Assign one ``group_id`` to steps connected by shared resources. Only multi-resource steps create edges."""
    roots = connected_components(
        contended.select(F.xxhash64("thing"), "group_id")
    ).toDF("group_id", "root")
    with_roots = lookup(contended, roots, "group_id", "left")
    return materialize(
        with_roots.withColumn("group_id", F.coalesce("root", "group_id")).drop("root")
    )


def _replay_groups(needs: pa.Table) -> pa.Table:
    """Replay complete groups and return the requirements of successful steps, with their ``provider``."""
    needs = needs.drop_columns("lot").sort_by("step")
    steps, initial_states, accept_masks, next_states = (
        needs[name].to_numpy().tolist()
        for name in ("step", "initial", "accepts", "leaves")
    )
    resources = (
        needs["thing"].combine_chunks().dictionary_encode().indices.to_numpy().tolist()
    )
    states = dict(zip(resources, initial_states))
    last_step = {}
    providers = {}
    for step, index_group in groupby(range(len(steps)), steps.__getitem__):
        row_indices = list(index_group)
        if all(accept_masks[i] >> states[resources[i]] & 1 for i in row_indices):
            for i in row_indices:
                providers[i] = last_step.get(resources[i])
                states[resources[i]], last_step[resources[i]] = next_states[i], step
    succeeded = needs.take(pa.array(list(providers), pa.int64()))
    return succeeded.append_column(
        "provider", pa.array(list(providers.values()), pa.int64())
    )


def _resolve_speculatively(contended: DataFrame, num_ranges: int) -> StepResolution:
    columns, succeeded_dfs = contended.columns, []
    partitioned = contended.repartitionByRange(num_ranges, "step", "thing").withColumn(
        "range", F.spark_partition_id()
    )
    predicted = _BY_RESOURCE.slice(partitioned).withColumns(
        {"guess": F.lit(True), "found": F.col("initial")}
    )
    for iteration in count():
        checked = _evaluate_guess(predicted)
        first_mismatch = (
            _count_unmet_requirements(checked)
            .filter("guess != (unmet = 0)")
            .agg(F.min("step"))
            .first()[0]
        )
        is_unresolved = (F.col("step") >= F.lit(first_mismatch)).eqNullSafe(True)
        succeeded_dfs.append(
            checked.filter(~is_unresolved & F.col("guess")).select(*columns)
        )
        if first_mismatch is None:
            return StepResolution(union_all(succeeded_dfs), (iteration + 1) // 2)
        unresolved = checked.filter(is_unresolved)
        predictions = (
            _refine_along_chains if iteration % 2 else _refine_within_ranges
        )(unresolved, _count_unmet_requirements(unresolved))
        finalized_provider = F.when(
            F.col("provider") < first_mismatch, F.col("provider")
        )
        predicted = lookup(
            unresolved.withColumn("provider", finalized_provider).drop("guess"),
            materialize(predictions),
            "step",
        )


def _is_requirement_met(state_col: str) -> Column:
    return F.getbit("accepts", state_col) == 1


def _prune_steps(needs: DataFrame) -> DataFrame:
    """Drop steps that cannot succeed, and flag as ``alone`` those that succeed independently of other steps.

    A resource keeps its initial state at least until the first step that accepts it, so its earlier steps all fail.
    ``group_id`` is initialized to the hash of one of the step's resources. A hash collision only merges two groups.
    """
    step = F.col("step")
    resource_bounds = needs.groupBy("thing").agg(
        F.min(F.when(_is_requirement_met("initial"), step)).alias("opener"),
        F.max(step).alias("last"),
    )
    step_flags = (
        isolated_lookup(needs.select("step", "thing"), resource_bounds, "thing")
        .groupBy("step")
        .agg(
            F.expr("every((step >= opener) <=> true) AS possible"),
            F.expr("every(opener = last) AS alone"),
            F.expr("min(xxhash64(thing)) AS group_id"),
        )
    )
    candidates = isolated_lookup(
        needs, step_flags.filter("possible").drop("possible"), "step"
    )
    return materialize(candidates.withColumn("provider", F.lit(None).cast("bigint")))


def _evaluate_guess(predicted: DataFrame) -> DataFrame:
    """Compute each requirement's observed state (``found``) and ``provider`` under the predicted outcomes.

    A provider already set on an input row refers to a finalized step, and is propagated if the row's own step fails.
    """
    finalized_write = F.when(
        F.isnotnull("provider"),
        F.expr("named_struct('step', provider, 'leaves', found)"),
    )
    last_write_agg = max_aggregate(
        F.when(F.col("guess"), F.struct("step", "leaves")).otherwise(finalized_write)
    )
    latest_write = F.greatest("last", finalized_write)
    observed_cols = {
        "provider": latest_write["step"],
        "found": F.coalesce(latest_write["leaves"], "initial"),
    }
    return materialize(
        _BY_RESOURCE.before(predicted, last=last_write_agg)
        .withColumns(observed_cols)
        .drop("last")
    )


def _count_unmet_requirements(checked: DataFrame) -> DataFrame:
    return checked.groupBy("step", "guess").agg(
        F.count_if(~_is_requirement_met("found")).alias("unmet")
    )


def _refine_within_ranges(checked: DataFrame, verdicts: DataFrame) -> DataFrame:
    with_unmet_counts = lookup(checked, verdicts.drop("guess"), "step")
    ranges = with_unmet_counts.select(
        "range", "step", "thing", "accepts", "leaves", "found", "unmet"
    ).groupBy("range")
    replayed = ranges.applyInArrow(
        pickle_by_value(_replay_range), "step bigint, guess boolean"
    )
    return replayed.groupBy("step").agg(F.bool_and("guess").alias("guess"))


def _replay_range(needs: pa.Table) -> pa.Table:
    """Check each step's requirements within this range. Only steps that share a resource are replayed sequentially."""
    needs = needs.sort_by("step")
    steps, accept_masks, next_states, observed_states, unmet_counts = (
        needs[name].to_numpy()
        for name in ("step", "accepts", "leaves", "found", "unmet")
    )
    resources = needs["thing"].combine_chunks().dictionary_encode().indices.to_numpy()
    unique_steps, starts = np.unique(steps, return_index=True)
    unmet_in_range = np.add.reduceat(~accept_masks >> observed_states & 1, starts)
    met_in_range = unmet_in_range == 0
    met_outside_range = unmet_in_range == unmet_counts[starts]
    is_contended = np.logical_or.reduceat(np.bincount(resources)[resources] > 1, starts)

    states = observed_states[np.unique(resources, return_index=True)[1]].tolist()
    resources, accept_masks, next_states, offsets = (
        resources.tolist(),
        accept_masks.tolist(),
        next_states.tolist(),
        [*starts.tolist(), len(steps)],
    )
    for step_index in np.flatnonzero(is_contended).tolist():
        row_indices = range(offsets[step_index], offsets[step_index + 1])
        met_in_range[step_index] = all(
            accept_masks[i] >> states[resources[i]] & 1 for i in row_indices
        )
        if met_in_range[step_index] and met_outside_range[step_index]:
            for i in row_indices:
                states[resources[i]] = next_states[i]
    return pa.table({"step": unique_steps, "guess": met_in_range})


def _refine_along_chains(checked: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Predict each step from the latest step whose outcome decides one of its requirements, holding the rest fixed."""
    with_previous = _BY_RESOURCE.before(
        checked, before=max_aggregate(F.struct("step", "leaves", "found"))
    )
    dependencies = with_previous.groupBy(
        "step", F.col("before.step").alias("parent")
    ).agg(
        F.bool_and(_is_requirement_met("before.leaves")).alias("if_success"),
        F.bool_and(_is_requirement_met("before.found")).alias("if_failure"),
        F.count_if(~_is_requirement_met("found")).alias("unmet"),
    )
    latest_dependencies = (
        dependencies.filter("if_success != if_failure")
        .groupBy("step")
        .agg(F.max(F.struct(*dependencies.columns)).alias("tie"))
    )
    others_met = F.col("unmet") == F.coalesce("tie.unmet", F.lit(0))
    cases = ("if_success", "if_failure")
    outcome_cols = (
        (others_met & F.coalesce(f"tie.{case}", F.lit(True))).alias(case)
        for case in cases
    )
    edges = verdicts.join(latest_dependencies, "step", "left").select(
        F.col("step").alias("node"),
        F.when(others_met, F.col("tie.parent")).alias("parent"),
        F.struct(*outcome_cols).alias("value"),
    )

    def compose_outcomes(node: Column, ancestor: Column) -> Column:
        return F.struct(
            *(
                F.when(ancestor[case], node.if_success)
                .otherwise(node.if_failure)
                .alias(case)
                for case in cases
            )
        )

    return aggregate_ancestors(edges, compose_outcomes).selectExpr(
        "node AS step", "value.if_success AS guess"
    )
