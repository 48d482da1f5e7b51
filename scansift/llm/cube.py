"""Balanced sampling by the cube method (Deville and Tillé, 2004).

Every unit has an inclusion probability. The *flight phase* updates the probabilities with zero-mean
random steps that preserve the expected totals, until all but a few have reached 0 or 1. The
*landing phase* enumerates every 0/1 assignment of the rest. The sample totals are therefore nearly
exact, whereas the error of independent sampling grows with the square root of the sample size.

The flight phase runs on blocks of bounded size. Undecided units from several blocks are merged into
one block at the next level (Chauvet, 2009), so a stratum of any size has a single landing phase and
never has to fit in one task. Blocks also defer units of all sizes to the next level, so that large
units can still be balanced by others. Units too heavy to balance within a block are decided first,
against their whole stratum.
"""

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scansift.frames import union_all
from scansift.operators.joins import Lookup
from scansift.scratch import materialize

# Balancing variables: the columns whose expected totals the sample must match.
BALANCING_COLUMNS = ("words", "rows")
# The flight phase could continue until two units remain, but those may be too large to round well.
LANDING_UNITS = 8
# A unit is heavy above this share of its stratum's words, so a stratum has fewer than 256 of them.
HEAVY_SHARE = 1 / 256
TOLERANCE = 1e-9


def balanced_sample(
    units: DataFrame, max_stratum_size: int, block_size: int
) -> DataFrame:
    """Resolve each unit's ``chance`` to 0 or 1, balancing ``BALANCING_COLUMNS`` within each stratum.

    Each unit also needs its ``stratum``, that stratum's ``stratum_units`` and ``stratum_words``, and
    a pseudo-random 64-bit ``draw``. All units in a stratum start with the same inclusion
    probability. The result is deterministic given the draws, regardless of partitioning.
    """
    # Each block carries over enough units for the landing phase, and larger blocks carry over more.
    carryover_size = max(math.isqrt(block_size), LANDING_UNITS)
    fan_in = block_size // carryover_size
    if fan_in < 2:
        raise ValueError(f"A block needs room for {2 * LANDING_UNITS} units.")

    def sample_block(block: pa.Table) -> pa.Table:
        return _sample_block(block, carryover_size)

    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    num_blocks = F.ceil(F.col("stratum_units") / block_size)
    if max_stratum_size > block_size:
        units = _sample_heavy_units(units, is_undecided & (num_blocks > 1))
    level_df = units.withColumns(
        {"blocks": num_blocks, "block": F.pmod("draw", num_blocks)}
    )
    decided_dfs = [level_df.filter(~is_undecided)]
    max_blocks = math.ceil(max_stratum_size / block_size)
    while True:
        grouped = level_df.filter(is_undecided).groupBy("stratum", "block")
        level_df = materialize(
            grouped.applyInArrow(sample_block, level_df.schema.toNullable())
        )
        decided_dfs.append(level_df.filter(~is_undecided))
        if max_blocks <= 1:
            return union_all(decided_dfs).drop("block", "blocks")
        max_blocks = math.ceil(max_blocks / fan_in)
        level_df = level_df.withColumns(
            {
                "blocks": F.ceil(F.col("blocks") / fan_in),
                "block": F.floor(F.col("block") / fan_in),
            }
        )


def run_flight_phase(
    probs: np.ndarray,
    balancing_matrix: np.ndarray,
    rng: np.random.Generator,
    max_undecided: int = 0,
    members: np.ndarray | None = None,
) -> np.ndarray:
    """Move probabilities to 0 or 1, preserving ``balancing_matrix @ probs`` and each expectation.

    At most ``max(len(balancing_matrix), max_undecided)`` units stay undecided. Earlier units are
    decided first, so sort large units first to let the many small ones compensate for them.

    An entry may be a pool of several ``members`` that share one probability. Pools must come last
    and only compensate for the individual units, so the phase ends once those are decided.
    """
    probs = probs.copy()
    members = np.ones(len(probs)) if members is None else members
    while len(undecided := _undecided_indices(probs)) > len(balancing_matrix):
        active_probs = probs[undecided]
        pool_sizes = members[undecided]
        if pool_sizes[0] > 1 or pool_sizes.sum() <= max_undecided:
            break
        direction = _null_space_direction(
            balancing_matrix[:, undecided],
            active_probs * (1 - active_probs) / pool_sizes,
        )
        forward = 1 / max(
            (direction / (1 - active_probs)).max(), (-direction / active_probs).max()
        )
        backward = 1 / max(
            (direction / active_probs).max(), (-direction / (1 - active_probs)).max()
        )
        step = forward if rng.random() * (forward + backward) < backward else -backward
        probs[undecided] = active_probs + step * direction
    return probs


def run_landing_phase(probs: np.ndarray, balancing_matrix: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities to the 0/1 assignment with the lowest word count error.

    Only assignments whose row count error is within 1 of the minimum are eligible.
    """
    undecided = _undecided_indices(probs)
    candidates = np.array(list(product((0, 1), repeat=len(undecided))))
    word_error, row_error = np.abs(
        balancing_matrix[:, undecided] @ (candidates - probs[undecided]).T
    ).round(6)
    rounded = probs.copy()
    rounded[undecided] = candidates[
        np.lexsort((row_error, word_error, row_error > row_error.min() + 1))[0]
    ]
    return rounded


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.abs(probs - 0.5) < 0.5 - TOLERANCE)


def _null_space_direction(
    balancing_matrix: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return a direction in the matrix's null space that moves the first unit free to move.

    The other units compensate by weighted least squares, in proportion to their ``weights``.
    """
    scale = np.sqrt(weights)
    basis, _ = np.linalg.qr((balancing_matrix * scale).T)
    # With k balancing constraints, at least one of any k + 1 units is not fixed by them.
    is_fixed = (basis[: len(balancing_matrix) + 1] ** 2).sum(axis=1) > 1 - 1e-6
    pivot = is_fixed.argmin()
    direction = -basis @ basis[pivot]
    direction[pivot] += 1
    return direction * scale


def _sample_heavy_units(units: DataFrame, is_eligible: Column) -> DataFrame:
    """Run the flight phase on each stratum's heavy units, pooling the rest by log2 size bucket.

    A task receives one row per heavy unit or pool, regardless of the stratum size.
    """
    words = F.col(BALANCING_COLUMNS[0])
    join_keys = ["stratum", "pool"]
    is_heavy = words > HEAVY_SHARE * F.col("stratum_words")
    pool_id = F.when(is_heavy, F.col("draw")).otherwise(F.floor(F.log2(words + 1)))
    units = units.withColumn("pool", pool_id)
    pools = (
        units.filter(is_eligible)
        .groupBy(*join_keys, "chance")
        .agg(
            *(F.sum(name).alias(name) for name in BALANCING_COLUMNS),
            F.count("*").alias("count"),
            F.max("draw").alias("draw"),
        )
    )
    updated_pools = Lookup.of(
        pools.groupBy("stratum").applyInArrow(
            _run_pooled_flight, pools.schema.toNullable()
        )
    )
    prob_updates = updated_pools.select(*join_keys, F.col("chance").alias("moved"))
    joined_df = prob_updates.join(units, join_keys, "left")
    return joined_df.withColumn("chance", F.coalesce("moved", "chance")).drop(
        "pool", "moved"
    )


def _run_pooled_flight(pools: pa.Table) -> pa.Table:
    sort_keys = [
        ("count", "ascending"),
        (BALANCING_COLUMNS[0], "descending"),
        ("draw", "ascending"),
    ]
    pools = pools.sort_by(sort_keys)
    rng = np.random.default_rng(pools["draw"][0].as_py() % 2**64)
    probs = pools["chance"].to_numpy()
    members = pools["count"].to_numpy()
    return _with_inclusion_probs(
        pools,
        run_flight_phase(probs, _balancing_matrix(pools), rng, LANDING_UNITS, members),
    )


def _sample_block(block: pa.Table, carryover_size: int) -> pa.Table:
    """Run the flight phase on a block, then the landing phase if it is the stratum's final block."""
    block = block.sort_by([(BALANCING_COLUMNS[0], "descending"), ("draw", "ascending")])
    balancing_matrix = _balancing_matrix(block)
    num_blocks = block["blocks"][0].as_py()
    rng = np.random.default_rng([block["draw"][0].as_py() % 2**64, num_blocks])
    probs = block["chance"].to_numpy().copy()
    if num_blocks == 1:
        probs = run_landing_phase(
            run_flight_phase(probs, balancing_matrix, rng, LANDING_UNITS),
            balancing_matrix,
        )
    else:
        ranks = np.arange(1, len(block) + 1)
        deferred_ranks = np.geomspace(
            1, len(block), carryover_size - len(BALANCING_COLUMNS), endpoint=False
        )
        is_active = ~np.isin(ranks, deferred_ranks.astype(int))
        probs[is_active] = run_flight_phase(
            probs[is_active], balancing_matrix[:, is_active], rng
        )
    return _with_inclusion_probs(block, probs)


def _balancing_matrix(units: pa.Table) -> np.ndarray:
    return np.array([units[name].to_numpy() for name in BALANCING_COLUMNS], dtype=float)


def _with_inclusion_probs(units: pa.Table, probs: np.ndarray) -> pa.Table:
    """Replace the ``chance`` column with ``probs``, rounding decided values to exactly 0 or 1."""
    updated_probs = probs.round()
    undecided = _undecided_indices(probs)
    updated_probs[undecided] = probs[undecided]
    return units.set_column(
        units.schema.get_field_index("chance"), "chance", pa.array(updated_probs)
    )
