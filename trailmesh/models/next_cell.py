"""Next-cell prediction from a trajectory's current cell and incoming heading."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmesh import study, workspace
from trailmesh.functions.temporal import is_before
from trailmesh.operators import skew
from trailmesh.operators.paths import cell_entries, build_paths
from trailmesh.operators.ranking import top_k_per_group

# A heading is the sign of the last move on each axis; a path's first cell has heading (0, 0).
STATE_COLUMNS = ["cx", "cy", "heading_x", "heading_y"]


def predict_next_cells(
    fixes: DataFrame, cell_size: float = 500.0, training_end: date = study.TRAINING_END
) -> DataFrame:
    """Predict ``next_cx`` and ``next_cy`` for each non-final cell of paths starting on or after `training_end`.

    Cells with no outgoing transitions in the training data fall back to continuing along the current heading.
    """
    entries = (
        cell_entries(build_paths(fixes), cell_size)
        .numbered("step_no")
        .shift(["cx", "cy"], prev=-1, next=1)
        .rows
    )
    transitions = workspace.stage(
        entries.where("next_cx IS NOT NULL").selectExpr(
            *("tid", "ts", "step_no", "cx", "cy", "next_cx", "next_cy"),
            *(
                f"int(coalesce(sign(c{axis} - prev_c{axis}), 0)) AS heading_{axis}"
                for axis in "xy"
            ),
        )
    )
    split_flags = transitions.where("step_no = 1").select(
        "tid", is_before(training_end).alias("is_past")
    )
    transitions = skew.join(transitions, split_flags, ["tid"])
    model = workspace.checkpoint(_most_likely_next_cells(transitions.where("is_past")))
    test_states = transitions.where("NOT is_past").select(
        "tid", "step_no", *STATE_COLUMNS
    )
    return skew.join(test_states, model, STATE_COLUMNS, "left").selectExpr(
        *("tid", "step_no", "cx", "cy"),
        "coalesce(next_cx, cx + IF(heading_x = 0 AND heading_y = 0, 1, heading_x)) AS next_cx",
        "coalesce(next_cy, cy + heading_y) AS next_cy",
    )


def _most_likely_next_cells(transitions: DataFrame) -> DataFrame:
    """Return the most likely next cell for every state (`STATE_COLUMNS`) of an observed cell.

    Each transition has full weight in its observed state. To smooth sparse states, it also contributes
    a fractional weight to the other headings into the same cell, decreasing with the turn angle.
    """
    transition_counts = transitions.groupBy(
        *STATE_COLUMNS, "next_cx", "next_cy"
    ).count()
    candidates = transition_counts.withColumnsRenamed(
        {"heading_x": "seen_x", "heading_y": "seen_y"}
    )
    for axis in "xy":
        candidates = candidates.withColumn(
            f"heading_{axis}", F.expr("explode(sequence(-1, 1))")
        )
    cosine = (
        "coalesce(try_divide(heading_x * (next_cx - cx) + heading_y * (next_cy - cy), "
        "hypot(heading_x, heading_y) * hypot(next_cx - cx, next_cy - cy)), 0)"
    )
    scaled_weight = f"IF(heading_x = seen_x AND heading_y = seen_y, 1000, 0) + bigint(20 * exp(3 * {cosine}))"
    scores = candidates.groupBy(*STATE_COLUMNS, "next_cx", "next_cy").agg(
        F.expr(f"sum(count * ({scaled_weight})) AS score")
    )
    return top_k_per_group(
        scores, STATE_COLUMNS, [F.desc("score"), "next_cx", "next_cy"], 1
    ).drop("score", "place")
