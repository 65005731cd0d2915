"""Compare dietitians, adjusting for program effects and small caseloads."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseline.models.fitting import clamp
from courseline.operators.series import compute_weight_losses
from courseline.sources.scratch import stage

_MAX_LOSS_PCT = 20.0


def estimate_adjusted_effects(
    logs: DataFrame, classes: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Fit a ridge regression of weight loss on an intercept, program effects and dietitian effects.

    Given each program's level (intercept plus effect), a dietitian's effect is the shrunken mean of
    their residuals. Substituting this leaves one unknown per program, and a single aggregation
    builds the reduced linear system. Per-dietitian rows are never collected to the driver.
    """
    caseloads = stage(
        compute_weight_losses(logs, classes)
        .withColumn("loss_pct", clamp(F.col("loss_pct"), -_MAX_LOSS_PCT, _MAX_LOSS_PCT))
        .groupBy("user_id", "program_id")
        .agg(F.expr("count(*) AS n"), F.expr("sum(loss_pct) AS loss"))
        .groupBy("user_id")
        .agg(
            F.expr("collect_list(struct(program_id, n, loss)) AS programs"),
            F.expr("sum(n) AS enrolment_count"),
            F.expr("sum(loss) AS total_loss"),
            F.expr(f"1 / (sum(n) + {penalty}D) AS shrink"),
        )
    )
    program_ids, levels = _solve_program_levels(caseloads, penalty)
    # The program effects are penalised and the intercept is not, so they sum to zero.
    intercept = sum(levels) / max(1, len(levels))
    level_by_program = F.map_from_arrays(
        F.lit(program_ids).cast("array<bigint>"), F.lit(levels).cast("array<double>")
    )
    expected = F.aggregate(
        "programs",
        F.lit(0.0),
        lambda acc, x: acc + x["n"] * level_by_program[x["program_id"]],
    )
    return caseloads.select(
        "user_id",
        "enrolment_count",
        F.expr("total_loss / enrolment_count AS mean_loss_pct"),
        (intercept + F.col("shrink") * (F.col("total_loss") - expected)).alias(
            "adjusted_loss_pct"
        ),
    )


def _solve_program_levels(
    caseloads: DataFrame, penalty: float
) -> tuple[list[int], list[float]]:
    """Solve the normal equations, which have one term per pair of programs sharing a dietitian."""
    terms = (
        caseloads.selectExpr("*", "explode(programs) AS own")
        .selectExpr("*", "explode(programs) AS other")
        .groupBy("own.program_id", "other.program_id")
        .agg(
            F.expr("sum(own.n * shrink * other.n)"),
            F.expr("sum(own.n)"),
            F.expr("sum(own.loss - own.n * shrink * total_loss)"),
        )
        .collect()
    )
    index_by_id = {
        program: i for i, program in enumerate(sorted({term[0] for term in terms}))
    }
    normal_matrix = penalty * (np.eye(len(index_by_id)) - 1 / max(1, len(index_by_id)))
    rhs = np.zeros(len(index_by_id))
    for program_id, other_id, cross_term, enrolment_count, loss in terms:
        normal_matrix[index_by_id[program_id], index_by_id[other_id]] -= cross_term
        if program_id == other_id:
            normal_matrix[
                index_by_id[program_id], index_by_id[program_id]
            ] += enrolment_count
            rhs[index_by_id[program_id]] = loss
    return list(index_by_id), np.linalg.solve(normal_matrix, rhs).tolist()
