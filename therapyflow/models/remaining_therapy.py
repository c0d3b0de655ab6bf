"""Estimate remaining therapy per regimen with an absorbing Markov chain over lines of therapy."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.operators.journeys import with_next_regimen

RESULT_SCHEMA = (
    "tumor string, regimen string, observed_lines bigint, stop_share double, "
    "expected_lines double, expected_days double"
)


def expected_remaining_therapy(patient_lines: DataFrame) -> DataFrame:
    """Return the expected lines and treated days from each regimen's start to the end of therapy.

    Spark aggregates patient lines into transition counts. Lines start only with approved regimens,
    which bounds the number of states, so each tumor's chain is solved exactly in one task.
    """

    # Nested so that it is pickled by value and executors need not import this package.
    def solve_markov_chain(transitions: pd.DataFrame) -> pd.DataFrame:
        states = transitions.groupby("regimen")[["lines", "days"]].sum()
        observed_lines = states["lines"].to_numpy()
        non_terminal = transitions.dropna(subset="next_regimen")
        transition_counts = np.zeros((len(states), len(states)))
        indexer = states.index.get_indexer
        transition_counts[
            indexer(non_terminal["regimen"]), indexer(non_terminal["next_regimen"])
        ] = non_terminal["lines"]
        # Solve (I - P) x = d, with each equation multiplied by its state's line count.
        expected = np.linalg.solve(
            np.diag(observed_lines) - transition_counts, states.to_numpy(dtype=float)
        )
        return pd.DataFrame(
            {
                "tumor": transitions["tumor"].iloc[0],
                "regimen": states.index,
                "observed_lines": observed_lines,
                "stop_share": (observed_lines - transition_counts.sum(axis=1))
                / observed_lines,
                "expected_lines": expected[:, 0],
                "expected_days": expected[:, 1],
            }
        )

    return (
        with_next_regimen(patient_lines)
        .groupBy("tumor", F.col("first_regimen").alias("regimen"), "next_regimen")
        .agg(F.count("*").alias("lines"), F.sum("treated_days").alias("days"))
        .groupBy("tumor")
        .applyInPandas(solve_markov_chain, RESULT_SCHEMA)
    )
