"""As-of join that matches each row to the latest prior row of another table without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import interval_since_epoch
from tillhouse.operators.running import min_before, with_running
from tillhouse.sources.scratch import materialize


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    on: Sequence[str],
    time_col: str,
    event_id_col: str,
    output_col: str,
) -> DataFrame:
    """Join each event to the latest state with the same ``on`` keys at or before its ``time_col``.

    ``output_col`` is a struct of that state's non-key columns, or null if there is no match. Ties
    on time are broken by the smallest column values. A state with a null time is effective from the
    beginning of time; an event with a null time or join key never matches.

    Both sides are unioned into one timeline that is scanned once, so the cost stays linear even
    when both tables are heavily skewed on the same key.
    """
    # The minimum struct is the latest state: it sorts by time descending, nulls last.
    candidate = F.struct(
        F.isnull(time_col).alias("undated"),
        (-interval_since_epoch(F.col(time_col))).alias("age"),
        F.struct(*(column for column in states.columns if column not in on)).alias(
            "state"
        ),
    )
    candidates_df = states.dropna(subset=list(on)).select(
        *on, time_col, candidate.alias("_candidate")
    )
    timeline = materialize(
        events.unionByName(candidates_df, allowMissingColumns=True).withColumn(
            "_is_event", F.isnull("_candidate")
        )
    )
    running_latest = {"_latest": min_before(F.col("_candidate"))}
    with_latest = with_running(
        timeline, running_latest, [time_col, "_is_event", event_id_col], on
    )
    matched_state = F.when(F.isnotnull(time_col), F.col("_latest.state"))
    return with_latest.filter("_is_event").select(
        *events.columns, matched_state.alias(output_col)
    )
