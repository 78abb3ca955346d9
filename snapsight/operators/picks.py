"""Select the most likely ball recipient for each play from player-level scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, desc, lead, row_number

from snapsight.columns import DATED_PLAY_KEY, TRACK_KEY
from snapsight.workspace import materialize


def likely_recipients(scored: DataFrame) -> DataFrame:
    """Return the player with the highest ``probability`` per dated play, breaking ties by lowest ID.

    Labels are included in the output but never affect the ranking. Spark applies the rank filter
    before the shuffle, so each task emits at most two players per play.
    """
    candidates = materialize(
        scored.select(*TRACK_KEY, "roster_position", "probability", "label")
    )
    play_window = Window.partitionBy(*DATED_PLAY_KEY)
    rank_window = play_window.orderBy(desc("probability"), "player_id")
    top_candidates = (
        candidates.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= 2)
        .withColumn("runner_up_probability", lead("probability").over(rank_window))
        .filter(col("place") == 1)
    )
    counts_per_play = candidates.groupBy(*DATED_PLAY_KEY).agg(
        count("*").alias("candidates"), count_if(col("label") == 1).alias("recipients")
    )
    return counts_per_play.join(top_candidates, list(DATED_PLAY_KEY)).select(
        *counts_per_play.columns,
        "player_id",
        "roster_position",
        "probability",
        "runner_up_probability",
        "label",
    )
