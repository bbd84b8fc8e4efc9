"""Chat training rows of a dialogue, one for each participant's point of view.

In a participant's row, that participant is the assistant whose words are to be
learned; everyone else is a user with a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
NARRATORS = ("system",)  # these speak to the model and are never played by it


def _header(speaker: Column, own: Column, narrator: Column) -> Column:
    role = F.when(narrator, speaker).when(own, F.lit("assistant")).otherwise(F.concat(F.lit("user name="), speaker))
    return F.concat(F.lit(OPEN), role, F.lit("\n"))


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text", block: int = 64) -> DataFrame:
    """One row per dialogue, participant and part of ``block`` turn numbers.

    Columns: ``conv_id``, ``assistant`` (the participant), ``part``, ``n_turns``,
    ``text`` (the rendered turns) and ``learn``, the (start, end) character
    ranges of ``text`` that this participant says, closing mark included.  The
    parts of a dialogue, in order, make up its whole text, so no dialogue has to
    fit in one task.  Most dialogues have a single part, 0.

    Turns are in order of number, then speaker and text; repeated rows are
    repeated turns.  Null texts are empty, null speakers are called ``unknown``,
    turns without a number open part 0, and turns without a dialogue make up one
    together.  A dialogue of narrators alone has no participant and no row.
    ``<|`` in texts and names becomes ``<\\|``, and a line break in a name a space.
    """
    # A text or name that holds a mark of the format must not start or end a turn.
    plain = lambda words: F.replace(words, F.lit("<|"), F.lit("<\\|"))
    number = F.col(turn_col).cast("long")
    said = turns.select(
        F.col(conv_col).alias("conv_id"), F.coalesce(F.floor(number / block), F.lit(0)).cast("long").alias("part"),
        F.struct(number.alias("turn"), F.translate(plain(F.coalesce(F.col(speaker_col).cast("string"), F.lit("unknown"))), "\r\n", "  ").alias("speaker"),
                 plain(F.coalesce(F.col(text_col), F.lit(""))).alias("text")).alias("said"))
    cast = (said.where(~F.col("said.speaker").isin(*NARRATORS))
            .select(F.col("conv_id").alias("__conv"), F.col("said.speaker").alias("assistant")).distinct())
    parts = said.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("said")).alias("said"))
    views = parts.join(cast, F.col("conv_id").eqNullSafe(F.col("__conv"))).drop("__conv")

    def segment(x: Column) -> Column:
        own = x["speaker"] == F.col("assistant")
        return F.struct(_header(x["speaker"], own, x["speaker"].isin(*NARRATORS)).alias("header"),
                        F.concat(x["text"], F.lit(CLOSE)).alias("body"), own.alias("own"))

    def extend(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["header"])
        end = start + F.length(x["body"])
        ranges = F.when(x["own"], F.concat(done["learn"], F.array(F.struct(start.alias("start"), end.alias("end")))))
        return F.struct((end + 1).alias("at"), ranges.otherwise(done["learn"]).alias("learn"))

    nothing = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start:int,end:int>>)").alias("learn"))
    views = views.withColumn("said", F.transform("said", segment))
    return views.select(
        "conv_id", "assistant", "part", F.size("said").alias("n_turns"),
        F.array_join(F.transform("said", lambda x: F.concat(x["header"], x["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("said", nothing, extend)["learn"].alias("learn"))
