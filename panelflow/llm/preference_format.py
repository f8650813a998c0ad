"""Preference pairs for training: one prompt, a chosen and a rejected completion.

Both conversations of a pair share their opening turns. The longest common run of turns is rendered
once as the prompt; what follows on either side is its completion, in segments that say whether the
loss counts them. Only what the assistant said counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is rendered; the markers never survive inside a turn's own text.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def _plain(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|", "< |")


def format_preferences(turns: DataFrame) -> DataFrame:
    """Renders pairs given as turns (pair_id, chosen boolean, turn, role, text).

    Returns one row per pair, which is one training example however many turns it has: pair_id,
    prompt_turns, prompt, chosen and rejected; the last two are arrays of (text, trained). A turn is
    common if role and text are equal on both sides (NULL equals NULL) and all turns before it are common.
    Equal conversations give a prompt and two empty completions; a side without turns gives an empty
    prompt. NULL texts and roles render as empty. Repeated rows count once; if one side holds
    different texts for one turn, the turn is not common and all of them are rendered, in text
    order. Rows with a NULL pair, side or turn belong to no conversation and are left out.
    """
    turns = turns.select("pair_id", F.col("chosen").alias("side"), "turn", "role", "text").distinct()
    turns = turns.where(F.col("pair_id").isNotNull() & F.col("side").isNotNull() & F.col("turn").isNotNull())
    said = F.struct("role", "text")
    both = turns.groupBy("pair_id", "turn").agg(
        (
            (F.count(F.lit(1)) == 2) & (F.count_if("side") == 1) & F.min(said).eqNullSafe(F.max(said))
        ).alias("same")
    )
    fork = both.groupBy("pair_id").agg(
        F.min(F.when(~F.col("same"), F.col("turn"))).alias("fork"), F.max("turn").alias("last")
    )
    lengths = both.join(fork, "pair_id").groupBy("pair_id").agg(
        F.count_if(F.col("fork").isNull() | (F.col("turn") < F.col("fork"))).alias("prompt_turns"),
        F.first("fork").alias("fork"),
    )
    in_prompt = F.col("fork").isNull() | (F.col("turn") < F.col("fork"))
    head = F.concat(F.lit(TURN_START), _plain(F.col("role")), F.lit("\n"))
    trained = F.coalesce(F.col("role") == "assistant", F.lit(False))
    rendered = F.array(
        F.struct(head.alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(_plain(F.col("text")), F.lit(TURN_END)).alias("text"), trained.alias("trained")),
    )
    pieces = (
        turns.join(lengths, "pair_id")
        .where(~in_prompt | F.col("side"))  # the prompt is rendered once
        .select(
            "pair_id", "prompt_turns", in_prompt.alias("in_prompt"), "side",
            "turn", "text", rendered.alias("rendered"),
        )
    )

    def gathered(condition: Column) -> Column:
        rows = F.sort_array(F.collect_list(F.when(condition, F.struct("turn", "text", "rendered"))))
        return F.flatten(F.transform(rows, lambda row: row["rendered"]))

    prompt = F.array_join(F.transform(gathered(F.col("in_prompt")), lambda piece: piece["text"]), "")
    return pieces.groupBy("pair_id", "prompt_turns").agg(
        prompt.alias("prompt"),
        gathered(~F.col("in_prompt") & F.col("side")).alias("chosen"),
        gathered(~F.col("in_prompt") & ~F.col("side")).alias("rejected"),
    )
