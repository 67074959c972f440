"""Preference pairs for training: one prompt, a chosen and a rejected completion.

Both conversations of a pair usually begin alike.  Their longest common prefix
of turns is rendered once, as the prompt; what follows on each side is the
completion.  A completion is a list of segments with a flag telling whether the
loss covers them: only what the assistant says is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>\n"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(_OPEN), F.coalesce(turn["role"], F.lit("unknown")), F.lit("\n"))


def _body(turn: Column) -> Column:
    """The turn's text and the end mark; marks inside the text are broken up."""
    plain = F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(plain, F.lit(_CLOSE))


def _completion(turns: Column) -> Column:
    spoken = F.transform(turns, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(_body(t).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("trained"))))
    return F.flatten(spoken)


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Render the pairs of conversations that share a ``conv_id``.

    Both tables hold turns: ``conv_id``, ``turn`` (their order), ``role`` and
    ``text``; other columns are not read.  Returns one row per ``conv_id``:
    ``prompt``, ``prompt_turns``, and ``chosen`` and ``rejected`` as arrays of
    ``(text, trained)``.

    Turns delivered repeatedly count once; turns with the same number are
    ordered by role and text.  A missing text is empty, a missing role is
    called ``unknown``.  Turns without ``conv_id`` belong to no pair and are
    left out.  A conversation found on one side only has no prompt and an empty
    completion on the other; two equal ones have empty completions.
    """
    turn = F.struct("turn", "role", "text")
    columns = ["conv_id", "turn", "role", "text"]
    turns = (chosen.select(*columns, F.lit(True).alias("preferred"))
             .unionByName(rejected.select(*columns, F.lit(False).alias("preferred"))).where("conv_id IS NOT NULL"))

    def side(preferred: Column) -> Column:
        ordered = F.sort_array(F.collect_set(F.when(preferred, turn)))
        return F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))

    pairs = turns.groupBy("conv_id").agg(side(F.col("preferred")).alias("good"), side(~F.col("preferred")).alias("bad"))
    differs = F.array_position(F.zip_with("good", "bad", lambda a, b: a.eqNullSafe(b)), F.lit(False))
    pairs = pairs.withColumn("prompt_turns", F.when(differs == 0, F.size("good")).otherwise(differs - 1).cast("int"))

    def rest(turns: str) -> Column:
        return F.slice(turns, F.col("prompt_turns") + 1, F.greatest(F.size(turns) - F.col("prompt_turns"), F.lit(0)))

    prompt = F.transform(F.slice("good", F.lit(1), F.col("prompt_turns")), lambda t: F.concat(_header(t), _body(t)))
    return pairs.select("conv_id", "prompt_turns", F.array_join(prompt, "").alias("prompt"),
                        _completion(rest("good")).alias("chosen"), _completion(rest("bad")).alias("rejected"))
