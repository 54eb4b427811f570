"""Reconstruct transcripts, per-turn prompts and speaker history from logged agent dialogues."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, count, lit, size, when

from modelyard.functions.arrays import collect_sorted_list
from modelyard.functions.prompts import render
from modelyard.operators.ordering import top_k_per_group
from modelyard.operators.tabular import deduplicate_by_key
from modelyard.runtime import materialize, new_scratch_path
from modelyard.sources.releases import new_release
from modelyard.sources.tables import read_table

TURN_KEY = ("conv_id", "turn")

# Templates for a transcript line and for each speaker's system and user prompts.
TRANSCRIPT_LINE_TEMPLATE = "\n{role}: {text}"
SYSTEM_PROMPT = "You are agent {role}. Your objective is: {objective}"
USER_PROMPT = (
    "Here is the context so far: {context}\nRespond with your next action or message."
)

OBJECTIVES = {
    "system": "Set the terms of the conversation.",
    "user": "Get help with the matter at hand.",
    "assistant": "Give accurate and useful answers.",
}
DEFAULT_OBJECTIVE = "Move the conversation forward."


def kept_turns(logged: DataFrame) -> DataFrame:
    """Deduplicate turns, keeping the row with the smallest ``(role, text)`` for each key.

    Rows with a null ``turn`` are dropped first, and a null role or text is replaced with an empty string.
    """
    valid_turns = logged.dropna(subset="turn").fillna("", ["role", "text"])
    return deduplicate_by_key(valid_turns, TURN_KEY, ["role", "text"], pick=F.min)


def _transcript_line() -> Column:
    return render(TRANSCRIPT_LINE_TEMPLATE, role=col("role"), text=col("text"))


def transcripts(turns: DataFrame) -> DataFrame:
    """Aggregate turns into one row per conversation, with ``n_turns`` and the full ``transcript``."""
    transcript = array_join(collect_sorted_list(_transcript_line(), "turn"), "")
    return turns.groupBy("conv_id").agg(
        count("*").alias("n_turns"), transcript.alias("transcript")
    )


def build_turn_prompts(
    turns: DataFrame, objectives: Mapping[str, str] = OBJECTIVES
) -> DataFrame:
    """Build each turn's ``context`` from all preceding turns, and render its system and user prompts."""
    lines = top_k_per_group(
        turns.select(*TURN_KEY, "role", _transcript_line().alias("line")),
        ["conv_id"],
        "turn",
        "line",
        "lines",
    )
    context = array_join(F.slice("lines", 1, size("lines") - 1), "")
    objective_cases = [
        when(col("role") == role, objective) for role, objective in objectives.items()
    ]
    objective = coalesce(*objective_cases, lit(DEFAULT_OBJECTIVE))
    prompts = {
        "system_prompt": render(SYSTEM_PROMPT, role=col("role"), objective=objective),
        "user_prompt": render(USER_PROMPT, context=col("context")),
    }
    return lines.select(*TURN_KEY, "role", context.alias("context")).withColumns(
        prompts
    )


def run_agent_dialogues(
    logged: DataFrame, output_dir: str, objectives: Mapping[str, str] = OBJECTIVES
) -> DataFrame:
    """Publish per-turn ``prompts`` and full ``transcripts``. ``objectives`` maps each role to its objective."""
    turns = materialize(kept_turns(logged))
    with new_release(logged.sparkSession, output_dir) as release:
        release.write("transcripts", transcripts(turns))
        return release.write("prompts", build_turn_prompts(turns, objectives))


def agent_dialogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the context and prompts for each logged turn."""
    return run_agent_dialogues(
        read_table(spark, data_dir, "conversations"),
        new_scratch_path(spark, "dialogues"),
    )


def speaker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speaker's cumulative message history within the conversation at each turn."""
    turns = kept_turns(read_table(spark, data_dir, "conversations"))
    return top_k_per_group(turns, ["conv_id", "role"], "turn", "text", "history").drop(
        "text"
    )
