"""Multi-agent simulation that continues logged dialogues with messages generated by a completion service."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    sha2,
    struct,
    when,
)

from modelyard.functions.prompts import render
from modelyard.operators.completions import CompletionService, ask, conversation_digest
from modelyard.operators.joins import LookupTable
from modelyard.plans.dialogues import (
    SYSTEM_PROMPT,
    TRANSCRIPT_LINE_TEMPLATE,
    USER_PROMPT,
    kept_turns,
    transcripts,
)
from modelyard.runtime import materialize, new_scratch_path, get_parallelism
from modelyard.sources.releases import new_release
from modelyard.sources.tables import read_table

NUM_ROUNDS = 3
# Default agents and their objectives, in turn order.
AGENTS = {
    "Alpha": "Collect information about the weather.",
    "Beta": "Find resources to build a shelter.",
    "Gamma": "Trade knowledge with other agents.",
}
MESSAGE_LIST_TYPE = (
    "array<struct<round_no: int, agent: string, message: string, error: string>>"
)


def _run_agent_turn(
    dialogues: DataFrame,
    round_no: int,
    agent: str,
    objective: str,
    service: CompletionService,
) -> DataFrame:
    system_prompt = lit(SYSTEM_PROMPT.format(role=agent, objective=objective))
    with_answer = dialogues.withColumn(
        "answer",
        ask(service, system_prompt, render(USER_PROMPT, context=col("context"))),
    )
    message = col("answer.completion")
    line = when(
        message.isNotNull(),
        render(TRANSCRIPT_LINE_TEMPLATE, role=lit(agent), text=message),
    )
    new_messages = array(
        struct(lit(round_no), lit(agent), message, "answer.error")
    ).cast(MESSAGE_LIST_TYPE)
    updated_cols = {
        "context": concat_ws("", "context", line),
        "messages": concat("messages", new_messages),
    }
    return with_answer.withColumns(updated_cols).drop("answer")


def continue_dialogues(
    transcripts_df: DataFrame,
    service: CompletionService,
    agents: Mapping[str, str] = AGENTS,
    rounds: int = NUM_ROUNDS,
) -> DataFrame:
    """Continue each ``transcript`` and return the agents' ``messages`` and the final ``context`` per ``conv_id``.

    All conversations advance in lockstep, and each agent sees the full history. A failed call adds nothing to the
    context, and its turn is recorded with the error. Identical transcripts are deduplicated and continued once.
    Each round is checkpointed, so losing an executor only repeats calls from the current round.
    """
    hashed = materialize(transcripts_df.withColumn("opening", sha2("transcript", 256)))
    deduplicated = hashed.groupBy("opening", col("transcript").alias("context")).count()
    dialogues = deduplicated.repartition(
        get_parallelism(transcripts_df.sparkSession)
    ).withColumn("messages", array().cast(MESSAGE_LIST_TYPE))
    for round_no in range(1, rounds + 1):
        for agent, objective in agents.items():
            dialogues = _run_agent_turn(dialogues, round_no, agent, objective, service)
        dialogues = materialize(dialogues)
    continued = LookupTable(dialogues, ["opening"], rows_per_key="count").join(
        hashed.select("conv_id", "opening")
    )
    return continued.select("conv_id", "messages", "context")


def run_agent_simulation(
    turns: DataFrame,
    output_dir: str,
    service: CompletionService = conversation_digest,
    agents: Mapping[str, str] = AGENTS,
    rounds: int = NUM_ROUNDS,
) -> DataFrame:
    """Continue every logged dialogue for ``rounds`` rounds. ``agents`` maps each agent's name to its objective.

    Publishes the generated ``messages`` and the final ``contexts`` of all conversations.
    """
    continued = continue_dialogues(
        transcripts(kept_turns(turns)), service, agents, rounds
    )
    with new_release(turns.sparkSession, output_dir) as release:
        release.write("contexts", continued.drop("messages"))
        return release.write(
            "messages", continued.select("conv_id", inline("messages"))
        )


def agent_simulation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate three rounds of dry-run messages from three agents for every logged dialogue."""
    turns = read_table(spark, data_dir, "conversations")
    return run_agent_simulation(turns, new_scratch_path(spark, "simulation")).drop(
        "error"
    )
