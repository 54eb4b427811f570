"""Tests for multi-agent dialogue simulation. All inline conversation turns are synthetic."""

from modelyard.plans import simulation
from modelyard.plans.simulation_sql import AGENT_MESSAGES_SQL
from modelyard.sources.releases import get_latest_release
from tests.helpers import (
    assert_same_rows,
    physical_plan,
    make_raw_df,
    to_sorted_rows,
    make_sql_runner,
    write_tables,
)


def test_messages_match_reference_sql(spark, data_dir, sql):
    assert_same_rows(
        simulation.agent_simulation_job(spark, data_dir), sql(AGENT_MESSAGES_SQL)
    )


def test_edge_case_dialogues_match_reference_sql(spark, tmp_path, without_broadcasts):
    turns = [
        (1, 5, None, None),
        (1, 0, "b", "{context} é"),
        (1, 0, "a", "x" * 100_000),
        (2, None, "a", "dropped"),
    ]
    input_dir = write_tables(
        spark,
        tmp_path,
        conversations=turns * 2 + [(n, 0, "a", "same") for n in range(10, 40)],
    )
    assert_same_rows(
        simulation.agent_simulation_job(spark, input_dir),
        make_sql_runner(input_dir)(AGENT_MESSAGES_SQL),
    )


def test_failed_call_is_omitted_from_context_and_duplicate_dialogues_run_once(
    spark, tmp_path
):
    call_count = spark.sparkContext.accumulator(0)

    def service(system, user):
        call_count.add(1)
        if "Object" in system and "Zed: 3" not in user:
            raise TimeoutError("no answer")
        return str(user.count("\n"))

    turns_df = make_raw_df(
        spark, "conversations", [(conv_id, 0, "user", "Hi") for conv_id in (1, 2)]
    )
    messages_df = simulation.run_agent_simulation(
        turns_df, str(tmp_path), service, {"Zed": "Count.", "Ann": "Object."}, 2
    )
    expected_turns = [
        (1, "Zed", "2", None),
        (1, "Ann", None, "TimeoutError: no answer"),
    ]
    expected_turns += [(2, "Zed", "3", None), (2, "Ann", "4", None)]
    assert_same_rows(
        messages_df, [(conv_id, *turn) for conv_id in (1, 2) for turn in expected_turns]
    )
    contexts_df = get_latest_release(spark, str(tmp_path)).read("contexts")
    assert to_sorted_rows(contexts_df) == [
        (conv_id, "\nuser: Hi\nZed: 2\nZed: 3\nAnn: 4") for conv_id in (1, 2)
    ]
    assert call_count.value == 4


def test_oversized_contexts_are_not_broadcast(spark, tmp_path):
    transcripts_df = spark.range(300).selectExpr(
        "id AS conv_id", "id || repeat('x', 50000) AS transcript"
    )
    transcripts_df.write.parquet(f"{tmp_path}/t")
    result_df = simulation.continue_dialogues(
        spark.read.parquet(f"{tmp_path}/t"), lambda *_: "yes", {"Ann": "Nod."}, 1
    )
    assert (
        "BroadcastHashJoin [opening" not in physical_plan(result_df)
        and result_df.count() == 300
    )
