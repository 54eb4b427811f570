"""Tests for prompts, completions and dialogues. All requests and conversation turns are synthetic."""

import pytest
from modelyard.plans import assistants, assistants_sql, dialogues, dialogues_sql
from modelyard.sources.releases import get_latest_release
from modelyard.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    make_raw_df,
    to_sorted_rows,
    make_sql_runner,
    write_tables,
)

EXACT_QUERIES = {
    assistants.research_summary_job: assistants_sql.RESEARCH_SUMMARIES_SQL,
    assistants.dev_planning_job: assistants_sql.PLANNED_REQUESTS_SQL,
    assistants.dev_plan_job: assistants_sql.PLAN_FILES_SQL,
    assistants.numbered_steps: assistants_sql.NUMBERED_STEPS_SQL,
    assistants.batch_complete: assistants_sql.REQUEST_COMPLETIONS_SQL,
    dialogues.agent_dialogue_job: dialogues_sql.TURN_PROMPTS_SQL,
    dialogues.speaker_history: dialogues_sql.SPEAKER_HISTORY_SQL,
}

REQUESTS = [
    (1, "search", None, "tides", None, [("Moon", " pulls\n", "a.example"), None]),
    (2, "search", None, None, None, [(None, str(i), None) for i in range(7)]),
    (3, "search", None, "nothing", None, []),
    (4, "search", None, "", None, None),
    (5, "dev", None, "a clock", None, None, "Plan\r\n7. tick \n 8. no\0"),
    (6, "dev", None, None, None, None, ""),
    (7, "dev", None, None, None, None, None),
    (8, "dev", None, None, None, None, "1\n" * 12),
    (9, "dev", None, "a lamp\n3 ways", None, None, None),
    (10, "dev", None, "", None, None, None),
]
TURNS = [
    (1, 5, "b", "y"),
    (1, -2, "a", "x"),
    (1, 5, "b", "z"),
    (1, 9, "a", None),
    (1, 9, None, "w"),
    (2, None),
]
LONG_CONVERSATION = [(3, i, "ab"[i % 2], f"turn {i % 5}") for i in range(200)]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("talk"),
        tool_requests=REQUESTS,
        conversations=TURNS + LONG_CONVERSATION,
    )


@pytest.mark.parametrize("source", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_sql_reference(spark, request, source, query):
    input_dir = request.getfixturevalue(source)
    assert_same_rows(
        query(spark, input_dir), make_sql_runner(input_dir)(EXACT_QUERIES[query])
    )


def test_service_is_not_called_without_search_results(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    def fake_service(system_prompt, user_prompt):
        call_count.add(1)
        return user_prompt

    requests = make_raw_df(spark, "tool_requests", REQUESTS[:4])
    summaries = assistants.run_research_summary(requests, str(tmp_path), fake_service)
    answers = [row.answer for row in sorted(summaries.collect())]
    assert answers[0].startswith(
        "Here are some results I found for: tides\n\nMoon:  pulls\n (a.example)\n:  ()\n\nCan"
    )
    assert answers[2:] == ["No relevant results found."] * 2 and call_count.value == 2


def test_plan_files_are_partitioned_by_kind_and_supersede_previous_release(
    spark, tmp_path
):
    assistants.run_dev_plan(
        make_raw_df(spark, "tool_requests", REQUESTS[7:]), str(tmp_path)
    )
    files = assistants.run_dev_plan(
        make_raw_df(spark, "tool_requests", REQUESTS[4:5]),
        str(tmp_path),
        lambda *_: "é\r\n",
    )
    contents = dict(files.select("file_name", "content").collect())
    assert contents.pop("PLAN.txt") == REQUESTS[4][-1]
    assert contents == dict.fromkeys(
        ["step_1.py", "test_step_1.py", "SUMMARY.txt"], "é\r\n"
    )
    partitions = {path.name for path in tmp_path.glob("release-000002/files/kind=*")}
    assert partitions == {"kind=plan", "kind=code", "kind=test", "kind=summary"}


def test_dialogue_prompts_use_custom_objectives(spark, odd_dir, tmp_path):
    conversations = read_table(spark, odd_dir, "conversations")
    prompts = dialogues.run_agent_dialogues(
        conversations, str(tmp_path), {"b": "Listen."}
    )
    first_conversation = sorted(prompts.filter("conv_id = 1").collect())
    assert [row.context for row in first_conversation] == ["", "\na: x", "\na: x\nb: y"]
    assert (
        first_conversation[1].system_prompt
        == "You are agent b. Your objective is: Listen."
    )
    transcripts = get_latest_release(spark, str(tmp_path)).read("transcripts")
    assert to_sorted_rows(transcripts)[0] == (1, 3, "\na: x\nb: y\n: w")
    assert_same_rows(
        transcripts, make_sql_runner(odd_dir)(dialogues_sql.TRANSCRIPTS_SQL)
    )


def test_generates_only_missing_plans_and_writes_files_for_all_plans(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    def fake_service(system_prompt, user_prompt):
        call_count.add(1)
        return f"1. {user_prompt.upper()}"

    rows = [
        (1, "dev", None, "given", None, None, ""),
        (2, "dev", None, "new"),
        (3, "dev", None, "new"),
        (4, "dev"),
    ]
    plans = assistants.run_dev_planning(
        make_raw_df(spark, "tool_requests", rows), f"{tmp_path}/plans", fake_service
    )
    expected = [
        (1, "given", "", 0),
        (2, "planned", "1. NEW", 1),
        (3, "planned", "1. NEW", 1),
        (4, "failed", None, 0),
    ]
    assert (
        to_sorted_rows(plans.select("request_id", "status", "plan_text", "n_steps"))
        == expected
        and call_count.value == 2
    )
    files = assistants.run_dev_plan(plans, f"{tmp_path}/files")
    assert to_sorted_rows(files.groupBy("request_id").count()) == [
        (1, 2),
        (2, 4),
        (3, 4),
    ]
