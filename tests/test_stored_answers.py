"""Tests for resumable completions under rate limits and reruns. All requests and services are synthetic."""

import time
import uuid
from collections import Counter
from itertools import accumulate, pairwise

import pytest

from modelyard.operators.stored_answers import CallPolicy
from modelyard.plans.assistants import run_resumable_completion
from modelyard.sources.stored_table import PartitionedTable
from tests.helpers import assert_same_rows, make_raw_df


@pytest.fixture
def ledger(tmp_path):
    """Return a directory for logging service calls, since Spark tasks do not share memory."""
    (tmp_path / "calls").mkdir()
    return tmp_path / "calls"


def make_requests_df(spark, texts):
    return make_raw_df(
        spark,
        "tool_requests",
        [(request_id, "dev", None, text) for request_id, text in enumerate(texts)],
    )


def make_flaky_service(log_dir, seconds=0.0):
    """Return a fake service that fails once per exclamation mark in a prompt and always fails on empty prompts."""

    def service(system, user):
        previous_calls = len(list(log_dir.glob(f"{user} *")))
        start = time.time()
        time.sleep(seconds)
        (log_dir / f"{user} {start} {time.time()} {uuid.uuid4().hex}").touch()
        if not user or previous_calls < user.count("!"):
            raise ConnectionRefusedError("slow down")
        return f"{system}: {user}"

    return service


def read_call_log(log_dir):
    entries = (file.name.split(" ") for file in log_dir.iterdir())
    return sorted((text, float(start), float(end)) for text, start, end, _ in entries)


def test_rerun_sends_only_new_and_failed_prompts(spark, tmp_path, ledger):
    initial_texts = ["a", "a", "b!!", "c!!!!", "d!!!!!!", None]
    error = "ConnectionRefusedError: slow down"
    for texts in (initial_texts, [*initial_texts, "", "a", "A!"]):
        result_df = run_resumable_completion(
            make_requests_df(spark, texts),
            f"{tmp_path}/out",
            make_flaky_service(ledger),
            3,
            0.0,
        )
    succeeded = [("dev: a", 1, 1, None)] * 2 + [
        ("dev: b!!", 1, 3, None),
        ("dev: c!!!!", 2, 5, None),
    ]
    expected = [
        *succeeded,
        *[(None, None, 6, error)] * 3,
        succeeded[0],
        ("dev: A!", 2, 2, None),
    ]
    assert_same_rows(
        result_df, [(request_id, *row) for request_id, row in enumerate(expected)]
    )
    call_counts = Counter(text for text, _, _ in read_call_log(ledger))
    assert call_counts == {"a": 1, "b!!": 3, "c!!!!": 5, "d!!!!!!": 6, "": 6, "A!": 2}


def test_retries_use_exponential_backoff(spark, tmp_path, ledger):
    run_resumable_completion(
        make_requests_df(spark, [""]),
        f"{tmp_path}/out",
        make_flaky_service(ledger),
        4,
        first_wait=0.1,
    )
    delays = [
        current[1] - previous[2]
        for previous, current in pairwise(read_call_log(ledger))
    ]
    assert all(
        delay >= min_delay
        for delay, min_delay in zip(delays, [0.1, 0.2, 0.4], strict=True)
    )


@pytest.mark.parametrize("max_calls", [3, 12])
def test_calls_run_in_parallel_within_concurrency_limit(
    spark, tmp_path, ledger, max_calls
):
    requests_df = make_requests_df(spark, map(str, range(5 * max_calls)))
    service = make_flaky_service(ledger, seconds=0.3)
    run_resumable_completion(
        requests_df, f"{tmp_path}/out", service, max_calls=max_calls
    )
    events = sorted(
        event
        for _, start, end in read_call_log(ledger)
        for event in [(start, 1), (end, -1)]
    )
    assert max_calls / 2 <= max(accumulate(delta for _, delta in events)) <= max_calls


def test_failed_run_preserves_committed_results(spark, tmp_path, ledger, monkeypatch):
    def run_job():
        requests_df = make_requests_df(spark, map(str, range(20)))
        return run_resumable_completion(
            requests_df,
            f"{tmp_path}/out",
            make_flaky_service(ledger),
            prompts_per_commit=10,
        )

    original_append = PartitionedTable.append
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            PartitionedTable,
            "append",
            lambda table, df: original_append(table, df) or 1 / 0,
        )
        run_job()
    num_committed = len(read_call_log(ledger))
    assert Counter(row.answered_in_run for row in run_job().collect()) == {
        1: num_committed,
        2: 20 - num_committed,
    }
    assert len(read_call_log(ledger)) == 20


def test_service_receives_attempt_number_and_empty_run_is_counted(
    spark, tmp_path, without_broadcasts
):
    def service(system, user, attempt):
        return "the larger model" if attempt == 3 else None

    for texts in ([], ["a"] * 20, ["a"] * 20):
        result_df = run_resumable_completion(
            make_requests_df(spark, texts),
            str(tmp_path),
            service,
            tries=2,
            first_wait=0.0,
        )
    assert_same_rows(
        result_df,
        [(request_id, "the larger model", 3, 3, None) for request_id in range(20)],
    )


def test_call_policy_rejects_zero_attempts():
    with pytest.raises(ValueError, match="allows no calls"):
        CallPolicy(tries=0)
