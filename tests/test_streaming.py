"""Test streaming jobs and stored tables with late data, duplicates, restarts and failures. All data is synthetic."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from modelyard.plans import mail, mail_sql
from modelyard.sources.stored_table import PartitionedTable
from modelyard.sources.tables import read_table
from modelyard.streaming.books import maintain_book_index
from modelyard.streaming.counters import count_unread, track_win_rates
from modelyard.streaming.dialogues import maintain_transcripts
from modelyard.streaming.feeds import read_parquet_stream
from modelyard.streaming.inbox import Inbox
from modelyard.streaming.late_mail import WatermarkedInbox, poll_recent_mail
from modelyard.streaming.prices import track_latest_windows, upsert_prices
from tests.helpers import assert_same_rows, make_raw_df, to_sorted_rows

JAN = datetime(2024, 1, 1)
FEB = datetime(2024, 2, 1)
DEC = datetime(2024, 12, 1)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that appends rows to the stream source, runs a job and returns its sorted output.

    With ``fail_after``, the job first fails after that many table commits and is then restarted.
    """

    def run(job, table, rows, fail_after=None):
        make_raw_df(spark, table, rows).write.mode("append").parquet(f"{tmp_path}/feed")
        job_args = (
            read_parquet_stream(spark, f"{tmp_path}/feed", table),
            f"{tmp_path}/state",
        )
        if fail_after is not None:
            original_commit = PartitionedTable._commit
            remaining_commits = iter(range(fail_after - 1))

            def commit_then_fail(*commit_args):
                original_commit(*commit_args)
                if next(remaining_commits, None) is None:
                    raise RuntimeError("planned failure")

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="planned failure"
            ):
                patch.setattr(PartitionedTable, "_commit", commit_then_fail)
                job(*job_args)
        return to_sorted_rows(job(*job_args))

    return run


def make_price_bar(ticker, date, close, loaded_at):
    return ticker, date, None, None, None, close, None, loaded_at


def make_message(
    msg_id, received_at, labels, subject="Hello", mailbox="a@post.example"
):
    return msg_id, mailbox, received_at, labels, ("text/plain", [("Subject", subject)])


def test_price_upsert_keeps_latest_version(deliver):
    first_batch = [
        make_price_bar("A", "2024-01-01", 1.0, FEB),
        make_price_bar("A", "2024-02-01", 2.0, FEB),
        make_price_bar("B", "2024-12-01", 3.0, DEC),
    ]
    deliver(upsert_prices, "price_bars", first_batch)
    second_batch = [
        make_price_bar("A", "1/1/2024", 9.0, JAN),
        make_price_bar("A", "2/1/2024", 2.5, FEB),
        make_price_bar("B", "2024-12-01", None, DEC),
    ]
    expected = to_sorted_rows(
        [("A", JAN, 1.0, FEB), ("A", FEB, 2.5, FEB), ("B", DEC, 3.0, DEC)]
    )
    assert deliver(upsert_prices, "price_bars", second_batch, fail_after=1) == expected
    assert deliver(upsert_prices, "price_bars", first_batch) == expected


def test_windows_include_late_and_corrected_bars(deliver):
    def job(bars, state_dir):
        return track_latest_windows(bars, state_dir, length=2)

    first_batch = [
        make_price_bar("A", "2024-01-01", 1.0, FEB),
        make_price_bar("A", "2024-12-01", 3.0, FEB),
        make_price_bar("B", "2024-01-01", 7.0, FEB),
    ]
    assert deliver(job, "price_bars", first_batch) == [
        ("A", JAN, DEC, [1, 3]),
        ("B", JAN, JAN, [7]),
    ]
    second_batch = [
        make_price_bar("A", "2024-02-01", 2.0, JAN),
        make_price_bar("A", "2024-12-01", 0.5, DEC),
        make_price_bar("A", "2024-01-01", 8.0, DEC),
    ]
    assert deliver(job, "price_bars", second_batch, fail_after=1) == [
        ("A", FEB, DEC, [2, 0.5]),
        ("B", JAN, JAN, [7]),
    ]


@pytest.mark.parametrize("fail_after", [1, 2])
def test_only_changed_books_are_reindexed(spark, deliver, fail_after):
    unchanged_encode_count = spark.sparkContext.accumulator(0)

    def encoder(texts):
        unchanged_encode_count.add(sum(text == "steady" for text in texts))
        return [[len(text)] for text in texts]

    def job(extractions, state_dir):
        return maintain_book_index(extractions, state_dir, encoder, books_per_range=3)

    first_batch = [
        (1, 2, "x" * 25_000, JAN),
        (2, 1, "steady", FEB),
        (3, 1, "soon empty", JAN),
    ]
    assert [row[:2] for row in deliver(job, "book_pages", first_batch)] == [
        (1, 0),
        (1, 1),
        (1, 2),
        (2, 0),
        (3, 0),
    ]
    second_batch = [
        (1, 2, "two", FEB),
        (1, 1, "one ", JAN),
        (2, 1, "older", JAN),
        (3, 1, None, DEC),
    ]
    assert deliver(job, "book_pages", second_batch, fail_after) == [
        (1, 0, "one two", [7]),
        (2, 0, "steady", [6]),
    ]
    assert unchanged_encode_count.value == 1


def test_transcripts_handle_out_of_order_turns(deliver):
    deliver(
        maintain_transcripts,
        "conversations",
        [(1, 2, "b", "late"), (2, 0, None, "alone"), (3, None, "a", "x")],
    )
    second_batch = [(1, 0, "a", "early"), (1, 2, "b", "late"), (1, 2, "c", "rival")]
    expected = [(1, 2, "\na: early\nb: late"), (2, 1, "\n: alone")]
    assert (
        deliver(maintain_transcripts, "conversations", second_batch, fail_after=1)
        == expected
    )


def test_unread_counts_ignore_redelivered_messages(deliver):
    first_batch = [
        make_message("1", JAN, ["UNREAD", "UNREAD"]),
        make_message("2", DEC, None, mailbox="b@post.example"),
    ]
    deliver(count_unread, "mail_messages", first_batch * 2)
    counts = deliver(
        count_unread,
        "mail_messages",
        [first_batch[0], make_message("3", JAN, ["unread", None])],
        fail_after=1,
    )
    assert counts == [("a@post.example", 2, 1), ("b@post.example", 1, 0)]


def test_win_rates_count_each_finished_episode_once(deliver):
    won = (1, 0, 3, 7, 0, 0, 1.0, 1, True, False)
    truncated = (1, 1, 99, 7, 0, 0, None, 1, False, True)
    unfinished = (2, 0, 0, 8, 0, 0, 1.0, 1, False, False)
    assert deliver(track_win_rates, "transitions", [won, won, unfinished]) == [
        (7, 1, 1, 1.0)
    ]
    assert deliver(track_win_rates, "transitions", [won, truncated], fail_after=1) == [
        (7, 2, 1, 0.5)
    ]


@pytest.mark.parametrize("fail_after", [1, 2])
def test_tasks_are_created_exactly_once_on_failure_before_or_after_ack(
    spark, deliver, tmp_path, fail_after
):
    run_numbers = iter(range(1, 9))

    def job(messages, state_dir):
        return (
            Inbox(spark, state_dir)
            .poll(messages, next(run_numbers))
            .select("msg_id", "run_no")
        )

    first_batch = [
        make_message("1", JAN, ["UNREAD"]),
        make_message("1", JAN, ["UNREAD"]),
        make_message("2", JAN, ["INBOX"]),
    ]
    assert deliver(job, "mail_messages", first_batch, fail_after) == [("1", 1)]
    assert deliver(
        job, "mail_messages", [*first_batch, make_message("3", DEC, ["UNREAD"])]
    ) == [("1", 1), ("3", 3)]
    assert deliver(job, "mail_messages", []) == [("1", 1), ("3", 3)]
    assert to_sorted_rows(
        Inbox(spark, f"{tmp_path}/state").done.read().drop("batch_id")
    ) == [("1", JAN), ("3", DEC)]


def test_tasks_do_not_depend_on_batch_boundaries(spark, data_dir, sql, tmp_path):
    read_table(spark, data_dir, "mail_messages").repartition(3).write.parquet(
        f"{tmp_path}/feed"
    )
    messages = read_parquet_stream(
        spark, f"{tmp_path}/feed", "mail_messages", files_per_batch=1
    )
    assert_same_rows(
        Inbox(spark, f"{tmp_path}/state").poll(messages).drop("run_no"),
        sql(mail_sql.TASKS_SQL),
    )


def test_polled_mailbox_has_no_unread_mail(spark, data_dir, sql):
    assert_same_rows(
        mail.mailbox_mark_read(spark, data_dir), sql(mail_sql.POLLED_MAILBOX_SQL)
    )


def test_mailbox_poll_is_idempotent_after_redelivery(spark, tmp_path):
    messages_df = make_raw_df(
        spark,
        "mail_messages",
        [make_message("1", JAN, ["UNREAD", "A"]), make_message("2", DEC, None)] * 2,
    )
    mailbox = mail.Mailbox(spark, str(tmp_path))
    for expected_unread in (1, 0):
        mailbox.receive(messages_df)
        assert mailbox.poll() == expected_unread
        stored_df = mailbox.messages.read().select("msg_id", "label_ids", "has_task")
        assert to_sorted_rows(stored_df) == [("1", ["A"], True), ("2", None, False)]
        assert mailbox.tasks.read().count() == 1


def test_price_upsert_writes_only_changed_rows(spark, deliver, tmp_path):
    def count_rows_written():
        return sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("state/prices/*/rows/*/*.parquet")
        )

    bars = [
        make_price_bar(f"T{n}", f"{month}/{day}/2024", 1.0, FEB)
        for n in range(24)
        for month in (1, 2, 3)
        for day in (1, 2)
    ]
    stored_rows = deliver(upsert_prices, "price_bars", bars)
    assert (
        deliver(
            upsert_prices,
            "price_bars",
            [*bars[::2], make_price_bar("T1", "1/1/2024", 5.0, JAN)],
        )
        == stored_rows
    )
    assert count_rows_written() == len(bars)
    deliver(
        upsert_prices, "price_bars", [*bars, make_price_bar("T1", "1/1/2024", 5.0, DEC)]
    )
    assert count_rows_written() == len(bars) + 1


@pytest.fixture
def rows_touched(tmp_path, monkeypatch):
    """Return a function that counts the rows in table files opened for reading, and written, since its last call."""
    opened_files = set()
    seen_files = set()
    original_rows = PartitionedTable._rows

    def track_input_files(table, layout):
        df = original_rows(table, layout)
        opened_files.update(uri.removeprefix("file://") for uri in df.inputFiles())
        return df

    def count_rows_touched():
        written_files = set(tmp_path.glob("state/*/*/rows/*/*.parquet")) - seen_files
        counts = [
            sum(pq.read_metadata(file).num_rows for file in files)
            for files in (opened_files, written_files)
        ]
        seen_files.update(written_files)
        opened_files.clear()
        return counts

    monkeypatch.setattr(PartitionedTable, "_rows", track_input_files)
    return count_rows_touched


def make_year_of_messages():
    return [
        make_message(
            str(n), JAN + timedelta(hours=4 * n), ["UNREAD"] if n % 2 else None
        )
        for n in range(2000)
    ]


def test_small_batch_does_not_scan_large_task_table(spark, deliver, rows_touched):
    class InstrumentedInbox(Inbox):
        def acknowledge(self, tasks):
            super().acknowledge(tasks)
            io_counts.append(rows_touched())

    io_counts = []
    for rows in (
        make_year_of_messages(),
        [*make_year_of_messages()[::99], make_message("new", FEB, ["UNREAD"])],
    ):
        rows_touched()
        tasks = deliver(
            lambda messages, state_dir: InstrumentedInbox(spark, state_dir).poll(
                messages
            ),
            "mail_messages",
            rows,
        )
    assert io_counts == [[0, 2000], [0, 2]] and len(tasks) == 1001


def test_small_batch_reads_and_writes_only_new_rows_in_large_mailbox(
    spark, tmp_path, rows_touched
):
    mailbox = mail.Mailbox(spark, f"{tmp_path}/state")
    small_batch = [
        *make_year_of_messages()[::99],
        make_message("unread", FEB, ["UNREAD"]),
        make_message("read", FEB, []),
    ]
    for rows, expected_unread in [(make_year_of_messages(), 1000), (small_batch, 1)]:
        rows_touched()
        mailbox.receive(make_raw_df(spark, "mail_messages", rows))
        assert mailbox.poll() == expected_unread
    assert rows_touched() == [1, 4]
    assert (mailbox.messages.read().count(), mailbox.tasks.read().count()) == (
        2002,
        1001,
    )


@pytest.mark.parametrize("fail_after", [1, 2])
def test_late_mail_is_deduplicated_across_restarts_and_expired_state_is_evicted(
    spark, deliver, tmp_path, fail_after
):
    cutoff = DEC - timedelta(days=7)
    epsilon = timedelta(microseconds=1)
    pre_epoch = datetime(1960, 1, 1)
    first_batch = [
        make_message("old", JAN, ["UNREAD"]),
        make_message("latest", DEC, None),
        make_message("ancient", pre_epoch, ["UNREAD"]),
    ]
    second_batch = [
        make_message("on time", cutoff, ["UNREAD"], "A"),
        make_message("late", cutoff - epsilon, ["UNREAD"], None),
    ]
    deliver(poll_recent_mail, "mail_messages", first_batch * 2)
    log = deliver(
        poll_recent_mail,
        "mail_messages",
        [*first_batch, *second_batch * 2, make_message("read", FEB, [])],
        fail_after,
    )
    assert [(msg_id, *rest) for msg_id, _, *rest in log] == [
        ("ancient", pre_epoch, 0, False, 1, "Hello"),
        ("late", cutoff - epsilon, 1, True, 1, ""),
        ("latest", DEC, 0, False, 0, None),
        ("old", JAN, 0, False, 1, "Hello"),
        ("on time", cutoff, 1, False, 1, "A"),
        ("read", FEB, 1, True, 0, None),
    ]
    assert deliver(poll_recent_mail, "mail_messages", first_batch + second_batch) == log
    state_df = spark.read.format("statestore").load(f"{tmp_path}/state/checkpoint")
    # State is retained for one second beyond the horizon, so "late" has not been evicted yet.
    assert to_sorted_rows(state_df.select("key.msg_id")) == [
        ("late",),
        ("latest",),
        ("on time",),
    ]


def test_late_mail_lookup_prunes_partitions_and_longer_horizon_adds_no_duplicates(
    spark, deliver, rows_touched
):
    def make_job(horizon_days):
        return (
            lambda messages, state_dir: WatermarkedInbox(
                spark, state_dir, horizon_days
            ).poll(messages)
            or []
        )

    deliver(make_job(0.5), "mail_messages", make_year_of_messages())
    rows_touched()
    for msg_id in ("first", "second"):
        deliver(
            make_job(1000),
            "mail_messages",
            [*make_year_of_messages()[:3], make_message(msg_id, DEC, ["UNREAD"])],
        )
        assert rows_touched() == [31 * 6, 2]
