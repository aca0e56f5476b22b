"""Fault injection for testing that streaming jobs recover from restarts and crashes."""

from collections.abc import Callable
from dataclasses import asdict, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugeline.sinks.staging import Batch
from gaugeline.sources.replay import PollReplay
from gaugeline.streaming.run import BatchWriter, RunOptions

StartJob = Callable[[DataFrame, RunOptions], StreamingQuery]


class RehearsedCrash(Exception):
    """Raised to fail a job after a batch is written but before it is checkpointed."""


class _CrashingRun(RunOptions):
    def _start_batches(
        self, df: DataFrame, write_batch: BatchWriter, mode: str
    ) -> StreamingQuery:
        def write_and_crash(batch_df: DataFrame, batch: Batch) -> None:
            write_batch(batch_df, batch)
            raise RehearsedCrash(
                f"batch {batch.number} was written and will be replayed"
            )

        return super()._start_batches(df, write_and_crash, mode)


def crash_after_writing(
    start_job: StartJob, messages: DataFrame, run: RunOptions
) -> None:
    """Run a job until it writes its next batch, then crash it before the checkpoint commit."""
    try:
        start_job(
            messages, _CrashingRun(**asdict(replace(run, once=True)))
        ).awaitTermination()
    except StreamingQueryException as exc:
        if RehearsedCrash.__name__ not in str(exc):
            raise


def run_recovery_drill(
    start_job: StartJob, replay: PollReplay, run: RunOptions
) -> None:
    """Replay a recorded log through a job with interruptions that should not affect its output.

    The job is stopped halfway. It then crashes between writing a batch and checkpointing it, so
    the next run writes that batch again. Finally, it is restarted with no new input.
    """
    replay.feed(start_job(replay.stream(), run), polls=replay.polls_left // 2)
    replay.deliver()
    crash_after_writing(start_job, replay.stream(), run)
    replay.feed(start_job(replay.stream(), run))
    start_job(replay.stream(), replace(run, once=True)).awaitTermination()
