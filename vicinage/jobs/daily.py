"""Daily batch job for saved collections: merge each day's writes, then run that day's lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinage.jobs.writes import LOG_SOURCE, apply_writes
from vicinage.operators.lookups import get_states
from vicinage.operators.upserts import RECORD_KEYS
from vicinage.session import new_temp_path
from vicinage.sources.files import Folder
from vicinage.sources.namespace import Namespace

ANSWERS = "answers"
_ANSWERS_SCHEMA = """lookup_id bigint, found boolean, vector array<float>, attr_pairs array<string>, last_seq bigint,
    answered_on date"""

# Days count from the Unix epoch. Lookups with a null timestamp go to a sentinel partition, run with the last day.
_JOB = "daily_cycle"
_NOT_BEGUN = -(1 << 31)
_NO_DAY = (1 << 31) - 1


class _DayPartitionedLog:
    """A log staged once and partitioned by day, so that each batch reads only its own rows."""

    def __init__(self, rows: DataFrame, timestamp_col: str):
        self._rows = rows
        self._folder = Folder(
            rows.sparkSession, new_temp_path(rows.sparkSession, "days")
        )
        dated_df = rows.withColumn(
            "_day",
            F.coalesce(F.unix_date(F.col(timestamp_col).cast("date")), F.lit(_NO_DAY)),
        )
        dated_df.hint("rebalance", "_day").write.partitionBy("_day").parquet(
            self._folder / "log"
        )
        names = self._folder.names_in("log")
        self.days = {
            int(name.removeprefix("_day="))
            for name in names
            if name.startswith("_day=")
        }

    def read(self, days: set[int]) -> DataFrame:
        partition_paths = (self._folder / f"log/_day={day}" for day in days)
        return self._rows.sparkSession.read.schema(self._rows.schema).parquet(
            *partition_paths
        )


def _answer(namespace: Namespace, lookups: DataFrame, day: int) -> None:
    states = get_states(
        *namespace.look_up(lookups.select("lookup_id", *RECORD_KEYS).distinct()),
        LOG_SOURCE,
    )
    answers = states.drop(*RECORD_KEYS).withColumn(
        "answered_on", F.date_from_unix_date(F.lit(day))
    )
    namespace.save_report(ANSWERS, answers, append=True)


def run_daily_batches(
    namespace: Namespace, writes: DataFrame, lookups: DataFrame, resume: bool = False
) -> DataFrame:
    """Process both logs in daily batches by ``logged_at`` and ``requested_at``, and return the saved ``answers``.

    A lookup sees the valid writes logged up to the end of its day, or all of them if it has no timestamp. Invalid
    writes are quarantined, and lookups on unknown collections are dropped. Each batch reads only the buckets for its
    keys and commits its records and answers atomically, so ``resume`` continues an interrupted run from the next day.
    """
    writes = _DayPartitionedLog(writes, "logged_at")
    lookups = _DayPartitionedLog(
        namespace.catalog.attach(lookups).select(
            "lookup_id", *RECORD_KEYS, "requested_at"
        ),
        "requested_at",
    )
    if not resume:
        with namespace.atomic():
            namespace.forget_report(ANSWERS)
            namespace.set_progress(_JOB, _NOT_BEGUN)

    days = sorted((writes.days | lookups.days) - {_NO_DAY}) or [0]
    for day in (day for day in days if day > namespace.progress(_JOB, _NOT_BEGUN)):
        batch_days = {day, _NO_DAY} if day == days[-1] else {day}
        with namespace.atomic():
            if batch_days & writes.days:
                apply_writes(namespace, writes.read(batch_days & writes.days))
            if batch_days & lookups.days:
                _answer(namespace, lookups.read(batch_days & lookups.days), day)
            namespace.set_progress(_JOB, day)
    return namespace.report(ANSWERS, _ANSWERS_SCHEMA)
