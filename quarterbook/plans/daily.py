"""Daily rebuild: one full refresh for each date on which documents were fetched.

An external scheduler, such as cron, triggers the job. The job itself only tracks which dates are still pending.
"""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, xxhash64

from quarterbook.functions.periods import utc_date
from quarterbook.operators import quality
from quarterbook.plans import build, ingestion
from quarterbook.session import run_concurrently
from quarterbook.sources.files import RecordLog
from quarterbook.sources.tables import create_literal_table, read_table, union_by_name
from quarterbook.sources.warehouse import FACT_TABLE, RAW_FACTS, RAW_SERIES, Warehouse

log = logging.getLogger(__name__)

INGEST_RETRIES = 2
RETRY_DELAY_SECONDS = 10

_RUNS_SCHEMA = (
    "run_date DATE, fact_rows BIGINT, series_rows BIGINT, mart_rows BIGINT, mart_companies BIGINT, "
    "total_revenue DOUBLE, failed_checks INT"
)


class DailyRefresh:
    """Rebuilds a warehouse as of the end of a UTC day, and logs every step attempt."""

    def __init__(
        self,
        warehouse: Warehouse,
        feeds: Sequence[ingestion.Feed],
        companies: DataFrame,
        retry_pause: float = RETRY_DELAY_SECONDS,
    ):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._feeds = feeds
        self._companies = companies
        self._retry_pause = retry_pause
        self._indexes: dict[str, DataFrame] = {}
        self._fetches: dict[date, tuple[int, int]] = {}
        self._steps = RecordLog(self._spark, warehouse.path("runs", "steps"))
        self._runs = RecordLog(self._spark, warehouse.path("runs", "days"))

    def run_outstanding(self) -> None:
        """Backfill, oldest first, every fetch date that has no completed run for its current set of documents."""
        self._take_stock()
        completed_runs = self._finished()
        for run_date in sorted(self._fetches):
            if completed_runs.get(run_date, {}).get("documents") != self._fingerprint(
                run_date
            ):
                self._run(run_date)
        # Running an older date rolls the tables back, and a failed run leaves them partially updated. In both cases
        # the latest date must be republished.
        completed_runs = self._finished()
        if completed_runs and self._runs.last() != completed_runs[max(completed_runs)]:
            self._run(max(completed_runs))

    def run_day(self, run_date: date) -> None:
        """Rebuild from all documents fetched by the end of ``run_date``. Failing checks do not stop the run."""
        self._take_stock()
        self._run(run_date)

    def report(self) -> DataFrame:
        """Return the metrics of the latest completed run for each date."""
        rows = [
            (run_date, *run["figures"], len(run["failed_checks"]))
            for run_date, run in self._finished().items()
        ]
        return create_literal_table(self._spark, rows, _RUNS_SCHEMA)

    def require_passing(self) -> None:
        """Raise ``QualityError`` if any checks failed on the tables published by the latest run."""
        latest_run = self._runs.last()
        if latest_run is not None and latest_run.get("failed_checks"):
            raise quality.QualityError(
                f"Failed checks on {latest_run['run_date']}: {', '.join(latest_run['failed_checks'])}"
            )

    def step_log(self) -> DataFrame:
        """Return one row per step attempt, with its status and error."""
        rows = [
            (
                date.fromisoformat(step["run_date"]),
                step["step"],
                step["attempt"],
                step["status"],
                step.get("error"),
            )
            for step in self._steps.records()
        ]
        return create_literal_table(
            self._spark,
            rows,
            "run_date DATE, step STRING, attempt INT, status STRING, error STRING",
        )

    def _take_stock(self) -> None:
        """Snapshot the fetch count and checksum per UTC date. Documents arriving later make their date pending again."""
        fetch_date_col = utc_date("fetched_at").alias("day")
        fetch_hash_dfs = [
            feed.documents.select(
                fetch_date_col,
                xxhash64(feed.key, "document_id", "fetched_at").alias("mark"),
            )
            for feed in self._feeds
        ]
        stats_df = (
            union_by_name(*fetch_hash_dfs)
            .groupBy("day")
            .agg(F.count("*"), F.sum(col("mark").cast("decimal(38, 0)")))
        )
        self._fetches = {
            fetch_date: (count, int(checksum))
            for fetch_date, count, checksum in stats_df.collect()
        }
        self._indexes = {}

    def _fingerprint(self, run_date: date) -> list[int]:
        """Return the cumulative count and checksum, so a late-arriving document also invalidates subsequent dates."""
        daily_stats = [
            stats
            for fetch_date, stats in self._fetches.items()
            if fetch_date <= run_date
        ]
        return [sum(values) for values in zip(*daily_stats, strict=True)]

    def _run(self, run_date: date) -> None:
        warehouse = self._warehouse
        run_step = partial(self._step, run_date)
        run_record = {
            "run_date": run_date.isoformat(),
            "documents": self._fingerprint(run_date),
        }
        self._runs.append({**run_record, "finished": False})
        ingest_tasks = {
            f"ingest_{feed.name}": partial(self._ingest, feed, run_date)
            for feed in self._feeds
        }
        run_concurrently(
            self._spark,
            [
                partial(run_step, name, task, INGEST_RETRIES)
                for name, task in ingest_tasks.items()
            ],
        )
        run_step(
            "load",
            partial(build.load_raw, warehouse, ingestion.get_landing_dir(warehouse)),
        )
        run_step("transform", partial(build.transform, warehouse, self._companies))
        self._runs.append(
            {
                **run_record,
                "finished": True,
                **run_step("check", self._check_and_measure),
            }
        )

    def _finished(self) -> dict[date, dict]:
        return {
            date.fromisoformat(run["run_date"]): run
            for run in self._runs.records()
            if run["finished"]
        }

    def _ingest(self, feed: ingestion.Feed, run_date: date) -> None:
        # Cache the index so that document bodies are validated only once across all run dates.
        if feed.name not in self._indexes:
            self._indexes[feed.name] = feed.index()
        before_cutoff = col("fetched_at") < datetime(
            run_date.year, run_date.month, run_date.day, tzinfo=UTC
        ) + timedelta(days=1)
        filtered_feed = replace(feed, documents=feed.documents.filter(before_cutoff))
        ingestion.run_ingest(
            self._warehouse,
            filtered_feed,
            self._indexes[feed.name].filter(before_cutoff),
        )

    def _check_and_measure(self) -> dict:
        warehouse = self._warehouse
        raw_facts_count, raw_series_count, mart_totals, check_results = (
            run_concurrently(
                self._spark,
                [
                    lambda: warehouse.table(RAW_FACTS).count(),
                    lambda: warehouse.table(RAW_SERIES).count(),
                    warehouse.table(FACT_TABLE)
                    .agg(F.count("*"), count_distinct("company_id"), F.sum("revenue"))
                    .first,
                    lambda: build.check(warehouse).collect(),
                ],
            )
        )
        failed_checks = [
            row.check_name for row in check_results if row.status == quality.FAIL
        ]
        return {
            "figures": [raw_facts_count, raw_series_count, *mart_totals],
            "failed_checks": failed_checks,
        }

    def _step(
        self, run_date: date, name: str, action: Callable[[], Any], max_retries: int = 0
    ) -> Any:
        for attempt in range(1, max_retries + 2):
            record = {
                "run_date": run_date.isoformat(),
                "step": name,
                "attempt": attempt,
            }
            try:
                result = action()
            except Exception as error:
                self._steps.append({**record, "status": "failed", "error": str(error)})
                if attempt > max_retries:
                    raise
                log.warning("%s failed for %s; trying again: %s", name, run_date, error)
                time.sleep(self._retry_pause)
            else:
                self._steps.append({**record, "status": "succeeded"})
                return result


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily rebuild for each fetch date, and return the metrics of each run."""
    companies = read_table(spark, data_dir, "companies")
    job = DailyRefresh(
        Warehouse.in_scratch(spark), ingestion.read_feeds(spark, data_dir), companies
    )
    job.run_outstanding()
    return job.report()
