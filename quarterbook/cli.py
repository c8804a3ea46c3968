"""The command line: one entry point per job. It exits with 1 if a check fails or something is missing."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quarterbook.domain import MACROS, MARGINS, OBSERVATION_START
from quarterbook.operators import guard, quality
from quarterbook.plans import (
    adhoc,
    audits,
    build,
    daily,
    dashboard,
    ingestion,
    learning,
    merges,
)
from quarterbook.queries import all_queries
from quarterbook.session import build_session
from quarterbook.sources import files, json_folders, registries, schemas
from quarterbook.sources.scratch import materialize
from quarterbook.sources.tables import create_literal_table, read_table
from quarterbook.sources.warehouse import COMPANY_DIMENSION, FACT_TABLE, Warehouse
from quarterbook.streaming import deliveries, fetches, requests
from quarterbook.streaming.landing import FILES_PER_BATCH, Landing

log = logging.getLogger("quarterbook")

# Each stream and the table whose rows land for it.
_STREAM_INPUTS = {
    "mart": "fact_deliveries",
    "alerts": "fact_deliveries",
    "dedup": "fact_deliveries",
    "monitor": "fact_deliveries",
    "filings": "facts_documents",
    "series": "series_documents",
    "audit": "sql_requests",
}
_MERGES = {
    "deliveries": merges.merge_deliveries,
    "filings": merges.merge_filings,
    "series": merges.merge_series,
}


class RefusedError(RuntimeError):
    """A command could not do what it was asked."""


@dataclass(frozen=True)
class Job:
    """The commands, as methods over a session and the parsed options."""

    spark: SparkSession
    options: argparse.Namespace

    def refresh(self) -> None:
        """Rebuild the whole warehouse from the fetched documents, and check it."""
        feeds = [self._filings_feed(), self._series_feed()]
        quality.require_passing(
            build.refresh(self._warehouse, feeds, self._input("companies"))
        )

    def daily(self) -> None:
        """Rebuild as of one fetch day, or of every day that is outstanding."""
        job = daily.DailyRefresh(
            self._warehouse,
            [self._filings_feed(), self._series_feed()],
            self._input("companies"),
        )
        if self.options.day:
            job.run_day(self.options.day)
        else:
            job.run_outstanding()
        _show_preview(job.report().orderBy("run_date", ascending=False))
        job.require_passing()

    def ingest_filings(self) -> None:
        """Flatten the current facts documents and land them."""
        ingestion.run_ingest(self._warehouse, self._filings_feed())

    def ingest_series(self) -> None:
        """Flatten the current series documents and land them."""
        ingestion.run_ingest(self._warehouse, self._series_feed())

    def load(self) -> None:
        """Load the landed files into the raw tables."""
        _show_preview(
            build.load_raw(
                self._warehouse,
                self.options.landed or ingestion.get_landing_dir(self._warehouse),
            )
        )

    def build(self) -> None:
        """Publish the views and marts from the raw tables, and check them."""
        build.transform(self._warehouse, self._input("companies"))
        self.check()

    def check(self) -> None:
        """Run the data-quality checks on the published marts."""
        quality.require_passing(build.check(self._warehouse))

    def coverage(self) -> None:
        """Verify that the raw tables hold every registered company and series."""
        raw = [self._warehouse.table(table) for table, _ in build.RAW_SOURCES.values()]
        series = registries.series_registry(self.spark, self.options.data)
        report = quality.source_coverage(*raw, self._input("companies"), series)
        quality.require_coverage(
            self._warehouse.write_report("source_coverage", report)
        )

    def quarantine(self) -> None:
        """Split the published fact table into a clean and a quarantine table."""
        _show_preview(
            audits.quarantine(self._warehouse, self._warehouse.table(FACT_TABLE))
            .groupBy("violations")
            .count()
        )

    def merge(self) -> None:
        """Merge delivered facts, refetched filings or revised series into the warehouse, and report the changes."""
        folder = self._result_folder(f"merge_{self.options.what}")
        _show_preview(
            _write_and_reload(
                _MERGES[self.options.what](self._warehouse, self.options.data), folder
            )
        )

    def stream(self) -> None:
        """Process the files that have landed since the last run, and stop."""
        spark, chosen = self.spark, self.options
        landing = Landing(
            self._warehouse,
            _STREAM_INPUTS[chosen.job],
            chosen.landing,
            chosen.files_per_batch,
        )
        match chosen.job:
            case "mart":
                deliveries.refresh_mart(
                    landing, merges.IncrementalMart(self._warehouse, chosen.data)
                )
            case "alerts":
                deliveries.raise_alerts(
                    landing,
                    merges.read_raw_source(self._warehouse, chosen.data, "raw_facts"),
                )
            case "dedup":
                deliveries.deduplicate(landing)
            case "monitor":
                deliveries.monitor(landing)
            case "filings":
                concepts = registries.concept_registry(spark, chosen.data)
                fetches.ingest_documents(landing, self._input("companies"), concepts)
            case "series":
                fetches.refresh_series(
                    landing, registries.series_registry(spark, chosen.data)
                )
            case "audit":
                requests.audit(landing)

    def report(self) -> None:
        """Write the dashboard's tables for every saved comparison."""
        dashboard.write_comparison_report(self._warehouse, self._input("comparisons"))

    def compare(self) -> None:
        """Write the dashboard's tables for two companies, and show their newest rows."""
        chosen = self.options
        folder = self._result_folder("compare")
        row = (
            0,
            chosen.company_a,
            chosen.company_b,
            chosen.margin,
            chosen.macro,
            chosen.year_from,
            chosen.year_to,
        )
        settings = create_literal_table(self.spark, [row], schemas.COMPARISONS)
        for name, panel in dashboard.build_comparison_panels(
            self._warehouse, settings
        ).items():
            print(name)
            newest_first = [
                column for column in panel.columns if column == "quarter_start"
            ] or ["comparison_id"]
            _show_preview(
                _write_and_reload(panel, files.child(folder, name))
                .orderBy(newest_first, ascending=False)
                .drop("comparison_id")
            )

    def catalog(self) -> None:
        """List every column of the published models, with its type and how often it is null."""
        columns = materialize(build.describe_columns(self._warehouse)).orderBy(
            "model_name", "column_no"
        )
        columns.show(columns.count(), truncate=False)

    def learn(self) -> None:
        """Write predicted strategies and revenue forecasts, each with a report of how good it is."""
        warehouse = self._warehouse
        facts = self._warehouse.table(FACT_TABLE)
        predicted = learning.classify_strategies(
            warehouse, facts, warehouse.table(COMPANY_DIMENSION)
        )
        warehouse.write_report("predicted_strategies", predicted)
        warehouse.write_report(
            "revenue_forecast", learning.forecast_revenue(warehouse, facts)
        )

    def export(self) -> None:
        """Export the published fact table in order."""
        dashboard.write_ordered_export(self._warehouse)

    def sql(self) -> None:
        """Run one read-only query on the published marts."""
        outcome = adhoc.run_sql(self._warehouse, self.options.text)
        if outcome.result is None:
            raise RefusedError(
                f"Query {outcome.status}: {outcome.error or outcome.reason}"
            )
        self._deliver(outcome.result)

    def ask(self) -> None:
        """Answer one plain-language question from the published fact table, and write the result's rows."""
        reply, result = adhoc.ask(self._warehouse, self.options.question)
        if reply.answer is None:
            raise RefusedError(
                reply.reason
                or "The question was not understood; the sql command takes any query."
            )
        print(reply.answer, reply.sql_text, sep="\n\n")
        _show_preview(
            _write_and_reload(result, self._result_folder("ask")).orderBy(
                "period", "value", ascending=False
            )
        )

    def query(self) -> None:
        """Run a named query over the input tables."""
        self._deliver(all_queries()[self.options.name](self.spark, self.options.data))

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    def _input(self, name: str) -> DataFrame:
        return read_table(self.spark, self.options.data, name)

    def _filings_feed(self) -> ingestion.Feed:
        folder = self.options.facts_folder
        fetched = (
            json_folders.read_facts_folder(self.spark, folder)
            if folder
            else self._input("facts_documents")
        )
        registry = registries.concept_registry(self.spark, self.options.data)
        return ingestion.build_filings_feed(fetched, self._input("companies"), registry)

    def _series_feed(self) -> ingestion.Feed:
        folder = self.options.series_folder
        fetched = (
            json_folders.read_series_folder(self.spark, folder)
            if folder
            else self._input("series_documents")
        )
        registry = registries.series_registry(self.spark, self.options.data)
        return ingestion.build_series_feed(
            fetched, registry, self.options.start.isoformat()
        )

    def _result_folder(self, command: str) -> str:
        """Where a command's full result goes. A taken folder is refused before any work is done."""
        stamped = self._warehouse.path(
            "results", f"{command}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        )
        folder = self.options.output or stamped
        if files.exists(self.spark, folder):
            raise RefusedError(f"{folder} exists already; name a new folder.")
        return folder

    def _deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            _show_preview(result)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(Job(SparkSession.getActiveSession() or build_session(), options))
    except (
        quality.QualityError,
        FileNotFoundError,
        AnalysisException,
        RefusedError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    warehouse, data, filings, series, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument("--warehouse", required=True, help="the warehouse's folder")
    data.add_argument("--data", required=True, help="the folder of input tables")
    filings.add_argument(
        "--facts-folder",
        help="read CIK<cik>.json files instead of the facts_documents table",
    )
    series.add_argument(
        "--series-folder",
        help="read <series_id>.json files instead of the series_documents table",
    )
    series.add_argument(
        "--start",
        type=date.fromisoformat,
        default=OBSERVATION_START,
        help="first observation date",
    )
    output.add_argument("--output", help="a new folder for the full result, as Parquet")

    parser = argparse.ArgumentParser(prog="quarterbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Job], None], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), parents=shared, help=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    command(Job.refresh, warehouse, data, filings, series)
    command(Job.daily, warehouse, data, filings, series).add_argument(
        "--day", type=date.fromisoformat
    )
    command(Job.ingest_filings, warehouse, data, filings)
    command(Job.ingest_series, warehouse, data, series)
    command(Job.load, warehouse).add_argument(
        "--landed", help="a folder with raw_facts and raw_series to load instead"
    )
    command(Job.build, warehouse, data)
    command(Job.check, warehouse)
    command(Job.coverage, warehouse, data)
    command(Job.quarantine, warehouse)
    command(Job.merge, warehouse, data, output).add_argument("what", choices=_MERGES)
    stream = command(Job.stream, warehouse, data)
    stream.add_argument("job", choices=_STREAM_INPUTS)
    stream.add_argument(
        "--landing", required=True, help="the folder in which Parquet files land"
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    command(Job.report, warehouse, data)
    compare = command(Job.compare, warehouse, output)
    compare.add_argument("company_a")
    compare.add_argument("company_b")
    compare.add_argument("--margin", choices=MARGINS, default="operating_margin")
    compare.add_argument("--macro", choices=MACROS, default="cpi")
    compare.add_argument("--year-from", type=int)
    compare.add_argument("--year-to", type=int)
    command(Job.catalog, warehouse)
    command(Job.learn, warehouse)
    command(Job.export, warehouse)
    command(Job.sql, warehouse, output).add_argument("text")
    command(Job.ask, warehouse, output).add_argument("question")
    command(Job.query, data, output).add_argument("name", choices=sorted(all_queries()))
    return parser


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    log.info("All rows are in %s", folder)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _show_preview(rows: DataFrame) -> None:
    rows.show(guard.PREVIEW_ROWS, truncate=False)
