"""CLI entry point: ``python -m tenderspark JOB --tables FOLDER [--store FOLDER] [--output FOLDER]``."""

import argparse
import inspect
from datetime import UTC, date, datetime

from tenderspark.documents.feed import export_feed
from tenderspark.jobs import (
    capturing,
    chain,
    delivering,
    enriching,
    exporting,
    feed_cycle,
    learning,
    loading,
    monitoring,
    storing,
)
from tenderspark.session import build_session
from tenderspark.sources.inbox import Files
from tenderspark.sources.tables import Tables

# argparse settings for each job option, keyed by the job method's parameter name.
CLI_OPTIONS = {
    "files": {"help": "a folder of files to read instead of the inbox table"},
    "links": {"help": "a Parquet table of attachment_id and doc_id"},
    "origins": {
        "nargs": "+",
        "choices": chain.ORIGINS,
        "help": "only these kinds of source",
    },
    "source": {"help": "only this source"},
    "sources": {"nargs": "+", "help": "only these sources"},
    "since": {
        "type": datetime.fromisoformat,
        "help": "only notices changed from this time on",
    },
    "compat": {"action": "store_true", "help": "reproduce the older feed's values"},
    "day": {"type": date.fromisoformat, "help": "only this day"},
    "first_day": {"type": date.fromisoformat},
    "last_day": {"type": date.fromisoformat},
}


class Jobs:
    """CLI jobs. Each public method is exposed as a subcommand."""

    def __init__(self, tables: Tables, output: str, run_time: datetime):
        self.tables = tables
        self.output = output
        self.run_time = run_time

    def capture(self, source: str | None = None) -> None:
        """Parse saved portal pages into notice files."""
        tables = self.tables
        pages = tables.read("portal_pages")
        capturing.capture_notices(
            pages, tables.profiles, tables.lookups, self.output, self.run_time, source
        )

    def normalize(self) -> None:
        """Normalise scraped rows into nested notices with CPV codes."""
        capturing.normalize_with_cpvs(
            self.tables.listing(),
            self.tables.profiles,
            self.tables.lookups,
            self.output,
        )

    def document_tables(self) -> None:
        """Save the table from each paginated document as CSV."""
        capturing.save_document_tables(self.tables.read("table_cells"), self.output)

    def load_xml(self, files: str | None = None) -> None:
        """Convert bulk XML to notice files."""
        loading.load_bulk_xml(
            self._files("xml", files), self.tables.lookups, self.output, self.run_time
        )

    def load_csv(self, files: str | None = None) -> None:
        """Convert CSV dumps to notice files."""
        loading.load_bulk_csv(
            self._files("csv", files), self.tables.lookups, self.output, self.run_time
        )

    def load_bulletins(self, files: str | None = None) -> None:
        """Convert JSON bulletins to notice files."""
        loading.load_bulletins(
            self._files("bulletin", files),
            self.tables.lookups,
            self.output,
            self.run_time,
        )

    def upload_lookups(self, files: str | None = None) -> None:
        """Load uploaded lookup mappings into the store."""
        storing.upload_lookups(self._files("lookup", files), self.tables)

    def import_notices(self, files: str | None = None) -> None:
        """Validate and stage landed notice files."""
        loading.import_landing(self._files("notices", files), self.output)

    def import_audit(self, files: str | None = None) -> None:
        """Load audit re-crawl files."""
        loading.import_audit(self._files("audit", files), self.output, self.run_time)

    def merge(self, files: str | None = None) -> None:
        """Upsert landed notices and their child records into the store."""
        storing.import_and_upsert(self._files("notices", files), self.tables)

    def translate(self) -> None:
        """Populate the store's English text columns from stored translations."""
        enriching.apply_stored_translations(self.tables)

    def attach_lots(self, links: str) -> None:
        """Add lots extracted from attachments to the store."""
        enriching.attach_document_lots(
            self.tables, self.tables.spark.read.parquet(links)
        )

    def feed_cycle(self) -> None:
        """Export notices changed since the last run, deliver the valid ones, and unpublish the rest in the store."""
        feed_cycle.run_feed_cycle(self.tables, self.output, self.run_time)

    def export_feed(self, since: datetime | None = None, compat: bool = False) -> None:
        """Write the customer feed once and split it into valid and invalid files, without changing the store."""
        feed = export_feed(
            self.tables.notices, self.tables.profiles, since, self.run_time, compat
        )
        files = exporting.write_feed(feed, self.output, self.run_time)
        exporting.validate_feed(
            files, self.tables.read("tender"), f"{self.output}/validated"
        )

    def export_xml(self) -> None:
        """Write the notices changed since the last run as XML."""
        exporting.export_changed_xml(self.tables.notices, self.output, self.run_time)

    def export_full(
        self, first_day: date, last_day: date, sources: list[str] | None = None
    ) -> None:
        """Write the notices changed within a date range as full JSON documents."""
        exporting.export_full_json(
            self.tables.notices, self.output, first_day, last_day, sources
        )

    def deliver(self, files: str | None = None) -> None:
        """Copy notice files to the customer delivery directories."""
        delivering.deliver_files(
            self._files("notices", files), self.tables.profiles, self.output
        )

    def landing_to_delivery(self, files: str | None = None) -> None:
        """Import, store, export and deliver landed notice files."""
        chain.run_landing_to_delivery(
            self._files("notices", files), self.tables.profiles, self.output
        )

    def sources_to_feed(self, origins: list[str] | None = None) -> None:
        """Capture and load the raw sources, then import, store, export and deliver their notices."""
        chain.run_sources_to_feed(
            self.tables, self.output, self.run_time, origins or chain.ORIGINS
        )

    def field_quality(self) -> None:
        """Report field completeness and logged field errors for each source."""
        monitoring.write_field_quality(
            self.tables.notices, self.tables.read("log_lines"), self.output
        )

    def reports(self, day: date | None = None) -> None:
        """Write the daily reports by country and by source."""
        read = self.tables.read
        lookups = self.tables.lookups
        monitoring.write_country_report(
            read("tender"), read("customer_details"), lookups, self.output, day
        )
        monitoring.write_source_report(
            read("tender"), read("app_sources"), lookups, self.output, day
        )

    def health(
        self,
        first_day: date | None = None,
        last_day: date | None = None,
        files: str | None = None,
    ) -> None:
        """Update the health table."""
        logs = self.tables.read("log_lines")
        registry = self.tables.read("app_sources")
        monitoring.update_health(
            logs,
            self._files("notices", files),
            registry,
            self.output,
            first_day,
            last_day,
        )

    def learn_divisions(self) -> None:
        """Train and save the CPV division classifier."""
        learning.train_division_classifier(self.tables.read("tender"), self.output)

    def _files(self, inbox_folder: str, override_folder: str | None) -> Files:
        return override_folder or self.tables.inbox(inbox_folder)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tenderspark")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in vars(Jobs).items():
        if name.startswith("_"):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--tables", required=True, help="the folder of the Parquet tables"
        )
        subparser.add_argument(
            "--store",
            help="where jobs commit new versions of the tables; by default their folder",
        )
        subparser.add_argument(
            "--output",
            help="the job's own output folder; by default <store>/output/<job>",
        )
        subparser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            help="by default the current time in UTC",
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                required=parameter.default is parameter.empty,
                **CLI_OPTIONS[parameter.name],
            )
    return parser


def main(argv: list[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    run_time = options.pop("run_time") or datetime.now(UTC).replace(tzinfo=None)
    job = options.pop("job")
    tables = Tables(build_session(), options.pop("tables"), options.pop("store"))
    output = options.pop("output") or f"{tables.journal.folder}/output/{job.__name__}"
    job(Jobs(tables, output, run_time), **options)


if __name__ == "__main__":
    main()
