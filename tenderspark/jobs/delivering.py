"""Deliver notice files to customer folders and write delivery manifests."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderspark import schemas
from tenderspark.functions.arrays import compact_array
from tenderspark.functions.dates import timestamp_literal
from tenderspark.jobs.loading import load_new_files
from tenderspark.operators.delivery import (
    build_delivery_manifest,
    feed_route,
    files_to_forward,
    find_resent_files,
    route_deliveries,
)
from tenderspark.operators.joins import broadcast_if_result_small
from tenderspark.operators.profiles import with_profile
from tenderspark.sinks.batches import stamped_name
from tenderspark.sinks.files import (
    Framing,
    is_valid_file_name,
    safe_name,
    write_presorted_files,
)
from tenderspark.sinks.journal import Batch, Journal

DELIVERIES_SCHEMA = schemas.record(
    (schemas.BIGINT, "file_id"),
    (schemas.DATE, "landed_on"),
    (schemas.STRING, "file_name source_name tier feed_folder partner_folder"),
    (schemas.BOOLEAN, "is_delivered"),
)


def build_delivery_path(
    destination: str, route: Column | str, file_name: Column
) -> Column:
    """Build a file path relative to the delivery folder. Return null if the route is null."""
    return F.concat(
        F.lit(f"{destination}/"),
        F.array_join(F.transform(route, safe_name), "/"),
        F.lit("/"),
        file_name,
    )


def route_documents(
    documents: DataFrame, profiles: DataFrame, run_time: datetime
) -> DataFrame:
    """Add a ``route`` column of path segments to feed documents. It is null for skipped and rejected sources."""
    route = feed_route("script_name", timestamp_literal(run_time))
    return with_profile(documents, profiles).withColumn("route", route).drop("profile")


def feed_file_name(run_time: datetime, number_prefix: str = "") -> Column:
    """Build a timestamped, numbered feed file name, since all files for a source and day share one folder."""
    return append_file_number(stamped_name(run_time), number_prefix)


def append_file_number(stem: Column, number_prefix: str = "") -> Column:
    """Append ``_<number_prefix><file_no>.json`` to the stem of a feed file name or path."""
    return F.concat_ws("", stem, F.lit(f"_{number_prefix}"), "file_no", F.lit(".json"))


def deliver_files(files: DataFrame, profiles: DataFrame, folder: str) -> DataFrame:
    """Copy new notice files unchanged into ``<folder>/feed`` and ``<folder>/partner``.

    On a same-day name collision, the new file is written to a ``resent-<file_id>`` subfolder instead of
    overwriting the existing one. Returns the ``deliveries`` table, which includes rejected and skipped files.
    Files are never renamed. Those with an invalid file or folder name are recorded with ``is_delivered`` false.
    """
    previous_deliveries = Journal(files.sparkSession, folder).read_all(
        "deliveries", DELIVERIES_SCHEMA
    )

    def deliver_batch(new_files: DataFrame, batch: Batch) -> None:
        files_with_date = new_files.withColumn("landed_on", F.to_date("modified"))
        resent_files = find_resent_files(
            files_with_date, previous_deliveries
        ).withColumn("subfolder", F.expr("concat('resent-', file_id)"))
        is_valid_path = F.forall(
            F.array_append("partner_route", F.col("file_name")),
            lambda segment: is_valid_file_name(segment),
        )
        routed_files = route_deliveries(files_with_date, profiles).withColumn(
            "is_delivered", F.coalesce(is_valid_path, F.lit(False))
        )
        relative_path = F.concat_ws("/", "subfolder", "file_name")
        paths = compact_array(
            build_delivery_path("feed", "feed_route", relative_path),
            build_delivery_path("partner", "partner_route", relative_path),
        )
        output_files = routed_files.join(
            broadcast_if_result_small(resent_files), "file_id", "left"
        ).withColumn("path", F.explode(paths))
        write_presorted_files(output_files.filter("is_delivered"), folder, Framing())
        folder_columns = {
            f"{destination}_folder": F.array_join(f"{destination}_route", "/")
            for destination in ("feed", "partner")
        }
        batch.write(
            "deliveries",
            routed_files.withColumns(folder_columns).select(*DELIVERIES_SCHEMA.names),
        )

    return load_new_files(files, folder, deliver_batch).read_all(
        "deliveries", DELIVERIES_SCHEMA
    )


def write_manifests(records: DataFrame, folder: str) -> DataFrame:
    """Write daily manifests of validated records, with one row per file and status, and return daily totals."""
    with Journal(records.sparkSession, folder).new_batch() as batch:
        files = batch.write(
            "manifests",
            files_to_forward(records).hint("rebalance", "run_date"),
            "run_date",
        )
    return build_delivery_manifest(files)
