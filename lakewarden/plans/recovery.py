"""Backfill records missing between the stream, the raw zone and bronze, without duplicates.

Records are keyed by ``sequence_no``. Each stage writes only the records missing from its targets,
so recovery is stateless and idempotent: it can be stopped between any two writes and rerun.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewarden.functions import strict_json
from lakewarden.functions.dates import (
    DATE_PARTS,
    IngestDate,
    ingest_date,
    with_ingest_date,
)
from lakewarden.functions.schemas import merge_schemas
from lakewarden.operators.bronze import bronze_rows
from lakewarden.operators.cells import union_all
from lakewarden.operators.payload_schema import infer_payload_schema
from lakewarden.operators.payloads import decode_payload, get_payload_schema
from lakewarden.operators.sizing import (
    broadcast_if_small,
    collect_metadata,
    create_empty_df,
)
from lakewarden.scratch import materialize
from lakewarden.session import default_settings, run_concurrently
from lakewarden.sources.raw_zone import (
    RAW_PARTITIONS,
    RECOVERED_SUBPATH,
    read_raw,
    select_feed,
)
from lakewarden.sources.storage import Location
from lakewarden.sources.tables import append_table, read_table, stored_schema
from lakewarden.streaming.promotion import UNPARSED_COLUMN, feed_folder

_ID = "sequence_no"
_SENT, _LANDED, _RELANDED = range(3)
# AQE coalesces partitions by shuffle size, but ids take many times that space in task memory.
_UNMERGED_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@dataclass(frozen=True)
class Recovery:
    """Recover missing and stuck records for a raw zone that stores each record's ``sequence_no``.

    ``bronze_root`` holds one table per feed. Neither these tables nor the quarantine may be a
    streaming sink, because the sink's commit log would hide the recovered rows.
    """

    spark: SparkSession
    raw_zone: str
    bronze_root: str
    quarantine: str

    def run(
        self, sent: DataFrame, processed: DataFrame, date: IngestDate = None
    ) -> DataFrame:
        """Run :meth:`land_missing`, then :meth:`promote_stuck`, and return :meth:`recovered`.

        The three steps share one scan of the raw zone's ids and one scan of its payloads.
        """
        gaps = self._gaps(sent, processed)
        self.land_missing(sent, date, gaps=gaps)
        records = self._records(gaps)
        self.promote_stuck(processed, date, records=records)
        return self.recovered(records=records)

    def land_missing(
        self, sent: DataFrame, date: IngestDate = None, *, gaps: DataFrame | None = None
    ) -> None:
        """Append stream records missing from the raw zone, deduplicated and under their own feed.

        :meth:`run` passes precomputed ``gaps``; if omitted, the raw zone is scanned.
        """
        is_missing = F.col("stage") == _SENT
        if gaps is None:
            gaps = materialize(self._progress(sent).filter(is_missing))
        missing_ids = broadcast_if_small(gaps.filter(is_missing).select(_ID))
        missing_records = decode_payload(sent, keep=[_ID, "feed"]).join(
            missing_ids, _ID, "left_semi"
        )
        rows = with_ingest_date(missing_records.dropDuplicates([_ID]), date)
        append_table(
            rows, f"{self.raw_zone}/{RECOVERED_SUBPATH}", RAW_PARTITIONS, "json"
        )

    def promote_stuck(
        self,
        processed: DataFrame,
        date: IngestDate = None,
        *,
        records: DataFrame | None = None,
    ) -> None:
        """Promote raw records that are neither in ``processed`` nor already recovered.

        Well-formed JSON objects are appended to their feed's table, with new fields merged into the
        schema. All other payloads are quarantined as ``empty`` or ``malformed``. :meth:`run` passes
        preloaded ``records``; if omitted, the raw zone is scanned.
        """
        if records is None:
            records = self._records(self._gaps(None, processed).filter("is_stuck"))
        stuck_records = records.filter("is_stuck").drop("is_stuck")
        rejected = with_ingest_date(stuck_records.filter("reason IS NOT NULL"), date)
        valid_records = stuck_records.filter("reason IS NULL").drop("reason")
        jobs = [partial(append_table, rejected, self.quarantine, DATE_PARTS)]
        for (feed,) in collect_metadata(
            valid_records.select("feed").distinct(), "feeds"
        ):
            target = feed_folder(self.bronze_root, feed)
            jobs.append(
                partial(_append_parsed, select_feed(valid_records, feed), target, date)
            )
        run_concurrently(self.spark, jobs)

    def recovered(self, *, records: DataFrame | None = None) -> DataFrame:
        """Return every recovered record with the ``feed`` and ``data`` of its raw row.

        ``relanded`` flags records backfilled into the raw zone. ``destination`` is bronze,
        quarantine, or null if the record was already processed. Both are derived from the stored
        tables. Raw rows are read from the raw zone unless :meth:`run` passes them as ``records``.
        """
        backfilled_ids = self._stored_ids(f"{self.raw_zone}/{RECOVERED_SUBPATH}")
        all_writes = union_all(
            [backfilled_ids.withColumn("relanded", F.lit(True)), self._outputs()]
        )
        status_by_id = all_writes.groupBy(_ID).agg(
            (F.count("relanded") > 0).alias("relanded"),
            F.explode_outer(F.collect_set("destination")).alias("destination"),
        )
        status_lookup = broadcast_if_small(materialize(status_by_id))
        if records is None:
            raw = read_raw(self.spark, self.raw_zone)
            records = _get_earliest_rows(raw.join(status_lookup, _ID, "left_semi"))
        return records.join(status_lookup, _ID).select(
            _ID, "feed", "relanded", "destination", "data"
        )

    def _progress(self, sent: DataFrame | None) -> DataFrame:
        """Return the latest ``stage`` of each sent or landed record. Only ids are shuffled."""
        stages = {
            _SENT: sent,
            _LANDED: read_raw(self.spark, self.raw_zone),
            _RELANDED: self._stored_ids(f"{self.raw_zone}/{RECOVERED_SUBPATH}"),
        }
        record_stages = union_all(
            df.select(_ID, F.lit(stage).alias("stage"))
            for stage, df in stages.items()
            if df is not None
        )
        return record_stages.groupBy(_ID).agg(F.max("stage").alias("stage"))

    def _gaps(self, sent: DataFrame | None, processed: DataFrame) -> DataFrame:
        """Return ``stage`` and ``is_stuck`` for records to recover and those already recovered."""
        written_ids = self._outputs().select(_ID)
        completed_ids = (
            processed.select(_ID)
            .union(written_ids)
            .distinct()
            .withColumn("is_stuck", F.lit(False))
        )
        states = (
            self._progress(sent)
            .join(completed_ids, _ID, "left")
            .fillna({"is_stuck": True})
        )
        gaps = states.filter((F.col("stage") != _LANDED) | F.col("is_stuck"))
        with default_settings(self.spark, _UNMERGED_PARTITIONS):
            return materialize(
                union_all([gaps, written_ids.withColumn("is_stuck", F.lit(False))])
            )

    def _records(self, gaps: DataFrame) -> DataFrame:
        """Return each gap's earliest raw row, with a quarantine ``reason`` if stuck and invalid."""
        reason = F.when(strict_json.is_blank(F.col("data")), "empty").when(
            strict_json.parse_object(F.col("data")).isNull(), "malformed"
        )
        gap_ids = broadcast_if_small(gaps.select(_ID, "is_stuck"))
        rows = _get_earliest_rows(
            read_raw(self.spark, self.raw_zone).join(gap_ids, _ID), "is_stuck"
        )
        return materialize(rows.withColumn("reason", F.when(F.col("is_stuck"), reason)))

    def _outputs(self) -> DataFrame:
        folders = Location(self.spark, self.bronze_root).names()
        tables = {f"{self.bronze_root}/{name}": "bronze" for name in folders}
        return union_all(
            self._stored_ids(path).withColumn("destination", F.lit(destination))
            for path, destination in (tables | {self.quarantine: "quarantine"}).items()
        )

    def _stored_ids(self, path: str) -> DataFrame:
        if stored_schema(self.spark, path) is None:
            return create_empty_df(self.spark, StructType.fromDDL(f"{_ID} bigint"))
        return read_table(self.spark, path).select(_ID)


def _get_earliest_rows(raw: DataFrame, *keep: str) -> DataFrame:
    """Return the earliest raw row per record, breaking ties by lowest feed, then payload."""
    earliest = F.min(F.struct(ingest_date().alias("date"), "feed", "data")).alias(
        "first"
    )
    return (
        raw.groupBy(_ID, *keep)
        .agg(earliest)
        .select(_ID, *keep, "first.feed", "first.data")
    )


def _append_parsed(objects: DataFrame, target: str, date: IngestDate) -> None:
    existing_schema = get_payload_schema(
        stored_schema(objects.sparkSession, target) or StructType()
    )
    schema = merge_schemas(
        existing_schema, infer_payload_schema(objects, allow_empty=True)
    )
    append_table(
        bronze_rows(objects, schema, date, UNPARSED_COLUMN, lossless=True),
        target,
        DATE_PARTS,
    )
