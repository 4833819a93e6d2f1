"""Job entry points: each takes a SparkSession and the folder holding the landed tables.

The folder holds ``feed_lines.parquet``, ``feed_documents.parquet`` and
``feed_files.parquet``.  Jobs that publish tables write them under the
folder given as ``target``, where later runs go on; without one they take a new
folder under the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.operators import approx, calendar, geo, ingest, master, migration, nearest, places, reports, restated, routing, transform
from storeline.plans import activity, commitlog, etl, incremental, place_state, retention, tiers
from storeline.session import work_dir
from storeline.sources.feeds import balanced, feed_documents, feed_files, feed_lines, read_table

# --- ingest ------------------------------------------------------------------


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records as sorted field-name lists, and bad non-blank lines with their raw text."""
    return ingest.json_scan(feed_lines(spark, data_dir))


def brand_file_scan(spark: SparkSession, data_dir: str, brands=None) -> DataFrame:
    """Feed files of the requested brands with distinct line counts; warns for brands without files."""
    return ingest.brand_file_scan(feed_lines(spark, data_dir), brands)


def select_brands(spark: SparkSession, data_dir: str, brands=" CLP, 'dats',clp,") -> DataFrame:
    """Lines of the files of the brands named by a free-form brand argument."""
    return ingest.select_brands(feed_lines(spark, data_dir), brands)


def tolerant_ingest(spark: SparkSession, data_dir: str, brands=None) -> DataFrame:
    """Per file: records, bad lines and loaded/skipped status; fails only if no file loads."""
    return ingest.tolerant_ingest(feed_lines(spark, data_dir), brands)


def extract_brand_feeds(spark: SparkSession, data_dir: str, brands=None) -> DataFrame:
    """The record table of the requested brands' line feeds, partners and closures normalised."""
    return ingest.extract_brand_feeds(read_table(spark, data_dir, "feed_lines"), brands)


def ingest_document_feeds(spark: SparkSession, data_dir: str, brands=None) -> DataFrame:
    """The record table of pretty-printed whole-file documents."""
    return ingest.ingest_document_feeds(feed_documents(spark, data_dir), brands)


def ingest_feed_folder(spark: SparkSession, folder: str, brands=None) -> DataFrame:
    """The record table of a folder of raw JSON Lines files."""
    return ingest.ingest_feed_folder(spark, folder, brands)


def ingest_all_feeds(spark: SparkSession, data_dir: str, brands=None) -> DataFrame:
    """Line-feed and document records together."""
    return ingest.ingest_all_feeds(feed_lines(spark, data_dir), feed_documents(spark, data_dir), brands)


def quarantine_bad_lines(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the quarantine table, every line that gives no record with the reason, and return it.

    A later run with the same target takes the place of the earlier one.
    """
    root = f"{target or work_dir(spark, 'quarantine')}/bad_lines"
    commitlog.write_part(ingest.quarantine_bad_lines(feed_lines(spark, data_dir)), root, "all")
    return commitlog.read_table(spark, root).drop("part")


def filter_by_brand(spark: SparkSession, data_dir: str, brand: str = "spar") -> DataFrame:
    """Records of one brand's files."""
    return ingest.filter_by_brand(feed_lines(spark, data_dir), brand)


def union_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record against every top-level field name used anywhere, values as JSON text."""
    return ingest.union_brands(feed_lines(spark, data_dir))


def normalize_selling_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """sellingPartners of every record as an array of strings."""
    return ingest.normalize_selling_partners(feed_lines(spark, data_dir))


def normalize_temporary_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """temporaryClosures of every record as from/till pairs."""
    return ingest.normalize_temporary_closures(feed_lines(spark, data_dir))


def incremental_feed_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load batches ingested in order into a commit-logged record table; resumable."""
    return incremental.ingest_batches(feed_lines(spark, data_dir), target or work_dir(spark, "incremental_feed_ingest"))


# --- transform ---------------------------------------------------------------


def transform_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location table: postal code, province, coordinates, service flags, masked fields."""
    # Persisted so the vocabulary pass and the returned table share one parse.
    extracted = ingest.extract_brand_feeds(read_table(spark, data_dir, "feed_lines")).persist(StorageLevel.MEMORY_AND_DISK)
    return transform.transform_locations(extracted)


def project_fields_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which address and coordinate fields each brand uses for each role."""
    return transform.project_fields_by_pattern(feed_lines(spark, data_dir))


def extract_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's postal field and postal code text."""
    return transform.extract_postal_code(feed_lines(spark, data_dir))


def map_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct postal code text with its province and record count."""
    return transform.map_province(feed_lines(spark, data_dir))


def extract_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's coordinate fields and numeric latitude and longitude."""
    return transform.extract_coordinates(feed_lines(spark, data_dir))


def service_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every service key with its raw spellings and record count."""
    return transform.service_vocabulary(feed_lines(spark, data_dir))


def service_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per brand and service key."""
    return transform.service_distribution(feed_lines(spark, data_dir))


def one_hot_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indicator per record and service key found anywhere."""
    return transform.one_hot_services(feed_lines(spark, data_dir))


def services_present_flag(spark: SparkSession, data_dir: str, brands=None) -> DataFrame:
    """The table-wide flag telling whether any record names a service."""
    return transform.services_present_flag(feed_lines(spark, data_dir), brands)


def tag_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with the brand of its file."""
    return transform.tag_brand(feed_lines(spark, data_dir))


def drop_unwanted_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record, the field names left once unwanted fields are dropped."""
    return transform.drop_unwanted_columns(feed_lines(spark, data_dir))


def mask_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every house and street field of every address, masked."""
    return transform.mask_address(feed_lines(spark, data_dir))


# --- load --------------------------------------------------------------------


def load_brand_tiers(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the public and sensitive tiers; rows written per brand."""
    paths = tiers.TierPaths.under(target or work_dir(spark, "tiers"))
    located, vocab = etl.extract_transform(feed_lines(spark, data_dir))
    return tiers.load_brand_tiers(located, paths, vocab)


def brand_locations_end_to_end(spark: SparkSession, data_dir: str, brands=None, target: str | None = None) -> DataFrame:
    """Extract, transform and publish in one job; returns the location table."""
    paths = tiers.TierPaths.under(target or work_dir(spark, "tiers"))
    return etl.brand_locations_end_to_end(feed_lines(spark, data_dir), paths, brands)


def public_dataset(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the tiers and return the public tier's rows."""
    paths = tiers.TierPaths.under(target or work_dir(spark, "tiers"))
    etl.publish(feed_lines(spark, data_dir), paths).collect()
    return tiers.public_rows(spark, paths.public)


def sensitive_dataset(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the tiers and return the sensitive tier's rows."""
    paths = tiers.TierPaths.under(target or work_dir(spark, "tiers"))
    etl.publish(feed_lines(spark, data_dir), paths).collect()
    cols = [c for c in transform.TRANSFORM_COLUMNS if c != "masked"]
    return tiers.read_tier(spark, paths.sensitive).select(*cols[:5], "address", *cols[5:])


def rewrite_brand_partitions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish all brands up to a cutoff, rerun one brand, return rows per brand."""
    paths = tiers.TierPaths.under(target or work_dir(spark, "tiers"))
    return etl.rewrite_brand_partitions(feed_lines(spark, data_dir), paths)


def read_back_public_tier(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish brand by brand, then read all partitions back and count flagged services."""
    paths = tiers.TierPaths.under(target or work_dir(spark, "tiers"))
    lines = feed_lines(spark, data_dir)
    for brand in ingest.BRANDS:
        try:
            etl.publish(lines, paths, [brand]).collect()
        except ingest.NoRecordsError:
            continue
    return tiers.read_back_service_flags(spark, paths.public)


def masking_audit(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Per brand, house and street values checked, masked and leaked in the public tier."""
    paths = tiers.TierPaths.under(target or work_dir(spark, "tiers"))
    lines = feed_lines(spark, data_dir)
    etl.publish(lines, paths).collect()
    return geo.masking_audit(lines, tiers.read_tier(spark, paths.public))


def _tier_folders(spark: SparkSession, public: str | None, sensitive: str | None) -> tiers.TierPaths:
    """The two folders that a caller names; a new one for each that is left out."""
    own = tiers.TierPaths.under(work_dir(spark, "tiers"))
    return tiers.TierPaths(public or own.public, sensitive or own.sensitive)


def publish_to_target(spark: SparkSession, data_dir: str, public: str | None = None, sensitive: str | None = None,
                      runs=etl.MONTHLY_RUNS) -> DataFrame:
    """Publish in several runs into the same two folders and return what they hold in the end."""
    return etl.publish_runs(feed_lines(spark, data_dir), _tier_folders(spark, public, sensitive), runs)


def publish_checked_feeds(spark: SparkSession, data_dir: str, public: str | None = None, sensitive: str | None = None,
                          held: str | None = None, min_share: float = 0.5) -> DataFrame:
    """Publish month by month where a brand delivers enough; what each run decided."""
    folder = held or f"{work_dir(spark, 'held')}/records"
    return etl.publish_checked(feed_lines(spark, data_dir), _tier_folders(spark, public, sensitive), folder, min_share)


def purge_expired_addresses(spark: SparkSession, data_dir: str, target: str | None = None,
                            keep_from: str = "2026-09-01T00:00:00Z") -> DataFrame:
    """Publish the tiers, then remove addresses past their retention from the sensitive one."""
    paths = tiers.TierPaths.under(target or work_dir(spark, "tiers"))
    lines = feed_lines(spark, data_dir)
    etl.publish(lines, paths).collect()
    return retention.purge_expired_addresses(lines, paths, keep_from)


# --- reports -----------------------------------------------------------------


def total_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of records in the feeds."""
    return reports.total_records(feed_lines(spark, data_dir))


def records_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per brand."""
    return reports.records_by_brand(feed_lines(spark, data_dir))


def missing_postal_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without a postal code."""
    return reports.missing_postal_count(feed_lines(spark, data_dir))


def province_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per province, Unknown for none."""
    return reports.province_distribution(feed_lines(spark, data_dir))


def missing_coordinates_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without a usable latitude or longitude."""
    return reports.missing_coordinates_count(feed_lines(spark, data_dir))


def brand_province_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per brand and province, Unknown for none."""
    return reports.brand_province_counts(feed_lines(spark, data_dir))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: files, lines, bad lines, records and record-level quality counts."""
    return reports.feed_quality_report(feed_lines(spark, data_dir))


def feed_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field paths and JSON types each brand sends per snapshot month."""
    return reports.feed_field_inventory(feed_lines(spark, data_dir))


def postal_code_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal code texts without a province, with the kind of problem."""
    return reports.postal_code_issues(feed_lines(spark, data_dir))


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose coordinates are missing, zero, swapped or outside the country."""
    return reports.coordinate_outliers(feed_lines(spark, data_dir))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: retry copies and lines repeating an earlier body."""
    return reports.duplicate_line_report(feed_lines(spark, data_dir))


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery manifest against the files that landed."""
    return reports.manifest_reconciliation(feed_files(spark, data_dir), feed_lines(spark, data_dir),
                                           feed_documents(spark, data_dir))


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after their snapshot date files landed, late ones flagged."""
    return reports.late_file_report(feed_lines(spark, data_dir))


def daily_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, lines, bad lines and records per brand and arrival day."""
    return reports.daily_feed_volume(feed_lines(spark, data_dir))


# --- places ------------------------------------------------------------------


def latest_place_state(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Each place's latest version with its source and location fields; new load batches are merged into the target's table."""
    return place_state.merge_place_state(feed_lines(spark, data_dir), target or work_dir(spark, "place_state"))


def place_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every place with its validity interval."""
    return places.place_version_history(feed_lines(spark, data_dir))


def place_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services and partners gained or lost between consecutive versions."""
    return places.place_change_events(feed_lines(spark, data_dir))


def place_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive versions whose postal code or coordinates changed, with distance moved."""
    return places.place_moves(feed_lines(spark, data_dir))


def first_seen_places_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places first seen per brand and day."""
    return places.first_seen_places_by_day(feed_lines(spark, data_dir))


def stale_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places whose newest version trails their brand's newest feed by over 30 days."""
    return places.stale_places(feed_lines(spark, data_dir))


def partner_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current places per brand and selling partner."""
    return places.partner_distribution(feed_lines(spark, data_dir))


def partner_province_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current places and brands per selling partner and province."""
    return places.partner_province_coverage(feed_lines(spark, data_dir))


def closure_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temporary closures of current records as dated intervals."""
    return places.closure_intervals(feed_lines(spark, data_dir))


def closed_locations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current places closed per brand and day."""
    return places.closed_locations_by_day(feed_lines(spark, data_dir))


def open_status_on_date(spark: SparkSession, data_dir: str, day: str = "2026-11-15") -> DataFrame:
    """Whether each current place is temporarily closed on a day."""
    return places.open_status_on_date(feed_lines(spark, data_dir), day)


def province_service_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province, the share of current places offering each service."""
    return places.province_service_matrix(feed_lines(spark, data_dir))


def top_postal_codes_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three postal codes with most current places per province."""
    return places.top_postal_codes_per_province(feed_lines(spark, data_dir))


def brand_overlap_by_postal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal codes served by several brands."""
    return places.brand_overlap_by_postal(feed_lines(spark, data_dir))


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current places per brand in a 0.1 degree grid."""
    return places.geo_grid_density(feed_lines(spark, data_dir))


def opening_calendar(spark: SparkSession, data_dir: str, first_day: str = "2026-11-16") -> DataFrame:
    """Whether and when each current place is open on each day of two weeks."""
    return calendar.opening_calendar(feed_lines(spark, data_dir), first_day)


def partner_churn_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selling partners each brand gained or lost from month to month."""
    return master.partner_churn_by_month(feed_lines(spark, data_dir))


def place_master_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """One best record per place, filled from older records where the newest lacks something."""
    return master.place_master_record(feed_lines(spark, data_dir), feed_documents(spark, data_dir))


def place_merge_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of place keys that look like one site under an old and a new key."""
    return master.place_merge_suggestions(feed_lines(spark, data_dir).unionByName(read_table(spark, data_dir, "migrated_lines")))


# --- geography and estimates -------------------------------------------------


def cross_brand_duplicate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of place keys describing the same site."""
    return geo.cross_brand_duplicate_places(feed_lines(spark, data_dir))


def location_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service areas from k-means on current coordinates."""
    return geo.location_density_clusters(feed_lines(spark, data_dir))


def province_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted province for current places whose postal code does not map."""
    return geo.province_from_coordinates(feed_lines(spark, data_dir))


def coordinate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How implausible each current place's coordinates are."""
    return geo.coordinate_anomaly_scores(feed_lines(spark, data_dir))


def nearest_place_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest place of each other brand for every current place."""
    return nearest.nearest_place_per_brand(feed_lines(spark, data_dir))


def approx_distinct_places_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct places per brand."""
    return approx.distinct_places_by_brand(feed_lines(spark, data_dir))


def approx_distinct_postal_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct postal codes per province."""
    return approx.distinct_postal_by_province(feed_lines(spark, data_dir))


def approx_heavy_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partners with at least one percent of partner mentions."""
    return approx.heavy_partners(feed_lines(spark, data_dir))


def approx_closure_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile closure length per brand."""
    return approx.closure_length_quantiles(feed_lines(spark, data_dir))


def route_delivery_issues(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every problem of the delivery manifest with the team that answers for the file; writes a list for each team."""
    issues = reports.manifest_reconciliation(feed_files(spark, data_dir), feed_lines(spark, data_dir), feed_documents(spark, data_dir))
    routed = routing.route_issues(issues.where("status != 'ok'").select("feed_file", "status"), read_table(spark, data_dir, "sender_teams"))
    return routing.write_lists(routed, target or work_dir(spark, "issues"))


def restated_places(spark: SparkSession, data_dir: str, report_times: list[str] | None = None) -> DataFrame:
    """Places that weekly reports got wrong because records came late."""
    return restated.restated_places(feed_lines(spark, data_dir), report_times)


def active_places_by_day(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Estimated distinct places of each brand in the 28 days up to each day, from stored daily summaries."""
    folder = f"{target or work_dir(spark, 'activity')}/days"
    activity.add_daily_summaries(feed_lines(spark, data_dir), folder)
    return activity.active_places(activity.stored_summaries(spark, folder))


def link_migrated_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """New place keys of the migrated feeds with the old key of the same site."""
    return migration.link_migrated_places(feed_lines(spark, data_dir), balanced(read_table(spark, data_dir, "migrated_lines")))
