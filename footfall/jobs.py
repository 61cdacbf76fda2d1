"""Runnable jobs: each reads the input tables of one data folder and returns
its result DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters.  The defaults
describe one demonstration campaign (tag ``cmp271``), project 7015, the 2020
visit window and panel year 2020; pass other values for other reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import audiences as A
from footfall.operators import zones as Z
from footfall.plans import breakdowns as B
from footfall.plans import report as R
from footfall.plans.inputs import ReportInputs
from footfall.session import use_utc
from footfall.sources.readers import Sources

DEFAULT_TAG = "cmp271"
DEFAULT_PROJECT = 7015
DEFAULT_START = dt.date(2020, 1, 1)
DEFAULT_END = dt.date(2020, 12, 31)
DEFAULT_PANEL_YEAR = 2020


def open_sources(spark: SparkSession, data_dir: str) -> Sources:
    """The tables of ``data_dir``, read in a UTC session."""
    use_utc(spark)
    return Sources(spark, data_dir)


def campaign_report(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                    project_id: int = DEFAULT_PROJECT, start=DEFAULT_START, end=DEFAULT_END,
                    households: bool = True, panel_year: int = DEFAULT_PANEL_YEAR) -> DataFrame:
    """Exposed, matched and converted device counts with household reach."""
    inputs = ReportInputs.from_sources(open_sources(spark, data_dir))
    return R.campaign_report(inputs, tag, project_id, start, end, households, panel_year)


def inputs_of(spark: SparkSession, data_dir: str) -> ReportInputs:
    return ReportInputs.from_sources(open_sources(spark, data_dir))


# --- scans -----------------------------------------------------------------

def scan_daily_device(spark: SparkSession, data_dir: str, panel_year: int = DEFAULT_PANEL_YEAR) -> DataFrame:
    """The panel under its declared schema, one panel year only."""
    return open_sources(spark, data_dir).daily_device(panel_year)


def scan_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place catalog with its fifteen columns and the source partition."""
    return open_sources(spark, data_dir).place()


def scan_polygon_event(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Sightings of the load days start..end, day key kept as a string."""
    return open_sources(spark, data_dir).polygon_event(start, end)


def scan_household_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household links with their seven string columns, as stored."""
    return open_sources(spark, data_dir).household_edge()


def scan_exposure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pixel CSV lines parsed into typed exposure rows."""
    from footfall.sources.pixel_lines import parse_pixel_lines
    return parse_pixel_lines(open_sources(spark, data_dir).pixel_log_line())


def exposure_line_validation(spark: SparkSession, data_dir: str,
                             table: str = "footfall_line_quarantine") -> DataFrame:
    """Malformed raw pixel log lines, quarantined with their reasons."""
    from footfall.sources.pixel_lines import line_problems
    from footfall.sources.sinks import replace_table
    return replace_table(line_problems(open_sources(spark, data_dir).pixel_log_line()), table)


# --- projects and zones ----------------------------------------------------

def project_lookup(spark: SparkSession, data_dir: str, project_id: int = DEFAULT_PROJECT) -> DataFrame:
    """One project's criteria, renamed, as stored."""
    return Z.project_lookup(open_sources(spark, data_dir).project(), project_id)


def project_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every project's criteria as three normalised lists."""
    return Z.project_criteria(open_sources(spark, data_dir).project())


def conversion_zones(spark: SparkSession, data_dir: str, project_id: int = DEFAULT_PROJECT) -> DataFrame:
    """Z: the project's conversion places and their polygons."""
    src = open_sources(spark, data_dir)
    return Z.conversion_zones(src.place(), Z.fetch_criteria(src.project(), project_id))


def visit_window_events(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Sightings whose load day lies in the inclusive window."""
    return Z.visit_window_events(open_sources(spark, data_dir).polygon_event(), start, end)


def zone_visits(spark: SparkSession, data_dir: str, project_id: int = DEFAULT_PROJECT,
                start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """In-window sightings paired with every zone place of their polygon."""
    src = open_sources(spark, data_dir)
    zones = Z.conversion_zones(src.place(), Z.fetch_criteria(src.project(), project_id))
    return Z.zone_visits(Z.visit_window_events(src.polygon_event(), start, end), zones)


def zone_visitors(spark: SparkSession, data_dir: str, project_id: int = DEFAULT_PROJECT,
                  start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """V: distinct (advertiser_id, os) seen in a conversion polygon in the window."""
    src = open_sources(spark, data_dir)
    zones = Z.conversion_zones(src.place(), Z.fetch_criteria(src.project(), project_id))
    return Z.zone_visitors(Z.visit_window_events(src.polygon_event(), start, end), zones)


# --- audiences -------------------------------------------------------------

def campaign_exposures(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Impressions whose guid contains the tag."""
    return A.campaign_exposures(open_sources(spark, data_dir).exposure_log(), tag)


def exposed_devices(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """E: distinct devices that saw the campaign (null kept as one)."""
    return A.exposed_devices(open_sources(spark, data_dir).exposure_log(), tag)


def panel_year_devices(spark: SparkSession, data_dir: str, panel_year: int = DEFAULT_PANEL_YEAR) -> DataFrame:
    """P: distinct non-null device ids of the panel year."""
    return A.panel_year_devices(open_sources(spark, data_dir).daily_device(), panel_year)


def matched_devices(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                    panel_year: int = DEFAULT_PANEL_YEAR) -> DataFrame:
    """M: exposed devices active in the panel year."""
    src = open_sources(spark, data_dir)
    return A.matched_devices(A.exposed_devices(src.exposure_log(), tag),
                             A.panel_year_devices(src.daily_device(), panel_year))


def _visitors(src: Sources, project_id: int, start, end) -> DataFrame:
    zones = Z.conversion_zones(src.place(), Z.fetch_criteria(src.project(), project_id))
    return Z.zone_visitors(Z.visit_window_events(src.polygon_event(), start, end), zones)


def converted_devices(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG, project_id: int = DEFAULT_PROJECT,
                      start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """C: exposed devices seen at a conversion place in the window."""
    src = open_sources(spark, data_dir)
    return A.converted_devices(A.exposed_devices(src.exposure_log(), tag), _visitors(src, project_id, start, end))


def household_links(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG, project_id: int = DEFAULT_PROJECT,
                    start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Household links leaving the converted devices."""
    src = open_sources(spark, data_dir)
    seeds = A.converted_devices(A.exposed_devices(src.exposure_log(), tag), _visitors(src, project_id, start, end))
    return A.household_links(src.household_edge(), seeds)


def converted_household_devices(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                                project_id: int = DEFAULT_PROJECT, start=DEFAULT_START,
                                end=DEFAULT_END) -> DataFrame:
    """H(C): converted devices and their one-hop housemates."""
    src = open_sources(spark, data_dir)
    seeds = A.converted_devices(A.exposed_devices(src.exposure_log(), tag), _visitors(src, project_id, start, end))
    return A.household_expand(seeds, src.household_edge())


def matched_household_devices(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                              panel_year: int = DEFAULT_PANEL_YEAR) -> DataFrame:
    """H(M): panel-matched exposed devices and their one-hop housemates."""
    src = open_sources(spark, data_dir)
    seeds = A.matched_devices(A.exposed_devices(src.exposure_log(), tag),
                              A.panel_year_devices(src.daily_device(), panel_year))
    return A.household_expand(seeds, src.household_edge())


# --- ranges ----------------------------------------------------------------

def range_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per report request and day of its visit window."""
    from footfall.operators.ranges import range_days as _days
    return _days(open_sources(spark, data_dir).report_request())


def range_overlap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request pairs on the same project whose windows share a day."""
    from footfall.operators.ranges import range_overlap_join as _overlap
    return _overlap(open_sources(spark, data_dir).report_request())


def range_adjacent_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request pairs on the same project whose windows abut."""
    from footfall.operators.ranges import range_adjacent_join as _adjacent
    return _adjacent(open_sources(spark, data_dir).report_request())


# --- audits and panel ------------------------------------------------------

def device_os_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices seen with more than one OS in the sightings."""
    from footfall.operators.quality import device_os_conflicts as _conflicts
    return _conflicts(open_sources(spark, data_dir).polygon_event())


def device_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device ids written in several spellings across log, panel and sightings."""
    from footfall.operators.quality import device_id_variants as _variants
    src = open_sources(spark, data_dir)
    return _variants(src.exposure_log(), src.daily_device(), src.polygon_event())


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sighting events delivered more than once, per load day."""
    from footfall.operators.quality import duplicate_event_audit as _dups
    return _dups(open_sources(spark, data_dir).polygon_event())


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sighting events by days between sighting and load day."""
    from footfall.operators.quality import late_event_audit as _late
    return _late(open_sources(spark, data_dir).polygon_event())


def placeholder_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of placeholder-id rows per table and month."""
    from footfall.operators.quality import placeholder_id_audit as _audit
    src = open_sources(spark, data_dir)
    return _audit(src.exposure_log(), src.daily_device(), src.polygon_event(), src.household_edge())


def household_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households per number of devices."""
    from footfall.operators.quality import household_size_distribution as _sizes
    return _sizes(open_sources(spark, data_dir).household_edge())


def report_request_validation(spark: SparkSession, data_dir: str,
                              table: str = "footfall_request_quarantine") -> DataFrame:
    """Stored report requests that cannot give a meaningful report, quarantined with reasons."""
    from footfall.operators.quality import report_request_validation as _validate
    from footfall.sources.sinks import replace_table
    src = open_sources(spark, data_dir)
    return replace_table(_validate(src.report_request(), src.project()), table)


def panel_device_profile(spark: SparkSession, data_dir: str, panel_year: int = DEFAULT_PANEL_YEAR) -> DataFrame:
    """One activity profile per panel device of the year."""
    from footfall.operators.panel import panel_device_profile as _profile
    return _profile(open_sources(spark, data_dir).daily_device(), panel_year)


# --- sketches --------------------------------------------------------------

def approx_exposed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per guid."""
    from footfall.operators.sketches import approx_exposed_count as _approx
    return _approx(open_sources(spark, data_dir).exposure_log())


def approx_daily_campaign_reach(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Estimated daily and cumulative reach of a campaign."""
    from footfall.operators.sketches import approx_daily_reach
    return approx_daily_reach(A.campaign_exposures(open_sources(spark, data_dir).exposure_log(), tag))


def approx_visit_quantiles(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Quantiles of sightings per device in the window."""
    from footfall.operators.sketches import approx_visit_quantiles as _quantiles
    return _quantiles(Z.visit_window_events(open_sources(spark, data_dir).polygon_event(), start, end))


def heavy_hitter_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices holding at least 1% of all sighting rows."""
    from footfall.operators.sketches import heavy_hitter_devices as _heavy
    return _heavy(open_sources(spark, data_dir).polygon_event())


def approx_audience_overlap(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                            start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Estimated exposed, visitor and overlap sizes for every project."""
    return B.approx_audience_overlap(inputs_of(spark, data_dir), tag, start, end)


# --- household graph -------------------------------------------------------

def household_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices grouped into whole households through transitive links."""
    from footfall.operators.graph import household_components as _components
    return _components(open_sources(spark, data_dir).household_edge())


def household_k_hop_reach(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                          project_id: int = DEFAULT_PROJECT, start=DEFAULT_START, end=DEFAULT_END,
                          k: int = 2) -> DataFrame:
    """Converted devices and everything within k directed household hops."""
    from footfall.operators.graph import k_hop_reach
    src = open_sources(spark, data_dir)
    seeds = A.converted_devices(A.exposed_devices(src.exposure_log(), tag), _visitors(src, project_id, start, end))
    return k_hop_reach(seeds, src.household_edge(), k)


# --- report breakdowns -----------------------------------------------------

def household_assisted_conversions(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                                   project_id: int = DEFAULT_PROJECT, start=DEFAULT_START,
                                   end=DEFAULT_END) -> DataFrame:
    """Exposed non-visitors whose housemate visited."""
    return B.household_assisted_conversions(inputs_of(spark, data_dir), tag, project_id, start, end)


def exposure_frequency(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Impressions and first/last impression per exposed device."""
    return B.exposure_frequency(open_sources(spark, data_dir).exposure_log(), tag)


def frequency_conversion_curve(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                               project_id: int = DEFAULT_PROJECT, start=DEFAULT_START,
                               end=DEFAULT_END) -> DataFrame:
    """Conversion rate per exposure-frequency bucket."""
    return B.frequency_conversion_curve(inputs_of(spark, data_dir), tag, project_id, start, end)


def post_exposure_conversions(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                              project_id: int = DEFAULT_PROJECT, start=DEFAULT_START,
                              end=DEFAULT_END) -> DataFrame:
    """Converted devices whose visit followed their first impression."""
    return B.post_exposure_conversions(inputs_of(spark, data_dir), tag, project_id, start, end)


def time_to_first_visit(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                        project_id: int = DEFAULT_PROJECT, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distribution of whole days from first impression to first later visit."""
    return B.time_to_first_visit(B.post_exposure_conversions(inputs_of(spark, data_dir), tag, project_id, start, end))


def panel_match_rate_by_id_type(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                                panel_year: int = DEFAULT_PANEL_YEAR) -> DataFrame:
    """Panel match rate of a campaign's devices per reported id type."""
    return B.panel_match_rate_by_id_type(inputs_of(spark, data_dir), tag, panel_year)


def campaign_exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, devices and first/last time per guid."""
    return B.campaign_exposure_summary(open_sources(spark, data_dir).exposure_log())


def campaign_conversion_leaderboard(spark: SparkSession, data_dir: str, project_id: int = DEFAULT_PROJECT,
                                    start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Exposed and converted devices of every campaign code."""
    return B.campaign_conversion_leaderboard(inputs_of(spark, data_dir), project_id, start, end)


def campaign_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that every two campaigns share."""
    return B.campaign_overlap_matrix(open_sources(spark, data_dir).exposure_log())


def project_reach_matrix(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                         start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Zone, visitor and converted counts of every project."""
    return B.project_reach_matrix(inputs_of(spark, data_dir), tag, start, end)


def conversions_by_place(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                         project_id: int = DEFAULT_PROJECT, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Visitors and converted devices per conversion place."""
    return B.conversions_by_place(inputs_of(spark, data_dir), tag, project_id, start, end)


def conversions_by_chain(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                         start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Converted devices per place chain."""
    return B.conversions_by_chain(inputs_of(spark, data_dir), tag, start, end)


def daily_converted_devices(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                            project_id: int = DEFAULT_PROJECT, start=DEFAULT_START,
                            end=DEFAULT_END) -> DataFrame:
    """Visitors, converted and newly converted devices per load day."""
    return B.daily_converted_devices(inputs_of(spark, data_dir), tag, project_id, start, end)


def top_converting_places(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                          project_id: int = DEFAULT_PROJECT, start=DEFAULT_START, end=DEFAULT_END,
                          k: int = 10) -> DataFrame:
    """The k conversion places with most converted devices."""
    return B.top_converting_places(inputs_of(spark, data_dir), tag, project_id, start, end, k)


def place_co_visitation(spark: SparkSession, data_dir: str, project_id: int = DEFAULT_PROJECT,
                        start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Other polygons frequented by the project's zone visitors."""
    return B.place_co_visitation(inputs_of(spark, data_dir), project_id, start, end)


def batch_campaign_reports(spark: SparkSession, data_dir: str, panel_year: int = DEFAULT_PANEL_YEAR,
                           results_table: str = "footfall_report_results",
                           rejected_table: str = "footfall_rejected_requests") -> DataFrame:
    """Report rows of every stored report request, written as a table.

    Requests naming no project or without a tag go to ``rejected_table`` with
    their reason; the results table holds one row per request and position.
    """
    from footfall.plans.batch import batch_reports
    from footfall.sources.sinks import replace_table
    result = batch_reports(inputs_of(spark, data_dir), open_sources(spark, data_dir).report_request(), panel_year)
    replace_table(result.rejected, rejected_table)
    return replace_table(result.results, results_table)


def batch_campaign_reports_by_os(spark: SparkSession, data_dir: str, panel_year: int = DEFAULT_PANEL_YEAR,
                                 results_table: str = "footfall_report_results_by_os",
                                 rejected_table: str = "footfall_rejected_requests_by_os") -> DataFrame:
    """Exposed, matched and converted devices of every stored report request per OS, written as a table.

    Requests that cannot run go to ``rejected_table`` with their reason.
    """
    from footfall.plans.batch import batch_reports_by_os
    from footfall.sources.sinks import replace_table
    result = batch_reports_by_os(inputs_of(spark, data_dir), open_sources(spark, data_dir).report_request(), panel_year)
    replace_table(result.rejected, rejected_table)
    return replace_table(result.results, results_table)


# --- visits ----------------------------------------------------------------

def visit_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sightings joined into visits with a length of stay."""
    from footfall.plans.visits import visit_sessions as _sessions
    return _sessions(open_sources(spark, data_dir).polygon_event(), gap_minutes)


def visit_attribution(spark: SparkSession, data_dir: str, project_id: int = DEFAULT_PROJECT, start=DEFAULT_START,
                      end=DEFAULT_END, lookback_days: int = 30) -> DataFrame:
    """Credit of every campaign for the visits to a project's places."""
    from footfall.plans.visits import visit_attribution as _attribution
    return _attribution(inputs_of(spark, data_dir), project_id, start, end, lookback_days)


def visit_lift_report(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG, project_id: int = DEFAULT_PROJECT,
                      start=DEFAULT_START, end=DEFAULT_END, panel_year: int = DEFAULT_PANEL_YEAR) -> DataFrame:
    """Visits of exposed panel devices against equally active unexposed ones."""
    from footfall.plans.visits import visit_lift_report as _lift
    return _lift(inputs_of(spark, data_dir), tag, project_id, start, end, panel_year)


def place_passers_by(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG, project_id: int = DEFAULT_PROJECT,
                     start=DEFAULT_START, end=DEFAULT_END, radius_m: float = 1000) -> DataFrame:
    """Exposed devices that entered each conversion place, and those that only came near."""
    from footfall.plans.movement import place_passers_by as _passers
    return _passers(inputs_of(spark, data_dir), tag, project_id, start, end, radius_m)


def impossible_travel_audit(spark: SparkSession, data_dir: str, max_kmh: float = 1000, min_km: float = 50) -> DataFrame:
    """Devices whose sightings jump faster than anyone can travel."""
    from footfall.plans.movement import impossible_travel_audit as _audit
    return _audit(open_sources(spark, data_dir).polygon_event(), max_kmh, min_km)


# --- sites and routes ------------------------------------------------------

def ad_site_selection(spark: SparkSession, data_dir: str, project_id: int = DEFAULT_PROJECT, start=DEFAULT_START,
                      end=DEFAULT_END, k: int = 10) -> DataFrame:
    """The ad sites that together reach most of a project's visitors."""
    from footfall.plans.sites import ad_site_selection as _sites
    return _sites(inputs_of(spark, data_dir), project_id, start, end, k)


def chain_footfall_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly visitors of every chain as a share of the active panel."""
    from footfall.plans.sites import chain_footfall_trends as _trends
    return _trends(inputs_of(spark, data_dir))


def frequent_place_sequences(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                             min_percent: float = 2) -> DataFrame:
    """The orders in which many devices visit places."""
    from footfall.plans.sites import frequent_place_sequences as _sequences
    return _sequences(open_sources(spark, data_dir).polygon_event(), start, end, min_percent)


# --- writers ---------------------------------------------------------------

def _job_dir(spark: SparkSession, data_dir: str, job: str, *parameters) -> str:
    """A stable folder per job, input folder and parameters under the session's work root."""
    import hashlib

    from footfall.session import work_root
    digest = hashlib.sha1(repr((data_dir, *map(str, parameters))).encode()).hexdigest()[:10]
    return f"{work_root(spark)}/footfall/{job}/{digest}"


def audience_export(spark: SparkSession, data_dir: str, prefix: str = "footfall_audience",
                    tag: str = DEFAULT_TAG, project_id: int = DEFAULT_PROJECT, start=DEFAULT_START,
                    end=DEFAULT_END, households: bool = True, panel_year: int = DEFAULT_PANEL_YEAR) -> DataFrame:
    """Write the report's audiences as tables <prefix>_<audience>; return them."""
    from footfall.plans.maintenance import audience_export as _export
    return _export(inputs_of(spark, data_dir), prefix, tag, project_id, start, end, households, panel_year)


def conversion_zone_catalog(spark: SparkSession, data_dir: str, table: str = "footfall_conversion_zone_catalog") -> DataFrame:
    """Every project's conversion places, written as one table."""
    from footfall.plans.maintenance import conversion_zone_catalog as _catalog
    src = open_sources(spark, data_dir)
    return _catalog(src.place(), src.project(), table)


def daily_device_compaction(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The panel compacted to one row per device, app and day, written by day."""
    from footfall.plans.maintenance import compact_daily_device
    return compact_daily_device(open_sources(spark, data_dir).daily_device(),
                                path or _job_dir(spark, data_dir, "daily_device_compaction"))


def visit_partition_backfill(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                             path: str | None = None) -> DataFrame:
    """Deduplicated sightings of start..end rewritten into a day-partitioned table."""
    from footfall.plans.maintenance import backfill_visit_partitions
    return backfill_visit_partitions(open_sources(spark, data_dir).polygon_event(), start, end,
                                     path or _job_dir(spark, data_dir, "visit_partition_backfill"))


def polygon_event_merge(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Sightings merged by event id into a deduplicated table (idempotent).

    The load days are merged in ascending order: all but the newest two in
    one pass, then the newest two one at a time, then the newest again,
    which adds nothing.
    """
    from footfall.plans.maintenance import merge_sightings, read_merged_sightings
    target = path or _job_dir(spark, data_dir, "polygon_event_merge")
    events = open_sources(spark, data_dir).polygon_event()
    # the load days present: one small row per partition value
    days = sorted((r[0] for r in events.select("d").distinct().collect()), key=lambda d: d or "")
    merge_sightings(events, target, days[:-2])
    for day in days[-2:] + days[-1:]:
        merge_sightings(events, target, [day])
    return read_merged_sightings(spark, target)


def exposure_log_ingest(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Raw pixel lines ingested into a day-partitioned exposure table."""
    from footfall.plans.maintenance import ingest_pixel_lines
    root = path or _job_dir(spark, data_dir, "exposure_log_ingest")
    return ingest_pixel_lines(open_sources(spark, data_dir).pixel_log_line(), f"{root}/exposures", f"{root}/quarantine")


def incremental_daily_conversions(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                                  project_id: int = DEFAULT_PROJECT, start=DEFAULT_START, end=DEFAULT_END,
                                  path: str | None = None) -> DataFrame:
    """Running converted-device table, one partition per first conversion day.

    The window's days up to two days before its end are processed in one
    pass; the last two days are then added one at a time, and the last day
    is processed again, which changes nothing.
    """
    import datetime as _dt

    from footfall.functions.keys import as_date
    from footfall.plans.maintenance import conversion_sightings, convert_day, convert_days, read_converted_days
    target = path or _job_dir(spark, data_dir, "incremental_daily_conversions", tag, project_id, start, end)
    sightings = conversion_sightings(inputs_of(spark, data_dir), tag, project_id)
    first, last = as_date(start), as_date(end)
    step = _dt.timedelta(days=1)
    if last - first >= 2 * step:
        convert_days(sightings, first, last - 2 * step, target)
        for day in (last - step, last, last):
            convert_day(sightings, day, target)
    else:
        convert_days(sightings, first, last, target)
    return read_converted_days(spark, target)


def report_results_upsert(spark: SparkSession, data_dir: str, table: str = "footfall_current_results",
                          panel_year: int = DEFAULT_PANEL_YEAR) -> DataFrame:
    """Batch report rows merged into the named results table, keyed by request and position.

    The table lives in the warehouse, where it survives the session.
    """
    from footfall.plans.batch import batch_reports
    from footfall.plans.maintenance import upsert_report_results
    rows = batch_reports(inputs_of(spark, data_dir), open_sources(spark, data_dir).report_request(), panel_year).results
    return upsert_report_results(rows, f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tables/{table}")


def report_results_history(spark: SparkSession, data_dir: str, root: str | None = None,
                           panel_year: int = DEFAULT_PANEL_YEAR) -> DataFrame:
    """Batch report rows kept as the next version of a results table, which can be read as of any past run."""
    from footfall.plans.maintenance import add_report_version
    return add_report_version(inputs_of(spark, data_dir), open_sources(spark, data_dir).report_request(),
                              root or _job_dir(spark, data_dir, "report_results_history"), panel_year)


def device_erasure(spark: SparkSession, data_dir: str, devices: DataFrame, root: str | None = None) -> DataFrame:
    """All device tables written anew without the listed devices; returns what was removed."""
    from footfall.plans.erasure import DEVICE_IDS, erase_devices
    src = open_sources(spark, data_dir)
    tables = {name: getattr(src, name)() for name in DEVICE_IDS}
    return erase_devices(tables, devices, root or _job_dir(spark, data_dir, "device_erasure"))[1]


def batch_reports_restartable(spark: SparkSession, data_dir: str, root: str | None = None,
                              chunk_size: int = 10, stop_after: int | None = None,
                              panel_year: int = DEFAULT_PANEL_YEAR) -> DataFrame:
    """Requests processed in order with per-chunk commits; resumes where a run stopped.

    The job stops after ``stop_after`` chunks (default one), as an interrupted
    run would, and is then restarted to completion on the same folder.
    """
    from footfall.plans.maintenance import committed_results, run_reports_restartable
    from footfall.session import new_work_dir
    root = root or new_work_dir(spark, "batch_reports_restartable")
    inputs = inputs_of(spark, data_dir)
    requests = open_sources(spark, data_dir).report_request()
    # a run stopped after its first chunk, then the restart that completes it
    run_reports_restartable(inputs, requests, root, chunk_size, panel_year, stop_after or 1)
    run_reports_restartable(inputs, requests, root, chunk_size, panel_year)
    return committed_results(spark, root)


def campaign_report_raw_logs(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                             project_id: int = DEFAULT_PROJECT, start=DEFAULT_START, end=DEFAULT_END,
                             households: bool = True, panel_year: int = DEFAULT_PANEL_YEAR) -> DataFrame:
    """The campaign report with exposures parsed from raw pixel CSV lines."""
    from footfall.sources.pixel_lines import parse_pixel_lines
    src = open_sources(spark, data_dir)
    log = parse_pixel_lines(src.pixel_log_line()).select("timestamp", "id", "type", "guid")
    inputs = ReportInputs.from_sources(src, exposure_log=log)
    return R.campaign_report(inputs, tag, project_id, start, end, households, panel_year)


def campaign_report_from_files_and_database(
        spark: SparkSession, data_dir: str, log_files: str, database_url: str, project_table: str = "project",
        properties: dict | None = None, tag: str = DEFAULT_TAG, project_id: int = DEFAULT_PROJECT, start=DEFAULT_START,
        end=DEFAULT_END, households: bool = True, panel_year: int = DEFAULT_PANEL_YEAR) -> DataFrame:
    """The campaign report with exposures from CSV log files and the project from a database.

    The other tables are files or partitioned folders in ``data_dir``.
    """
    from footfall.sources.jdbc import read_jdbc_projects
    from footfall.sources.readers import read_exposure_log_csv
    inputs = ReportInputs.from_sources(
        open_sources(spark, data_dir), exposure_log=read_exposure_log_csv(spark, log_files),
        project=read_jdbc_projects(spark, database_url, project_table, properties))
    return R.campaign_report(inputs, tag, project_id, start, end, households, panel_year)


def audience_sql_views(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                       panel_year: int = DEFAULT_PANEL_YEAR, exposed_view: str = "exposed_devices",
                       panel_view: str = "panel_devices") -> DataFrame:
    """M answered in SQL over session views of E and the panel."""
    from footfall.plans.views import matched_by_sql
    src = open_sources(spark, data_dir)
    return matched_by_sql(spark, src.exposure_log(), src.daily_device(panel_year), tag, exposed_view, panel_view)


# --- models ----------------------------------------------------------------

def conversion_propensity_scores(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                                 project_id: int = DEFAULT_PROJECT, start=DEFAULT_START, end=DEFAULT_END,
                                 panel_year: int = DEFAULT_PANEL_YEAR) -> DataFrame:
    """Exposed panel devices scored by their likelihood to visit the zones."""
    from footfall.plans.modeling import conversion_propensity
    return conversion_propensity(inputs_of(spark, data_dir), tag, project_id, start, end, panel_year)


def lookalike_audience(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                       project_id: int = DEFAULT_PROJECT, start=DEFAULT_START, end=DEFAULT_END,
                       panel_year: int = DEFAULT_PANEL_YEAR) -> DataFrame:
    """Unexposed panel devices that resemble the converted devices."""
    from footfall.plans.modeling import lookalike_audience as _lookalike
    return _lookalike(inputs_of(spark, data_dir), tag, project_id, start, end, panel_year)


def converted_visit_days(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                         project_id: int = DEFAULT_PROJECT, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distinct visit days per converted device (repeat versus one-off visitors)."""
    return B.converted_visit_days(inputs_of(spark, data_dir), tag, project_id, start, end)


def campaign_report_by_os(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                          project_id: int = DEFAULT_PROJECT, start=DEFAULT_START, end=DEFAULT_END,
                          panel_year: int = DEFAULT_PANEL_YEAR) -> DataFrame:
    """Exposed, matched and converted devices per recorded OS (ios, android, unknown)."""
    return B.campaign_report_by_os(inputs_of(spark, data_dir), tag, project_id, start, end, panel_year)


# --- report parts ----------------------------------------------------------

def _count(df: DataFrame) -> DataFrame:
    return A.member_count(df).select(F.col("devices").cast("bigint"))


def exposed_count(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """|E| as one row (a null id counts as a device)."""
    return _count(A.exposed_devices(open_sources(spark, data_dir).exposure_log(), tag))


def matched_count(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                  panel_year: int = DEFAULT_PANEL_YEAR) -> DataFrame:
    """|M| as one row."""
    return _count(matched_devices(spark, data_dir, tag, panel_year))


def converted_count(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG, project_id: int = DEFAULT_PROJECT,
                    start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """|C| as one row."""
    return _count(converted_devices(spark, data_dir, tag, project_id, start, end))


def matched_household_count(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                            panel_year: int = DEFAULT_PANEL_YEAR) -> DataFrame:
    """|H(M)| as one row."""
    return _count(matched_household_devices(spark, data_dir, tag, panel_year))


def converted_household_count(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                              project_id: int = DEFAULT_PROJECT, start=DEFAULT_START,
                              end=DEFAULT_END) -> DataFrame:
    """|H(C)| as one row."""
    return _count(converted_household_devices(spark, data_dir, tag, project_id, start, end))


def match_report(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG, households: bool = True,
                 panel_year: int = DEFAULT_PANEL_YEAR) -> DataFrame:
    """Report rows 2 and 3: panel matches and their household reach."""
    return R.match_report(inputs_of(spark, data_dir), tag, households, panel_year)


def conversion_report(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG,
                      project_id: int = DEFAULT_PROJECT, start=DEFAULT_START, end=DEFAULT_END,
                      households: bool = True) -> DataFrame:
    """Report rows 4 and 5: conversions and their household reach."""
    return R.conversion_report(inputs_of(spark, data_dir), tag, project_id, start, end, households)


def household_expand(spark: SparkSession, data_dir: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """H(E): every exposed device plus its one-hop housemates."""
    src = open_sources(spark, data_dir)
    return A.household_expand(A.exposed_devices(src.exposure_log(), tag), src.household_edge())


# The three place criteria on their own; defaults are a place list, the
# chain and the countries of the demonstration projects.
DEFAULT_PLACE_IDS = (10000074, 10000156, 10000196, 10000237, 10000524, 10000601)
DEFAULT_CHAIN_IDS = (913,)
DEFAULT_COUNTRY_IDS = ("US", "CA")


def zones_by_place(spark: SparkSession, data_dir: str, place_ids=DEFAULT_PLACE_IDS) -> DataFrame:
    """Places with a listed id: (place_id, polygon_id)."""
    places = Z.places_by_ids(open_sources(spark, data_dir).place(), place_ids)
    return places.select(F.col("id").alias("place_id"), "polygon_id")


def zones_by_chain(spark: SparkSession, data_dir: str, chain_ids=DEFAULT_CHAIN_IDS) -> DataFrame:
    """Places of the listed chains: (place_id, polygon_id)."""
    places = Z.places_by_chains(open_sources(spark, data_dir).place(), chain_ids)
    return places.select(F.col("id").alias("place_id"), "polygon_id")


def zones_by_country(spark: SparkSession, data_dir: str, country_ids=DEFAULT_COUNTRY_IDS) -> DataFrame:
    """Places in the listed countries (exact codes): (place_id, polygon_id)."""
    places = Z.places_by_countries(open_sources(spark, data_dir).place(), country_ids)
    return places.select(F.col("id").alias("place_id"), "polygon_id")
