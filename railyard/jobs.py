"""Runnable jobs: each takes a session and the folder holding the landed tables.

A job reads the tables it needs with their declared schemas and returns the
result as a lazy DataFrame; jobs that also write tables do so under a fresh
folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from railyard.operators.quality import key_tests
from railyard.plans import (calendar, delivery, fleet, geography, matching, network, occupancy, publish, punctuality,
                            realtime, services, supply, surveys, topology, trips, warehouse)
from railyard.plans.live_poll import live_poll as run_live_poll
from railyard.session import run_folder
from railyard.sources import csv_io, feeds
from railyard.sources.feeds import HttpFeed
from railyard.sources.tables import Tables
from railyard.streaming import realtime as streams


# --- timetable -------------------------------------------------------------

def stg_trip_indic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-visit dwell, hop, elapsed and total trip span on HHMMSS numbers."""
    return trips.stg_trip_indic(Tables(spark, data_dir).stop_times)


def trip_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip: text clock extremes, stop count, dwell, span and mean hop."""
    return trips.trip_rollup(Tables(spark, data_dir).stop_times)


def trip_durations_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip measures in true seconds with numeric clock order."""
    return trips.trip_durations_seconds(Tables(spark, data_dir).stop_times)


def stop_sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips without a visit at sequence 1 or with a repeated sequence number."""
    return trips.stop_sequence_check(Tables(spark, data_dir).stop_times)


def stop_times_clock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid visits to a clean table and the others, with the reason, to quarantine; return the latter."""
    out = run_folder(spark, "stop_times_clock_check")
    publish.write_clock_check(Tables(spark, data_dir).stop_times, f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def stop_dwell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dwell profile of each timetable stop in true seconds."""
    return trips.stop_dwell_stats(Tables(spark, data_dir).stop_times)


def busiest_stops_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty timetable stops with the most scheduled visits."""
    return trips.busiest_stops(Tables(spark, data_dir).stop_times, top=20)


# --- services ----------------------------------------------------------------

def service_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running days of every service after removals."""
    return services.service_day_counts(Tables(spark, data_dir).calendar_dates)


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled trips per route and running date."""
    t = Tables(spark, data_dir)
    return services.daily_trip_counts(t.trips, t.calendar_dates)


def stop_daily_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled departures per timetable stop and running date."""
    t = Tables(spark, data_dir)
    return services.stop_daily_departures(t.stop_times, t.trips, t.calendar_dates)


def scheduled_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap between successive departures of a route at a stop, per service and direction."""
    t = Tables(spark, data_dir)
    return services.scheduled_headways(t.stop_times, t.trips)


def _fact_services(spark: SparkSession, data_dir: str, running_only: bool) -> DataFrame:
    t = Tables(spark, data_dir)
    stops = network.dim_stop(network.stg_stop_hierarchy(
        t.line_stops, t.gtfs_stops, t.line_clusters, t.cities))
    return services.fact_services(
        t.stop_times, t.trips, t.calendar_dates, t.feed_lines, t.line_stops, stops,
        network.dim_line(t.feed_lines), calendar.dim_calendar(spark), running_only=running_only)


def fact_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip on each listed service date with endpoints, line and measures."""
    return _fact_services(spark, data_dir, running_only=False)


def fact_services_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """The services fact restricted to dates the service really runs."""
    return _fact_services(spark, data_dir, running_only=True)


# --- network -----------------------------------------------------------------

def _hierarchy(t: Tables) -> DataFrame:
    return network.stg_stop_hierarchy(t.line_stops, t.gtfs_stops, t.line_clusters, t.cities)


def stg_stop_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network stops with wheelchair access, parent cluster and commune."""
    return _hierarchy(Tables(spark, data_dir))


def dim_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop dimension: the stop hierarchy published unchanged."""
    return network.dim_stop(_hierarchy(Tables(spark, data_dir)))


def dim_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dimension: distinct cluster and commune attributes."""
    return network.dim_cluster(_hierarchy(Tables(spark, data_dir)))


def dim_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line dimension with capacity class and network name."""
    return network.dim_line(Tables(spark, data_dir).feed_lines)


def fact_relation_stop_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge of which lines serve which stops, as the dimensions key them."""
    t = Tables(spark, data_dir)
    return network.fact_relation_stop_line(
        t.line_stops, network.dim_line(t.feed_lines), network.dim_stop(_hierarchy(t)))


def unmatched_stop_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stops that the hierarchy drops because their commune is unknown, and return them."""
    t = Tables(spark, data_dir)
    out = run_folder(spark, "unmatched_stop_cities")
    publish.write_unmatched_stop_cities(t.line_stops, t.cities, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def stop_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops whose attributes disagree between the lines listing them."""
    return network.stop_attribute_conflicts(Tables(spark, data_dir).line_stops)


def city_accessibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops per commune with their wheelchair-accessible share."""
    return network.city_accessibility(network.dim_stop(_hierarchy(Tables(spark, data_dir))))


def warehouse_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and null keys of the line and stop dimensions."""
    t = Tables(spark, data_dir)
    return (key_tests(network.dim_line(t.feed_lines), "line_id", "dim_line")
            .unionByName(key_tests(network.dim_stop(_hierarchy(t)), "stop_id", "dim_stop")))


# --- live polls and occupancy ------------------------------------------------


def _predictions(t: Tables) -> DataFrame:
    return realtime.ingest_realtime(t.stoptime_responses)


def ingest_realtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed live stop-time responses flattened into the predictions history."""
    return _predictions(Tables(spark, data_dir))


def realtime_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed live stop-time requests, isolated from the poll."""
    return realtime.realtime_fetch_errors(Tables(spark, data_dir).stoptime_responses)


def realtime_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest prediction per trip, stop and service day."""
    return realtime.realtime_current_state(_predictions(Tables(spark, data_dir)))


def delay_by_pattern_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted arrival delay per route pattern and scheduled hour."""
    return realtime.delay_by_pattern_hour(_predictions(Tables(spark, data_dir)))


def on_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of real-time predictions within a minute of schedule, per cluster and day."""
    return realtime.on_time_share(_predictions(Tables(spark, data_dir)))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per pattern."""
    return realtime.approx_delay_quantiles(_predictions(Tables(spark, data_dir)))


def approx_trips_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct trips predicted per cluster and poll day."""
    return realtime.approx_trips_per_cluster(_predictions(Tables(spark, data_dir)))


def relanded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses landed more than once, and whether the copies are identical."""
    return realtime.relanded_responses(Tables(spark, data_dir).stoptime_responses)


def realtime_unmatched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted trips the timetable does not know."""
    t = Tables(spark, data_dir)
    return realtime.realtime_unmatched_trips(_predictions(t), t.trips)


def poll_cluster_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster codes the live poll requests, including null codes."""
    return realtime.poll_cluster_keys(Tables(spark, data_dir).line_clusters)


def stop_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy forecasts flattened per stop, route direction and time slot."""
    return occupancy.stop_occupancy(Tables(spark, data_dir).occupancy_responses)


def occupancy_peak_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest forecast time slot per stop and route direction."""
    return occupancy.occupancy_peak_slot(Tables(spark, data_dir).occupancy_responses)


# --- distances and topology ----------------------------------------------------

def calculate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between consecutive stops of each line, in every unit and corrected."""
    from railyard.functions.distance import register_distance_function
    register_distance_function(spark)
    return geography.calculate_distance(Tables(spark, data_dir).line_stops)


def line_length_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each line along its stops in way order."""
    return geography.line_length_km(Tables(spark, data_dir).line_stops)


def trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travelled great-circle distance of each timetable trip."""
    t = Tables(spark, data_dir)
    return geography.trip_distance(t.stop_times, t.gtfs_stops)


def route_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled commercial speed of each route."""
    t = Tables(spark, data_dir)
    return geography.route_speed(t.stop_times, t.gtfs_stops, t.trips)


def stop_cluster_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each stop from its cluster's position, flagging misplaced stops."""
    t = Tables(spark, data_dir)
    return geography.stop_cluster_distance(t.line_stops, t.line_clusters)


def transfer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of timetable stops within walking distance."""
    return geography.transfer_candidates(Tables(spark, data_dir).gtfs_stops)


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected parts of the network by consecutive cluster positions."""
    return topology.network_components(Tables(spark, data_dir).line_clusters)


def min_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest line boardings from the central station cluster to each cluster."""
    return topology.min_transfers(Tables(spark, data_dir).line_clusters)


def network_flow_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveyed passengers laid onto the shortest ways through the whole network."""
    t = Tables(spark, data_dir)
    return topology.network_flow_assignment(surveys.survey_od(t.survey_cells), t.feed_lines, t.line_clusters)


# --- surveys -------------------------------------------------------------------

def survey_sheet_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey sheets to reshape, with way, band and purpose decoded."""
    return surveys.survey_sheet_index(Tables(spark, data_dir).survey_cells)


def survey_od(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveyed boarding-by-alighting passengers per line and segment."""
    return surveys.survey_od(Tables(spark, data_dir).survey_cells)


def survey_line_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveyed passengers per cluster by connecting line."""
    return surveys.survey_line_transfers(Tables(spark, data_dir).survey_cells)


def survey_mode_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveyed passengers per cluster by connecting mode."""
    return surveys.survey_mode_transfers(Tables(spark, data_dir).survey_cells)


def fact_stop_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination flows for surveyed trip purposes."""
    return surveys.fact_stop_flow(surveys.survey_od(Tables(spark, data_dir).survey_cells))


def survey_cluster_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveyed boardings and alightings per cluster, line and segment."""
    return surveys.survey_cluster_load(surveys.survey_od(Tables(spark, data_dir).survey_cells))


def survey_margin_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows whose printed total disagrees with the sum of their cells."""
    return surveys.survey_margin_check(Tables(spark, data_dir).survey_cells)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-band dimension with bounds, day part and surrogate id."""
    return surveys.dim_time(surveys.survey_mode_transfers(Tables(spark, data_dir).survey_cells))


def od_by_hour_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveyed origin-destination passengers per line, direction, purpose and day part."""
    cells = Tables(spark, data_dir).survey_cells
    catalogue = surveys.sheet_catalogue(cells)
    return surveys.od_by_hour_class(surveys.survey_od(cells, catalogue),
                                    surveys.dim_time(surveys.survey_mode_transfers(cells, catalogue)))


# --- streams -------------------------------------------------------------------


def _responses_path(data_dir: str) -> str:
    # A glob, because a file stream source reads folders or patterns, not single files.
    return f"{data_dir.rstrip('/')}/stoptime_responses.parque[t]"


def realtime_poll_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the poll stream over every landed response, then read the history it appended."""
    out = run_folder(spark, "realtime_poll_stream")
    query = streams.start_poll_stream(
        streams.read_responses(spark, _responses_path(data_dir)), f"{out}/history",
        f"{out}/errors", f"{out}/checkpoint")
    query.awaitTermination()
    return streams.read_batches(spark, f"{out}/history", streams.PREDICTIONS_SCHEMA).drop("batch_id")


def realtime_current_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the current-state stream over every landed response and read the state."""
    out = run_folder(spark, "realtime_current_state_stream")
    query = streams.start_current_state_stream(
        streams.read_responses(spark, _responses_path(data_dir)), f"{out}/state",
        f"{out}/checkpoint")
    query.awaitTermination()
    return streams.read_current_state(spark, f"{out}/state")


def realtime_delay_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the half-hour delay stream over every landed response and read the windows."""
    out = run_folder(spark, "realtime_delay_windows_stream")
    query = streams.start_delay_windows_stream(
        streams.read_responses(spark, _responses_path(data_dir)), f"{out}/windows",
        f"{out}/checkpoint")
    query.awaitTermination()
    return streams.read_delay_windows(spark, f"{out}/windows")


# --- whole jobs ----------------------------------------------------------------


def survey_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed survey cells of every workbook into the three passenger tables."""
    return warehouse.survey_ingest(spark, Tables(spark, data_dir).survey_cells,
                                   run_folder(spark, "survey_ingest"))


def survey_ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every survey workbook (.xlsx) below a folder into the three passenger tables."""
    return warehouse.survey_ingest_workbooks(spark, data_dir, run_folder(spark, "survey_ingest"))


def seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a folder of CSV exports, <table>.csv each, as raw tables."""
    return csv_io.seed_load(spark, data_dir, run_folder(spark, "seed_load"))


def _feed(spark: SparkSession) -> HttpFeed:
    return HttpFeed(spark.conf.get("spark.railyard.feedUrl"))


def refresh_referentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch lines, clusters, stops, cities and occupancy from spark.railyard.feedUrl and write them to a folder."""
    return feeds.refresh_referentials(spark, _feed(spark), data_dir)


def live_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll spark.railyard.feedUrl once for every cluster; append to the history below the folder."""
    now = datetime.now()
    polls = spark.createDataFrame([(int(now.timestamp()),)], "poll_id long")
    return run_live_poll(spark, _feed(spark), Tables(spark, data_dir).line_clusters, polls, f"{data_dir}/live_poll",
                         f"{now:%Y%m%dT%H%M%S}")


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full warehouse run: staging, dimensions, facts and key tests, written from scratch."""
    return warehouse.warehouse_build(spark, data_dir, run_folder(spark, "warehouse_build"))


def warehouse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the whole warehouse by name and profile every column of it."""
    return warehouse.warehouse_profile(spark, data_dir, run_folder(spark, "warehouse_profile"))


# --- further reports -------------------------------------------------------------

def stop_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted arrival delay per network stop and scheduled hour."""
    return realtime.stop_delay_profile(_predictions(Tables(spark, data_dir)))


def line_occupancy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast occupancy per route direction and time slot across its stops."""
    return occupancy.line_occupancy_profile(Tables(spark, data_dir).occupancy_responses)


def route_service_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled vehicle-hours per route and running date."""
    t = Tables(spark, data_dir)
    return services.route_service_hours(t.stop_times, t.trips, t.calendar_dates)


def stop_departures_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled departures per timetable stop and survey time band."""
    t = Tables(spark, data_dir)
    return supply.stop_departures_by_band(t.stop_times, t.trips, t.calendar_dates)


def line_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places offered per line and time band beside surveyed passengers."""
    t = Tables(spark, data_dir)
    return supply.line_supply_demand(t.trips, t.stop_times, t.calendar_dates, t.feed_lines, surveys.survey_od(t.survey_cells))


def earliest_arrivals(spark: SparkSession, data_dir: str, service_date: str = "2026-11-03", origin: str = "1",
                      start_seconds: int = 8 * 3600) -> DataFrame:
    """Earliest arrival at every timetable stop when leaving the central station in the morning."""
    t = Tables(spark, data_dir)
    return supply.earliest_arrivals(t.stop_times, t.trips, t.calendar_dates, service_date, origin, start_seconds)


def service_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled trips per route and day, and how many of them ran by the live feed."""
    t = Tables(spark, data_dir)
    return delivery.service_delivery(t.trips, t.calendar_dates, realtime.realtime_current_state(_predictions(t)))


def trip_delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where trips lose or regain time, stop by stop within each poll."""
    return delivery.trip_delay_propagation(Tables(spark, data_dir).poll_responses)


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of live arrival predictions by minutes ahead."""
    return delivery.prediction_accuracy(Tables(spark, data_dir).poll_responses)


def survey_section_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveyed passengers on board between neighbouring clusters of each line."""
    return surveys.survey_section_load(Tables(spark, data_dir).survey_cells)


def likely_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similar known commune for each network stop whose commune is unknown."""
    t = Tables(spark, data_dir)
    return matching.likely_communes(network.unmatched_stop_cities(t.line_stops, t.cities), t.cities)


def live_trip_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled trip most likely behind each live trip that the timetable does not know."""
    t = Tables(spark, data_dir)
    return matching.live_trip_candidates(_predictions(t), t.trips, t.stop_times, t.calendar_dates)


def peak_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most vehicles each route has under way at once on each day, and when."""
    t = Tables(spark, data_dir)
    return fleet.peak_vehicles(t.stop_times, t.trips, t.calendar_dates)


def stop_service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest run of days without a departure at each timetable stop."""
    t = Tables(spark, data_dir)
    return fleet.stop_service_gaps(t.stop_times, t.trips, t.calendar_dates)


def survey_segment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published survey totals that disagree with the sum of their directions, time bands or purposes."""
    return surveys.survey_segment_check(surveys.survey_od(Tables(spark, data_dir).survey_cells))


def survey_matrix_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey matrices fitted to their printed boardings and alightings."""
    return surveys.survey_matrix_fit(Tables(spark, data_dir).survey_cells)


def nearest_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three clusters nearest to each timetable stop, however far."""
    t = Tables(spark, data_dir)
    return geography.nearest_clusters(t.gtfs_stops, t.line_clusters)


def fact_stop_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the last predicted delay of each trip at each stop, keyed to the warehouse's dimensions."""
    t = Tables(spark, data_dir)
    keyed = punctuality.keyed_delays(
        realtime.realtime_current_state(_predictions(t)), network.dim_stop(_hierarchy(t)), network.dim_line(t.feed_lines),
        surveys.dim_time(surveys.survey_mode_transfers(t.survey_cells)), calendar.dim_calendar(spark))
    return publish.write_stop_delays(keyed, run_folder(spark, "fact_stop_delays"))


def passenger_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger minutes lost to late arrivals per line, cluster and time band."""
    t = Tables(spark, data_dir)
    return punctuality.passenger_delay(surveys.survey_od(t.survey_cells), realtime.realtime_current_state(_predictions(t)),
                                       t.feed_lines, t.line_clusters)


def connection_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of planned connections between lines that live running times keep."""
    return punctuality.connection_reliability(Tables(spark, data_dir).poll_responses)


def service_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra waiting time at each stop because vehicles come less evenly than planned."""
    return punctuality.service_regularity(Tables(spark, data_dir).poll_responses)
