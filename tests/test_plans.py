"""Physical plans keep the properties large inputs depend on."""

from __future__ import annotations

import contextlib
import io
import re

from ridewright import jobs
from ridewright.jobs import RideData
from ridewright.plans import star


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_wide_table_broadcasts_every_lookup_and_never_shuffles(spark, small_folder):
    plan = plan_text(RideData(spark, small_folder).obt())
    assert plan.count("BroadcastHashJoin LeftOuter BuildRight") == 6
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    assert "EvalPython" not in plan


def test_first_row_per_key_limits_before_the_shuffle(spark, small_folder):
    data = RideData(spark, small_folder)
    for table in (star.build_dim_passenger(data.obt_with()), data.fact, star.first_staged_rides(data.stage)):
        tree = plan_text(table).split("\n\n")[0]
        lines = [line for line in tree.splitlines() if "WindowGroupLimit" in line or "Exchange" in line]
        kinds = [("limit" if "WindowGroupLimit" in line else "exchange") for line in lines]
        assert kinds[:3] == ["limit", "exchange", "limit"], tree


def test_dimensions_join_only_the_lookups_they_read(spark, small_folder):
    def joins(df):
        return plan_text(df).split("\n\n")[0].count("BroadcastHashJoin")

    data = RideData(spark, small_folder)
    assert joins(star.build_dim_passenger(data.obt_with())) == 0
    assert joins(data.fact) == 1
    assert joins(star.build_dim_vehicle(data.obt_with("vehicle_make_map", "vehicle_type_map"))) == 2


def test_scans_read_only_used_columns_with_filters_pushed(spark, small_folder):
    plan = plan_text(star.build_dim_driver(RideData(spark, small_folder).obt_with()))
    history_scan = next(b for b in plan.split("\n\n") if "ride_history.parquet" in b and "Scan parquet" in b)
    read_schema = re.search(r"ReadSchema: struct<(.*)>", history_scan).group(1)
    assert read_schema.count(":") == 6  # driver_id, four attributes, booking_timestamp
    assert "IsNotNull(driver_id)" in history_scan


def test_reports_aggregate_partially_before_exchanging(spark, small_folder):
    plan = plan_text(jobs.passenger_ride_counts(spark, small_folder)).split("\n\n")[0]
    top = plan.splitlines()[1:5]  # after the "== Physical Plan ==" header
    assert "HashAggregate" in top[1] and "Exchange" in top[2] and "HashAggregate" in top[3]


def test_lookups_beyond_the_bound_are_not_forced_into_broadcast(spark, small_folder, monkeypatch):
    from ridewright.operators import lookups

    expected = RideData(spark, small_folder).obt().collect()
    monkeypatch.setattr(lookups, "BROADCAST_MAX_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = RideData(spark, small_folder).obt()
        tree = plan_text(df).split("\n\n")[0]
        assert "BroadcastHashJoin" not in tree and "SortMergeJoin" in tree
        from rows import difference

        assert difference(df.collect(), expected) == ""
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_rides_are_not_shuffled_by_city_to_meet_the_location_history(spark, small_folder):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (jobs.fact_current_region, jobs.ride_time_region, jobs.revenue_by_pickup_region_month):
            plan = plan_text(job(spark, small_folder))
            joins = re.findall(r"\) (\w+Join)[^\n]*\nLeft keys \[1\]: \[pickup_city_id#\d+L?\]\nRight keys \[1\]: \[[cv]_city", plan)
            assert joins and set(joins) == {"BroadcastHashJoin"}, job.__name__
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
