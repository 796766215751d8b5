"""DuckDB SQL stating what the queries return, used as an independent check of them.

Each statement lives in ``plans/sql/<what it computes>.sql`` and runs over the
datasets registered as views under their names. A statement may name another
one as ``{name}``; it is inlined as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
_MENTION = re.compile(r"\{([a-z_]+)\}")

# Query name -> statement file (without .sql).
QUERY_STATEMENTS = {
    "stage_rides": "staged_rides",
    "rebuild_staging_from_topic": "staged_rides",
    "parse_ride_messages": "parsed_ride_messages",
    "ingest_ride_messages": "raw_messages",
    "load_ride_history_once": "ride_history_rows",
    "load_city_lookup": "typed_city_map",
    "load_lookup_snapshots": "lookup_loads",
    "latest_city_versions": "latest_city_versions",
    "read_manifest": "dataset_list",
    "enrich_rides_obt": "enriched_rides",
    "obt_all_lookup_versions": "enriched_rides_all_versions",
    "denormalize_rides_by_spec": "long_card_rides",
    "rides_type_make_left_keep": "rides_after_type_make",
    "encode_ride_labels": "label_ids",
    "build_fact_rides": "ride_fact",
    "build_dim_location": "location_history",
    "build_dim_passenger": "passenger_dimension",
    "build_dim_driver": "driver_dimension",
    "build_dim_vehicle": "vehicle_dimension",
    "build_dim_payment": "payment_dimension",
    "build_dim_booking": "booking_dimension",
    "city_change_feed": "city_change_feed",
    "distinct_pickup_locations": "newest_pickup_locations",
    "dedup_ride_stream": "first_staged_rides",
    "hourly_city_demand": "hourly_demand",
    "distinct_ride_measures": "first_ride_measures",
    "driver_overlapping_rides": "overlapping_rides",
    "driver_latest_scd1": "latest_driver_attributes",
    "driver_history_scd2": "driver_versions",
    "vehicle_type_rate_history": "vehicle_type_rates",
    "enrich_from_loaded_lookups": "enriched_rides_loaded_types",
    "refresh_table_sizes": "table_sizes",
    "fact_current_region": "current_region_of_facts",
    "ride_time_region": "region_at_booking",
    "current_city_version": "current_city_versions",
    "city_versions_by_id": "city_one_versions",
    "city_versions_newest_first": "city_one_newest_first",
    "city_version_history": "city_one_history",
    "revenue_by_pickup_region_month": "revenue_by_region_month",
    "top_drivers_by_revenue": "top_drivers",
    "passenger_ride_counts": "passenger_totals",
    "conflicting_lookup_rows": "lookup_conflicts",
    "status_reason_conflicts": "status_reason_conflicts",
    "price_rides": "priced_rides",
    "fare_consistency_check": "fare_mismatches",
    "rides_in_both_flows": "rides_in_both",
    "unmatched_lookup_keys": "unmatched_lookup_ids",
    "late_ride_arrivals": "late_arrivals",
    "redelivered_messages": "redeliveries",
    "obt_fanout_by_ride": "ride_fanout",
    "quarantine_bad_payloads": "quarantined_payloads",
    "round_ride_measures": "rounded_measures",
    "flatten_addresses": "one_line_addresses",
    "capitalize_vehicle_models": "capitalized_models",
    "parse_history_booking_times": "booking_times",
    "format_iso_times": "booking_text",
}


@cache
def statement(name: str) -> str:
    """The named statement with every ``{other}`` it mentions inlined as a subquery."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _MENTION.sub(lambda m: f"(\n{statement(m.group(1))}\n)", body).strip()


def expected_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the datasets registered as views under their names."""
    return {query: statement(name) for query, name in QUERY_STATEMENTS.items()}
