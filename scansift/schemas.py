"""Input table schemas."""

PORTS_COLUMN = "ports_scanned_str"
LABEL_COLUMN = "mirai"

# Column types of the scanner profile reported by a sensor, excluding the scanner id.
PROFILE_TYPES = {
    "ports_scanned_str": "string",
    "packets": "bigint",
    "bytes": "bigint",
    "lifetime": "double",
    "numports": "bigint",
    "min_unique_dests": "bigint",
    "mirai": "boolean",
    "country": "string",
}
PROFILE_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in PROFILE_TYPES.items())

# Feed timestamps are UTC stored as timestamp_ntz, so results do not depend on the session time zone.
SCHEMAS = {
    "scanner_profiles": f"scanner_id bigint, {PROFILE_FIELDS}",
    "profile_lines": "file_name string, line_no bigint, line string",
    "profile_feed": (
        "report_id bigint, scanner_id bigint, seen_at timestamp_ntz, sent_at timestamp_ntz, "
        + PROFILE_FIELDS
    ),
    "port_centers": "cluster_id bigint, port string, weight double",
    "bucket_centers": "cluster_id bigint, feature string, weight double",
    "port_watchlist": "set_id bigint, ports_str string",
}
