"""Data quality checks and end-to-end jobs on the raw CSV lines in ``profile_lines``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scansift.frames import union_all
from scansift.functions.ports import join_ports
from scansift.operators.centers import center_coordinates
from scansift.plans.mirai_alerts import MiraiAlerts, train_alert_models
from scansift.plans.mirai_report import run_mirai_report
from scansift.plans.port_clustering import run_port_clustering
from scansift.plans.port_prediction import train_port_rules, run_port_prediction
from scansift.plans.port_set_mining import run_port_set_mining
from scansift.plans.profile_loading import ProfileStore
from scansift.queries.sql_parts import MIN_COUNT, held_sets, build_scanner_ctes
from scansift.scratch import resolve_output_path, new_scratch_path
from scansift.sources.outputs import read_itemsets
from scansift.sources.profile_csv import infer_types, validate_files
from scansift.sources.tables import read_table, table_path
from scansift.streaming.reports import read_report_stream

_PARSED_LINES = r"""
cut AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)*') THEN
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        ) END AS fields
    FROM profile_lines
),
headers AS (
    SELECT file_name, fields AS names, list_transform(fields, lambda name: lower(name)) AS keys
    FROM cut, (SELECT ['bytes', 'country', 'lifetime', 'minuniquedests', 'mirai', 'numports',
                       'packets', 'ports_scanned_str', 'scanner_id'] AS expected)
    WHERE line_no = 1 AND list_sort(list_filter(keys, lambda name: name IN expected)) = expected
),
shaped AS (
    SELECT file_name, line_no, fields, keys FROM cut JOIN headers USING (file_name)
    WHERE line_no <> 1 AND len(fields) = len(keys)
),
texts AS (
    SELECT file_name, line_no,
           nullif(fields[list_position(keys, 'scanner_id')], '') AS scanner_id,
           nullif(fields[list_position(keys, 'ports_scanned_str')], '') AS ports_scanned_str,
           nullif(fields[list_position(keys, 'packets')], '') AS packets,
           nullif(fields[list_position(keys, 'bytes')], '') AS bytes,
           nullif(fields[list_position(keys, 'lifetime')], '') AS lifetime,
           nullif(fields[list_position(keys, 'numports')], '') AS numports,
           nullif(fields[list_position(keys, 'minuniquedests')], '') AS min_unique_dests,
           nullif(fields[list_position(keys, 'mirai')], '') AS mirai,
           nullif(fields[list_position(keys, 'country')], '') AS country
    FROM shaped
),
fitting AS MATERIALIZED (
    FROM texts
    WHERE scanner_id IS NOT NULL
      AND list_bool_and(list_transform([scanner_id, packets, bytes, numports, min_unique_dests],
                                       lambda value: value SIMILAR TO '-?[0-9]{1,18}'))
      AND coalesce(lifetime, '0') SIMILAR TO '-?[0-9]{1,18}(\.[0-9]+)?'
      AND lower(coalesce(mirai, 'true')) IN ('true', 'false')
),
valid_lines AS (
    SELECT file_name, line_no, scanner_id::BIGINT AS scanner_id, ports_scanned_str,
           packets::BIGINT AS packets, bytes::BIGINT AS bytes, lifetime::DOUBLE AS lifetime,
           numports::BIGINT AS numports, min_unique_dests::BIGINT AS min_unique_dests,
           mirai::BOOLEAN AS mirai, country
    FROM fitting
)"""


def validate_profile_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count valid lines, and invalid lines by error type, for each input file."""
    return validate_files(read_table(spark, sf_dir, "profile_lines"))


VALIDATE_PROFILE_CSV_SQL = f"""
WITH {_PARSED_LINES}
SELECT file_name, count(*) FILTER (line_no <> 1) AS data_lines, count(scanner_id) AS valid,
       data_lines - count(fields) AS bad_shape, count(fields) - valid AS bad_value,
       min(line_no) FILTER (line_no <> 1 AND scanner_id IS NULL) AS first_bad_line
FROM profile_lines
LEFT JOIN shaped USING (file_name, line_no) LEFT JOIN valid_lines USING (file_name, line_no)
GROUP BY file_name
"""


def infer_profile_csv_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each file's column types to detect corrupt columns or schema drift."""
    return infer_types(read_table(spark, sf_dir, "profile_lines"))


INFER_PROFILE_CSV_TYPES_SQL = rf"""
WITH {_PARSED_LINES},
cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS position, line_no,
           nullif(unnest(fields), '') AS value
    FROM shaped
)
SELECT file_name, position::INT AS position, column_name,
       CASE WHEN lower(column_name) = 'ports_scanned_str' THEN 'string'
            WHEN bool_and(value SIMILAR TO '-?[0-9]{{1,18}}') THEN 'bigint'
            WHEN bool_and(value SIMILAR TO '-?[0-9]{{1,18}}(\.[0-9]+)?') THEN 'double'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(line_no) - count(value) AS empty_fields
FROM (SELECT file_name, generate_subscripts(names, 1) AS position, unnest(names) AS column_name
      FROM headers)
LEFT JOIN cells USING (file_name, position) GROUP BY file_name, position, column_name
"""


def _load_profile_store(spark: SparkSession, sf_dir: str) -> ProfileStore:
    store = ProfileStore(spark, new_scratch_path(spark, "profiles"))
    store.load(read_table(spark, sf_dir, "profile_lines"))
    return store


def load_profile_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the files into a typed table, quarantining invalid lines, and return that table."""
    return _load_profile_store(spark, sf_dir).profiles()


LOAD_PROFILE_CSV_SQL = (
    f"WITH {_PARSED_LINES} SELECT * EXCLUDE (line_no) FROM valid_lines"
)


def quarantined_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return quarantined lines with their first validation error, to report back to the sensor."""
    return _load_profile_store(spark, sf_dir).quarantine()


QUARANTINED_LINES_SQL = rf"""
WITH {_PARSED_LINES}
SELECT file_name, line_no, line,
       CASE WHEN names IS NULL THEN 'unusable_header'
            WHEN line = '' THEN 'blank_line'
            WHEN fields IS NULL THEN 'broken_quoting'
            WHEN len(fields) <> len(names) THEN 'field_count'
            WHEN scanner_id IS NULL THEN 'missing_scanner_id'
            WHEN scanner_id NOT SIMILAR TO whole THEN 'bad_scanner_id'
            WHEN packets NOT SIMILAR TO whole THEN 'bad_packets'
            WHEN bytes NOT SIMILAR TO whole THEN 'bad_bytes'
            WHEN lifetime NOT SIMILAR TO whole || '(\.[0-9]+)?' THEN 'bad_lifetime'
            WHEN numports NOT SIMILAR TO whole THEN 'bad_numports'
            WHEN min_unique_dests NOT SIMILAR TO whole THEN 'bad_min_unique_dests'
            ELSE 'bad_mirai' END AS problem
FROM (SELECT *, '-?[0-9]{{1,18}}' AS whole FROM cut WHERE line_no <> 1)
ANTI JOIN valid_lines USING (file_name, line_no)
LEFT JOIN headers USING (file_name) LEFT JOIN texts USING (file_name, line_no)
"""


def port_set_mining_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run the mining job and return the pairs and triples that it wrote."""
    output_paths = [
        resolve_output_path(spark, output, name) for name in ("pairs", "triples")
    ]
    summary = run_port_set_mining(
        spark, table_path(sf_dir, "profile_lines"), *output_paths
    )
    if output:
        summary.write(spark, f"{output}/summary")
    return read_itemsets(spark, *output_paths).select(
        join_ports("ports").alias("ports"), F.size("ports").alias("size"), "scanners"
    )


PORT_SET_MINING_JOB_SQL = f"""
WITH {_PARSED_LINES}, {build_scanner_ctes("valid_lines")}, {held_sets(MIN_COUNT)}
SELECT ports, size, count(*) AS scanners
FROM (
    SELECT concat_ws('-', port_a, port_b) AS ports, 2 AS size FROM held_pairs
    UNION ALL SELECT concat_ws('-', port_a, port_b, port_c), 3 FROM held_triples
)
GROUP BY ALL HAVING count(*) >= {MIN_COUNT}
"""


def port_clustering_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run the clustering job and return both models' centers, sizes and silhouette scores."""
    output_paths = [
        resolve_output_path(spark, output, name)
        for name in ("numeric-centers", "port-centers")
    ]
    summary = run_port_clustering(
        spark, table_path(sf_dir, "profile_lines"), *output_paths
    )
    if output:
        summary.write(spark, f"{output}/summary")
    return union_all(
        center_coordinates(clustering.centers()).select(
            F.lit(name).alias("model"),
            "cluster_id",
            "feature",
            "value",
            "size",
            F.lit(clustering.silhouette).cast("double").alias("silhouette"),
            F.lit(clustering.scanners).cast("long").alias("fitted"),
        )
        for name, clustering in summary.clusterings.items()
    )


def mirai_cluster_report_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run the report job and return both models' clusters with center, Mirai ratio and flag."""
    output_paths = [
        resolve_output_path(spark, output, name)
        for name in ("bucket-report", "port-report")
    ]
    report = run_mirai_report(spark, table_path(sf_dir, "profile_lines"), *output_paths)
    if output:
        report.write(spark, f"{output}/summary")
    training_count = F.sum("size").over(Window.partitionBy("name"))
    clusters = center_coordinates(
        report.clusters.filter("size > 0").withColumn("fitted", training_count)
    )
    output_cols = (
        "cluster_id",
        "feature",
        "value",
        "size",
        "mirai_ratio",
        "flagged",
        "fitted",
    )
    return clusters.select(F.col("name").alias("model"), *output_cols)


def mirai_alert_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save both alert models, then reload them to alert on the report stream."""
    models_path, alerts_path = (
        resolve_output_path(spark, output, name) for name in ("models", "alerts")
    )
    train_alert_models(spark, table_path(sf_dir, "profile_lines"), models_path)
    reports = read_report_stream(spark, table_path(sf_dir, "profile_feed"))
    return MiraiAlerts(spark, alerts_path, models_path).catch_up(reports)


def port_prediction_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Mine and save port rules, predict additional ports per scanner and evaluate on later data."""
    rules_path, predictions_path = (
        resolve_output_path(spark, output, name) for name in ("rules", "predictions")
    )
    train_port_rules(spark, table_path(sf_dir, "profile_lines"), rules_path)
    return run_port_prediction(
        spark, rules_path, table_path(sf_dir, "profile_feed"), predictions_path
    )
