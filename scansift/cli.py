"""The command line: ``python -m scansift <command> --help``."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scansift.functions.numbers import DEFAULT_SUPPORT, Support
from scansift.operators.centers import CenterModel
from scansift.operators.cluster_reports import FLAG_THRESHOLD
from scansift.operators.features import FEATURE_SETS
from scansift.operators.kmeans import DEFAULT_SETTINGS, KMeansSettings, fit_kmeans
from scansift.operators.watchlist import Watchlist
from scansift.plans.cluster_tracks import ClusterTracks
from scansift.plans.current_profiles import CurrentProfiles
from scansift.plans.daily_port_sets import DailyPortSets
from scansift.plans.mirai_alerts import MiraiAlerts, train_alert_models
from scansift.plans.mirai_report import INSPECTED_CLUSTER, run_mirai_report
from scansift.plans.port_clustering import run_port_clustering
from scansift.plans.port_prediction import (
    MIN_CONFIDENCE,
    train_port_rules,
    run_port_prediction,
)
from scansift.plans.port_set_mining import run_port_set_mining
from scansift.plans.profile_loading import ProfileStore
from scansift.plans.summary import Summary
from scansift.queries.catalog import discover_queries, accepts_output_folder
from scansift.schemas import PROFILE_TYPES, SCHEMAS
from scansift.session import build_session
from scansift.sources.outputs import validate_output_paths, load_model, save_model
from scansift.sources.profile_csv import (
    ALL_COLUMNS,
    UnusableInput,
    read_lines,
    scan_csv,
)
from scansift.sources.tables import is_parquet
from scansift.streaming.archive import ReportArchive
from scansift.streaming.clusters import FlaggedClusters, MovingCenters
from scansift.streaming.ports import DailyTopPorts, WatchlistSupport
from scansift.streaming.reports import StreamJob, read_report_stream
from scansift.streaming.scanners import ActivitySpells, RunningProfiles

Arguments = argparse.Namespace

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "archive": ReportArchive,
    "top-ports": DailyTopPorts,
    "profiles": RunningProfiles,
    "spells": ActivitySpells,
    "watchlist": WatchlistSupport,
    "flagged": FlaggedClusters,
    "centers": MovingCenters,
    "alerts": MiraiAlerts,
}


def mine(spark: SparkSession, args: Arguments) -> None:
    """Write the frequent port pairs and triples of profile CSV files."""
    _run_job(spark, args, run_port_set_mining, args.pairs, args.triples, _support(args))


def cluster(spark: SparkSession, args: Arguments) -> None:
    """Cluster the scanners of profile CSV files twice and write the centers."""
    paths = args.numeric_centers, args.port_centers
    _run_job(spark, args, run_port_clustering, *paths, _settings(args))


def report(spark: SparkSession, args: Arguments) -> None:
    """Write CSV reports of the clusters that are rich in Mirai."""
    paths = args.bucket_report, args.port_report
    _run_job(
        spark,
        args,
        run_mirai_report,
        *paths,
        _settings(args),
        args.threshold,
        args.inspect,
    )


def train_alerts(spark: SparkSession, args: Arguments) -> None:
    """Fit, rate and save the two models that `stream alerts` needs."""
    choices = _settings(args), args.threshold, args.replace, args.columns
    print(train_alert_models(spark, args.input, args.models, *choices))


def learn_rules(spark: SparkSession, args: Arguments) -> None:
    """Save the port rules of any CSV files that have a port list."""
    choices = _support(args), args.min_confidence, args.replace
    print(train_port_rules(spark, args.input, args.rules, *choices))


def predict(spark: SparkSession, args: Arguments) -> None:
    """Predict the further ports of a Parquet feed's scanners from saved rules, and check them."""
    predictions = run_port_prediction(
        spark, args.rules, args.feed, args.output, args.replace
    )
    predictions.groupBy("confirmed").count().show()


def train(spark: SparkSession, args: Arguments) -> None:
    """Fit one model to profile CSV files and save it with its vocabulary."""
    validate_output_paths(spark, [args.model], args.replace)
    profiles = (
        scan_csv(spark, args.input, list(PROFILE_TYPES), args.columns)
        .checked()
        .profiles
    )
    model = fit_kmeans(profiles, args.features, _settings(args)).model
    save_model(spark, model, args.model, args.replace)


def score(spark: SparkSession, args: Arguments) -> None:
    """Add each row's cluster and distance to a Parquet table of profiles or reports."""
    _model(spark, args.model).assign(spark.read.parquet(args.input)).write.parquet(
        args.output
    )


def load(spark: SparkSession, args: Arguments) -> None:
    """Load new and changed profile CSV files into a typed store, quarantining invalid lines."""
    store = ProfileStore(spark, args.store)
    store.load(read_lines(spark, args.input))
    print(
        f"profiles: {store.profiles().count()}, quarantined: {store.quarantine().count()}"
    )


def merge_feed(spark: SparkSession, args: Arguments) -> None:
    """Merge the new deliveries of a Parquet feed into the table of current profiles."""
    table = CurrentProfiles(spark, args.store)
    table.start(_read(spark, args.profiles, "scanner_profiles"))
    print(
        "merged deliveries:",
        *table.merge(_read(spark, args.feed, "profile_feed"), args.through),
    )


def mine_feed(spark: SparkSession, args: Arguments) -> None:
    """Bring the stored daily port sets up to date with the new deliveries of a Parquet feed."""
    feed = _read(spark, args.feed, "profile_feed")
    print("mined days:", *DailyPortSets(spark, args.store).update(feed, args.through))


def track(spark: SparkSession, args: Arguments) -> None:
    """Cluster the new and changed days of a Parquet feed, and store what became of each cluster."""
    feed = _read(spark, args.feed, "profile_feed")
    print("fitted days:", *ClusterTracks(spark, args.store).update(feed))


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on a folder into which Parquet files of reports arrive."""
    inputs = []
    if "model" in args:
        inputs.append(_model(spark, args.model))
    if "models" in args:
        inputs.append(args.models)
    if "watchlist" in args:
        inputs.append(Watchlist(_read(spark, args.watchlist, "port_watchlist")))
    job = STREAM_JOBS[args.job](spark, args.store, *inputs)
    reports = read_report_stream(spark, args.feed)
    if args.every:
        job.start(reports, args.every).awaitTermination()
    else:
        job.catch_up(reports).show()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a folder of tables."""
    run = discover_queries()[args.name]
    result = (
        run(spark, args.tables, args.files)
        if accepts_output_folder(run)
        else run(spark, args.tables)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows)


def _run_job(
    spark: SparkSession, args: Arguments, job: Callable[..., Summary], *inputs
) -> None:
    """Run a job on ``args.input``, and write its summary, by default beside its first output."""
    path = args.summary or f"{inputs[0].rstrip('/')}.summary"
    validate_output_paths(spark, [path], args.replace)
    summary = job(
        spark, args.input, *inputs, replace=args.replace, columns=args.columns
    )
    summary.write(spark, path, args.replace)
    print(summary.preview(path))


def _support(args: Arguments) -> Support:
    if args.min_count is None and args.min_share is None:
        return DEFAULT_SUPPORT
    return Support(share=args.min_share or 0, at_least=args.min_count or 1)


def _settings(args: Arguments) -> KMeansSettings:
    return KMeansSettings(k=args.k, seed=args.seed, n_ports=args.ports)


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _model(spark: SparkSession, path: str) -> CenterModel:
    """A saved model, or a ``.parquet`` table of weights."""
    if is_parquet(path):
        return CenterModel.from_weights(spark.read.parquet(path))
    return load_model(spark, path)


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    groups = [argparse.ArgumentParser(add_help=False) for _ in range(7)]
    output, summary, csv, support, fit, flag, feed = groups
    output.add_argument(
        "--replace", action="store_true", help="set existing output aside"
    )
    summary.add_argument(
        "--summary", help="folder for all tables and models; default: OUT.summary"
    )
    csv.add_argument(
        "--columns",
        nargs="+",
        choices=ALL_COLUMNS,
        default=ALL_COLUMNS,
        metavar="COLUMN",
        help="the columns that a file must have, of %(choices)s; default: all",
    )
    csv.add_argument(
        "--without-ids",
        dest="columns",
        action="store_const",
        const=tuple(PROFILE_TYPES),
        help="accept files that have no scanner_id column",
    )
    support.add_argument(
        "--min-count", type=int, help="default: 5000, or 0.5%% if that is fewer"
    )
    support.add_argument(
        "--min-share", type=float, help="of all scanners, such as 0.01"
    )
    flag.add_argument(
        "--threshold", type=float, default=FLAG_THRESHOLD, help="Mirai share"
    )
    fit.add_argument(
        "--k", type=int, default=DEFAULT_SETTINGS.k, help="number of clusters"
    )
    fit.add_argument("--seed", type=int, default=DEFAULT_SETTINGS.seed)
    fit.add_argument(
        "--ports", type=int, default=DEFAULT_SETTINGS.n_ports, help="vocabulary size"
    )
    feed.add_argument(
        "--through", type=date.fromisoformat, help="last delivery date to take in"
    )
    return tuple(groups)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "scansift", description="Scanner-behaviour analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    output, summary, csv, support, fit, flag, feed = _build_parent_parsers()

    def add(run: Callable, paths: str, *parents) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        purpose = run.__doc__
        command = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        command.set_defaults(run=run)
        for path in paths.split():
            command.add_argument(path)
        return command

    add(mine, "input pairs triples", output, summary, csv, support)
    add(cluster, "input numeric_centers port_centers", output, summary, csv, fit)
    command = add(
        report, "input bucket_report port_report", output, summary, csv, fit, flag
    )
    command.add_argument(
        "--inspect", type=int, default=INSPECTED_CLUSTER, help="a cluster id"
    )
    add(train_alerts, "input models", output, csv, fit, flag)
    command = add(learn_rules, "input rules", output, support)
    command.add_argument("--min-confidence", type=float, default=MIN_CONFIDENCE)
    add(predict, "feed rules output", output)
    command = add(train, "input model", output, csv, fit)
    command.add_argument("--features", choices=FEATURE_SETS, default="ports_only")
    add(score, "input model output")
    add(load, "input store")
    add(merge_feed, "profiles feed store", feed)
    add(mine_feed, "feed store", feed)
    add(track, "feed store")

    jobs = add(stream, "").add_subparsers(required=True, dest="job")
    for name, job in STREAM_JOBS.items():
        command = jobs.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("``", "")
        )
        command.add_argument("feed")
        command.add_argument("store")
        command.add_argument(
            "--every", help="keep running, such as '1 minute'; default: catch up"
        )
        if job is WatchlistSupport:
            command.add_argument(
                "watchlist", help="a Parquet table of watched port sets"
            )
        elif job in (FlaggedClusters, MovingCenters):
            command.add_argument(
                "model", help="a saved model, or a .parquet table of weights"
            )
        elif job is MiraiAlerts:
            command.add_argument(
                "models", help="the output of train-alerts, or a report's summary"
            )

    command = add(query, "")
    command.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of %(choices)s"
    )
    command.add_argument("tables")
    command.add_argument("--output", help="write Parquet here instead of showing rows")
    command.add_argument(
        "--files", help="folder for the models and other files that it delivers"
    )
    command.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(build_session(), args)
    except (FileExistsError, UnusableInput) as error:
        parser.exit(1, f"{error}\n")
