"""Command-line interface: ``python -m fraudsieve <job> ...``. Cluster settings come from the Spark configuration."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.layout import LOADED_LINES, TRANSACTIONS, Layout
from fraudsieve.models.forest import ForestTrainer
from fraudsieve.models.logistic import LogisticTrainer
from fraudsieve.models.network import NetworkTrainer
from fraudsieve.operators import cutoffs, reliance
from fraudsieve.operators.drift import BINS, REFIT_PSI_THRESHOLD
from fraudsieve.operators.score_log import labelled_scores
from fraudsieve.plans import (
    backtest,
    calibrate,
    maintain,
    promote,
    review,
    score,
    train,
)
from fraudsieve.plans.end_to_end import run_all_stages
from fraudsieve.plans.prepare import prepare_at_fixed_paths, prepare_csv, prepare_table
from fraudsieve.queries import evaluation, preparation, scoring, streams, training
from fraudsieve.sources.csv_files import read_csv
from fraudsieve.sources.experiments import ExperimentRecord
from fraudsieve.sources.fixed_splits import SPLITS, FixedSplits
from fraudsieve.sources.model_store import load_model
from fraudsieve.sources.prepared import FORMATS, PreparedFiles, open_prepared
from fraudsieve.sources.tables import read_at, read_parquet_stream
from fraudsieve.sources.versions import VersionedFolder
from fraudsieve.streaming import monitors
from fraudsieve.streaming.outcomes import join_scores_with_labels
from fraudsieve.streaming.service import retrain_on_new_data, serve

TRAINERS = {
    "forest": ForestTrainer(),
    "logistic": LogisticTrainer(),
    "network": NetworkTrainer(),
}

# The JVM does not JIT-compile larger methods, and a few terms per feature can exceed the limit.
# With this setting, Spark falls back to smaller generated methods.
HUGE_METHOD_LIMIT_CONF = ("spark.sql.codegen.hugeMethodLimit", "8000")


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (preparation, training, scoring, evaluation, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_labelled_table(
    spark: SparkSession, args: argparse.Namespace, *ignore_cols: str
) -> tuple[DataFrame, Layout]:
    df = (
        read_csv(spark, args.table, args.schema, args.key)
        if args.csv
        else spark.read.parquet(args.table)
    )
    return df, Layout.of(df, args.key, args.label, [*args.ignore, *ignore_cols])


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Standardize a labelled table and split it 80/20."""
    files = prepare_table(
        *_read_labelled_table(spark, args),
        args.output,
        args.format,
        args.scale_on_train,
    )
    print(files.path, json.dumps(files.report()), sep="\n")


def _prepare_deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Prepare CSV files with 30 features and a class label, quarantining malformed lines."""
    files, _ = prepare_csv(spark, args.files, args.output, file_format=args.format)
    print(files.path, json.dumps(files.report()), sep="\n")


def _prepare_plain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Prepare a labelled table and write it directly to train.csv and test.csv in a folder, overwriting them."""
    fixed_splits = prepare_at_fixed_paths(
        *_read_labelled_table(spark, args), args.folder, args.scale_on_train
    )
    print(*map(fixed_splits.path, SPLITS), sep="\n")


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the latest splits to train.csv and test.csv in a folder, overwriting them."""
    PreparedFiles.latest(spark, args.prepared).export(args.folder)


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Complete an interrupted commit of train.csv and test.csv, and list staging folders left by interrupted runs."""
    fixed_splits = FixedSplits(spark, args.folder)
    fixed_splits.recover()
    print(*fixed_splits.leftovers(), sep="\n")


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the version folders superseded by reruns of prepare, publish, answer or backfill."""
    print(*VersionedFolder(spark, args.output).superseded(args.keep), sep="\n")


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and compare the three models on prepared splits, logging each run."""
    files = open_prepared(spark, args.prepared, args.test)
    if args.publish:
        comparison = train.compare_and_publish(
            files, args.record, args.publish, args.experiment
        ).collect()
    else:
        comparison = train.run_experiment(
            files.splits(), train.ALL_TRAINERS, args.record, args.experiment
        ).comparison
    print(train.comparison_report(comparison))


def _backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backtest models on each period of a labelled table, training on earlier periods and logging each run."""
    (df, layout), trainers = _read_labelled_table(spark, args, args.time), [
        TRAINERS[kind] for kind in args.kinds
    ]
    runs_df = backtest.backtest(
        df, layout, args.time, args.record, trainers, args.period, args.experiment
    )
    runs_df.drop("backtest_id", "run_id", "settings").orderBy(
        "period_start", "model"
    ).show(args.rows, truncate=40)


def _promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain on a labelled table and promote the new model only if it beats the served model on ROC-AUC."""
    settings = TRAINERS[args.kind], args.min_gain, args.experiment
    result = promote.retrain_and_promote(
        *_read_labelled_table(spark, args), args.model, args.record, *settings
    )
    print(json.dumps(asdict(result.decision)))


def _runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """List logged runs, newest first, including failed and unfinished runs."""
    runs_df = (
        ExperimentRecord(spark, args.record)
        .runs()
        .drop("run_name", "params", "details")
    )
    runs_df.orderBy("started_at", ascending=False).show(args.rows, truncate=60)


def _calibrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute and save a model's calibration on the prepared training split."""
    model = load_model(spark, args.model).model
    splits = open_prepared(spark, args.prepared).splits(with_test=False)
    calibrate.store_calibrations(splits.train, {model.kind: model}, args.output)


def _reliance(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank a model's features by permutation importance on the prepared test split."""
    model = load_model(spark, args.model).model
    splits = open_prepared(spark, args.prepared).splits()
    importance_df = reliance.permutation_importance(
        splits.test, {model.kind: model}, splits.scaling.features, args.seed
    )
    folder = VersionedFolder(spark, args.output)
    with folder.new_version() as version:
        importance_df.write.parquet(f"{version.path}/reliance")
    folder.read_latest("reliance").orderBy("rank", "feature_pos").show(args.rows)


def _explain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute per-feature contributions to the fraud probability of each record flagged by the forest."""
    explanations_df = review.explain_flagged(
        read_at(spark, args.records, "feature_records"), args.model, args.output
    )
    sorted_df = explanations_df.orderBy(
        ["fraud_probability", "record_id"], ascending=[False, True]
    )
    sorted_df.select("record_id", "fraud_probability", "reasons.feature").show(
        args.rows, truncate=False
    )


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the quantiles and covariance of a labelled table for the drift and screen jobs."""
    df, layout = _read_labelled_table(spark, args)
    review.store_baseline(df, layout, f"{args.output}/quantiles", args.bins)
    review.store_profile(df, layout, f"{args.output}/covariance")


def _drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report daily feature drift against the baseline profile."""
    records_df = read_at(spark, args.records, "feature_records")
    _, daily_drift_df = review.report_drift(
        records_df, f"{args.profile}/quantiles", args.output, args.limit
    )
    daily_drift_df.orderBy(review.DAY_COLUMN, ascending=False).show(
        args.rows, truncate=60
    )


def _screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine invalid records and outliers relative to the profile, and pass the rest through."""
    records_df = read_at(spark, args.records, "feature_records")
    review.screen_records(
        records_df, f"{args.profile}/covariance", args.output
    ).groupBy("status", "reason").count().show()


def _match_labels(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join streams of scores and confirmed transactions, updating each score's outcome as files arrive."""
    input_streams = read_parquet_stream(
        spark, args.scores, "score_log"
    ), read_parquet_stream(spark, args.transactions, "card_transactions")
    query, outcomes = join_scores_with_labels(
        *input_streams, TRANSACTIONS, args.output, args.every
    )
    query.awaitTermination()
    outcomes.read().groupBy("outcome").count().show()


def _cross_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cross-validate a model on the prepared training split and report per-fold results."""
    splits = open_prepared(spark, args.prepared).splits(with_test=False)
    _, folds = train.cross_validate(splits, TRAINERS[args.kind], args.output)
    print(*(json.dumps(fold.asDict()) for fold in folds), sep="\n")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a model on the prepared training split and publish it for scoring."""
    print(
        train.fit_and_publish(
            open_prepared(spark, args.prepared), args.model, TRAINERS[args.kind]
        ).path
    )


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Log a run with five evaluation metrics for each model in a score log."""
    metrics_df = maintain.record_evaluations(
        read_at(spark, args.scores, "score_log"), args.record, args.experiment
    )
    metrics_df.orderBy("run_id", "metric_name").show(args.rows, truncate=False)


def _backtest_cutoffs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Select each period's alert threshold by its cost in earlier periods and compare it with a fixed threshold."""
    scores_df = labelled_scores(read_at(spark, args.scores, "score_log"))
    transactions_df = read_at(spark, args.transactions, "card_transactions")
    folder = VersionedFolder(spark, args.output)
    cutoffs_df = cutoffs.backtest_cutoffs(
        scores_df, transactions_df, args.period, args.review_cost, args.history
    )
    with folder.new_version() as version:
        cutoffs_df.write.parquet(f"{version.path}/cutoffs")
    folder.read_latest("cutoffs").orderBy("model_name", "period_start").show(args.rows)


def _answer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a table of logged requests."""
    decisions_df, _ = score.process_requests(
        spark, args.requests, args.model, args.output
    )
    decisions_df.groupBy("status", "prediction").count().show()


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score request files as they arrive in a folder."""
    request_stream = read_parquet_stream(spark, args.requests, "scoring_requests")
    query, _ = serve(
        request_stream,
        args.model,
        args.output,
        args.every,
        args.follow_model,
        args.remember,
    )
    query.awaitTermination()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream CSV files with 30 features and a class label into typed rows, quarantining malformed lines."""
    query, _ = monitors.ingest_files(
        spark, args.files, LOADED_LINES, args.output, args.every
    )
    query.awaitTermination()


def _refit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain and republish a model whenever new labelled transactions arrive in a folder."""
    transaction_stream = read_parquet_stream(
        spark, args.transactions, "card_transactions"
    )
    query = retrain_on_new_data(
        transaction_stream,
        TRANSACTIONS,
        args.model,
        args.output,
        args.every,
        TRAINERS[args.kind],
    )
    query.awaitTermination()


def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Track hourly counts of requests, rejections and detected fraud as request files arrive."""
    request_stream = read_parquet_stream(spark, args.requests, "scoring_requests")
    query, hourly_counts = monitors.track_hourly_decisions(
        request_stream, args.model, args.output, args.every, args.remember
    )
    query.awaitTermination()
    hourly_counts.read().orderBy("hour_start", ascending=False).show(args.rows)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill decisions for every row of a raw table."""
    decisions_df = score.backfill_decisions(
        *_read_labelled_table(spark, args), args.model, args.output
    )
    decisions_df.groupBy("status", "prediction").count().show()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Prepare the data, publish the forest and score the held-out rows. Reuse a run id to resume that run."""
    decisions_df = run_all_stages(
        *_read_labelled_table(spark, args), args.output, args.run_id
    )
    decisions_df.groupBy("label", "prediction").count().show()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a folder of Parquet tables."""
    result_df = args.query(spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows)


def _parser() -> argparse.ArgumentParser:
    table_opts, model_opts, stream_opts, dedup_opts, display_opts, tracking_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    table_opts.add_argument(
        "--csv", action="store_true", help="the table is headered CSV, not Parquet"
    )
    table_opts.add_argument(
        "--schema",
        help='the CSV columns, such as "a double, Class int"; saves a pass to infer them',
    )
    table_opts.add_argument(
        "--label", default="Class", help="the class column (default: %(default)s)"
    )
    table_opts.add_argument(
        "--key",
        default="row_id",
        help="the unique key; CSV rows without it get their position",
    )
    table_opts.add_argument(
        "--ignore", nargs="*", default=[], help="further columns that are not features"
    )
    model_opts.add_argument(
        "--kind",
        choices=TRAINERS,
        default="forest",
        help="the model to fit (default: %(default)s)",
    )
    stream_opts.add_argument(
        "--every",
        help='keep running with this trigger, such as "10 seconds", once caught up',
    )
    dedup_opts.add_argument(
        "--remember",
        help='recognize redelivered requests only this long, such as "7 days"',
    )
    display_opts.add_argument(
        "--rows",
        type=int,
        default=40,
        help="how many rows to print (default: %(default)s)",
    )
    tracking_opts.add_argument(
        "--experiment",
        default=train.DEFAULT_EXPERIMENT,
        help="the name to record the runs under",
    )

    parser = argparse.ArgumentParser(
        prog="fraudsieve", description="Fraud classification jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler: Callable, path_args: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args.split():
            subparser.add_argument(path_arg)
        return subparser

    prepare_parser = add_job("prepare", _prepare, "table output", table_opts)
    prepare_parser.add_argument("--format", choices=FORMATS, default="parquet")
    for subparser in (
        prepare_parser,
        add_job("prepare-plain", _prepare_plain, "table folder", table_opts),
    ):
        subparser.add_argument(
            "--scale-on-train",
            action="store_true",
            help="keep the holdout out of the scaling",
        )
    deliveries_parser = add_job(
        "prepare-deliveries", _prepare_deliveries, "files output"
    )
    deliveries_parser.add_argument("--format", choices=FORMATS, default="csv")
    add_job("export", _export, "prepared folder")
    add_job("recover", _recover, "folder")
    add_job("superseded", _superseded, "output").add_argument(
        "--keep", type=int, default=1, help="versions to leave out"
    )
    train_parser = add_job("train", _train, "prepared record", tracking_opts)
    train_parser.add_argument(
        "--test", help="the test CSV file or folder, if 'prepared' is the train one"
    )
    train_parser.add_argument(
        "--publish", metavar="MODEL", help="also publish the fitted forest here"
    )
    backtest_parser = add_job(
        "backtest", _backtest, "table record", table_opts, tracking_opts, display_opts
    )
    backtest_parser.add_argument(
        "--time", required=True, help="the date or timestamp column"
    )
    backtest_parser.add_argument("--period", choices=backtest.PERIODS, default="week")
    backtest_parser.add_argument(
        "--kinds", nargs="+", choices=TRAINERS, default=["logistic", "forest"]
    )
    promote_parser = add_job(
        "promote", _promote, "table model record", table_opts, model_opts, tracking_opts
    )
    promote_parser.add_argument(
        "--min-gain",
        type=float,
        default=0.0,
        help="the lead in ROC-AUC that must be exceeded",
    )
    add_job("runs", _runs, "record", display_opts)
    add_job("calibrate", _calibrate, "prepared model output")
    add_job("reliance", _reliance, "prepared model output", display_opts).add_argument(
        "--seed", type=int, default=reliance.SEED
    )
    add_job("explain", _explain, "records model output", display_opts)
    add_job("profile", _profile, "table output", table_opts).add_argument(
        "--bins", type=int, default=BINS
    )
    add_job("drift", _drift, "records profile output", display_opts).add_argument(
        "--limit", type=float, default=REFIT_PSI_THRESHOLD
    )
    add_job("screen", _screen, "records profile output")
    add_job("match-labels", _match_labels, "scores transactions output", stream_opts)
    add_job("cross-validate", _cross_validate, "prepared output", model_opts)
    add_job("publish", _publish, "prepared model", model_opts)
    add_job("evaluate", _evaluate, "scores record", tracking_opts, display_opts)
    cutoffs_parser = add_job(
        "backtest-cutoffs",
        _backtest_cutoffs,
        "scores transactions output",
        display_opts,
    )
    cutoffs_parser.add_argument("--period", choices=cutoffs.PERIODS, default="week")
    cutoffs_parser.add_argument(
        "--review-cost",
        type=float,
        default=cutoffs.REVIEW_COST,
        help="what one alert costs",
    )
    cutoffs_parser.add_argument(
        "--history", type=int, help="how many earlier periods count (default: all)"
    )
    add_job("answer", _answer, "requests model output")
    add_job("backfill", _backfill, "table model output", table_opts)
    add_job("run", _run, "table output", table_opts).add_argument(
        "--run-id", required=True
    )
    serve_parser = add_job(
        "serve", _serve, "requests model output", stream_opts, dedup_opts
    )
    serve_parser.add_argument(
        "--follow-model", action="store_true", help="switch to newly published models"
    )
    add_job(
        "monitor",
        _monitor,
        "requests model output",
        stream_opts,
        dedup_opts,
        display_opts,
    )
    add_job("ingest", _ingest, "files output", stream_opts)
    add_job("refit", _refit, "transactions model output", stream_opts, model_opts)

    query_subparsers = add_job("query", _query, "").add_subparsers(
        required=True, metavar="name"
    )
    for name, query in get_builtin_queries().items():
        subparser = query_subparsers.add_parser(
            name, help=query.__doc__.replace("%", "%%"), parents=[display_opts]
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("tables")
        subparser.add_argument(
            "--output",
            help="write all rows as Parquet to this new folder instead of printing",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fraudsieve").setLevel(logging.INFO)
    spark = SparkSession.builder.getOrCreate()
    if spark.conf.get(HUGE_METHOD_LIMIT_CONF[0], None) is None:
        spark.conf.set(*HUGE_METHOD_LIMIT_CONF)
    args.run(spark, args)
