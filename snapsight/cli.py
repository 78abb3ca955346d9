"""Command line: load deliveries, train and apply a model, or run any job by name."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snapsight.columns import PLAY_KEY, TRACK_KEY
from snapsight.functions.vectors import apply_threshold
from snapsight.models.forest import DEFAULT_FOREST, RecipientModel, settings_grid
from snapsight.models.training import ROC_AREA, TUNING_METRICS, train
from snapsight.operators.examples import labeled_examples, scorable_features
from snapsight.plans.catalog import JOBS
from snapsight.sources import files
from snapsight.sources.deliveries import CAMEL_CASE_HEADERS, CsvLayout, Deliveries
from snapsight.sources.season import Season
from snapsight.sources.warehouse import Warehouse, load_warehouse

_TUNABLE_SETTINGS = (
    "num_trees",
    "max_depth",
    "max_bins",
    "min_child_rows",
    "feature_subset",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("snapsight").setLevel(logging.INFO)
    arguments.command(arguments)


def list_jobs(_: argparse.Namespace) -> None:
    """List the jobs that `run` accepts."""
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def run_job(arguments: argparse.Namespace) -> None:
    """Run a job on a data folder."""
    job = JOBS[arguments.job]
    if arguments.state and "folder" not in inspect.signature(job).parameters:
        raise SystemExit(f"{arguments.job} keeps no state; leave out --state.")
    options = {"folder": arguments.state} if arguments.state else {}
    _write_or_show(job(_get_spark(), arguments.data_dir, **options), arguments.out)


def load_deliveries(arguments: argparse.Namespace) -> None:
    """Load new and changed CSV files into a warehouse, and show its ledger."""
    warehouse = Warehouse(_get_spark(), arguments.warehouse)
    warehouse.load(_open_deliveries(arguments))
    warehouse.ledger().orderBy("rejected_lines", ascending=False).show(truncate=False)


def train_model(arguments: argparse.Namespace) -> None:
    """Train and evaluate a random forest. Pass multiple hyperparameter values for a grid search."""
    if arguments.model and files.exists(_get_spark(), f"{arguments.model}/*"):
        raise SystemExit(
            f"{arguments.model} is not empty; name a new folder for the model."
        )
    grid = settings_grid(
        **{name: getattr(arguments, name) for name in _TUNABLE_SETTINGS}
    )
    split_keys = PLAY_KEY if arguments.whole_plays else TRACK_KEY
    run = train(
        labeled_examples(_load_season(arguments)),
        grid,
        split_keys,
        metric=arguments.metric,
    )
    if arguments.model:
        run.model.save(_get_spark(), arguments.model)
    run.summary().show()
    if run.candidates:
        run.tuning_report().show(len(grid))
    run.report().show()


def score_season(arguments: argparse.Namespace) -> None:
    """Score every complete feature row with a saved model. Labels are not required."""
    model = RecipientModel.load(_get_spark(), arguments.model)
    scores = model.score(scorable_features(_load_season(arguments)))
    if arguments.threshold is not None:
        prediction = apply_threshold(scores["probability"], arguments.threshold)
        scores = scores.withColumn("prediction", prediction)
    columns = (*TRACK_KEY, "roster_position", "probability", "prediction")
    _write_or_show(scores.select(*columns), arguments.out)


def _get_spark() -> SparkSession:
    return SparkSession.builder.appName("snapsight").getOrCreate()


def _open_deliveries(arguments: argparse.Namespace) -> Deliveries:
    aliases = CAMEL_CASE_HEADERS if arguments.camel_case else {}
    layout = CsvLayout(arguments.null_token, aliases, arguments.weeks)
    return Deliveries.open(_get_spark(), arguments.source, layout)


def _load_season(arguments: argparse.Namespace) -> Season:
    if arguments.format == "csv":
        return load_warehouse(_open_deliveries(arguments)).season()
    if arguments.format == "warehouse":
        return Warehouse(_get_spark(), arguments.source).season()
    return Season.from_parquet(_get_spark(), arguments.source)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument("source", help="folder with the input")
    source.add_argument(
        "--camel-case", action="store_true", help="CSV headers read gameId, ..."
    )
    source.add_argument(
        "--null-token", default=CsvLayout.null_token, help="CSV text for null"
    )
    source.add_argument(
        "--weeks", type=int, default=CsvLayout.weeks, help="weekly tracking files"
    )
    season = argparse.ArgumentParser(add_help=False, parents=[source])
    season.add_argument(
        "--format", choices=["csv", "parquet", "warehouse"], default="csv"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--out", help="new Parquet folder for the result, instead of a preview"
    )

    parser = argparse.ArgumentParser(prog="snapsight", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = command.__doc__
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("jobs", list_jobs)

    run_parser = add_command("run", run_job, output)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "data_dir", help="folder with one <table>.parquet per input table"
    )
    run_parser.add_argument(
        "--state", help="folder in which the job keeps its tables or model"
    )

    load_parser = add_command("load", load_deliveries, source)
    load_parser.add_argument(
        "warehouse", help="folder for the typed tables, quarantine and ledger"
    )

    train_parser = add_command("train", train_model, season)
    train_parser.add_argument("--model", help="new folder in which to store the model")
    train_parser.add_argument(
        "--whole-plays", action="store_true", help="split by play, not by row"
    )
    train_parser.add_argument(
        "--metric",
        choices=TUNING_METRICS,
        default=ROC_AREA,
        help="area that chooses from the grid",
    )
    for name in _TUNABLE_SETTINGS:
        default = getattr(DEFAULT_FOREST, name)
        flag = f"--{name.replace('_', '-')}"
        train_parser.add_argument(
            flag, type=type(default), nargs="+", default=[default], metavar="X"
        )

    score_parser = add_command("score", score_season, season, output)
    score_parser.add_argument("model", help="folder of a stored model")
    score_parser.add_argument(
        "--threshold", type=float, help="predict 1 from this probability on"
    )
    return parser
