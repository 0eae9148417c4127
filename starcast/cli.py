"""Predict the stars that users would give to businesses."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starcast import plans
from starcast.boosting import BoostingSettings
from starcast.jobs.ingest import KINDS, Warehouse
from starcast.jobs.predict import deliver, read_training_data, run_prediction_job
from starcast.jobs.serving import load_predictor, save_predictor
from starcast.operators.hybrid import HybridPredictor, HybridSettings
from starcast.session import get_spark_session
from starcast.sources.csv_files import read_pairs
from starcast.sources.lines import read_delivery

_BOOSTING_OPTIONS = {
    "n_trees": "number of trees",
    "max_depth": "levels of splits in a tree",
    "learning_rate": "share of each tree's correction that is applied",
    "l1": "L1 penalty on leaf values",
    "l2": "L2 penalty on leaf values",
    "max_bins": "most bins that a feature is cut into",
    "overlap": "trees that grow at once; above 1 it is faster on small data, but not strictly sequential",
}
_BLEND_OPTIONS = {
    "n_neighbors": "similar businesses behind a neighbour prediction",
    "cf_weight": "share of the neighbour prediction in the blend",
}
_ARGUMENTS = {
    "data_folder": "folder with train.csv and user, business, checkin, photo and tip .json",
    "pairs": "headed CSV of user, business and, optionally, stars",
    "output": "folder for the predictions CSV",
    "predictor": "folder of the saved predictor",
    "files": "a delivered file, or a folder of them",
    "warehouse": "folder of the typed tables and the quarantine",
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions in ``starcast.plans`` that return a DataFrame, by name."""
    modules = (
        importlib.import_module(found.name)
        for found in pkgutil.iter_modules(plans.__path__, "starcast.plans.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("return") is DataFrame
    }


def predict(options: argparse.Namespace) -> None:
    """Train, score a file of pairs, write the predictions and report their accuracy."""
    paths = (options.data_folder, options.pairs, options.output)
    result = run_prediction_job(
        _create_spark_session(options),
        *paths,
        _settings(options),
        options.parts,
        options.run_folder,
    )
    print(result.summary())


def train(options: argparse.Namespace) -> None:
    """Train both predictors and save them."""
    spark = _create_spark_session(options)
    predictor = HybridPredictor.fit(
        *read_training_data(spark, options.data_folder), _settings(options)
    )
    save_predictor(spark, predictor, options.predictor)


def score(options: argparse.Namespace) -> None:
    """Score a file of pairs with a saved predictor."""
    spark = _create_spark_session(options)
    scored = load_predictor(spark, options.predictor).predict(
        read_pairs(spark, options.pairs)
    )
    print(deliver(scored, options.output, options.parts).summary())


def load(options: argparse.Namespace) -> None:
    """Load delivered files into typed tables, setting bad lines aside, and count all lines by outcome."""
    spark = _create_spark_session(options)
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.load(read_delivery(spark, options.files, options.kind), options.kind)
    warehouse.outcomes(options.kind).groupBy("outcome").count().orderBy(
        "outcome"
    ).show()


def query(options: argparse.Namespace) -> None:
    """Run a named query over a folder of Parquet tables."""
    result = get_named_queries()[options.name](
        _create_spark_session(options), options.data_dir
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def queries(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, function in get_named_queries().items():
        print(f"{name:<31}{function.__doc__.splitlines()[0]}")


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command in (predict, train):
        try:
            _settings(options)
        except ValueError as problem:
            parser.error(str(problem))
    if options.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("starcast").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starcast", description=__doc__)
    parser.add_argument(
        "--log-level", default="ERROR", help="of Spark's own log (default: %(default)s)"
    )
    parser.add_argument(
        "--verbose",
        action="store_true",
        help="report each intermediate table and the trees grown",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(function: Callable, *arguments: str) -> argparse.ArgumentParser:
        added = subparsers.add_parser(
            function.__name__, help=function.__doc__, description=function.__doc__
        )
        added.set_defaults(command=function)
        for name in arguments:
            added.add_argument(name, help=_ARGUMENTS[name])
        return added

    predicting = command(predict, "data_folder", "pairs", "output")
    training = command(train, "data_folder", "predictor")
    scoring = command(score, "predictor", "pairs", "output")
    defaults = vars(BoostingSettings()) | vars(HybridSettings())
    for name, meaning in (_BOOSTING_OPTIONS | _BLEND_OPTIONS).items():
        for fitting in (predicting, training):
            flag = f"--{name.replace('_', '-')}"
            default = defaults[name]
            fitting.add_argument(
                flag,
                type=type(default),
                default=default,
                help=f"{meaning} (default: {default})",
            )
    for writing in (predicting, scoring):
        writing.add_argument(
            "--parts", type=int, help="number of CSV parts (default: by size)"
        )
    predicting.add_argument(
        "--run-folder",
        help="keep finished work here, and resume from it; one per set of inputs",
    )

    loading = command(load, "files", "warehouse")
    loading.add_argument(
        "--kind", required=True, choices=KINDS, help="what the files hold"
    )

    querying = command(query)
    querying.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="name",
        help="see the command 'queries'",
    )
    querying.add_argument("data_dir", help="folder with the input tables")
    querying.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show the first rows)",
    )
    command(queries)
    return parser


def _create_spark_session(options: argparse.Namespace) -> SparkSession:
    spark = get_spark_session()
    spark.sparkContext.setLogLevel(options.log_level)
    return spark


def _settings(options: argparse.Namespace) -> HybridSettings:
    boosting = BoostingSettings(
        **{name: getattr(options, name) for name in _BOOSTING_OPTIONS}
    )
    return HybridSettings(
        boosting, **{name: getattr(options, name) for name in _BLEND_OPTIONS}
    )
