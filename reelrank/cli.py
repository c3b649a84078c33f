"""The command line: list or run jobs, prepare a dataset, train, compare, or serve a saved run."""

import argparse
import inspect
import logging
import sys
import tomllib
from collections.abc import Sequence

from reelrank.operators.ranking import TOP_K
from reelrank.plans.comparison import ComparisonConfig, compare_models
from reelrank.plans.prepare import RECIPES, prepare_dataset
from reelrank.plans.run import RunConfig, run
from reelrank.plans.saved_run import recommend_from_run
from reelrank.queries import all_jobs
from reelrank.session import build_session
from reelrank.sources.model_store import save_table
from reelrank.sources.tables import SCHEMAS


def _list_jobs(_: argparse.Namespace) -> None:
    sys.stdout.write(
        "".join(f"{name}: {job.__doc__}\n" for name, job in all_jobs().items())
    )


def _run_job(arguments: argparse.Namespace) -> None:
    job = all_jobs()[arguments.name]
    accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    options = {"out_dir": arguments.out_dir} if accepts_out_dir else {}
    result = job(build_session(arguments.master), arguments.data_dir, **options)
    if arguments.out_dir:
        result = save_table(result, f"{arguments.out_dir}/result")
    result.show()


def _prepare(arguments: argparse.Namespace) -> None:
    folders = arguments.input_folder, arguments.export_folder
    spark = build_session(arguments.master)
    for output in prepare_dataset(spark, arguments.recipe, arguments.dataset, *folders):
        print(f"{output.name}: {output.n_rows} rows of {', '.join(output.columns)}")


def _run_config(arguments: argparse.Namespace) -> None:
    with open(arguments.config, "rb") as file:
        config = RunConfig.from_mapping(tomllib.load(file))
    experiment, _ = run(build_session(arguments.master), config)
    experiment.metrics.show()


def _compare(arguments: argparse.Namespace) -> None:
    with open(arguments.config, "rb") as file:
        config = ComparisonConfig.from_mapping(tomllib.load(file))
    compare_models(build_session(arguments.master), config).show()


def _recommend(arguments: argparse.Namespace) -> None:
    reader = build_session(arguments.master).read.schema(SCHEMAS["train_ratings"])
    views = reader.parquet(*arguments.views)
    output_folder = arguments.output_folder
    recommend_from_run(
        arguments.run_folder, views, output_folder, arguments.k, arguments.fold_in
    ).show()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelrank", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default the one spark-submit gives"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        action=_list_jobs
    )

    job_parser = subparsers.add_parser(
        "job", help="run one job over a folder of Parquet tables"
    )
    job_parser.add_argument("name", choices=list(all_jobs()), metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--out-dir", help="where to store the result and the job's own outputs"
    )
    job_parser.set_defaults(action=_run_job)

    prepare_parser = subparsers.add_parser(
        "prepare", help="turn raw CSV and TSV files into training files"
    )
    prepare_parser.add_argument("recipe", choices=list(RECIPES))
    for name in ("dataset", "input_folder", "export_folder"):
        prepare_parser.add_argument(name)
    prepare_parser.set_defaults(action=_prepare)

    run_parser = subparsers.add_parser(
        "run", help="prepare, train, evaluate and submit from a TOML file"
    )
    run_parser.add_argument("config")
    run_parser.set_defaults(action=_run_config)

    compare_parser = subparsers.add_parser(
        "compare", help="submit the best of the models in a TOML file"
    )
    compare_parser.add_argument("config")
    compare_parser.set_defaults(action=_compare)

    recommend_parser = subparsers.add_parser(
        "recommend", help="submit from a saved run, without fitting again"
    )
    recommend_parser.add_argument("run_folder")
    recommend_parser.add_argument("output_folder")
    recommend_parser.add_argument(
        "views", nargs="+", help="Parquet tables with user_id, item_id and ts"
    )
    recommend_parser.add_argument("-k", type=int, default=TOP_K, help="films per user")
    recommend_parser.add_argument(
        "--fold-in", action="store_true", help="solve user vectors from the views"
    )
    recommend_parser.set_defaults(action=_recommend)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    arguments = _parser().parse_args(argv)
    try:
        arguments.action(arguments)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        sys.exit(f"reelrank: {error}")
