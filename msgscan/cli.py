"""Command-line interface for running the classifier's four modes or any job by name."""

import argparse
import importlib
import inspect
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from msgscan import modes, plans
from msgscan.functions.judge import PROMPT_STYLES
from msgscan.models.tuning import ForestGrid
from msgscan.session import build_session
from msgscan.sources.files import read_report_sheet
from msgscan.sources.judges import HostedJudge, HttpEndpoint
from msgscan.sources.outputs import FORMATS, save_table
from msgscan.sources.tables import table_path


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    modules = (
        importlib.import_module(name)
        for name in module_names
        if not name.endswith(("common", "_sql"))
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _setting(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, trying the value as JSON, then as an ISO date, and falling back to a string."""
    name, _, value = text.partition("=")
    for parse in (json.loads, date.fromisoformat):
        try:
            return name, parse(value)
        except ValueError:
            continue
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "msgscan", description="Spam screening for text-message traffic."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs.")

    run_parser = subparsers.add_parser("run", help="Run a job on a folder of tables.")
    run_parser.add_argument("job", choices=get_available_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder that holds NAME.parquet for each table",
    )
    run_parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )
    run_parser.add_argument(
        "--save-as", help="write the result to this .parquet, .csv, .json or .xlsx path"
    )
    judge_group = run_parser.add_argument_group(
        "hosted judge", "For the jobs that take a judge."
    )
    judge_group.add_argument("--judge-url", help="where the requests are posted")
    judge_group.add_argument("--judge-model", help="the model that the requests name")
    judge_group.add_argument("--judge-style", choices=PROMPT_STYLES, default="brief")
    judge_group.add_argument(
        "--judge-header",
        action="append",
        default=[],
        metavar="NAME=VARIABLE",
        help="an HTTP header, with its value taken from that environment variable",
    )

    import_parser = subparsers.add_parser(
        "import-reports", help="Turn exported sheets of reported messages into a table."
    )
    import_parser.add_argument(
        "--data-path",
        required=True,
        help="a sheet with the reporting desk's headers, or a folder",
    )
    import_parser.add_argument(
        "--data-dir", required=True, help="the folder that gets the table spam_reports"
    )
    import_parser.add_argument(
        "--sheet", help="the name of the sheet, if it isn't the first"
    )

    for name, mode in modes.MODES.items():
        mode_parser = subparsers.add_parser(
            name, help=mode.__doc__, argument_default=argparse.SUPPRESS
        )
        mode_parser.add_argument(
            "--data-path",
            required=True,
            help="a Parquet, Excel, CSV or JSON file, or a folder",
        )
        mode_parser.add_argument("--output-dir", default="results")
        mode_parser.add_argument("--model-path", default="models/spam_classifier")
        for option in ("--text-column", "--label-column", "--id-column"):
            mode_parser.add_argument(option)
        mode_parser.add_argument(
            "--sheet", help="the name of a workbook's sheet, if it isn't the first"
        )
        mode_parser.add_argument(
            "--single-line",
            dest="multiline",
            action="store_false",
            help="no CSV field holds a line break",
        )
        if mode in (modes.train, modes.predict):
            mode_parser.add_argument("--output-format", choices=FORMATS)
        if mode is modes.train:
            mode_parser.add_argument("--test-size", type=float)
            mode_parser.add_argument("--validation-size", type=float)
            mode_parser.add_argument("--seed", type=int)
            mode_parser.add_argument(
                "--grid-search", dest="grid", action="store_const", const=ForestGrid()
            )
    return parser


def _build_hosted_judge(args: dict) -> HostedJudge:
    header_specs = (header.partition("=") for header in args["judge_header"])
    endpoint = HttpEndpoint(
        args["judge_url"],
        {name: os.environ[env_var] for name, _, env_var in header_specs},
    )
    model = args["judge_model"]
    return HostedJudge(model or "hosted", endpoint, args["judge_style"], model=model)


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("msgscan").setLevel(logging.INFO)
    parser = _build_parser()
    args = vars(parser.parse_args(argv))

    match args.pop("command"):
        case "list":
            for name, job in get_available_jobs().items():
                print(f"{name}: {job.__doc__.splitlines()[0]}")
        case "run":
            job = get_available_jobs()[args["job"]]
            settings = dict(args["set"])
            if args["judge_url"]:
                settings["judge"] = _build_hosted_judge(args)
            try:
                inspect.signature(job).bind(None, args["data_dir"], **settings)
            except TypeError as exc:
                parser.error(f"{job.__name__}: {exc}")
            result_df = job(build_session(), args["data_dir"], **settings)
            if args["save_as"]:
                save_table(result_df, args["save_as"], stamped=False)
            else:
                result_df.show()
        case "import-reports":
            reports_df = read_report_sheet(
                build_session(), args["data_path"], args["sheet"]
            )
            save_table(
                reports_df, table_path(args["data_dir"], "spam_reports"), stamped=False
            )
        case mode:
            data_path = args.pop("data_path")
            print(
                modes.run_mode(
                    build_session(), mode, data_path, modes.ModeSettings(**args)
                ).summary
            )
