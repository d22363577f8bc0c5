"""Command-line interface: ``python -m airgrade <job> --data-dir DIR``.

Every public function in :mod:`airgrade.plans` and :mod:`airgrade.streaming` that requires only
``spark`` and ``data_dir`` is exposed as a job. Its optional parameters become CLI options and its
docstring becomes the help text.
"""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from airgrade import plans, streaming
from airgrade.operators.sampling import SPLIT_MODES
from airgrade.plans.classification import Settings, classify_exports
from airgrade.session import get_session, local_settings

Job = Callable[..., DataFrame]


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def find_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public and _required_parameters(function) == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _last_line(text: str) -> int | None:
    return None if text == "end" else int(text)


def _add_settings_options(parser: argparse.ArgumentParser, defaults: Settings) -> None:
    add_arg = parser.add_argument
    add_arg(
        "--first-line", type=int, help="first data line of each export, counted from 0"
    )
    add_arg("--last-line", type=_last_line, help="last data line, or 'end'")
    add_arg(
        "--markers",
        nargs="*",
        help="texts that stand for a missing measure, such as -999",
    )
    add_arg(
        "--edges", nargs="+", type=float, help="highest value of each band but the last"
    )
    add_arg("--features", nargs="+", help="the models' inputs")
    add_arg("--tree-counts", nargs="+", type=int, help="numbers of trees to try")
    add_arg("--depths", nargs="+", type=int, help="tree depths to try")
    add_arg("--split-mode", choices=SPLIT_MODES)
    add_arg(
        "--distinct-holdout",
        action=argparse.BooleanOptionalAction,
        help="test on no copies",
    )
    parser.set_defaults(**dataclasses.asdict(defaults))


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    parser.add_argument(
        "--result", help="new folder for the result as Parquet; else it is shown"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        default = parameter.default
        if isinstance(default, Settings):
            _add_settings_options(parser, default)
        elif default is not parameter.empty:
            arg_type = str if default is None else type(default)
            parser.add_argument(
                f"--{name.replace('_', '-')}", type=arg_type, default=default
            )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airgrade")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")

    def add_command(name: str, function: Callable) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        return subparsers.add_parser(name, help=summary, description=docstring)

    classify_parser = add_command("classify", classify_exports)
    classify_parser.add_argument("landing_dir", help="a CSV export or a folder of them")
    classify_parser.add_argument("out_dir", help="folder for the tables and models")
    _add_settings_options(classify_parser, Settings())
    for name, job in jobs.items():
        _add_job_options(add_command(name, job), job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs = find_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    command = options.pop("command")
    cores = options.pop("local")
    setting_names = [field.name for field in dataclasses.fields(Settings)]
    if set(setting_names) <= set(options):
        options["settings"] = Settings(
            **{name: options.pop(name) for name in setting_names}
        )
    spark = get_session(local_settings(cores) if cores else None)

    if command == "classify":
        for name, df in classify_exports(spark, **options)._asdict().items():
            print(name)
            df.orderBy(*df.columns).show(n=50, truncate=False)
        return
    result_dir = options.pop("result")
    result_df = jobs[command](spark, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=40)
