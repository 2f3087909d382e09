"""Discover and run jobs by name."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from fetemart import plans, streaming
from fetemart.session import start_session
from fetemart.sources.store import Store

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions whose first two parameters are ``spark`` and ``source_dir``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if not name.startswith("_") and _parameter_names(func)[:2] == [
                    "spark",
                    "source_dir",
                ]:
                    jobs[name] = func
    return jobs


def _parameter_names(func: Callable) -> list[str]:
    return list(inspect.signature(func).parameters)


def main(argv: Sequence[str], jobs: Mapping[str, Job] | None = None) -> None:
    """Run the job named in ``argv``, or list all jobs if no arguments are given."""
    jobs = jobs or discover_jobs()
    if not argv:
        print(
            "\n".join(
                f"{name:34}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in jobs.items()
            )
        )
        return

    parser = argparse.ArgumentParser(
        prog="fetemart", description="Run one job. Without arguments, list them all."
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument("source_dir", help="the folder of input tables")
    parser.add_argument(
        "--output-dir",
        help="where the job keeps its tables; its result goes to results/<job>",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    args = parser.parse_args(argv)

    spark = start_session(settings=dict(setting.split("=", 1) for setting in args.conf))
    job = jobs[args.job]
    job_kwargs = (
        {"output_dir": args.output_dir} if "output_dir" in _parameter_names(job) else {}
    )
    result = job(spark, args.source_dir, **job_kwargs)
    if args.output_dir:
        result = (
            Store(spark, args.output_dir).table(f"results/{args.job}").replace(result)
        )
    result.show(args.show)
