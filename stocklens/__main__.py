"""Run a query or job from the command line: ``python -m stocklens <name> <data folder>``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from stocklens.functions.risk import HIGH, MEDIUM
from stocklens.operators.slices import Slice
from stocklens.queries import all_queries
from stocklens.queries.streams import StreamSourceConfig
from stocklens.session import build_session

ALL_LEVELS = "all"

# Maps each query parameter name to the CLI flags that set it.
CLI_OPTIONS = {
    "out_dir": {"--out-dir": {"help": "where the job keeps its tables"}},
    "chosen": {
        "--districts": {
            "nargs": "*",
            "metavar": "NAME",
            "help": "the district names to show",
        },
        "--categories": {
            "nargs": "*",
            "metavar": "NAME",
            "help": "the categories to show",
        },
        "--start": {
            "type": date.fromisoformat,
            "help": "the first date, or alone the only one",
        },
        "--end": {"type": date.fromisoformat, "help": "the last date"},
    },
    "level": {
        "--level": {"choices": [HIGH, MEDIUM, ALL_LEVELS], "help": "the alerts to show"}
    },
    "part": {"--part": {"help": "the part of the dashboard to return"}},
    "service_level": {
        "--service-level": {"type": float, "help": "how often stock should last"}
    },
    "budget_fcfa": {
        "--budget-fcfa": {"type": int, "help": "the money to share among the orders"}
    },
    "feed": {
        "--inbox": {"help": "the folder in which files arrive, if not the table's own"},
        "--files-per-batch": {
            "type": int,
            "default": StreamSourceConfig.files_per_batch,
        },
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stocklens", description="Medicine stock analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in all_queries().items():
        summary = inspect.getdoc(query).splitlines()[0]
        command = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(query)
        )
        command.set_defaults(query=query)
        command.add_argument("data_dir", help="the folder with the input tables")
        for parameter in inspect.signature(query).parameters:
            for flag, settings in CLI_OPTIONS.get(parameter, {}).items():
                command.add_argument(flag, **settings)
        command.add_argument(
            "--save", help="a new folder to write the result to, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        command.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
    return parser


def _build_query_arguments(options: argparse.Namespace) -> dict:
    provided = {
        name: value for name, value in vars(options).items() if value is not None
    }
    kwargs = {name: provided[name] for name in CLI_OPTIONS if name in provided}
    if provided.get("level") == ALL_LEVELS:
        kwargs["level"] = None
    if "inbox" in options:
        kwargs["feed"] = StreamSourceConfig(options.inbox, options.files_per_batch)
    if "districts" in options:
        base_slice = Slice(options.districts, end=None if options.start else Slice.end)
        overrides = {
            key: provided[key]
            for key in ("categories", "start", "end")
            if key in provided
        }
        kwargs["chosen"] = replace(base_slice, **overrides)
    return kwargs


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stocklens").setLevel(logging.INFO)
    spark = build_session(options.master)
    result_df = options.query(
        spark, options.data_dir, **_build_query_arguments(options)
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=40)


if __name__ == "__main__":
    main()
