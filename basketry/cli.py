"""Command-line interface for the batch jobs. Paths may be on any file system Spark supports."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException

from basketry.jobs.chain import run_chain
from basketry.jobs.levels import mine_file_by_level
from basketry.jobs.maintenance import load_edge_files
from basketry.jobs.mining import (
    CASES,
    compare_with_saved,
    report_active_itemsets,
    report_itemsets,
)
from basketry.jobs.preparation import MalformedInputError, prepare_edges
from basketry.plans.catalog import QUERIES, describe_queries, write_query
from basketry.session import build_session
from basketry.sources.edge_csv import read_exported_edges
from basketry.sources.stored import InputChangedError


def positive(text: str) -> int:
    """Parse an argument as a positive integer."""
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"must be at least 1, not {text}")
    return int(text)


_ARGUMENTS = {
    "business_path": {"help": "JSON lines with business_id and state"},
    "review_path": {"help": "JSON lines with user_id and business_id"},
    "state": {"help": "the state to keep, such as NV"},
    "case": {
        "type": int,
        "choices": CASES,
        "help": "1: user baskets, 2: business baskets",
    },
    "more_than": {
        "type": int,
        "metavar": "filter",
        "help": "keep users with more rows than this",
    },
    "support": {
        "type": positive,
        "help": "how many baskets must hold a frequent itemset",
    },
    "input_path": {"help": "CSV of user-business pairs"},
    "saved_path": {"help": "what mine-active saved, or itemsets in the text layout"},
    "inbox": {"help": "the folder in which CSV files arrive"},
    "table_path": {"help": "the stored table"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of the queries listed below",
    },
    "folder": {"help": "the folder of Parquet tables"},
    "output_path": {"help": "the folder to write"},
    "--quarantine": {"dest": "quarantine_path", "help": "default: <output>-quarantine"},
    "--strict": {"action": "store_true", "help": "fail on malformed lines"},
    "--saved": {"dest": "saved_path", "help": "default: <output>-saved"},
    "--chunks": {
        "dest": "n_chunks",
        "type": positive,
        "help": "default: set by the support",
    },
    "--partitions": {
        "dest": "num_partitions",
        "type": positive,
        "help": "tasks for the second miner's trees; default: set by their size",
    },
    "--exported": {
        "dest": "read",
        "action": "store_const",
        "const": read_exported_edges,
        "help": "the input comes from 'prepare', so quoted ids may hold line breaks",
    },
}

# Command name -> (job, arguments, description). Argument names match the job's parameters.
_COMMANDS: dict[str, tuple[Callable[..., object], str, str]] = {
    "prepare": (
        prepare_edges,
        "business_path review_path state output_path --quarantine --strict",
        "write one state's user-business pairs as CSV",
    ),
    "mine": (
        report_itemsets,
        "case support input_path output_path --chunks --exported",
        "report the candidates and frequent itemsets of all baskets",
    ),
    "mine-active": (
        report_active_itemsets,
        "more_than support input_path output_path --saved --chunks --exported",
        "report and save the frequent itemsets of active users",
    ),
    "compare": (
        compare_with_saved,
        "more_than support input_path saved_path output_path --partitions --exported",
        "check saved itemsets against a second miner",
    ),
    "run": (
        run_chain,
        "business_path review_path state more_than support output_path --partitions",
        "prepare, mine and compare, resuming after a stop",
    ),
    "mine-levels": (
        mine_file_by_level,
        "case support input_path output_path --exported",
        "store the frequent itemsets size by size, resuming after a stop",
    ),
    "load": (
        load_edge_files,
        "inbox table_path --exported",
        "add newly arrived CSV files to a table of pair counts, each exactly once",
    ),
    "query": (write_query, "name folder output_path", "run a ready-made query"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(prog="basketry", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arg_names, description) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=description,
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        if job is write_query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = describe_queries()
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("basketry").setLevel(logging.INFO)
    job = args.pop("job")
    try:
        job(build_session(), **args)
    except (
        AnalysisException,
        FileExistsError,
        InputChangedError,
        MalformedInputError,
    ) as exc:
        raise SystemExit(f"basketry: {exc}") from exc
