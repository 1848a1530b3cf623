"""Command-line interface for running a report or job on a folder of source tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation

from martwright.registry import QUERIES
from martwright.session import build_session


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Callable] = QUERIES
) -> None:
    """Run one query and write or show its result. Exit with an error if it raises ValueError."""
    options = vars(build_parser(queries).parse_args(argv))
    query_name, data_dir, output_dir = (
        options.pop(name) for name in ("query", "data_dir", "output")
    )
    try:
        result_df = queries[query_name](build_session(), data_dir, **options)
    except ValueError as exc:
        raise SystemExit(str(exc)) from exc
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=40)


def build_parser(queries: Mapping[str, Callable] = QUERIES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query and one option per keyword-only default."""
    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query_func in queries.items():
        description = inspect.getdoc(query_func)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder that holds the source tables")
        subparser.add_argument(
            "--output", help="new folder for the result, written as Parquet"
        )
        _add_options(subparser, query_func)
    return parser


def _add_options(subparser: argparse.ArgumentParser, query_func: Callable) -> None:
    for name, default in (query_func.__kwdefaults__ or {}).items():
        flag = f"--{name.replace('_', '-')}"
        subparser.add_argument(
            flag,
            default=default,
            help="default: %(default)s",
            **_argument_options(default),
        )


def _argument_options(default: object) -> dict[str, object]:
    """Infer an option's `add_argument` keyword arguments from the type of its default."""
    match default:
        case bool():
            return {"action": "store_true"}
        case tuple():
            return {"nargs": "+"}
        case datetime():
            return {"type": _parse_timestamp}
        case date():
            return {"type": date.fromisoformat}
        case Decimal():
            return {"type": _parse_decimal}
        case None:
            return {"type": str}
        case _:
            return {"type": type(default)}


def _parse_timestamp(text: str) -> datetime | None:
    return None if text == "now" else datetime.fromisoformat(text)


def _parse_decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"not an amount: {text}") from None
