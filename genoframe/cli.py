"""Command-line interface with one subcommand per plan and one option per plan setting."""

import argparse
import dataclasses
import inspect
import logging
import os
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from genoframe.plans.catalog import discover_plans
from genoframe.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a plan, writing its rows to stdout or `--result` and its reports to the log."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("genoframe").setLevel(logging.INFO)

    plan = options["plan"]
    spark = build_session(f"genoframe {plan.__name__}", options["master"])
    result_df = plan(spark, options["data_dir"], **dict(_resolve_kwargs(plan, options)))
    if options["result"]:
        result_df.write.parquet(options["result"])
    else:
        _print_rows(result_df)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving subcommands, options and help text from the plan functions."""
    parser = argparse.ArgumentParser(
        prog="genoframe", description="Analyse genomic tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for name, plan in discover_plans().items():
        doc = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(plan=plan)
        subparser.add_argument("data_dir", help="the folder of delivered tables")
        subparser.add_argument(
            "--master", help="a Spark master URL; leave out under spark-submit"
        )
        subparser.add_argument(
            "--result", help="write the rows as Parquet here instead of printing"
        )
        _add_options(subparser, plan)
    return parser


def _print_rows(df: DataFrame) -> None:
    try:
        print(*df.columns, sep="\t")
        for row in df.toLocalIterator():
            print(*("" if value is None else value for value in row), sep="\t")
        sys.stdout.flush()
    except BrokenPipeError:
        # The reader (e.g. `head`) closed the pipe. Redirect stdout so the flush on exit can't fail.
        os.dup2(os.open(os.devnull, os.O_WRONLY), sys.stdout.fileno())


def _get_optional_parameters(target: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(target).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add an option per optional parameter, expanding config dataclasses into one per field."""
    for parameter in _get_optional_parameters(target):
        if dataclasses.is_dataclass(parameter.default) and not hasattr(
            parameter.default, "parse"
        ):
            _add_options(parser, type(parameter.default))
            continue
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            help=(
                None
                if parameter.default in (None, ())
                else f"default: {parameter.default}"
            ),
            **_get_argument_kwargs(parameter.annotation),
        )


def _resolve_kwargs(
    target: Callable, options: Mapping[str, Any]
) -> Iterator[tuple[str, Any]]:
    for parameter in _get_optional_parameters(target):
        if parameter.name in options:
            yield parameter.name, options[parameter.name]
        else:
            config_cls = type(parameter.default)
            yield parameter.name, config_cls(
                **dict(_resolve_kwargs(config_cls, options))
            )


def _get_argument_kwargs(annotation: Any) -> dict[str, Any]:
    if isinstance(annotation, UnionType):
        return _get_argument_kwargs(get_args(annotation)[0])
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", "type": _make_type_converter(get_args(annotation)[0])}
    if get_origin(annotation) is Mapping:
        convert_value = _make_type_converter(get_args(annotation)[1])

        def entry(text: str) -> tuple[str, Any]:
            key, value = text.split("=", 1)
            return key, convert_value(value)

        return {
            "nargs": "+",
            "type": entry,
            "action": _StoreMapping,
            "metavar": "SET=VALUE",
        }
    return {"type": _make_type_converter(annotation)}


def _make_type_converter(annotation: Any) -> Callable[[str], Any]:
    if get_origin(annotation) is Sequence:
        convert_item = _make_type_converter(get_args(annotation)[0])
        return lambda text: [convert_item(item) for item in text.split(",")]

    def convert(text: str) -> Any:
        try:
            return getattr(annotation, "parse", annotation)(text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from None

    return convert


class _StoreMapping(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        setattr(namespace, self.dest, dict(values))
