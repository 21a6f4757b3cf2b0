"""Shared CLI options and helpers for declaring subcommands."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from pkgutil import resolve_name
from typing import Any

from pyspark.sql import SparkSession

from vitalstream.models.linear import DEPLOYED_MODEL, load_stored_model
from vitalstream.models.store import load_model
from vitalstream.models.supplied import SuppliedModel
from vitalstream.models.vocabulary import Vocabulary
from vitalstream.plans.detector import Detector
from vitalstream.streaming.runner import AVAILABLE_NOW, EVERY_SECOND

Option = tuple[str, dict[str, Any]]
Action = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Command:
    """A subcommand's name, help text, options and handler."""

    name: str
    summary: str
    options: tuple[Option, ...]
    run: Action


def option(flag: str, help: str, **kwargs: Any) -> Option:
    """Declare an option. ``kwargs`` are passed to ``ArgumentParser.add_argument``."""
    suffix = " (default: %(default)s)" if kwargs.get("default") is not None else ""
    return flag, {"help": help + suffix, **kwargs}


def command(*options: Option) -> Callable[[Action], Command]:
    """Turn a function into a subcommand of the same name, using its docstring as help text."""
    return lambda func: Command(
        func.__name__.replace("_", "-"), func.__doc__, options, func
    )


def stream_options(
    source_help: str, default_trigger: str = EVERY_SECOND
) -> tuple[Option, ...]:
    """Return the common streaming options, with ``source_help`` as the help for ``--source``."""
    return (
        option("--source", source_help, required=True),
        option(
            "--trigger",
            f"time between batches, or {AVAILABLE_NOW}",
            default=default_trigger,
        ),
        option("--max-intake", "most files, or Kafka records, in one batch", type=int),
    )


OUTPUT = option("--output", "folder to write to", required=True)
TABLES = option("--tables", "folder with the input tables", required=True)
CHECKPOINT = option(
    "--checkpoint", "folder for the stream's progress, if not inside the output"
)
REQUIRED_CHECKPOINT = option(
    "--checkpoint", "folder for the stream's progress", required=True
)

DETECTOR_OPTIONS = (
    option("--tables", "folder with the tables category_codes and linear_models"),
    option("--model", "name of a linear model in --tables", default=DEPLOYED_MODEL),
    option(
        "--model-object",
        "module:function that returns your own object with predict(), to use instead of --model",
        type=resolve_name,
    ),
    option("--model-version", "a published model version, to use instead of --tables"),
    option(
        "--strict",
        "fail on an unknown label instead of rejecting it",
        action="store_true",
    ),
)


def build_detector(spark: SparkSession, args: Namespace) -> Detector:
    """Build a detector from the parsed ``DETECTOR_OPTIONS``."""
    if args.model_version:
        vocabulary, scorer = load_model(spark, args.model_version)
    elif not args.tables:
        raise SystemExit("Give either --tables or --model-version")
    elif args.model_object:
        vocabulary = Vocabulary.in_use(spark, args.tables)
        scorer = SuppliedModel(args.model_object())
    else:
        vocabulary = Vocabulary.in_use(spark, args.tables)
        scorer = load_stored_model(spark, args.tables, args.model)
    return Detector(vocabulary, scorer, args.strict)
