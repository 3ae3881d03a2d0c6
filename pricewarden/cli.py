"""Run any job from the command line."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Sequence
from contextlib import suppress

from pricewarden import Store, build_session, jobs
from pricewarden.plans.rationales.text_model import TextModel
from pricewarden.streaming.batches import Pace

_STREAMING_OPTIONS = ("files_per_batch", "interval")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if not args.store and (not args.inputs or args.strict is not None):
        parser.error("name a --store, or --inputs alone to work in scratch space")
    job, options = getattr(jobs, args.job), dict(args.option)
    if trigger_options := {
        name: options.pop(name) for name in _STREAMING_OPTIONS if name in options
    }:
        options["pace"] = Pace(**trigger_options)
    try:
        if args.model:
            model = TextModel(
                pkgutil.resolve_name(args.model), **dict(args.model_option)
            )
            accepts_replies = "replies" in inspect.signature(job).parameters
            options |= (
                {"replies": model.replies} if accepts_replies else {"model": model}
            )
        inspect.signature(job).bind(None, None, **options)
    except (AttributeError, ImportError, TypeError, ValueError) as error:
        parser.error(f"{args.job}: {error}")

    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", filename=args.log_file
    )
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    source = Store(spark, args.store, args.inputs or {}) if args.store else args.inputs
    if args.strict is not None:
        source.set_strict(args.strict)
    result_df = job(spark, source, **options)
    if args.output:
        result_df.write.format(args.format).option("header", True).save(args.output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    job_summaries = (
        f"  {name}\n      {inspect.getdoc(getattr(jobs, name)).splitlines()[0]}"
        for name in jobs.__all__
    )
    parser = argparse.ArgumentParser(
        prog="pricewarden",
        description="Surveillance of daily fund prices on Spark.",
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("job", choices=jobs.__all__, metavar="JOB", help="one of the jobs listed below")
    add("--inputs", help="folder that holds the input tables that the job needs")
    add(
        "--store",
        help="folder that keeps the tables between runs (default: scratch space)",
    )
    add(
        "--strict",
        action=argparse.BooleanOptionalAction,
        help="from now on, have the store refuse writes that break its keys or references",
    )
    add(
        "--output",
        help="new folder for the job's result (default: print its first rows)",
    )
    add(
        "--format",
        default="parquet",
        help="file format of the output (default: parquet)",
    )
    add("--log-file", help="append the log to this file instead of printing it")
    add("--master", help="Spark master, unless spark-submit sets it")
    add(
        "--model",
        metavar="MODULE:FUNCTION",
        help="the text model that writes rationales",
    )
    repeatable = {"action": "append", "default": [], "metavar": "NAME=VALUE"}
    add("--option", type=_parse_job_option, help="a parameter of the job", **repeatable)
    add(
        "--model-option",
        type=_parse_job_option,
        help="a term such as pause_seconds",
        **repeatable,
    )
    add("--conf", type=_parse_key_value, help="a Spark setting", **repeatable)
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_job_option(text: str) -> tuple[str, object]:
    """Parse the value as JSON, falling back to a string. ``*_id`` values always stay strings."""
    name, value = _parse_key_value(text)
    if not name.endswith("_id"):
        with suppress(json.JSONDecodeError):
            return name, json.loads(value)
    return name, value
