"""Run any job from the command line; a job's options are the parameters of its function."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chartspark.jobs import JOBS
from chartspark.plans.extract.documents import Page
from chartspark.session import start_session
from chartspark.sources.hospital import Source
from chartspark.sources.outputs import Output

_SORT_COLUMNS = ("request_id", "doc_no", "question_no", "hit_rank", "page_no")


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Sequence[Callable] = JOBS,
) -> None:
    parser = _build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    limit = options.pop("show")
    output_dir = options.pop("store_in", None)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("chartspark").setLevel(logging.INFO)
    spark = spark or start_session()
    try:
        result = job(spark, **options)
    except ValueError as exc:
        parser.error(str(exc))

    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return
    if isinstance(result, Page):
        print(f"next cursor: {result.next_cursor}")
        result = result.documents
    if output_dir:
        result = Output.under(spark, output_dir, job.__name__).publish(result)
    is_stored = output_dir or options.get("output")
    _print_rows(result, (0 if is_stored else 20) if limit is None else limit)


def _print_rows(df: DataFrame, limit: int) -> None:
    """Print up to ``limit`` rows as JSON Lines, ordered by any ``_SORT_COLUMNS`` present."""
    sort_columns = [name for name in _SORT_COLUMNS if name in df.columns]
    if limit:
        preview_df = (df.orderBy(*sort_columns) if sort_columns else df).limit(limit)
        for (text,) in preview_df.selectExpr("to_json(struct(*))").collect():
            print(text)


def _build_parser(jobs: Sequence[Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "chartspark", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        kwargs = _argument_kwargs(parameter.annotation)
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        else:
            kwargs["default"] = parameter.default
            if isinstance(parameter.default, str | int):
                kwargs["help"] = "default: %(default)s"
        parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)
    if all(parameter.name != "output" for parameter in parameters):
        parser.add_argument(
            "--output", dest="store_in", metavar="OUTPUT", help="store the result"
        )
    parser.add_argument(
        "--show", type=int, help="rows to print; 20 unless the result is stored"
    )


def _argument_kwargs(annotation: object) -> dict:
    """Map a type annotation to argparse kwargs; optional scalars parse an empty value as None."""
    if annotation is bool:
        return {"action": "store_true"}
    if annotation in (str, int):
        return {"type": annotation}
    if annotation == Source:
        return {"help": "the folder of source tables"}
    if annotation == int | None:
        return {"type": _optional_number}
    if annotation == str | None:
        return {"type": lambda text: text or None}
    if annotation in (Sequence[str], Sequence[str] | None, Sequence[str] | DataFrame):
        return {"nargs": "+"}
    return {"type": json.loads, "metavar": "JSON"}


def _optional_number(text: str) -> int | None:
    return int(text) if text else None
