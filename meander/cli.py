"""The command line: ``python -m meander <command> --help``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, fields, replace
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from meander import plans, streaming
from meander.params import LONG_WALK_PARAMS, EmbeddingParams
from meander.plans import inputs
from meander.plans.edge_files import load_edges
from meander.plans.embeddings import (
    backfill,
    embed_edge_file,
    embed_edge_log,
    embed_walk_lines,
)
from meander.plans.vector_tables import lookup_vectors
from meander.session import session_builder
from meander.sources.channels import parse_channel
from meander.sources.models import load_model
from meander.sources.tables import SCHEMAS, write_table
from meander.sources.text_files import read_lines
from meander.streaming.consumer import Consumer, Pace
from meander.streaming.embeddings import LIVE_RUN, embedding_stream
from meander.streaming.graph_jobs import graph_stream, ingest_stream
from meander.streaming.producer import publish_edges
from meander.streaming.runner import Run

Arguments = argparse.Namespace

_CHANNEL_HELP = "kafka://host:port[/topic], or a folder"
_EDGE_FILE_HELP = "text with src, dst and time separated by tabs"
_EDGE_LOG_HELP = "Parquet with src, dst, link_time and batch_no"
_OUTPUT_HELP = "folder to write to"


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish an edge file as JSON messages."""
    channel = parse_channel(args.destination, dict(args.option))
    publish_edges(
        read_lines(spark, args.edges), channel, args.output, args.rate, args.name
    )


def stream(spark: SparkSession, args: Arguments) -> None:
    """Write walks, model and vectors after every micro-batch of messages."""
    _run_consumer(
        spark,
        args,
        partial(embedding_stream, params=args.params, carry_over=args.carry_over),
    )


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Decode messages into a typed edge log, without embedding them."""
    _run_consumer(spark, args, graph_stream if args.graph else ingest_stream)


def load(spark: SparkSession, args: Arguments) -> None:
    """Load an edge file into a typed table and count the verdicts on its lines."""
    load_edges(read_lines(spark, args.edges), args.output).groupBy(
        "status"
    ).count().show()


def embed_file(spark: SparkSession, args: Arguments) -> None:
    """Embed a complete edge file as an undirected, unweighted graph."""
    lines = spark.read.text(args.edges).toDF("raw_line")
    embed_edge_file(lines, args.output, args.params.walks, args.params.training)


def embed_log(spark: SparkSession, args: Arguments) -> None:
    """Embed the graph of a whole edge log."""
    embed_edge_log(_read_edge_log(spark, args.log), args.output, args.params)


def backfill_log(spark: SparkSession, args: Arguments) -> None:
    """Embed the graph as it was after each batch of an edge log."""
    backfill(_read_edge_log(spark, args.log), args.output, args.params)


def embed_walks(spark: SparkSession, args: Arguments) -> None:
    """Train vectors on stored walk files."""
    embed_walk_lines(read_lines(spark, args.walks), args.output, args.params.training)


def lookup(spark: SparkSession, args: Arguments) -> None:
    """Print the vectors that a saved model has for some nodes."""
    requests = spark.createDataFrame(
        list(enumerate(args.nodes)), "request_id long, node_id long"
    )
    answers = lookup_vectors(requests, load_model(spark, args.model).table)
    for row in sorted(answers.collect()):
        print(
            row.node_id,
            ",".join(map(str, row.embedding)) if row.found else "unknown",
            sep="\t",
        )


def job(spark: SparkSession, args: Arguments) -> None:
    """Run a job on the tables of a data folder and show or write its result."""
    result = get_table_jobs()[args.name](spark, args.data)
    if args.output:
        write_table(result, args.output, args.name)
    else:
        result.show()


def get_table_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job that takes (spark, data_dir) and returns a frame, by name."""
    jobs = {}
    for package in (plans, streaming):
        for found in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs.update(inspect.getmembers(import_module(found.name), _is_table_job))
    return jobs


def _is_table_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__module__ == inputs.__name__:
        return False
    signature = inspect.signature(member)
    required = [
        name for name, it in signature.parameters.items() if it.default is it.empty
    ]
    return (
        not member.__name__.startswith("_")
        and required == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _read_edge_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["edge_log"]).parquet(path)


def _run_consumer(
    spark: SparkSession,
    args: Arguments,
    start: Callable[..., AbstractContextManager[Consumer]],
) -> None:
    source = parse_channel(args.source, dict(args.option))
    run = Run(args.output, args.run)
    with start(
        spark, source, run, pace=Pace(args.trigger, args.batch_limit)
    ) as consumer:
        if args.drain:
            consumer.drain()
        else:
            consumer.follow()


def _add_param_options(
    parser: argparse.ArgumentParser,
    *sections: str,
    base: EmbeddingParams = EmbeddingParams(),
) -> None:
    """An option for each field of the named sections of the settings. One ``--seed`` serves all."""
    parser.set_defaults(params=base)
    group = parser.add_argument_group("settings", "explained in meander.params")
    settings = asdict(base)
    defaults = {
        name: value for section in sections for name, value in settings[section].items()
    }
    for name, default in defaults.items():
        if isinstance(default, bool):
            kind = {"action": argparse.BooleanOptionalAction}
        else:
            kind = {"type": float if isinstance(default, float) else int}
        option = f"--{name.replace('_', '-')}"
        group.add_argument(option, default=default, help="default: %(default)s", **kind)


def _params_from_args(args: Arguments) -> EmbeddingParams:
    def chosen(part):
        names = [field.name for field in fields(part) if field.name in args]
        return replace(part, **{name: getattr(args, name) for name in names})

    base = args.params
    return EmbeddingParams(
        chosen(base.graph), chosen(base.walks), chosen(base.training)
    )


def _add_channel_options(parser: argparse.ArgumentParser) -> None:
    def key_and_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    meaning = "KEY=VALUE for the connector, such as kafka.security.protocol=SSL; may be repeated"
    parser.add_argument(
        "--option", type=key_and_value, action="append", default=[], help=meaning
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run", default=Run.name, help="a known name resumes; a new one restarts"
    )
    parser.add_argument(
        "--trigger", type=float, default=Pace.trigger_seconds, help="in seconds"
    )
    parser.add_argument(
        "--batch-limit", type=int, help="most messages per batch; others wait"
    )
    _add_channel_options(parser)
    parser.add_argument(
        "--drain", action="store_true", help="stop when no message is left"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "meander", description="Node embeddings from edges, on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler: Callable, **positional: str) -> argparse.ArgumentParser:
        name = handler.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        added.set_defaults(handler=handler)
        for argument, meaning in positional.items():
            added.add_argument(argument, help=meaning)
        return added

    everything = ("graph", "walks", "training")
    publishing = command(
        publish, edges=_EDGE_FILE_HELP, destination=_CHANNEL_HELP, output=_OUTPUT_HELP
    )
    publishing.add_argument(
        "--rate", type=int, help="messages per second; default: all at once"
    )
    publishing.add_argument(
        "--name", default="edges", help="a known name sends only what is missing"
    )
    _add_channel_options(publishing)

    streaming_job = command(stream, source=_CHANNEL_HELP, output=_OUTPUT_HELP)
    _add_stream_options(streaming_job)
    streaming_job.add_argument(
        "--carry-over", action="store_true", help="continue the last model"
    )
    _add_param_options(streaming_job, *everything, base=LIVE_RUN)

    ingesting = command(ingest, source=_CHANNEL_HELP, output=_OUTPUT_HELP)
    _add_stream_options(ingesting)
    ingesting.add_argument(
        "--graph", action="store_true", help="also keep the cumulative graph"
    )

    command(load, edges=_EDGE_FILE_HELP, output=_OUTPUT_HELP)
    whole_file = command(embed_file, edges=_EDGE_FILE_HELP, output=_OUTPUT_HELP)
    _add_param_options(
        whole_file, "walks", "training", base=EmbeddingParams(walks=LONG_WALK_PARAMS)
    )
    _add_param_options(
        command(embed_log, log=_EDGE_LOG_HELP, output=_OUTPUT_HELP), *everything
    )
    _add_param_options(
        command(backfill_log, log=_EDGE_LOG_HELP, output=_OUTPUT_HELP), *everything
    )
    _add_param_options(
        command(embed_walks, walks="text, a walk per line", output=_OUTPUT_HELP),
        "training",
    )

    command(lookup, model="folder of a saved model").add_argument(
        "nodes", type=int, nargs="+"
    )

    names = sorted(get_table_jobs())
    any_job = command(job)
    any_job.add_argument("name", choices=names, metavar="name", help=", ".join(names))
    any_job.add_argument("data", help="folder that holds the tables")
    any_job.add_argument(
        "--output", help="folder to write the result to; default: show it"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in the given session or else in one with the recommended settings."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "params" in args:
        try:
            args.params = _params_from_args(args)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("meander").setLevel(logging.INFO)
    args.handler(spark or session_builder().getOrCreate(), args)
