"""Content-based book recommendations as Spark jobs. Each job prints its outcome as one line of JSON."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pkgutil import resolve_name
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from nextread.functions.actions import ACTION_WEIGHTS, PAID_STATUSES
from nextread.functions.vectors import DEFAULT_WIDTH
from nextread.operators.encoders import HashingEncoder, TailHashingEncoder
from nextread.operators.sentence_models import (
    DEFAULT_MODEL,
    OnnxEncoder,
    SentenceModelEncoder,
)
from nextread.plans import (
    books,
    delta,
    models,
    publishing,
    rankings,
    refresh,
    reports,
    serving,
    users,
)
from nextread.plans.workspace import BOOKS, USERS, Workspace
from nextread.runtime import SESSION_SETTINGS
from nextread.settings import BookVectorSource, PointSource, Settings
from nextread.streaming.catalog import CatalogStream
from nextread.streaming.feeds import FeedJob, Pace
from nextread.streaming.requests import RequestStream
from nextread.streaming.rollups import (
    ProfileStream,
    RecommendationStream,
    TrendingStream,
)
from nextread.streaming.weights import WeightStream

ENCODERS = {
    "hashing": lambda model, width: HashingEncoder(width),
    "tail-hashing": lambda model, width: TailHashingEncoder(width),
    "model": SentenceModelEncoder,
    "onnx": OnnxEncoder,
}
# Each option is exposed only on jobs that have a parameter of the same name.
JOB_OPTIONS = {
    "k": {"type": int, "help": "the length of each list, from 1 to 100"},
    "user_id": {"type": int, "help": "the user who asks"},
    "run": {
        "help": "a name for this run; a restart under the same name skips the finished stages"
    },
    "hold_users": {
        "action": "store_true",
        "help": "stop before the users are published",
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "load only the facts from this UTC instant on",
    },
    "until": {
        "type": datetime.fromisoformat,
        "help": "load only the facts before this UTC instant",
    },
    "load_name": {
        "help": "a name for this load of facts; a known name is not counted again"
    },
    "skip_edits": {
        "action": "store_true",
        "help": "take the catalog without the edits in book_changes",
    },
    "credit_hours": {
        "type": float,
        "help": "how long after an impression an action is credited to it",
    },
    "dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the days to rebuild; by default every quarter",
    },
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the UTC instant from which age is measured",
    },
    "half_life_days": {"type": float, "help": "the age at which an action counts half"},
    "cut_off": {
        "type": datetime.fromisoformat,
        "help": "learn only from facts before this UTC instant",
    },
    "end": {
        "type": datetime.fromisoformat,
        "help": "measure by the purchases before this UTC instant",
    },
    "probes": {
        "type": int,
        "help": "the cells that each search visits; by default twice the square root of all",
    },
    "index_passes": {
        "type": int,
        "help": "the most k-means passes that place the cells; by default 2",
    },
    "effort": {
        "type": int,
        "help": "the books that are scored exactly for each place in a list",
    },
    "cells": {
        "type": int,
        "help": "the number of cells; by default the square root of the books",
    },
    "segments": {"type": int, "help": "the number of segments"},
    "dimensions": {"type": int, "help": "the width of the reduced vectors"},
    "passes": {"type": int, "help": "how often vectors are averaged back and forth"},
    "kind": {"choices": (BOOKS, USERS), "help": "the collection"},
    "folder": {"help": "a new shared folder that receives the batches"},
    "sink": {
        "type": lambda name: resolve_name(name)(),
        "help": "MODULE:NAME of a class or function that makes it",
    },
    "batch_size": {"type": int, "help": "the most points in one batch"},
}


def _summarize_result(
    outcome: Any, workspace: Workspace, arguments: argparse.Namespace
) -> Any:
    return {"rows": outcome} if isinstance(outcome, int) else outcome


def _summarize_update(
    update: books.Update, workspace: Workspace, arguments: argparse.Namespace
) -> dict:
    return {"rows": update.processed}


def _summarize_row_count(
    rows: DataFrame, workspace: Workspace, arguments: argparse.Namespace
) -> dict:
    return {"rows": rows.count()}


def _summarize_named_counts(
    counts: DataFrame, workspace: Workspace, arguments: argparse.Namespace
) -> dict:
    return dict(counts.collect())


def _write_and_summarize(
    rows: DataFrame, workspace: Workspace, arguments: argparse.Namespace
) -> dict:
    table = arguments.job.replace("-", "_")
    return {
        "table": workspace.settings.name_of(table),
        "rows": workspace.write(table, rows),
    }


def _summarize_stream(
    stream: FeedJob, workspace: Workspace, arguments: argparse.Namespace
) -> dict:
    stream.start(Pace(arguments.files_per_batch, arguments.interval)).awaitTermination()
    return {"rows": stream.result().count()}


class Job(NamedTuple):
    """A callable that takes a workspace, and a handler that finalizes its result and returns the summary to print."""

    run: Callable[..., Any]
    finish: Callable[[Any, Workspace, argparse.Namespace], Any] = _summarize_result


JOBS = {
    "check-sources": Job(reports.check_sources, _summarize_named_counts),
    "embed-books": Job(books.embed_books),
    "publish-books": Job(books.publish_books),
    "build-weights": Job(users.build_weights),
    "build-profiles": Job(users.build_profiles),
    "publish-users": Job(users.publish_users),
    "refresh-books": Job(refresh.refresh_books),
    "refresh-users": Job(refresh.refresh_users),
    "refresh": Job(refresh.refresh_all),
    "refresh-delta": Job(delta.refresh_delta, _summarize_update),
    "recommendations": Job(serving.refresh_and_recommend, _write_and_summarize),
    "respond": Job(serving.respond),
    "serve-requests": Job(serving.serve_requests, _summarize_row_count),
    "write-lists": Job(serving.write_lists, _summarize_row_count),
    "standing-lists": Job(serving.refresh_standing_lists, _write_and_summarize),
    "embed-changed-books": Job(books.embed_changed_books, _summarize_update),
    "publish-changed-books": Job(books.publish_changed_books, _summarize_update),
    "inferred-book-vectors": Job(books.infer_missing_vectors, _write_and_summarize),
    "changed-weights": Job(users.add_load, _write_and_summarize),
    "affected-profiles": Job(users.profiles_of_changed_books, _write_and_summarize),
    "decayed-weights": Job(users.recent_weights, _write_and_summarize),
    "backfill-weights": Job(users.backfill_weights),
    "import-collections": Job(publishing.import_collections),
    "export-collection": Job(publishing.export_collection),
    "send-collection": Job(publishing.send_collection),
    "prune-collections": Job(publishing.prune_stale_points),
    "rebuild-collections": Job(publishing.rebuild_collections),
    "list-superseded": Job(publishing.superseded_paths),
    "build-index": Job(models.build_cell_index),
    "idf-embeddings": Job(models.fit_and_encode_with_idf, _write_and_summarize),
    "reduced-embeddings": Job(models.fit_and_reduce, _write_and_summarize),
    "factorized-books": Job(models.factorize_and_recommend, _write_and_summarize),
    "best-books": Job(rankings.best_books, _write_and_summarize),
    "approximate-best-books": Job(
        rankings.approximate_best_books, _write_and_summarize
    ),
    "indexed-best-books": Job(rankings.indexed_best_books, _write_and_summarize),
    "compressed-best-books": Job(rankings.compressed_best_books, _write_and_summarize),
    "fresh-best-books": Job(rankings.fresh_best_books, _write_and_summarize),
    "unbought-books": Job(rankings.unbought_books, _write_and_summarize),
    "books-for-every-account": Job(
        rankings.books_for_every_account, _write_and_summarize
    ),
    "favorite-category-books": Job(
        rankings.favorite_category_books, _write_and_summarize
    ),
    "distinct-works": Job(rankings.distinct_works, _write_and_summarize),
    "last-session-books": Job(rankings.last_session_books, _write_and_summarize),
    "explained-books": Job(rankings.explained_books, _write_and_summarize),
    "diverse-books": Job(rankings.diverse_books, _write_and_summarize),
    "similar-books": Job(rankings.similar_books, _write_and_summarize),
    "approximate-similar-books": Job(
        rankings.approximate_similar_books, _write_and_summarize
    ),
    "new-book-audience": Job(rankings.new_book_audience, _write_and_summarize),
    "bought-together": Job(rankings.bought_together, _write_and_summarize),
    "feed-quality": Job(reports.feed_quality, _write_and_summarize),
    "payment-statuses": Job(reports.payment_statuses, _write_and_summarize),
    "daily-volume": Job(reports.daily_volume, _write_and_summarize),
    "embedding-coverage": Job(reports.embedding_coverage, _write_and_summarize),
    "outdated-ratings": Job(reports.outdated_ratings, _write_and_summarize),
    "book-reach": Job(reports.book_reach, _write_and_summarize),
    "weight-quantiles": Job(reports.weight_quantiles, _write_and_summarize),
    "learned-action-weights": Job(reports.learned_action_weights, _write_and_summarize),
    "cart-fit": Job(reports.cart_fit, _write_and_summarize),
    "holdout-metrics": Job(reports.holdout_metrics, _write_and_summarize),
    "compared-methods": Job(reports.compare_methods, _write_and_summarize),
    "request-outcomes": Job(reports.request_outcomes, _write_and_summarize),
    "recommendation-conversion": Job(
        reports.recommendation_conversion, _write_and_summarize
    ),
    "profile-drift": Job(reports.profile_drift, _write_and_summarize),
    "catalog-exposure": Job(reports.catalog_exposure, _write_and_summarize),
    "recall-curve": Job(reports.recall_curve, _write_and_summarize),
    "user-segments": Job(reports.user_segments, _write_and_summarize),
    "predicted-categories": Job(reports.predicted_categories, _write_and_summarize),
    "stream-weights": Job(WeightStream, _summarize_stream),
    "stream-profiles": Job(ProfileStream, _summarize_stream),
    "stream-recommendations": Job(RecommendationStream, _summarize_stream),
    "stream-trending": Job(TrendingStream, _summarize_stream),
    "stream-catalog": Job(CatalogStream, _summarize_stream),
    "stream-requests": Job(RequestStream, _summarize_stream),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, reusing the active Spark session if there is one."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("nextread").setLevel(logging.INFO)
    job = JOBS[arguments.job]
    workspace = Workspace(_get_spark_session(arguments.job), _settings(arguments))
    result = job.run(
        workspace,
        **{
            name: value
            for name, value in vars(arguments).items()
            if name in JOB_OPTIONS
        },
    )
    print(json.dumps(job.finish(result, workspace, arguments)))


def _get_spark_session(job_name: str) -> SparkSession:
    builder = SparkSession.builder.appName(f"nextread {job_name}").config(
        map=SESSION_SETTINGS
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="nextread", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job.run).replace("``", "")
        epilog = (
            f"The result replaces output table {name.replace('-', '_')}."
            if job.finish is _write_and_summarize
            else None
        )
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=epilog,
        )
        for parameter in inspect.signature(job.run).parameters.values():
            if parameter.name in JOB_OPTIONS:
                flag = f"--{parameter.name.replace('_', '-')}"
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag,
                    required=required,
                    default=argparse.SUPPRESS,
                    **JOB_OPTIONS[parameter.name],
                )
        if job.finish is _summarize_stream:
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help="the most files of a feed in one micro-batch",
            )
            subparser.add_argument(
                "--interval",
                help="keep running and look for files this often, such as '1 hour'",
            )
        _add_settings_arguments(subparser)
    return parser


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("settings").add_argument
    add(
        "--source",
        required=True,
        help="the read-only tables: a folder (with a slash) or a catalog namespace",
    )
    add(
        "--output",
        help="where result tables are replaced: a folder or a catalog namespace",
    )
    add(
        "--store",
        help="the folder for collections, totals and stream checkpoints; by default OUTPUT/store",
    )
    add(
        "--source-format",
        default="parquet",
        help="the format of the tables in a source folder",
    )
    add("--output-format", default="parquet", help="the format of the result tables")
    add(
        "--name",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="USUAL=OTHER",
        help="rename a table",
    )
    add(
        "--paid-statuses",
        default=",".join(PAID_STATUSES),
        help="comma-separated; empty to count every sale",
    )
    add(
        "--action-weight",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="ACTION=N",
        help="set a weight",
    )
    add(
        "--encoder",
        choices=ENCODERS,
        help="token hashing or a sentence model; required by the jobs that encode",
    )
    add("--model", default=DEFAULT_MODEL, help="the name or path of the sentence model")
    add(
        "--width",
        type=int,
        default=DEFAULT_WIDTH,
        help="the number of elements in a vector",
    )
    add(
        "--book-vectors",
        type=BookVectorSource,
        choices=BookVectorSource,
        default=BookVectorSource.ENCODED,
        help=BookVectorSource.__doc__,
    )
    add(
        "--points",
        type=PointSource,
        choices=PointSource,
        default=PointSource.PUBLISHED,
        help=PointSource.__doc__,
    )
    add(
        "--block-rows",
        type=int,
        help="the most vectors that one task holds or that are broadcast",
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _settings(arguments: argparse.Namespace) -> Settings:
    return Settings(
        source=arguments.source,
        output=arguments.output,
        store=arguments.store,
        source_format=arguments.source_format,
        output_format=arguments.output_format,
        names=dict(arguments.name),
        paid_statuses=arguments.paid_statuses.split(","),
        action_weights=ACTION_WEIGHTS
        | {action: int(weight) for action, weight in arguments.action_weight},
        encoder=arguments.encoder
        and ENCODERS[arguments.encoder](arguments.model, arguments.width),
        source_width=arguments.width,
        book_vectors=arguments.book_vectors,
        points=arguments.points,
        block_rows=arguments.block_rows,
    )
