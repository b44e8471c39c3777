"""Command-line interface. Each job's arguments and options are derived from its signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import get_args, get_origin

from broadsheet.plans import (
    collaborative,
    content,
    deliveries,
    ingestion,
    preparation,
    promotion,
    requests,
    serving,
    training,
    tuning,
)
from broadsheet.session import build_session
from broadsheet.streaming import ingestion as continuous
from broadsheet.streaming import monitoring, recommenders
from broadsheet.streaming.runner import Running

JOBS: tuple[Callable, ...] = (
    ingestion.export_metadata,
    ingestion.upsert_metadata,
    ingestion.load_events,
    ingestion.quarantine_lines,
    ingestion.combine_batches,
    ingestion.merge_events,
    ingestion.extract_cohort,
    deliveries.sync_deliveries,
    deliveries.reconcile_deliveries,
    deliveries.repair_deliveries,
    deliveries.audit_deliveries,
    preparation.prepare_events,
    preparation.update_prepared_events,
    preparation.reload_prepared_events,
    preparation.fetch_history,
    preparation.export_user_files,
    content.recommend_by_content,
    content.evaluate_content,
    content.replay_next_reads,
    content.recommend_from_raw_files,
    serving.build_content_index,
    serving.add_to_content_index,
    serving.serve_content_lists,
    serving.serve_neighbour_lists,
    collaborative.build_matrices,
    collaborative.recommend_by_neighbours,
    collaborative.refine_neighbours,
    collaborative.recommend_by_factors,
    collaborative.recommend_by_stored_factors,
    collaborative.recommend_by_saved_model,
    collaborative.recommend_hybrid,
    collaborative.run_collaborative_filtering,
    collaborative.compare_methods,
    collaborative.backtest,
    requests.prepare_requests,
    requests.answer_requests,
    training.fit_als,
    training.refresh_als,
    training.resume_als,
    training.fit_sgd,
    training.resume_sgd,
    training.trace_sgd,
    training.recommend_by_sgd,
    tuning.trace_als,
    tuning.search_als,
    tuning.search_sgd,
    tuning.recommend_by_tuned_factors,
    promotion.promote_factor_model,
    continuous.follow_event_files,
    continuous.follow_enriched_events,
    continuous.follow_interactions,
    monitoring.follow_daily_stats,
    monitoring.follow_list_ctr,
    recommenders.follow_content_lists,
    recommenders.follow_item_neighbours,
    recommenders.follow_user_factors,
)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "broadsheet", description="News recommendation on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; overrides the recommended ones",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    result = job(build_session(f"broadsheet {job.__name__}", spark_conf), **options)
    (result.result() if isinstance(result, Running) else result).show(truncate=60)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name)
        return
    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif annotation in (int, float):
        kwargs = {"type": annotation}
    elif get_origin(annotation) is Sequence:
        (element_type,) = get_args(annotation)
        kwargs = {"type": getattr(element_type, "parse", element_type), "nargs": "+"}
    else:
        kwargs = {}
    flag = f"--{parameter.name.replace('_', '-')}"
    parser.add_argument(flag, default=default, help=f"default: {default}", **kwargs)
