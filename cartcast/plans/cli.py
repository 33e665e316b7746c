"""Command-line entry points, one sub-command per job.

    spark-submit --py-files cartcast.zip cartcast/__main__.py <job> --input <raw-table-folder> [--output PATH] [options]

or ``python -m cartcast <job> ...`` for a local session.  Jobs that build a
dataset write it to ``--output`` (Parquet; CSV for the pick list).  Report jobs
write their rows to ``--output`` as Parquet, or print them when it is absent.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartcast.plans import jobs
from cartcast.sources.sinks import write_dataset
from cartcast.sources.tables import load_raw_tables
from cartcast.streaming import jobs as streaming

# Jobs that write their own output when given ``output``.
WRITERS: dict[str, Callable[..., DataFrame]] = {
    "clean-actions": jobs.clean_actions,
    "wide-training-set": jobs.wide_training_set,
    "basic-training-set": jobs.basic_training_set,
    "forecast-feature-set": jobs.forecast_feature_set,
    "out-of-time-split": jobs.out_of_time_split,
    "forecast-submission": jobs.forecast_submission,
    "forecast-backtest": jobs.forecast_backtest,
    "every-cutoff-training-sets": jobs.every_cutoff_training_sets,
}
STREAMS: dict[str, Callable[..., DataFrame]] = {
    "ingest-actions": streaming.incremental_action_ingest,
    "stream-daily-type-matrix": streaming.streaming_daily_type_matrix,
    "stream-pair-totals": streaming.streaming_pair_totals,
    "stream-pair-daily-totals": streaming.streaming_pair_daily_totals,
    "stream-open-carts": streaming.streaming_open_carts,
    "stream-daily-shoppers": streaming.streaming_daily_shoppers,
}
# Jobs whose result is a report: written to ``--output`` if given.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    "profile-raw-tables": jobs.profile_raw_tables,
    "training-set-audit": jobs.training_set_audit,
    "in-sample-experiment": jobs.in_sample_experiment,
    "out-of-time-experiment": jobs.out_of_time_experiment,
    "submission-score": jobs.submission_score,
    "validate-submission": jobs.validate_submission,
    "leaderboard-scores": jobs.leaderboard_scores,
    "activity-series": jobs.activity_series,
    "clean-users": jobs.clean_users,
    "clean-products": jobs.clean_products,
    "clean-comments": jobs.clean_comments,
    "encode-action-types": jobs.encode_action_types,
    "restrict-to-catalogue": jobs.restrict_to_catalogue,
    "duplicate-events": jobs.duplicate_events,
    "null-profile-users": jobs.null_profile_users,
    "preview-clean-actions": jobs.preview_clean_actions,
    "comment-summary": jobs.comment_summary,
    "pair-totals": jobs.pair_totals,
    "pair-daily-totals": jobs.pair_daily_totals,
    "first-attributes": jobs.first_attributes,
    "purchase-labels": jobs.purchase_labels,
    "lag-day-counts": jobs.lag_day_counts,
    "trailing-counts": jobs.trailing_counts,
    "recency-features": jobs.recency_features,
    "labelled-recency-pairs": jobs.labelled_recency_pairs,
    "unseen-buyer-pairs": jobs.unseen_buyer_pairs,
    "label-balance": jobs.label_balance,
    "null-rows-in-training-set": jobs.null_rows_in_training_set,
    "row-counts": jobs.row_counts,
    "value-counts": jobs.value_counts,
    "join-coverage": jobs.join_coverage,
    "matched-action-count": jobs.matched_action_count,
    "top-model-ids": jobs.top_model_ids,
    "rarest-bad-comment-rates": jobs.rarest_bad_comment_rates,
    "daily-activity": jobs.daily_activity,
    "daily-type-matrix": jobs.daily_type_matrix,
    "approx-daily-distinct-users": jobs.approx_daily_distinct_users,
    "approx-top-products": jobs.approx_top_products,
    "events-per-pair-quantiles": jobs.events_per_pair_quantiles,
    "sample-negatives": jobs.sample_negatives,
    "rebalance": jobs.rebalance,
    "assemble-features": jobs.assemble_features,
    "train-classifier": jobs.train_classifier,
    "score-pairs": jobs.score_pairs,
    "predicted-purchases": jobs.predicted_purchases,
    "best-product-per-user": jobs.best_product_per_user,
    "purchase-recall": jobs.purchase_recall,
    "leaderboard-split": jobs.leaderboard_split,
    "conversion-by-attribute": jobs.conversion_by_attribute,
    "order-journeys": jobs.order_journeys,
    "feature-screening": jobs.feature_screening,
    "browsing-sessions": jobs.browsing_sessions,
    "daily-purchase-funnel": jobs.daily_purchase_funnel,
    "cart-to-order-wait": jobs.cart_to_order_wait,
    "pair-context-features": jobs.pair_context_features,
    "suggested-products": jobs.suggested_products,
    "range-distinct-shoppers": jobs.range_distinct_shoppers,
    "pick-list-length": jobs.pick_list_length,
    "pick-list-confidence": jobs.pick_list_confidence,
    "calibrated-probabilities": jobs.calibrated_probabilities,
    "compact-open-carts": streaming.compact_open_carts,
    "compact-pair-totals": streaming.compact_pair_totals,
    "compact-pair-daily-totals": streaming.compact_pair_daily_totals,
}


def _list_of(kind: Callable) -> Callable[[str], list]:
    return lambda text: [kind(part) for part in text.split(",")]


# Option name -> (type, help); each job takes the options its function accepts.
OPTIONS = {
    "cutoff": (int, "cutoff day (day 1 is the origin date)"),
    "fit_cutoff": (int, "cutoff of the fitting set"),
    "eval_cutoff": (int, "cutoff of the evaluation set"),
    "forecast_cutoff": (int, "cutoff of the unlabelled forecast set"),
    "training_set": (str, "Parquet training set to read instead of building one"),
    "fit_set": (str, "Parquet fitting set"),
    "eval_set": (str, "Parquet evaluation set"),
    "picks": (str, "pick list: CSV with header user_id,sku_id, or a .parquet table"),
    "fraction": (float, "share of negatives kept when rebalancing"),
    "seed": (int, "sampling seed"),
    "start": (int, "first day"),
    "as_of": (str, "only review snapshots taken on or before this date"),
    "utype": (int, "only events of this action type"),
    "lookback": (int, "days before the cutoff in the feature window"),
    "horizon": (int, "days after the cutoff in the label window"),
    "k": (int, "number of rows reported"),
    "n": (int, "number of rows shown"),
    "with_replacement": (bool, "sample with replacement (the default)"),
    "end": (int, "last day"),
    "checkpoint": (str, "streaming checkpoint folder (progress is kept there)"),
    "pattern": (str, "file-name pattern of log files in the landing folder"),
    "max_files_per_trigger": (int, "log files per micro-batch"),
    "processing_time": (str, "keep the stream running, one micro-batch per interval such as '1 minute'"),
    "even_files": (bool, "range-partition by day before writing, for even file sizes"),
    "rebalance_eval": (bool, "down-sample the evaluation set's negatives too (the default)"),
    "exclude": (_list_of(int), "user ids to leave out, comma-separated"),
    "cutoffs": (_list_of(int), "cutoff days, comma-separated"),
    "weights": (_list_of(float), "weights of the user-level and pair-level F, comma-separated"),
    "betas": (_list_of(float), "F coefficients b at user and pair level, comma-separated"),
    "first_cutoff": (int, "first cutoff of the range"),
    "last_cutoff": (int, "last cutoff of the range"),
    "calibration_cutoff": (int, "cutoff whose labels correct the probabilities"),
    "gap_minutes": (int, "longest pause within a visit"),
    "cart_hours": (int, "longest time from browsing to cart"),
    "order_hours": (int, "longest time from cart to order"),
    "draws": (int, "draws of users behind the ranges of chance"),
    "revised": (str, "the later pick list, in either format"),
    "clean_log": (str, "stored day-partitioned clean log to read events from instead of the raw log"),
}


def _accepted(fn: Callable) -> list[str]:
    code = fn.__code__
    return [n for n in code.co_varnames[: code.co_argcount] if n in OPTIONS]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartcast", description="Purchase-intent jobs on Spark")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, fn in {**WRITERS, **STREAMS, **REPORTS}.items():
        p = sub.add_parser(name, help=(fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else None)
        p.add_argument("--input", required=True, help="folder of raw tables (<table>.parquet), or the landing folder")
        p.add_argument("--output", help="where to write the result")
        p.add_argument("--show", type=int, default=20, help="rows to print when there is no --output")
        if name not in STREAMS:
            p.add_argument("--format", choices=("parquet", "csv", "table"), default="parquet",
                           help="the input's tables: Parquet, comma-delimited text, or those of a catalog database")
        for option in _accepted(fn):
            kind, text = OPTIONS[option]
            flag = "--" + option.replace("_", "-")
            if kind is bool:
                p.add_argument(flag, dest=option, action=argparse.BooleanOptionalAction, default=None, help=text)
            else:
                p.add_argument(flag, dest=option, type=kind, help=text)
    return parser


def run(argv: Sequence[str], spark: SparkSession | None = None) -> DataFrame:
    args = build_parser().parse_args(list(argv))
    session = spark or SparkSession.builder.appName(f"cartcast-{args.job}").getOrCreate()
    fn = {**WRITERS, **STREAMS, **REPORTS}[args.job]
    params = {k: getattr(args, k) for k in _accepted(fn) if getattr(args, k) is not None}
    source = args.input
    if args.job not in STREAMS and args.format != "parquet":
        source = load_raw_tables(session, source, args.format)
    if args.job in WRITERS or args.job in STREAMS:
        result = fn(session, source, output=args.output, **params)
        if params.get("processing_time"):
            session.streams.awaitAnyTermination()
        return result
    result = fn(session, source, **params)
    if args.output:
        write_dataset(result, args.output)
    else:
        result.show(args.show, truncate=False)
    return result


def main() -> None:
    run(sys.argv[1:])


if __name__ == "__main__":
    main()
