"""Run one job from the command line.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/longdoc --py-files longdoc.zip \\
        longdoc/__main__.py curate_corpus --tables /data/arxiv --show 20

Locally, ``python -m longdoc id_counts --tables <folder>`` does the same.

Jobs read the tables folder, write their outputs under the session's
``spark.checkpoint.dir`` and print (or write) the returned table. The jobs over
JSON-lines text files take the files' folder instead:

    python -m longdoc curate_text_files --tables /data/text --out /data/curated --cap 8192 -k 1000
    python -m longdoc select_text_file --tables /data/curated --out /data/smaller -k 500
    python -m longdoc clean_text_files --tables /data/text --out /data/cleaned --partitions 200
    python -m longdoc flatten_text_files --tables /data/cleaned
    python -m longdoc report_text_file --tables /data/curated --file train.txt --report-type train
"""

from __future__ import annotations

import argparse
import inspect
import os

from longdoc.plans import (
    approx,
    counting,
    curation,
    datasets,
    estimate,
    feed,
    headings,
    incremental,
    ordering,
    releases,
    reports,
    text_files,
)
from longdoc.sources import storage
from longdoc.streaming import feed as streaming

JOBS = {
    "count_tokens": counting.count_tokens,
    "count_tokens_with_tokenizer": counting.count_tokens_with_tokenizer,
    "field_lengths": counting.field_lengths,
    "incremental_count_tokens": incremental.incremental_count_tokens,
    "select_samples": curation.select_samples,
    "split_dataset": curation.split_dataset,
    "select_and_split": curation.select_and_split,
    "curate_corpus": curation.curate,
    "curate_text_files": text_files.curate_text_files,
    "select_text_file": text_files.select_text_file,
    "clean_text_files": text_files.clean_text_files,
    "flatten_text_files": text_files.flatten_text_files,
    "flat_training_pairs": curation.flat_training_pairs,
    "section_training_pairs": curation.section_training_pairs,
    "repair_splits": curation.repair_splits,
    "clean_headings": curation.clean_headings,
    "flatten_pairs": curation.flatten_pairs,
    "length_profile": reports.length_profile,
    "length_report": reports.length_report,
    "length_report_flat": reports.length_report_flat,
    "summary_novelty": reports.summary_novelty,
    "split_reports": reports.split_reports,
    "report_text_file": reports.report_text_file,
    "section_length_profile": reports.section_length_profile,
    "id_counts": reports.id_counts,
    "repeated_ids": reports.repeated_ids,
    "split_overlap": reports.split_overlap,
    "selection_funnel": reports.selection_funnel,
    "token_budget_breakdown": reports.token_budget_breakdown,
    "budget_sweep": reports.budget_sweep,
    "cap_for_k": reports.cap_for_k,
    "length_histogram": reports.length_histogram,
    "heading_frequencies": headings.heading_frequencies,
    "heading_keyword_coverage": headings.heading_keyword_coverage,
    "heading_keyword_hits": headings.heading_keyword_hits,
    "heading_words": headings.heading_words,
    "blank_heading_punctuation": headings.blank_heading_punctuation,
    "last_keyword_class": headings.last_keyword_class,
    "known_section_filter": headings.known_section_filter,
    "strip_sentence_tags": headings.strip_sentence_tags,
    "jsonl_roundtrip": datasets.jsonl_roundtrip,
    "split_folders_roundtrip": datasets.split_folders_roundtrip,
    "single_file_export": datasets.single_file_export,
    "partition_by_id": datasets.partition_by_id_check,
    "combine_splits": datasets.combine_splits,
    "token_budget_filter": ordering.token_budget_filter,
    "seeded_shuffle": ordering.seeded_shuffle,
    "take_fraction": ordering.take_fraction,
    "longest_k": ordering.longest_k,
    "exclude_ids": ordering.exclude_ids,
    "approx_distinct_ids": approx.approx_distinct_ids,
    "approx_length_quantiles": approx.approx_length_quantiles,
    "approx_heading_frequencies": approx.approx_heading_frequencies,
    "estimate_token_counts": estimate.estimate_token_counts,
    "feed_line_status": feed.feed_line_status,
    "parse_feed": feed.parse_feed,
    "current_feed_corpus": feed.current_feed_corpus,
    "delivery_versions": feed.delivery_versions,
    "delivery_changes": feed.delivery_changes,
    "refresh_corpus": releases.refresh_corpus,
    "extend_release": releases.extend_release,
    "curate_from_feed": feed.curate_from_feed,
    "stream_parse_feed": streaming.stream_parse_feed,
    "stream_current_corpus": streaming.stream_current_corpus,
    "stream_curate_feed": streaming.stream_curate_feed,
    "stream_count_tokens": streaming.stream_count_tokens,
    "stream_feed_status_counts": streaming.stream_feed_status_counts,
    "stream_length_profile": streaming.stream_length_profile,
    "feed_status_counts": feed.feed_status_counts,
}


def job_options(job, args: argparse.Namespace) -> dict[str, object]:
    """The given options that are parameters of the job; any other one is an error."""
    common = ("job", "tables", "tokenizers", "show", "write")
    given = {name: value for name, value in vars(args).items() if name not in common and value is not None}
    unknown = sorted(given.keys() - inspect.signature(job).parameters.keys())
    if unknown:
        raise SystemExit(f"{args.job} has no option {', '.join(unknown)}")
    return given


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="longdoc", description="Run one longdoc job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding papers.parquet, ... or a job's text files")
    parser.add_argument("--tokenizers", help="folder of the tokenizer files (default: TOKENIZER_DIR)")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--write", help="also write the result as Parquet to this folder")
    own = parser.add_argument_group("options of single jobs")
    own.add_argument("--out", help="folder for the job's outputs")
    own.add_argument("--cap", type=int, help="most tokens a selected body may have")
    own.add_argument("-k", type=int, help="how many papers to select")
    own.add_argument("--seed", type=int, help="seed of the shuffle order")
    own.add_argument("--partitions", type=int, help="tasks that parse lines and count tokens")
    own.add_argument("--step", choices=["select", "split"], help="run only this step of a selection")
    own.add_argument("--file", help="text file to report on")
    own.add_argument("--report-type", help="name of the report's type, part of its file name")
    own.add_argument("--text-column", help="column measured as the text")
    own.add_argument("--summary-column", help="column measured as the summary")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    options = job_options(job, args)
    if args.tokenizers:
        os.environ["TOKENIZER_DIR"] = args.tokenizers

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"longdoc-{args.job}").getOrCreate()
    with storage.scratch(spark):
        result = job(spark, args.tables, **options)
        if args.write:
            result.write.mode("overwrite").parquet(args.write)
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
