"""Run one job from the command line.

    python -m tributary JOB TABLES_DIR [--output PATH] [--show N] [--checkpoint-dir DIR]

JOB is one of the names listed by ``python -m tributary --list``;
``directory_people_etl`` and ``large_csv_people`` take a folder of files in place
of TABLES_DIR.  The
result is written as Parquet to the new folder ``--output``, or
its first rows are printed with ``--show``.  Jobs that cut lineage or write
side outputs use ``spark.checkpoint.dir``; pass ``--checkpoint-dir`` when
the session does not set it.
"""

from __future__ import annotations

import argparse
import sys

from tributary.plans import census, files, large, numbers, people, records, spellings, watch

JOBS = {
    "csv_fields": people.csv_fields,
    "csv_header_map": people.csv_header_map,
    "decode_records": people.decode_records,
    "concat_files": people.concat_files,
    "csv_people_etl": people.csv_people_etl,
    "csv_people_etl_quarantine": people.csv_people_etl_quarantine,
    "csv_people_quarantine": people.csv_people_quarantine,
    "directory_people_etl": people.directory_people_etl,
    "csv_people_declared_header": people.csv_people_declared_header,
    "declared_header_rejected_files": people.declared_header_rejected_files,
    "csv_people_incremental": people.csv_people_incremental,
    "csv_people_to_text": people.csv_people_to_text,
    "large_csv_people": large.large_csv_people,
    "people_census_daily": census.people_census_daily,
    "people_spellings": spellings.people_spellings,
    "strict_folder_status": people.strict_folder_status,
    "quarantine_by_reason": people.quarantine_by_reason,
    "scan_files": files.scan_files,
    "changed_after_landing": files.changed_after_landing,
    "csv_file_report": files.csv_file_report,
    "header_profile": files.header_profile,
    "repeated_files": files.repeated_files,
    "records_source": records.records_source,
    "map_records": records.map_records_job,
    "split_name": records.split_name,
    "format_lines": records.format_lines,
    "write_lines": records.write_lines,
    "foreach_sink": records.foreach_sink,
    "merge_sources": records.merge_sources,
    "collect_matching": watch.collect_matching_job,
    "watch_directory": watch.watch_directory_batch,
    "backfill_and_watch": watch.backfill_and_watch,
    "folder_listing_at": watch.folder_listing_at,
    "missed_creations": watch.missed_creations,
    "creation_latency": watch.creation_latency,
    "range_source": numbers.range_source,
    "merge_two_ranges": numbers.merge_two_ranges,
    "expand_ranges": numbers.expand_ranges,
    "merge_range_sources": numbers.merge_range_sources,
    "range_factorials": numbers.range_factorials,
    "range_products": numbers.range_products,
    "factorials_to_file": numbers.factorials_to_file,
    "running_product": numbers.running_product_job,
    "series_total_product": numbers.series_total_product,
    "series_product_magnitude": numbers.series_product_magnitude,
    "late_factor_rows": numbers.late_factor_rows,
    "print_range": numbers.print_range,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tributary", description="Run one tributary job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result as Parquet into this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints when the session has none")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error(f"unknown job or missing TABLES_DIR: {args.job}")

    from tributary.session import build_session

    spark = build_session()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
