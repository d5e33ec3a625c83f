"""Command line: run one job over a folder of tables and write its result as a table.

    python -m eventflow.cli hot_items --input /data/events --output /data/out/hot_items

The input folder holds one ``<table>.parquet`` per table.  The result is
written as Parquet at ``--output`` (replacing what is there).  Jobs that
keep state or stage files use the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from eventflow.plans import access_log, clickstream, countries, documents, messages, records, relational, sensors, visits, words
from eventflow.session import build_session

JOBS = {
    "hot_items": clickstream.hot_items,
    "item_window_counts": clickstream.item_window_counts,
    "hot_items_report": clickstream.hot_items_report,
    "hot_items_sql": clickstream.hot_items_sql,
    "behavior_tumbling_counts": clickstream.behavior_tumbling_counts,
    "event_watermark": clickstream.event_watermark,
    "behavior_interval_join": clickstream.behavior_interval_join,
    "session_join": clickstream.session_join,
    "session_join_arrival": clickstream.session_join_arrival,
    "tumbling_count_late": clickstream.tumbling_count_late,
    "late_rows_side_output": clickstream.late_rows_side_output,
    "access_log_ingest": access_log.access_log_ingest,
    "access_log_rejects": access_log.access_log_rejects,
    "drop_static_assets": access_log.drop_static_assets,
    "page_window_counts": access_log.page_window_counts,
    "hot_pages": access_log.hot_pages,
    "hot_pages_report": access_log.hot_pages_report,
    "sensor_ingest": sensors.sensor_ingest,
    "sensor_rejects": sensors.sensor_rejects,
    "rising_value_alert": sensors.rising_temperature_alerts,
    "running_max_reading": sensors.running_max_reading,
    "count_window_sum": sensors.count_window_sum,
    "sliding_count_window": sensors.sliding_count_window,
    "word_count": words.word_count,
    "running_word_count": words.running_word_count,
    "flush_on_marker": words.flush_on_marker,
    "web_visit_counts": visits.web_visit_counts,
    "web_visit_changelog": visits.web_visit_changelog,
    "country_lookup": countries.country_lookup,
    "customer_order_join": relational.customer_order_join,
    "match_search": documents.match_search,
    "document_search_bm25": documents.document_search_bm25,
    "document_apply_changes": documents.document_apply_changes,
    "topic_json_decode": messages.topic_json_decode,
    "duplicate_records": records.duplicate_records,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--output", required=True, help="where the result table is written")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"eventflow-{args.job}", args.master)
    JOBS[args.job](spark, args.input).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
