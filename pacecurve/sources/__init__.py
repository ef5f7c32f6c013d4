"""Readers and writers: stored tables, CSV feeds, wide count feeds, report sinks."""

from pacecurve.sources.csv_feeds import read_feed
from pacecurve.sources.sinks import read_report, write_report
from pacecurve.sources.tables import read_table
from pacecurve.sources.wide import day_columns, header_table, long_counts, unpivot_days

__all__ = ["read_feed", "read_report", "write_report", "read_table", "day_columns",
           "header_table", "long_counts", "unpivot_days"]
