"""DuckDB SQL stating what a query returns, one ``<name>.sql`` file per result.

The SQL reads the input tables as views named after them and is used to
check the Spark jobs; it is not part of any job. Queries that return the same
rows as another share its statement.
"""

from __future__ import annotations

from importlib import resources

# Queries whose rows equal another query's: the minute series of the log, the
# resolved stored series, the hourly rollup, the archive and the sentence classes.
SAME_ROWS = {
    "aggregate_log": "keyword_sentiment",
    "aggregate_log_stream": "keyword_sentiment",
    "catch_up_log": "keyword_sentiment",
    "resume_aggregation": "keyword_sentiment",
    "stream_keyword_sentiment": "keyword_sentiment",
    "order_batch": "keyword_sentiment",
    "upsert_series": "resolve_series",
    "compact_series": "resolve_series",
    "query_series_view": "resolve_series",
    "order_hourly": "hourly_rollup",
    "stream_archive": "upsert_archive",
    "classify_sentences_model": "classify_sentences",
}


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every query with a SQL statement."""
    files = {item.name[:-4]: item.read_text() for item in resources.files(__name__).iterdir()
             if item.name.endswith(".sql")}
    out = dict(sorted(files.items()))
    for name, same in SAME_ROWS.items():
        out[name] = files[same]
    return dict(sorted(out.items()))
