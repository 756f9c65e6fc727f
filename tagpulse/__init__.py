"""tagpulse: trending-hashtag analytics on Spark DataFrames and Structured Streaming.

Posts arrive as parsed statuses, raw feed lines, collector envelopes or broker
messages.  Every job reduces them to hashtag occurrences, counts those per
arrival pane, sums panes into sliding windows and ranks each window's tags.
The same column expressions serve batch tables and streams.
"""

__version__ = "0.1.0"
