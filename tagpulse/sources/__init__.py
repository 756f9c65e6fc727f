"""Readers: landed tables, feed lines, collector envelopes, broker records."""

from tagpulse.sources.tables import read_table, STATUS_SCHEMA, FEED_LINE_SCHEMA, ENVELOPE_SCHEMA, MESSAGE_SCHEMA
from tagpulse.sources.feed import parse_feed, feed_statuses, feed_notices, feed_rejects
from tagpulse.sources.envelopes import envelope_text
from tagpulse.sources.messages import message_text, from_offsets, midpoint_offsets
from tagpulse.sources.events import event_posts

__all__ = [
    "read_table", "STATUS_SCHEMA", "FEED_LINE_SCHEMA", "ENVELOPE_SCHEMA", "MESSAGE_SCHEMA",
    "parse_feed", "feed_statuses", "feed_notices", "feed_rejects",
    "envelope_text", "message_text", "from_offsets", "midpoint_offsets", "event_posts",
]
