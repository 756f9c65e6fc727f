"""Column expressions shared by every job: tokenising, decoding, time and formatting."""

from tagpulse.functions.text import (
    hashtag_tokens,
    keyword_words,
    space_tokens,
    utf8_text,
)
from tagpulse.functions.timecols import epoch_seconds, pane_end_seconds, validate_horizons

__all__ = [
    "hashtag_tokens", "keyword_words", "space_tokens", "utf8_text",
    "epoch_seconds", "pane_end_seconds", "validate_horizons",
    
]
