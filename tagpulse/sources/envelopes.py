"""Collector envelopes: agent headers plus the status text as bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import utf8_text


def envelope_text(envelopes: DataFrame) -> DataFrame:
    """ts, sending host (header ``host``) and the body decoded as UTF-8 with replacement."""
    return envelopes.select(
        "ts",
        F.try_element_at(F.col("headers"), F.lit("host")).alias("host"),
        utf8_text("body").alias("text"),
    )
