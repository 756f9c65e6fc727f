"""Row generators: tokens, hashtag occurrences and structured hashtag entities."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import hashtag_tokens, space_tokens


def tokens(posts: DataFrame, text: str = "text", keep: Sequence[str] = ("post_id", "ingested_at")) -> DataFrame:
    """One row per non-empty space-separated token, with its 1-based place ``pos``."""
    return (posts.select(*keep, F.posexplode(space_tokens(text)).alias("pos0", "token"))
            .select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "token"))


def hashtags(posts: DataFrame, text: str = "text", keep: Sequence[str] = ("post_id", "ingested_at")) -> DataFrame:
    """One row per hashtag occurrence (``tag``), counted the way the trend jobs count.

    Splitting, filtering and exploding are one generator over a JVM array, so
    the step fuses with the scan and runs before any shuffle.
    """
    return posts.select(*keep, F.explode(hashtag_tokens(text)).alias("tag"))


def entity_tags(posts: DataFrame, keep: Sequence[str] = ("post_id", "ingested_at"),
                entities: str = "hashtags") -> DataFrame:
    """One row per non-null structured hashtag entity with its 0-based ``entity_pos``."""
    return (posts.select(*keep, F.posexplode(entities).alias("entity_pos", "tag"))
            .where(F.col("tag").isNotNull())
            .select(*keep, F.col("entity_pos").cast("int").alias("entity_pos"), "tag"))


def tagged_posts(posts: DataFrame, entities: str = "hashtags") -> DataFrame:
    """Posts carrying at least one hashtag entity: the only ones a producer publishes."""
    n = F.size(F.col(entities))
    return (posts.where(F.col(entities).isNotNull() & (n > 0))
            .select("post_id", "ingested_at", n.cast("int").alias("n_entities"), "text"))
