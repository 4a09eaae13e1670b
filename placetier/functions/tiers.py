"""Quality tier of a provider from its latest rating and review count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GOLD_RATING = 3.8
GOLD_MIN_REVIEWS = 30
SILVER_RATING = 3.0


def tier(
    rating: Column,
    reviews_count: Column,
    gold_rating: float = GOLD_RATING,
    min_reviews: int = GOLD_MIN_REVIEWS,
    silver_rating: float = SILVER_RATING,
) -> Column:
    """Gold, Silver or Bronze; the first matching rule wins.

    Gold needs both a strong rating and enough reviews. Silver needs a decent
    rating and to miss one of the Gold thresholds, where a comparison with a
    NULL is unknown: (4.5, NULL) is therefore Bronze while (3.5, NULL) is Silver.
    """
    gold = (rating >= gold_rating) & (reviews_count >= min_reviews)
    silver = (rating >= silver_rating) & ((rating < gold_rating) | (reviews_count < min_reviews))
    return F.when(gold, F.lit("Gold")).when(silver, F.lit("Silver")).otherwise(F.lit("Bronze"))
