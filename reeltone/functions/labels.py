"""Sentiment class names and their 0/1 label encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATIVE = "negative"
POSITIVE = "positive"

# The index of each class is its numeric label.
CLASSES = (NEGATIVE, POSITIVE)


def is_valid_label(sentiment: Column) -> Column:
    """Return whether a sentiment exactly matches a class name. The result is never null."""
    return sentiment.isNotNull() & sentiment.isin(*CLASSES)


def encode(sentiment: Column, classes: tuple[object, object] = CLASSES) -> Column:
    """Map the two class names to 0 and 1, and anything else to null. Case- and whitespace-sensitive."""
    return F.when(sentiment == classes[0], 0).when(sentiment == classes[1], 1)


def decode(label: Column, classes: tuple[object, object] = CLASSES) -> Column:
    """Map 0 and 1 back to the class names, and anything else to null."""
    return F.when(label == 0, classes[0]).when(label == 1, classes[1])


def to_class_name(is_positive: Column) -> Column:
    """Map a boolean prediction to its class name."""
    return F.when(is_positive, POSITIVE).otherwise(NEGATIVE)
