"""Text column expressions shared by the operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    lower,
    split,
    transform,
    xxhash64,
)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null text yields an empty array."""
    return array_remove(split(null_to_empty(text), r"\s+"), "")


def tokenize(text: Column | str) -> Column:
    """Split text into lower-case alphanumeric tokens. Null text yields an empty array."""
    return array_remove(split(lower(null_to_empty(text)), r"[^\p{L}\p{M}\p{N}]+"), "")


def hash_elements(values: Column) -> Column:
    return transform(values, lambda value: xxhash64(value))


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Catalyst may otherwise inline the expression into a lambda and re-evaluate it for every element.
    """
    return transform(array(value), lambda x: func(x))[0]
