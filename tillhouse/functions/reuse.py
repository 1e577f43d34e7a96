"""Memoize complex column expressions to avoid rebuilding them for every model and micro-batch."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext

Arguments = ParamSpec("Arguments")
Expression = TypeVar("Expression")


def built_once(
    build: Callable[Arguments, Expression],
) -> Callable[Arguments, Expression]:
    """Memoize an expression builder per Spark application. Its arguments must be hashable.

    Each step of an expression is a JVM call, so building the cleaning rules takes longer than
    applying them to a small batch. Only the expression is cached, never any data.
    """

    @lru_cache
    def cached_build(_: SparkContext, *args, **kwargs) -> Expression:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Expression:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
