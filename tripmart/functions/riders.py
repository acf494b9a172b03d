"""Rider age and age bracket expressions."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null marker that database exports use for an unknown birth year.
BIRTH_SENTINEL = "\\N"

# Bin edges for the right-inclusive age brackets. Unknown birth years fall into the first bracket.
AGE_EDGES = (-1, 1, 18, 25, 45, 65, 100, 1000)
AGE_BRACKETS = tuple(f"({lower}, {upper}]" for lower, upper in pairwise(AGE_EDGES))


def rider_age(birth_year: Column, as_of_year: int) -> Column:
    """Return the age reached in `as_of_year`. The year is explicit to keep marts reproducible in later years."""
    return F.try_subtract(F.lit(as_of_year), birth_year)


def age_bracket(age: Column) -> Column:
    """Return the bracket label for `age`, such as `(18, 25]`, or null if it is out of range."""
    bracket = F.when(age <= AGE_EDGES[0], F.lit(None))
    for upper, label in zip(AGE_EDGES[1:], AGE_BRACKETS):
        bracket = bracket.when(age <= upper, label)
    return bracket
