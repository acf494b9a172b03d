"""Data profiling for any table: null counts, type inference, value frequencies and top-N rows.

`by` lists the grouping columns, usually `batch_year`, to show how the source files drift over time.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.values import is_integer_text, is_missing, is_number_text
from tripmart.operators.ordering import with_row_number


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to long format: the `by` columns, `column_name` and `value` cast to string."""
    string_columns = [df[name].cast("string").alias(name) for name in columns]
    return df.select(*by, *string_columns).unpivot(
        list(by), list(columns), "column_name", "value"
    )


def count_per_column(
    df: DataFrame,
    conditions: Mapping[str, Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per column in `conditions`, with `row_count` and the number of rows matching each condition.

    All counts are computed in a single aggregation; only its small result is unpivoted.
    """
    # `count_if` would put every condition into one generated method, too large for the JVM to compile.
    count_structs = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            *(
                F.count(F.when(condition, 1)).alias(name)
                for name, condition in column_conditions.items()
            ),
        )
        for column, column_conditions in conditions.items()
    )
    return (
        df.groupBy(*by)
        .agg(F.array(*count_structs).alias("counts"))
        .select(*by, F.inline("counts"))
    )


def count_nulls(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the `null_count` of every column not in `by`."""
    conditions = {
        name: {"null_count": df[name].isNull()} for name in df.columns if name not in by
    }
    return count_per_column(df, conditions, by)


def get_distinct_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct non-missing values of each column as strings, without normalization."""
    return (
        unpivot_columns(df, columns, by).filter(~is_missing(F.col("value"))).distinct()
    )


def count_raw_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the `value_count` of each distinct `value` per column, including null."""
    unpivoted = unpivot_columns(df, columns, by)
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("value_count"))


def rank_values_by_frequency(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Rank each column's non-null values by descending frequency, breaking ties lexicographically."""
    counts = count_raw_values(df, columns, by).filter(F.col("value").isNotNull())
    ranked = with_row_number(
        counts, [F.desc("value_count"), "value"], within=[*by, "column_name"]
    )
    return ranked.select(*counts.columns, F.col("position").cast("int"))


def infer_types(unpivoted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Infer the narrowest type (long, double or string) that fits every `value` string in each group.

    The type is null if all values in a group are missing. The underlying counts are also returned.
    """
    value = F.col("value")
    counts = unpivoted.groupBy(*keys).agg(
        F.count(value).alias("text_count"),
        F.count_if(~is_missing(value)).alias("present_count"),
        F.count_if(is_number_text(value)).alias("number_count"),
        F.count_if(is_integer_text(value)).alias("integer_count"),
    )
    present_count = F.col("present_count")
    return counts.withColumn(
        "inferred_type",
        F.when(present_count == 0, F.lit(None))
        .when(F.col("integer_count") == present_count, "long")
        .when(F.col("number_count") == present_count, "double")
        .otherwise("string"),
    )


def profile_column_types(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Apply `infer_types` to the given string columns."""
    return infer_types(unpivot_columns(df, columns, by), [*by, "column_name"]).drop(
        "text_count"
    )


def get_top_n_per_group(
    df: DataFrame, order: Sequence[str], by: Sequence[str] = (), n: int = 5
) -> DataFrame:
    """Return the first `n` rows of each group sorted by `order`, with their `position`.

    Spark applies the per-group limit before the shuffle, so large groups do not cause shuffle skew.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    non_key_columns = [name for name in df.columns if name not in by]
    return df.select(*by, position.alias("position"), *non_key_columns).filter(
        F.col("position") <= n
    )
