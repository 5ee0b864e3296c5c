"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def null_to_empty(column: Column | str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(column, F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}+"), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which may reference it any number of times.

    Spark does not eliminate common subexpressions within lambdas or conditional branches, so an array that a
    lambda indexes would otherwise be rebuilt for each element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Sum the elements of an integer array."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so the sums are computed in blocks of about sqrt(n) elements.
    """

    def scan_from(initial: Column, items: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial).cast("array<long>"),
            lambda acc, item: F.concat(acc, F.array(F.element_at(acc, -1) + item)),
        )

    def split_into_blocks(items: Column) -> Column:
        block_size = F.sqrt(F.size(items)).cast("int") + 1
        return F.transform(
            F.sequence(F.lit(0), block_size - 1),
            lambda i: F.slice(items, i * block_size + 1, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        return let(
            scan_from(F.lit(0), F.transform(blocks, total)),
            lambda offsets: F.transform(
                blocks,
                lambda block, i: F.slice(
                    scan_from(offsets[i], block), 2, F.size(block)
                ),
            ),
        )

    return F.flatten(let(let(values, split_into_blocks), scan_blocks))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any of the same name."""
    name = unique_column_name(df, "result")
    struct_df = df.withColumn(name, struct_col)
    return struct_df.withColumns(
        {field: F.col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)
