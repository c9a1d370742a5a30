"""The latest earlier row that is also large enough.

"The latest row up to this time" is a running minimum of ages and streams through a
window. "The latest one with at least q units" is not: which rows qualify differs
from request to request, and comparing every request with every row of its key grows
with the square. So sizes are grouped by their binary digits. A size x belongs to one
group per digit, (i, x >> i), and the sizes from q upwards are exactly the union of
one group for each digit i in which q has a zero, one for each greater number of
digits, and q itself. Each of these groups is answered by the running minimum alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DIGITS = 31  # of the largest 32-bit size


def _digits(size: Column) -> Column:
    return F.length(F.bin(size))


def _groups_of(size: Column) -> Column:
    """The digit groups that hold a size of 1 or more."""
    return F.transform(F.sequence(F.lit(0), _digits(size) - 1), lambda i: F.struct(i.alias("i"), _shifted(size, i).alias("v")))


def _groups_from(size: Column) -> Column:
    """The digit groups that together hold every size of at least `size`, each of them once."""
    inside = F.filter(F.sequence(F.lit(0), _digits(size) - 1), lambda i: _shifted(size, i) % 2 == 0)
    equal_length = F.transform(inside, lambda i: F.struct(i.alias("i"), (_shifted(size, i) + 1).alias("v")))
    longer = F.when(
        _digits(size) < _DIGITS,
        F.transform(F.sequence(_digits(size), F.lit(_DIGITS - 1)), lambda i: F.struct(i.alias("i"), F.lit(1).cast("long").alias("v"))),
    ).otherwise(F.array().cast("array<struct<i:int,v:bigint>>"))
    return F.concat(F.array(F.struct(F.lit(0).alias("i"), size.alias("v"))), equal_length, longer)


def _shifted(size: Column, i: Column) -> Column:
    """size >> i. F.shiftright takes no column as its distance."""
    return F.call_function("shiftright", size, i)


def latest_of_size(rows: DataFrame, requests: DataFrame, keys: list[str], at: str, size: str, value: str) -> DataFrame:
    """Per distinct request, the latest row of its key that is neither later nor smaller.

    Both tables have the columns `keys`, `at` (a timestamp without time zone) and `size`
    (from 1 to 2^31 - 1); `rows` also has `value`. Returns the requests' columns with
    `found_at` and `found`, the row's time and value; rows of one time go by the least
    value. Requests without such a row are left out. Keys match if they are equal, so a
    NULL key finds nothing.

    No task sees more than one digit group of a key at once, and only as a stream.
    """
    requests = requests.select(*keys, at, F.col(size).cast("long").alias(size)).distinct()
    age = -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(at))
    candidates = (
        rows.join(requests.select(*keys).distinct(), keys, "left_semi")
        .groupBy(*keys, at, F.col(size).cast("long").alias(size))
        .agg(F.min(value).alias("value"))
        .select(*keys, at, F.struct(age.alias("age"), at, "value").alias("row"), F.explode(_groups_of(F.col(size))).alias("g"))
    )
    asked = requests.select(*keys, at, size, F.explode(_groups_from(F.col(size))).alias("g"))
    # The default frame of an ordered window also takes in the rows of the same time.
    so_far = Window.partitionBy(*keys, "g.i", "g.v").orderBy(at)
    return (
        candidates.unionByName(asked, allowMissingColumns=True)
        .withColumn("row", F.min("row").over(so_far))
        .where(F.col(size).isNotNull())
        .groupBy(*keys, at, size)
        .agg(F.min("row").alias("row"))
        .where("row is not null")
        .select(*keys, at, size, F.col(f"row.{at}").alias("found_at"), F.col("row.value").alias("found"))
    )
