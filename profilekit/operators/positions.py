"""Rows landed twice, found by position without moving their payloads.

Copies of a landed row share its position (topic, partition, offset). Which rows to
leave out is worked out on positions and row addresses alone, and handed back as
bitmaps, one bit a row of a file, that the full rows are filtered by as they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilekit import schema as S

# Where a row lies: its file and its number there.
ADDRESS = ["_file", "_row"]
# Numbers that share one bitmap.
BITMAP_BITS = 32768


def with_address(rows: DataFrame) -> DataFrame:
    """Rows read from Parquet files, in batch or as a stream, with their :data:`ADDRESS`."""
    return rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def bitmap_of(number: Column | str) -> Column:
    """Aggregate: the bitmap of a group's numbers, all of one ``bitmap_bucket_number``."""
    return F.bitmap_construct_agg(F.bitmap_bit_position(number))


def in_bitmap(bitmap: Column | str, number: Column | str) -> Column:
    """Whether the bit of ``number`` is set; null without a bitmap."""
    place = F.bitmap_bit_position(number).cast("int")
    byte = F.substring(bitmap, F.shiftright(place, 3) + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), place % 8) == 1


def later_copies(rows: DataFrame) -> DataFrame:
    """Address of every row whose position stands at a smaller address as well."""
    first = Window.partitionBy(*S.POSITION).orderBy(*ADDRESS)
    places = rows.select(*S.POSITION, *ADDRESS).withColumn("_copy", F.row_number().over(first))
    return places.filter(F.col("_copy") > 1).select(*ADDRESS)


def address_bitmaps(places: DataFrame) -> DataFrame:
    """The addresses of ``places`` as one bitmap for each stretch of a file that has any."""
    return places.groupBy("_file", F.bitmap_bucket_number("_row").alias("_stretch")).agg(bitmap_of("_row").alias("_marked"))


def without_addresses(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``rows`` but for those that :func:`address_bitmaps` has marked; drops the address columns.

    The bitmaps are small enough to broadcast in most cases; Spark chooses the join from
    their size, as far as it is known when the rows are read.
    """
    stretches = rows.withColumn("_stretch", F.bitmap_bucket_number("_row"))
    marked = stretches.join(bitmaps, ["_file", "_stretch"], "left")
    kept = marked.filter(~F.coalesce(in_bitmap("_marked", "_row"), F.lit(False)))
    return kept.drop("_stretch", "_marked", *ADDRESS)


def at_addresses(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The ``rows`` that :func:`address_bitmaps` has marked; drops the address columns."""
    marked = rows.withColumn("_stretch", F.bitmap_bucket_number("_row")).join(bitmaps, ["_file", "_stretch"])
    return marked.filter(in_bitmap("_marked", "_row")).drop("_stretch", "_marked", *ADDRESS)
