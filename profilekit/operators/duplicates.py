"""Producer retries: messages repeating an earlier message's key and payload.

Every position is reduced to one SHA-256 digest of its key and payload where it
is read. Only positions and digests are shuffled, and a payload repeated very
many times meets partial aggregates and a join against one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilekit import schema as S


def retried_messages(messages: DataFrame) -> DataFrame:
    """One row per message that is not the first of its (partition, key, payload) group.

    Columns: msg_partition, msg_offset, first_offset (the group's lowest
    offset) and copies (the group's size). Rows landed twice are one message;
    a null key equals a null key.
    """
    key_and_value = F.concat(F.coalesce(F.sha2("key", 256), F.lit("")), F.sha2("value", 256))
    digests = (
        messages.filter(F.col("value").isNotNull())
        .select(*S.POSITION, F.unhex(F.sha2(key_and_value, 256)).alias("digest"))
        .distinct()
    )
    groups = (
        digests.groupBy("msg_partition", "digest")
        .agg(F.min("msg_offset").alias("first_offset"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        digests.join(groups, ["msg_partition", "digest"])
        .filter(F.col("msg_offset") != F.col("first_offset"))
        .select("msg_partition", "msg_offset", "first_offset", "copies")
    )
