"""Licence scans by canonical digest.

A licence text is recognised whole: its case, punctuation, line breaks, copyright
lines and variant spellings are normalised away, and the digest of what remains
is looked up among the digests of the known licences. The same is done for every
line, which finds the short notices that declare a licence inside other texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.llm.license_texts import LICENSE_TEXTS

# Spellings that mean the same in a licence, applied to normalised text.
EQUIVALENTS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "acknowledgement": "acknowledgment",
    "favour": "favor", "fulfil": "fulfill", "merchantability": "merchantability", "non infringement": "noninfringement",
    "https": "http", "v": "version",
}
# A statement names a year or a holder. Wrapped licence wording can start a line with
# "copyright notice", "COPYRIGHT HOLDERS" or a clause "(c)" too, and stays.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:"
    r"(?i:copyright)[ \t:,]*(?:\([cC]\)|[©<\[{\p{N}]|(?i:by)\b"
    r"|(?!(?i:notices?|holders?|owners?|licen[cs]es?|laws?|acts?|treaty|statements?|interests?|and|or|in|is|to|the above)\b)\p{Lu})"
    r"|©|\([cC]\)[ \t]*(?:(?i:copyright)\b|[^\n]*\b(?:19|20)\p{N}{2}\b)"
    r")[^\n]*$|^[^\p{L}\p{N}\n]*(?i:all rights reserved)\W*$"
)


def canonical(text: Column) -> Column:
    """Lower-case words without punctuation, copyright lines or variant spellings."""
    words = F.trim(F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " ")), r"[^\p{L}\p{N}]+", " "))
    for variant, usual in EQUIVALENTS.items():
        if variant != usual:
            words = F.regexp_replace(words, rf"\b{variant}\b", usual)
    return words


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] = LICENSE_TEXTS) -> DataFrame:
    """``digest, license`` of every known text."""
    table = spark.createDataFrame(texts, "license string, text string")
    return table.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license").dropDuplicates(["digest"])


def scan_licenses(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", texts: list[tuple[str, str]] = LICENSE_TEXTS
) -> DataFrame:
    """``doc_id, whole_text_license, notice_licenses`` for every document.

    The first is the licence that the entire text is, or null; the second a sorted
    list of the licences that single lines declare. Null, empty and blank texts have
    none. Rows that repeat an id give one result. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    whole = F.array(F.struct(F.lit(True).alias("whole"), text.alias("text")))
    lines = F.transform(F.split(text, "\n"), lambda line: F.struct(F.lit(False).alias("whole"), line.alias("text")))
    units = docs.select(F.col(id_col).alias("doc_id"), F.explode(F.concat(whole, lines)).alias("unit"))
    digests = units.select("doc_id", "unit.whole", F.sha2(canonical(F.col("unit.text")), 256).alias("digest"))
    # The known texts are a constant of this module, some dozens of rows.
    found = digests.join(F.broadcast(known_licenses(docs.sparkSession, texts)), "digest", "left")
    return found.groupBy("doc_id").agg(
        F.min(F.when(F.col("whole"), F.col("license"))).alias("whole_text_license"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notice_licenses"),
    )
