"""Licence detection by canonical text digest, using only built-in Spark functions.

Canonicalization follows the SPDX matching guidelines: it ignores case, whitespace, punctuation, list markers,
copyright lines, the owner's name and spelling variants. Any other change of wording prevents a match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import column
from tabrisk.llm.frames import text_digest, sanitize_text
from tabrisk.operators.lookup import join_lookup
from tabrisk.workspace import checkpoint_dataframe

# Maps spelling variants to their canonical form. Entries are stems, so inflected words are covered too.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "analogue": "analog",
    "analys": "analyz",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancell": "cancel",
    "catalogue": "catalog",
    "centre": "center",
    "dgement": "dgment",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# Require a symbol, year or placeholder, since a wrapped line of the licence body can also start with "copyright".
_COPYRIGHT_LINE = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|\d|[<\[{])|©|\(c\)[ \t]*+\d{4})[^\n]*+"
)
_LIST_MARKER = r"(?:\d{1,2}\.|(?:\d{1,2}|[a-z]|[ivx]{2,4})\))[ \t]"
_IGNORED_AT_LINE_START = rf"\n[^\p{{L}}\p{{N}}\n]*?(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})"
# Matches a short title such as "The MIT License (MIT)" and any remaining copyright notice, if more text follows.
_HEADING = r"\A\n*+(?:[^\n]{0,24}license[^\n]{0,12}\n++)?(?:copyright[^\n]{1,80}\n++)?(?:(?:all)?rightsreserved\n++)?(?=.)"
# The text before and after the owner's name in short licences. All of these licences contain the disclaimer.
_DISCLAIMER = "innoeventshall"
_OWNER_DELIMITERS = {
    "neitherthenameof": "northenamesof",
    "thissoftwareisprovidedby": "asisandany",
    _DISCLAIMER: "beliablefor",
}
_OWNER_PATTERN = "|".join(
    f"(?<={before}).{{1,60}}?(?={after})" for before, after in _OWNER_DELIMITERS.items()
)


def canonicalize_lines(text: Column) -> Column:
    """Canonicalize each line, keeping only letters and digits. Line breaks are preserved."""
    text = F.concat(F.lit("\n"), F.replace(F.lower(text), F.lit("\r"), F.lit("\n")))
    text = F.regexp_replace(text, _IGNORED_AT_LINE_START, "\n")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def canonicalize_text(lines: Column) -> Column:
    """Build the canonical full text from the output of ``canonicalize_lines``, ignoring line wrapping."""
    joined = F.replace(F.regexp_replace(lines, _HEADING, ""), F.lit("\n"))
    without_owner = F.when(
        joined.contains(_DISCLAIMER), F.regexp_replace(joined, _OWNER_PATTERN, "")
    ).otherwise(joined)
    return F.replace(without_owner, F.lit("copyrightowner"), F.lit("copyrightholder"))


def licence_digests(texts: DataFrame) -> DataFrame:
    """Convert (licence, text) rows to a (licence, digest) catalogue, using the SHA-256 of the canonical text."""
    lines = texts.select(
        "licence", canonicalize_lines(sanitize_text("text")).alias("lines")
    )
    return lines.select(
        "licence", text_digest(canonicalize_text(F.col("lines"))).alias("digest")
    )


def _deduplicate_by_digest(catalogue: DataFrame) -> DataFrame:
    digests = checkpoint_dataframe(
        catalogue.groupBy("digest").agg(F.min("licence").alias("licence"))
    )
    return digests.filter(F.col("digest") != text_digest(F.lit("")))


def scan_licences(
    documents: DataFrame,
    catalogue: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Match each document's full text and individual lines against a (licence, digest) ``catalogue``.

    Returns the id, ``canonical_sha256``, ``licence`` (the full-text match, or null) and ``notices``
    (the sorted licences matched by individual lines). Texts are not truncated. Null or empty texts never
    match, nor do catalogue rows with a null licence or digest. If several licences share a digest, the
    first in sort order is used. Documents are deduplicated by id and canonical text, with null ids
    treated as equal. Other columns are ignored.

    Document text is never shuffled. The catalogue digests are broadcast if their measured size is small.
    """
    lines = documents.select(
        column(id_column).alias("id"),
        canonicalize_lines(sanitize_text(text_column)).alias("lines"),
    )
    texts = lines.select(
        "id", "lines", text_digest(canonicalize_text(F.col("lines"))).alias("entire")
    )
    # Canonicalized lines start with a line break, so position 0 is free to represent the full text.
    exploded = texts.select(
        "id", "entire", F.posexplode(F.split("lines", "\n")).alias("place", "line")
    )
    is_full_text = F.col("place") == 0
    digest = F.when(is_full_text, F.col("entire")).otherwise(text_digest(F.col("line")))
    exploded = exploded.filter(is_full_text | (F.col("line") != "")).select(
        "id", "entire", "place", digest.alias("digest")
    )
    matches = join_lookup(exploded, _deduplicate_by_digest(catalogue), "digest").filter(
        is_full_text | F.col("licence").isNotNull()
    )
    summary = matches.groupBy("id", "entire").agg(
        F.get(F.collect_set(F.when(is_full_text, F.col("licence"))), 0).alias(
            "licence"
        ),
        F.sort_array(F.collect_set(F.when(~is_full_text, F.col("licence")))).alias(
            "notices"
        ),
    )
    hex_digest = F.lower(F.hex("entire")).alias("canonical_sha256")
    return summary.select(
        F.col("id").alias(id_column), hex_digest, "licence", "notices"
    )
