"""Catalogues of (licence, digest) rows for licence detection, keyed by SPDX identifier."""

import json
from importlib.resources import files
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.licences import licence_digests

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Precomputed ``canonical_sha256`` of each long licence's published text. Licences with an appendix have three
# digests: the full text, the text up to and including "END OF TERMS AND CONDITIONS", and the terms alone.
LONG_LICENCE_DIGESTS = {
    "Apache-2.0": [
        "01410063fa9c7b110a04b0e386ab53f22dbf8ee2c85381dee899eff4432f8f19",
        "3279f0d2467dd15399e5598334457112ff54c3757c3c3b1ac07b9007e37fcaa2",
        "8102e5215a3c901e009aa18c3e889b3c633f2733f4481dcbf279c6aeb300d2f6",
    ],
    "CC0-1.0": ["01e64ca0923ff476ef94e63dbb2acfaa43f01492e4bffb50a88d85526fe335c4"],
    "GFDL-1.2": ["2d76b15f74845ab8535ac3262d27358c27e2e1029061d6cd42f7bc916a2db074"],
    "GFDL-1.3": ["ce942936118215167c182d76eec955368562234b6761f51c703756bf7798827d"],
    "GPL-2.0": [
        "0edff1853a67e6b7f43d6175389df91d96657a60415de8487a857fa86873b21b",
        "d78f121b15aef3b2a0e616aa3768d4580d5ad36707d8bce820ee4430805993b5",
        "ee1a449073871efa2f1c27f7abe8011e2c091d6ed8f04753aa2c2dda1ad66eef",
    ],
    "GPL-3.0": [
        "233e11ec1f4f70faf587e90aa61fbbb5169caba217f1707ce7f15919ec31b699",
        "8d2fce95dc5b09e2605ddc556cd8f1f6243041437ed3c7fcbc44e254c9a5be4d",
        "72a5723ba98b887eb5a02a9f77d1093e2ab422054bc867cfbe4a5b896e37d0f4",
    ],
    "LGPL-2.1": [
        "3d06bdbecb8e0525a872fcfc93f85b99feee2c183d7340192f19eed1c3bd7ce9",
        "bd5c0bb0d18c58e2c5a8389d267e58088f495db93431a9ea9378498881358c3c",
        "bc81bc2f19d6f9d18d3890c93915a84b9548da53ae4e26dc6c931b351fe11012",
    ],
    "LGPL-3.0": ["e07e30fb8954c3e92447b814d2968aad75112707794e3d3db44afd247adf0101"],
    "MPL-1.1": ["e7d411e49e72f27d3795755143348a0f0fd57f4acabc5086d03aab345c60f4fa"],
    "MPL-2.0": ["b01dcbbb95b7c7f54cb2a67fda70a16d1ceaae29638954c6412986da53e8876a"],
}

# One-line notices follow the template "<subject> <verb> under <article> <licence name>".
_SUBJECTS = ("", "This work is", "This file is", "This software is", "This project is")
_VERBS = ("licensed", "released", "distributed", "available")
_ARTICLES = ("", "the", "the terms of the")
_VERSION_WORDS = ("", "v", "version")
# Licence families as (SPDX identifier prefix, full name, versions).
_FAMILIES = (
    ("MIT", "MIT License", ()),
    ("ISC", "ISC License", ()),
    ("BSD-2-Clause", "BSD 2-Clause License", ()),
    ("BSD-3-Clause", "BSD 3-Clause License", ()),
    ("Apache", "Apache License", ("2.0",)),
    ("MPL", "Mozilla Public License", ("2.0",)),
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
    ("CC0", "Creative Commons Zero", ("1.0",)),
    ("CC-BY", "Creative Commons Attribution", ("3.0", "4.0")),
    ("CC-BY-SA", "Creative Commons Attribution-ShareAlike", ("3.0", "4.0")),
    ("CC-BY-NC", "Creative Commons Attribution-NonCommercial", ("3.0", "4.0")),
    ("CC-BY-ND", "Creative Commons Attribution-NoDerivatives", ("4.0",)),
    ("CC-BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike", ("4.0",)),
    (
        "CC-BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ("4.0",),
    ),
)


def _build_licence_aliases() -> list[tuple[str, str]]:
    """Return (licence, alias) pairs, with aliases such as ``GPLv3`` and ``Apache License, Version 2.0``."""
    aliases = []
    for prefix, full_name, versions in _FAMILIES:
        aliases += [] if versions else [(prefix, prefix), (prefix, full_name)]
        for name, version_word, version in product(
            (prefix, full_name), _VERSION_WORDS, versions
        ):
            for number in (version, version.removesuffix(".0")):
                aliases.append(
                    (f"{prefix}-{version}", f"{name} {version_word} {number}")
                )
    return aliases


def _create_dataframe(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    records = json.dumps([{"licence": licence, "text": text} for licence, text in rows])
    parsed = F.from_json(F.lit(records), "array<struct<licence: string, text: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def load_standard_licences(spark: SparkSession) -> DataFrame:
    """Load the built-in catalogue: common licence texts, their one-line notices and the Apache file header."""
    folder = files(__package__) / "licence_texts"
    aliases = _build_licence_aliases()
    texts = [
        (file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
        for file in folder.iterdir()
    ]
    tags = [
        (licence, f"SPDX-License-Identifier: {licence}") for licence in dict(aliases)
    ]
    prefixes = [
        F.lit(" ".join(words))
        for words in product(_SUBJECTS, _VERBS, ["under"], _ARTICLES)
    ]
    notices = _create_dataframe(spark, aliases).withColumn(
        "opening", F.explode(F.array(*prefixes))
    )
    notices = notices.select(
        "licence", F.concat_ws(" ", "opening", "text").alias("text")
    )
    short_texts = _create_dataframe(
        spark, [*texts, *tags, (ALL_RIGHTS_RESERVED, "All rights reserved.")]
    ).union(notices)
    long_digests = _create_dataframe(
        spark,
        [
            (licence, digest)
            for licence, digests in LONG_LICENCE_DIGESTS.items()
            for digest in digests
        ],
    )
    return licence_digests(short_texts).union(
        long_digests.select("licence", F.unhex("text"))
    )


def read_licences(spark: SparkSession, path: str) -> DataFrame:
    """Build a catalogue from a directory of ``<licence>.txt`` files, as published by the SPDX licence list."""
    licence = F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias("licence")
    return licence_digests(
        spark.read.text(path, wholetext=True).select(
            licence, F.col("value").alias("text")
        )
    )
