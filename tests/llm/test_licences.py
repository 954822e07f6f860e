"""Tests for licence scanning. All copyright holders are fictional."""

import re
import textwrap
from importlib.resources import files
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tabrisk.llm import queries
from tabrisk.llm.known_licences import (
    ALL_RIGHTS_RESERVED,
    LONG_LICENCE_DIGESTS,
    read_licences,
    load_standard_licences,
)
from tabrisk.llm.licences import scan_licences
from tabrisk.sources.tables import table_path
from tests.llm.corpora import generate_prose, table
from tests.support import assert_rows, get_executed_plan, to_tuples

TEXTS = files("tabrisk.llm") / "licence_texts"
SYSTEM_TEXTS = Path("/usr/share/common-licenses")
MIT, BSD, APACHE_HEADER = (
    (TEXTS / f"{name}.txt").read_text()
    for name in ("MIT", "BSD-3-Clause", "Apache-2.0")
)
MIT_TERMS = MIT[MIT.index("Permission") :]
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def run_licence_scan(spark, rows, known_licences=None):
    return scan_licences(
        table(spark, rows), known_licences or load_standard_licences(spark)
    ).drop("canonical_sha256")


def test_matching_ignores_formatting_but_not_wording(spark):
    bsd_with_owner = BSD.replace(
        "<year> <owner>", "1999 Example Ltd.\nAll rights reserved."
    ).replace("HOLDER", "OWNER")
    texts = {
        MIT: "MIT",
        f"The MIT Licence (MIT)\r\n© 2020 A. N. Other\r\nCopyright 2021 Someone\r\n{MIT_TERMS.upper()}": "MIT",
        MIT_TERMS.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "“"): "MIT",
        textwrap.indent(
            textwrap.fill(MIT_TERMS, 12, break_long_words=False), " * "
        ): "MIT",
        re.sub(r"(\d)\. ", "  * ", bsd_with_owner): "BSD-3-Clause",
        re.sub(r"(\d)\. ", r"(\1) ", BSD): "BSD-3-Clause",
        re.sub(r"3\. .*?\n\n", "", BSD, flags=re.DOTALL): "BSD-2-Clause",
        MIT.replace("without restriction", "with restriction"): None,
        f"{MIT}\nThe software shall not be used on Sundays.": None,
        f"These terms no longer apply:\n{MIT_TERMS}": None,
    }
    expected = [(doc_id, licence) for doc_id, licence in enumerate(texts.values())]
    assert_rows(
        run_licence_scan(spark, list(enumerate(texts))).drop("notices"), expected
    )


def test_matching_ignores_copyright_holder_name(spark):
    bsd_with_owner = BSD.replace("the copyright holder", "Example Ltd.").replace(
        "THE COPYRIGHT HOLDERS", "THE TRUSTEES"
    )
    texts = {
        bsd_with_owner.replace(
            "THE COPYRIGHT HOLDER OR CONTRIBUTORS", "EXAMPLE LTD."
        ): "BSD-3-Clause",
        f"Copyright The Example Authors\n\n{MIT_TERMS}": "MIT",
        textwrap.indent(
            APACHE_HEADER.replace("[yyyy] [name of copyright owner]", "2020 Example"),
            "# ",
        ): "Apache-2.0",
        bsd_with_owner.replace(
            "may be used to endorse", "must be used to endorse"
        ): None,
        bsd_with_owner.replace(
            "Example Ltd.", f"Example Ltd., {generate_prose(1, 30)},"
        ): None,
    }
    assert_rows(
        run_licence_scan(spark, list(enumerate(texts))).drop("notices"),
        enumerate(texts.values()),
    )


@pytest.mark.skipif(
    not SYSTEM_TEXTS.is_dir(), reason="this system keeps no copies of the long licences"
)
def test_detects_long_licences_with_and_without_appendix(spark):
    texts = {}
    for licence in LONG_LICENCE_DIGESTS:
        text = (
            SYSTEM_TEXTS / (licence.removesuffix(".0") if "GPL" in licence else licence)
        ).read_text()
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        texts |= dict.fromkeys(
            [text, terms + end_marker, terms, text.upper().replace("\n", "\r\n")],
            licence,
        )
        texts[f"{terms}{end_marker}\nThe software shall not be sold."] = None
    assert_rows(
        run_licence_scan(spark, list(enumerate(texts))).drop("notices"),
        enumerate(texts.values()),
    )


def test_edge_case_rows(spark):
    long_text = f"{generate_prose(1, 300_000)}\n// SPDX-License-Identifier: MPL-2.0\nreleased under GPLv3\nReleased under GPLv3."
    rows = [
        (1, None),
        (2, ""),
        (3, "\n" * 50_000 + "-" * 50_000),
        (4, long_text),
        (5, MIT),
        (5, MIT),
        (None, "© 2020"),
    ]
    expected = [
        (1, None, []),
        (2, None, []),
        (3, None, []),
        (4, None, ["GPL-3.0", "MPL-2.0"]),
    ]
    assert_rows(
        run_licence_scan(spark, rows), [*expected, (5, "MIT", []), (None, None, [])]
    )
    assert run_licence_scan(spark, []).isEmpty()


def test_custom_licence_catalogue(spark, tmp_path):
    for name, text in {
        "Own-1.0": "Use it, whilst you can.",
        "Twin": "use it while you can",
        "Blank": "...",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    known_licences = read_licences(spark, str(tmp_path))
    rows = [(1, "USE IT\nWHILE YOU CAN"), (2, ""), (3, MIT)]
    assert_rows(
        run_licence_scan(spark, rows, known_licences),
        [(1, "Own-1.0", []), (2, None, []), (3, None, [])],
    )
    assert_rows(
        run_licence_scan(spark, rows, known_licences.limit(0)),
        [(doc_id, None, []) for doc_id, _ in rows],
    )


def test_query_finds_all_notices_without_python_udfs(spark, medium):
    documents = to_tuples(
        pq.read_table(table_path(medium, "documents"), columns=["doc_id", "text"])
    )
    expected = [
        (
            doc_id,
            sorted({NOTICES[line] for line in text.splitlines() if line in NOTICES}),
        )
        for doc_id, text in documents
    ]
    result = queries.licence_scan(spark, medium)
    assert_rows(result.select("doc_id", "notices"), expected)
    assert any(notices for _, notices in expected) and not re.search(
        "Python|Pandas|Arrow", get_executed_plan(result)
    )
