import textwrap
from collections import Counter
from pathlib import Path

import pytest

from quotelake.llm.license_texts import (
    RIGHTS_RESERVED,
    LICENSE_TEXTS,
    get_license_texts,
)
from quotelake.llm.licenses import canonicalize_text, scan_licenses
from quotelake.llm.queries import license_scan
from tests.llm.corpora import edge_case_rows, read_sample_rows, table


def scan_texts(spark, texts, catalog_df=None):
    return [
        row[2:]
        for row in sorted(
            scan_licenses(table(spark, list(enumerate(texts))), catalog_df).collect()
        )
    ]


def test_canonicalize_text(spark):
    # The copyright holders are fictional.
    text = "// Copyright (C) 2020 A. Person\r\n© Nobody\n 1. The  LICENCE & sub-licence,\ncopyright notice 2.0"
    [[canonical]] = table(spark, [(1, text)]).select(canonicalize_text()).collect()
    assert canonical == "the license and sublicense copyright notice 2 0"


def test_identifies_every_known_license_text(spark):
    names, texts = zip(*get_license_texts())
    assert [full_match for full_match, _ in scan_texts(spark, texts)] == list(names)


def test_matching_ignores_formatting_holder_and_spelling_but_not_wording(spark):
    def format_as_comment(text):
        lines = [
            "Copyright 1999-2024 Made-up Ltd",
            "",
            *textwrap.wrap(text.replace("icense", "icence").upper(), 47),
        ]
        return "/*\n" + "".join(f" * {line}\r\n" for line in lines) + " */"

    texts = [
        *map(format_as_comment, LICENSE_TEXTS.values()),
        LICENSE_TEXTS["MIT"].replace("free of charge", "for a charge"),
    ]
    assert scan_texts(spark, texts) == [(name, [name]) for name in LICENSE_TEXTS] + [
        (None, [])
    ]


def test_identifies_long_licenses_by_full_text(spark):
    names = {
        "GPL-2": "GPL-2.0-only",
        "GPL-3": "GPL-3.0-only",
        "LGPL-2.1": "LGPL-2.1-only",
        "LGPL-3": "LGPL-3.0-only",
    }
    names |= {name: name for name in ("CC0-1.0", "MPL-2.0", "Apache-2.0")}
    paths = [Path("/usr/share/common-licenses", name) for name in names]
    if not all(path.exists() for path in paths):
        pytest.skip("this system ships no licence texts")
    *other_texts, apache = (path.read_text() for path in paths)
    # The copyright holder and the altered wording are fictional.
    apache_with_holder = apache.replace(
        "[yyyy] [name of copyright owner]", "2024 Made-up Ltd"
    )
    texts = [
        *other_texts,
        apache,
        apache.partition("APPENDIX")[0],
        apache_with_holder,
        apache.replace("perpetual", "temporary"),
    ]
    assert [full_match for full_match, _ in scan_texts(spark, texts)] == [
        *names.values(),
        "Apache-2.0",
        "Apache-2.0",
        None,
    ]


def test_detects_line_and_paragraph_notices_but_not_inline_mentions(spark):
    texts = [
        f"Intro.\n{LICENSE_TEXTS['GPL-3.0-or-later']}\nMore.\nReleased under the MIT licence\nThe end.",
        "It was never released under the MIT License.",
    ]
    assert scan_texts(spark, texts) == [(None, ["GPL-3.0-or-later", "MIT"]), (None, [])]


def test_custom_catalog_breaks_ties_and_ignores_blank_entries(spark):
    rows = [
        ("B", "Do as you like."),
        ("A", "DO as you like"),
        ("Blank", "..."),
        ("Null", None),
        (None, "x"),
    ]
    catalog_df = spark.createDataFrame(rows, "license string, text string")
    assert scan_texts(spark, ["do, as you like!", "", "x"], catalog_df) == [
        ("A", ["A"]),
        (None, []),
        (None, []),
    ]


def test_preserves_row_count_for_edge_cases_and_empty_table(spark):
    actual = scan_licenses(table(spark, edge_case_rows())).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert not any(row.licenses for row in actual)
    assert scan_texts(spark, []) == []


def test_query_detects_all_notices_in_sample(spark, sample_tables):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    rows = read_sample_rows(sample_tables)
    expected = {
        doc_id: [name for line, name in notices.items() if line in text.split("\n")]
        for doc_id, text in rows
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.licenses for row in license_scan(spark, sample_tables).collect()
    } == expected
