"""Test license detection on reformatted license texts. All copyright holders are fictitious."""

import textwrap
from pathlib import Path

import pytest

from quakehouse.llm.known_licenses import LICENSE_DIGESTS, RIGHTS_RESERVED, licenses
from quakehouse.llm.license_scan import read_catalog, scan_licenses
from tests.comparison import assert_rows_equal
from tests.llm.texts import documents, make_edge_case_rows, generate_text, table

LICENSE_TEXTS = {
    spdx: " ".join(variants[0].split())
    for spdx, _, _, variants in licenses()
    if variants
}
MIT = LICENSE_TEXTS["MIT"]
BSD = LICENSE_TEXTS["BSD-3-Clause"]
RESPELLED_MIT = MIT.upper().replace("SUBLICENSE", "sub-licence").replace(" AND ", " & ")
BULLETED_BSD = (
    BSD.replace(" 1. ", "\n * ")
    .replace(" 2. ", "\n * ")
    .replace(" 3. ", "\n * ")
    .replace("holder", "owner")
)
COMMENTED_APACHE = textwrap.indent(
    textwrap.fill(LICENSE_TEXTS["Apache-2.0"].replace("http", "https"), 50), "// "
)
CUSTOM_HOLDER_BSD = BULLETED_BSD.replace("the copyright owner", "Nobody, Inc.").replace(
    "THE COPYRIGHT HOLDERS", "NOBODY"
)
DOUBLE_SPACED_MIT = textwrap.fill(MIT, 12).replace("\n", "\n\n")
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")

CASES = [
    (
        f"MIT Licence\r\n\r\nCopyright (c) 2020 Nobody\r\n\r\n{textwrap.fill(MIT, 30)}\r\n",
        ["MIT"],
        "permissive",
        True,
    ),
    (f"© Nobody\n{RESPELLED_MIT}", ["MIT"], "permissive", True),
    (
        f"(C) 1999 Nobody\nAll rights reserved.\n\n{BULLETED_BSD}",
        ["BSD-3-Clause"],
        "permissive",
        True,
    ),
    (
        f"// Copyright [yyyy] [name]\n//\n{COMMENTED_APACHE}\n\nint main() {{}}",
        ["Apache-2.0"],
        "permissive",
        False,
    ),
    (
        f"{generate_text(1, 9000)}\nLicensed under CC BY-NC 4.0.\n{generate_text(2, 9)}",
        ["CC-BY-NC-4.0"],
        "non-commercial",
        False,
    ),
    (
        "# SPDX-License-Identifier: MIT\nLicenced under the GNU GPL v3",
        ["GPL-3.0", "MIT"],
        "copyleft",
        False,
    ),
    (
        f"{generate_text(3, 20)}\nCopyright 2020 Nobody. All Rights Reserved.",
        [RIGHTS_RESERVED],
        "proprietary",
        False,
    ),
    (
        f"Copyright 2001 Nobody\nAll rights reserved.\n\n{CUSTOM_HOLDER_BSD}",
        ["BSD-3-Clause"],
        "permissive",
        True,
    ),
    (
        f"{generate_text(4, 50)}\n{DOUBLE_SPACED_MIT}\nand\n{CUSTOM_HOLDER_BSD}\n{generate_text(5, 50)}",
        ["BSD-3-Clause", "MIT"],
        "permissive",
        False,
    ),
    (
        "Permission is hereby granted\n" * 20_000 + DOUBLE_SPACED_MIT,
        ["MIT"],
        "permissive",
        False,
    ),
    (
        f"{generate_text(6, 50)}\n{DOUBLE_SPACED_MIT.replace('sell', 'lend')}\n{generate_text(7, 50)}",
        [],
        None,
        False,
    ),
    (f"No {DOUBLE_SPACED_MIT}", [], None, False),
    (MIT.replace("free of charge", "for a fee"), [], None, False),
    (f"{MIT} The Software shall be used for Good.", [], None, False),
    ("This was never released under the MIT License.", [], None, False),
    ("Copyright 2020 Nobody", [], None, False),
]


def test_matching_ignores_formatting_but_not_wording(spark):
    rows = [
        *enumerate(case[0] for case in CASES),
        (0, CASES[0][0]),
        (None, MIT),
        *make_edge_case_rows(),
    ]
    expected_by_text = {text: result for text, *result in CASES} | {MIT: CASES[0][1:]}
    expected = [
        (doc_id, *expected_by_text.get(text, ([], None, False)))
        for doc_id, text in rows
    ]
    assert_rows_equal(scan_licenses(documents(spark, rows)), expected)


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="the system keeps no licence texts"
)
def test_detects_long_licenses_in_full_without_appendix_and_embedded(spark):
    cases = []
    for spdx in LICENSE_DIGESTS:
        text = (
            SYSTEM_LICENSES_DIR / (spdx.removesuffix(".0") if "GPL" in spdx else spdx)
        ).read_text(encoding="utf-8")
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        cases += [
            (spdx, textwrap.indent(text.upper(), "# "), True),
            (spdx, terms, True),
        ]
        if terms != text:
            cases.append(
                (
                    spdx,
                    f"{generate_text(1, 50)}\n{terms}\n{generate_text(2, 50)}",
                    False,
                )
            )
    result_df = scan_licenses(
        documents(spark, enumerate(text for _, text, _ in cases))
    ).drop("category")
    assert_rows_equal(
        result_df,
        [
            (doc_id, [spdx], is_full_match)
            for doc_id, (spdx, _, is_full_match) in enumerate(cases)
        ],
    )


def test_license_directory_extends_catalog(spark, tmp_path):
    # Synthetic texts stand in for long licenses.
    copyleft_text, custom_text = (
        f"{generate_text(seed, 400)}\n\n1. {generate_text(-seed, 400)} end\n"
        for seed in (1, 2)
    )
    (tmp_path / "GPL-3.0-only.txt").write_text(
        f"Copyright (C) 2007 Nobody\n{copyleft_text}", encoding="utf-8"
    )
    (tmp_path / "House-1.0").write_text(custom_text, encoding="utf-8")
    docs = documents(
        spark,
        enumerate(
            [
                textwrap.indent(copyleft_text.upper(), "# "),
                custom_text,
                f"{custom_text} but not",
                MIT,
            ]
        ),
    )
    expected = [
        (["GPL-3.0-only"], "copyleft", True),
        (["House-1.0"], None, True),
        ([], None, False),
        CASES[0][1:],
    ]
    result_df = scan_licenses(docs, read_catalog(spark, str(tmp_path)))
    assert_rows_equal(
        result_df, [(doc_id, *result) for doc_id, result in enumerate(expected)]
    )


def test_scans_with_custom_catalog(spark, as_if_large):
    entries = [
        ("Free", "permissive", "Take it."),
        ("House", "secret", "Keep it."),
        ("House", "secret", "KEEP IT"),
    ]
    entries += [
        ("Blank", "permissive", "..."),
        ("Void", None, None),
        (None, "permissive", "other"),
    ]
    catalog = table(spark, entries, license="string", category="string", text="string")
    result_df = scan_licenses(
        documents(spark, [(1, "take it\n\nkeep\nit"), (2, ""), (3, "other")]), catalog
    )
    assert_rows_equal(
        result_df,
        [
            (1, ["Free", "House"], "secret", False),
            (2, [], None, False),
            (3, [], None, False),
        ],
    )
    assert scan_licenses(documents(spark, []), catalog.limit(0)).isEmpty()
