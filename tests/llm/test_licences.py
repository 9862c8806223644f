"""Test that licence detection tolerates cosmetic changes but not substantive ones. Copyright holders are fictional."""

import random
import re
import textwrap
from pathlib import Path

import pytest

from edgewise.llm import licences
from edgewise.llm.licence_catalogue import PROPRIETARY, SHORT_LICENCE_TEXTS
from edgewise.llm.licences import scan_licences
from tests.llm import corpus

MIT = SHORT_LICENCE_TEXTS["MIT"]
BSD = SHORT_LICENCE_TEXTS["BSD-3-Clause"]
BULLETED_BSD = (
    BSD.replace("1. ", "* ")
    .replace("2. ", "(b) ")
    .replace("3. ", "iii. ")
    .replace("HOLDER OR", "OWNER OR")
)
RENAMED_HOLDER_BSD = re.sub(
    r"(?i)the copyright holders?( (and|or) contributors)?", "Oasis Ltd.", BSD
)
REWRAPPED_BSD = "\n".join(
    textwrap.fill(paragraph, 30) for paragraph in RENAMED_HOLDER_BSD.split("\n\n")
)

# Case name -> (input text, expected licences, strictest category, whether the whole text is a licence).
CASES = {
    "as published": (
        f"MIT License\n\nCopyright (c) 2019 Ada Nobody\n\n{MIT}\n",
        ["MIT"],
        "permissive",
        True,
    ),
    "as a comment": (
        textwrap.indent(textwrap.fill(MIT.upper(), 33), " * "),
        ["MIT"],
        "permissive",
        True,
    ),
    "other spellings": (
        MIT.replace("sublicense", "sub-licence").replace(" and ", " & "),
        ["MIT"],
        "permissive",
        True,
    ),
    "other bullets and holders": (
        "© 2001-2004 Nobody Ltd. All rights reserved.\r\n(C) 2005 Someone\r\n"
        + BULLETED_BSD,
        ["BSD-3-Clause"],
        "permissive",
        True,
    ),
    "one word changed": (
        MIT.replace("free of charge", "not free of charge"),
        [],
        None,
        False,
    ),
    "a clause added": (f"{MIT} Use it only for good.", [], None, False),
    "a notice among prose": (
        "Kaki tona.\nreleased under the MIT licence\nMora.",
        ["MIT"],
        "permissive",
        False,
    ),
    "a wrapped notice": (
        "Kaki.\n\nThis work is licensed under the GNU\nGeneral Public License, version 3.\n\nMora.",
        ["GPL-3.0"],
        "copyleft",
        False,
    ),
    "several notices": (
        "// SPDX-License-Identifier: Apache-2.0\nLicensed under CC BY-NC 4.0.",
        ["Apache-2.0", "CC-BY-NC-4.0"],
        "restricted",
        False,
    ),
    "a header in source code": (
        "# Copyright (C) 2011 Nobody\n#\n# This library is free software; you can redistribute it and/or modify it\n"
        "# under the terms of the GNU Lesser General Public License as published by the Free Software Foundation;\n"
        "# either version 2.1 of the License, or (at your option) any later version.\n#\nimport kaki\n",
        ["LGPL-2.1-or-later"],
        "copyleft",
        False,
    ),
    "rights reserved": (
        "Kaki.\nCopyright 2020 Nobody. All Rights Reserved.",
        [PROPRIETARY],
        "proprietary",
        False,
    ),
    "an unknown grant": (
        "All rights reserved.\nPermission is hereby granted to kaki.",
        [],
        None,
        False,
    ),
    "another holder's name": (
        f"© Oasis Ltd.\nAll rights reserved.\n{REWRAPPED_BSD}",
        ["BSD-3-Clause"],
        "permissive",
        True,
    ),
    "that above code": (
        f"All rights reserved.\n{REWRAPPED_BSD}\nimport kaki",
        ["BSD-3-Clause"],
        "permissive",
        False,
    ),
    "a choice": (
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nkaki();",
        ["Apache-2.0", "MIT"],
        "permissive",
        False,
    ),
    "an expression with an exception": (
        "/* SPDX-License-Identifier: (GPL-2.0-or-later WITH Made-up-note) AND ISC */",
        ["GPL-2.0-or-later", "ISC"],
        "copyleft",
        False,
    ),
    "a denial": ("This work is not licensed under the MIT License.", [], None, False),
    "at the end of a long text": (
        f"{corpus.LONG_TEXT}\nLicense: CC0",
        ["CC0-1.0"],
        "public_domain",
        False,
    ),
    **{
        name: (text, [name], "copyleft" if "MPL" in name else "permissive", True)
        for name, text in SHORT_LICENCE_TEXTS.items()
    },
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows_by_id = corpus.collect_by_id(
        scan_licences(corpus.documents(spark, [case[0] for case in CASES.values()]))
    )
    return {name: rows_by_id[doc_id] for doc_id, name in enumerate(CASES)}


@pytest.mark.parametrize("name", CASES)
def test_detects_expected_licences(scanned, name):
    assert (
        scanned[name].licences,
        scanned[name].category,
        scanned[name].whole_text,
    ) == CASES[name][1:]


def test_matches_full_text_of_long_system_licences(spark):
    licence_dir = Path("/usr/share/common-licenses")
    files = {
        "Apache-2.0": "Apache-2.0",
        "GPL-3.0": "GPL-3",
        "LGPL-3.0": "LGPL-3",
        "MPL-2.0": "MPL-2.0",
    }
    if not all((licence_dir / name).exists() for name in files.values()):
        pytest.skip("this system has no folder of common licences")
    cases = []
    for licence, name in files.items():
        text = (licence_dir / name).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        commented = textwrap.indent(text.replace("License", "LICENCE"), "// ")
        cases += [(variant, [licence]) for variant in (text, terms, commented)] + [
            (text.replace(" not ", " now "), [])
        ]
    rows_by_id = corpus.collect_by_id(
        scan_licences(corpus.documents(spark, [text for text, _ in cases]))
    )
    actual = [
        [rows_by_id[doc_id].licence] if rows_by_id[doc_id].whole_text else []
        for doc_id in range(len(cases))
    ]
    assert actual == [expected for _, expected in cases]


def test_embedded_licence_detection_matches_brute_force(spark):
    def normalise(lines):
        return re.sub(
            "[^a-z0-9]", "", re.sub(r"(?m)^\W*\d\. ", "", "\n".join(lines)).lower()
        )

    rng = random.Random(7)
    texts = []
    licence_by_text = {
        normalise([text]): name for name, text in SHORT_LICENCE_TEXTS.items()
    }
    for _ in range(60):
        variants = [
            rng.choice([text, text, text[:-9], f"{text} Kaki."])
            for text in SHORT_LICENCE_TEXTS.values()
        ]
        parts = [textwrap.indent(text, "# ") for text in rng.sample(variants, 2)] + [
            corpus.generate_prose(rng, 30),
            "x = 1",
        ]
        texts.append("\n".join(rng.sample(parts, 4)))
    rows_by_id = corpus.collect_by_id(scan_licences(corpus.documents(spark, texts)))
    for doc_id, lines in enumerate(text.splitlines() for text in texts):
        normalised_lines = [normalise([line]) for line in lines]
        spans = {
            "".join(normalised_lines[start:end])
            for end in range(len(lines) + 1)
            for start in range(end)
        }
        assert rows_by_id[doc_id].licences == sorted(
            licence_by_text[span] for span in spans & licence_by_text.keys()
        )
    assert {name for row in rows_by_id.values() for name in row.licences} == set(
        SHORT_LICENCE_TEXTS
    )


def test_detects_every_system_licence_as_code_header(spark):
    files = [
        path
        for path in Path("/usr/share/common-licenses").glob("*")
        if not path.is_symlink()
    ]
    if not files:
        pytest.skip("this system has no folder of common licences")
    rows_by_id = corpus.collect_by_id(
        scan_licences(
            corpus.documents(spark, [f"{path.read_text()}x = 1" for path in files])
        )
    )
    assert [
        path.name
        for doc_id, path in enumerate(files)
        if path.name not in " ".join(rows_by_id[doc_id].licences)
    ] == []


def test_handles_edge_case_rows_with_custom_catalogue_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(licences, "BROADCAST_DIGESTS", 0)
    catalogue_rows = [
        ("B", "restricted", "Kaki, tona: mora shiku!"),
        ("A", "restricted", "kaki tona mora shiku"),
    ]
    catalogue_rows += [("C", None, None), (None, None, "12")]
    catalogue = corpus.table(
        spark, catalogue_rows, "licence string, category string, text string"
    )
    actual = scan_licences(corpus.make_edge_case_documents(spark), catalogue).collect()
    assert len(actual) == 6
    assert [
        (row.doc_id, row.licence, row.licences) for row in actual if row.licences
    ] == [(9005, "A", ["A", "B"])]
    assert scan_licences(corpus.documents(spark, []), catalogue).collect() == []
