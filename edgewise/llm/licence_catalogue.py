"""Catalogue of well-known licences and licence notices, keyed by SPDX identifier."""

from collections.abc import Iterator
from itertools import product

PROPRIETARY = "LicenseRef-Proprietary"

# Standard licence texts, without titles or copyright lines.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
ISC_CONDITION_CLAUSE = ", provided that the above copyright notice and this permission notice appear in all copies"

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

GNU_HEADER = """This {thing} is free software: you can redistribute it and/or modify it under the terms of the GNU
{title} Public License as published by the Free Software Foundation, {versions}."""
GNU_VERSION_CLAUSES = {
    "": "version {} of the License",
    "-or-later": "either version {} of the License, or (at your option) any later version",
}

SHORT_LICENCE_TEXTS = {
    "MIT": MIT,
    "ISC": ISC.format(condition=ISC_CONDITION_CLAUSE),
    "0BSD": ISC.format(condition=""),
    "BSD-2-Clause": BSD.format(third_clause=""),
    "BSD-3-Clause": BSD.format(third_clause=BSD_THIRD_CLAUSE),
    "Apache-2.0": APACHE_HEADER,
    "MPL-2.0": MOZILLA_HEADER,
}

# (identifier, category, size, SHA-256) of each long licence's canonical form, precomputed with ``digest_licences``.
# Where a licence is listed twice, the second entry omits the appendix after "END OF TERMS AND CONDITIONS".
LONG_LICENCE_DIGESTS = [
    (
        "Apache-2.0",
        "permissive",
        8273,
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
    ),
    (
        "Apache-2.0",
        "permissive",
        7428,
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
    ),
    (
        "Artistic-1.0-Perl",
        "copyleft",
        4832,
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    (
        "CC0-1.0",
        "public_domain",
        5583,
        "adb25dc8d6e34f9bcaa2b17100b978782d6f5df74fee9c6f0c335bb8d43c4fdf",
    ),
    (
        "GFDL-1.2",
        "copyleft",
        16237,
        "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9",
    ),
    (
        "GFDL-1.3",
        "copyleft",
        18252,
        "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
    ),
    (
        "GPL-1.0",
        "copyleft",
        9675,
        "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926",
    ),
    (
        "GPL-1.0",
        "copyleft",
        7753,
        "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911",
    ),
    (
        "GPL-2.0",
        "copyleft",
        14118,
        "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
    ),
    (
        "GPL-2.0",
        "copyleft",
        11957,
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
    ),
    (
        "GPL-3.0",
        "copyleft",
        27678,
        "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
    ),
    (
        "GPL-3.0",
        "copyleft",
        25685,
        "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903",
    ),
    (
        "LGPL-2.0",
        "copyleft",
        19895,
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
    ),
    (
        "LGPL-2.0",
        "copyleft",
        18379,
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
    ),
    (
        "LGPL-2.1",
        "copyleft",
        20780,
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    ),
    (
        "LGPL-2.1",
        "copyleft",
        19266,
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    ),
    (
        "LGPL-3.0",
        "copyleft",
        5854,
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    (
        "MPL-1.1",
        "copyleft",
        18628,
        "cd0828ca197df301a180b07166d24f5f1589f29b3cdcbb064547da36b3897141",
    ),
    (
        "MPL-2.0",
        "copyleft",
        11895,
        "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d",
    ),
]

# The title each long licence starts with, keyed by identifier or licence family.
TITLES = {
    "Apache": "Apache License",
    "Artistic": "The Artistic License",
    "CC0": "Creative Commons Legal Code",
    "GFDL": "GNU Free Documentation License",
    "GPL": "GNU General Public License",
    "LGPL": "GNU Lesser General Public License",
    "LGPL-2.0": "GNU Library General Public License",
    "MPL": "Mozilla Public License",
}

# Components of a one-sentence notice such as "This work is released under the terms of the MIT License".
NOTICE_SUBJECTS = (
    "",
    *(
        f"This {noun} is"
        for noun in ("work", "file", "code", "software", "project", "content")
    ),
)
NOTICE_VERBS = ("licensed", "released", "distributed", "published", "available")
NOTICE_ARTICLES = ("", "the", "a", "the terms of the")

GNU_FAMILIES = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
GNU_VERSIONS = {"GPL": ("2.0", "3.0"), "LGPL": ("2.1", "3.0"), "AGPL": ("3.0",)}
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}


def get_licence_title(licence: str) -> str:
    """Return the title of a licence in ``LONG_LICENCE_DIGESTS``."""
    return TITLES.get(licence) or TITLES[licence.partition("-")[0]]


def _iter_licence_aliases() -> Iterator[tuple[str, str, list[str]]]:
    """Yield (identifier, category, aliases) for each licence."""
    yield "MIT", "permissive", ["MIT License (MIT)", "Expat"]
    yield "ISC", "permissive", []
    yield "0BSD", "permissive", ["BSD Zero Clause"]
    yield "BSD-2-Clause", "permissive", ["2-Clause BSD", "Simplified BSD"]
    yield "BSD-3-Clause", "permissive", ["3-Clause BSD", "New BSD"]
    yield "Apache-2.0", "permissive", [
        "Apache License 2.0",
        "Apache License, Version 2.0",
    ]
    yield "MPL-2.0", "copyleft", [
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
    ]
    yield "Unlicense", "public_domain", []
    yield "CC0-1.0", "public_domain", ["CC0", "CC0 1.0 Universal"]
    for family, versions in GNU_VERSIONS.items():
        titles = (family, f"GNU {family}", f"GNU {GNU_FAMILIES[family]} Public License")
        for version in versions:
            short_version = version.removesuffix(".0")
            version_labels = (
                f"v{version}",
                f"v{short_version}",
                f"version {version}",
                f"version {short_version}",
            )
            aliases = [
                f"{family}-{version}-only",
                *(f"{title} {label}" for title in titles for label in version_labels),
            ]
            yield f"{family}-{version}", "copyleft", aliases
            yield f"{family}-{version}-or-later", "copyleft", [
                f"{alias} or later" for alias in aliases[1:]
            ]
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        category = (
            "restricted"
            if "NC" in terms or "ND" in terms
            else "copyleft" if "SA" in terms else "permissive"
        )
        title = "Creative Commons " + "-".join(
            CREATIVE_COMMONS_TERMS[term] for term in terms.split("-")
        )
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            yield f"CC-{terms}-{version}", category, [
                f"{title} {version}",
                f"{title} {version} {scope}",
            ]


def list_licence_names() -> list[tuple[str, str, str]]:
    """Return (identifier, category, name) for every name a notice may use for a licence."""
    return [
        (licence, category, f"{name}{suffix}")
        for licence, category, aliases in _iter_licence_aliases()
        for name in (licence, *aliases)
        for suffix in ("", " License")
        if not (suffix and "License" in name)
    ]


def list_notice_prefixes() -> list[str]:
    """Return the phrases that can precede a licence name in a notice."""
    prefixes = [
        f"{subject} {verb} under {article}"
        for subject in NOTICE_SUBJECTS
        for verb in NOTICE_VERBS
        for article in NOTICE_ARTICLES
    ]
    return ["License:", "SPDX-License-Identifier:", *prefixes]


def _iter_gnu_headers() -> Iterator[tuple[str, str, str]]:
    """Yield (identifier, category, text) for the first paragraph of each standard GNU licence header."""
    for family, title in GNU_FAMILIES.items():
        for version, suffix, noun in product(
            GNU_VERSIONS[family], GNU_VERSION_CLAUSES, ("program", "library", "file")
        ):
            template = GNU_HEADER.format(
                thing=noun, title=title, versions=GNU_VERSION_CLAUSES[suffix]
            )
            yield f"{family}-{version}{suffix}", "copyleft", template.format(
                version.removesuffix(".0")
            )


def list_full_texts() -> list[tuple[str, str, str]]:
    """Return (identifier, category, text) for every built-in text, with untitled and titled variants of short licences."""
    texts = {(PROPRIETARY, "proprietary", "All rights reserved."), *_iter_gnu_headers()}
    for licence, category, name in list_licence_names():
        if licence in SHORT_LICENCE_TEXTS:
            texts |= {
                (licence, category, f"{title}\n{SHORT_LICENCE_TEXTS[licence]}")
                for title in ("", name, f"The {name}")
            }
    return sorted(texts)
