"""Default catalog for the license scan: full texts of short licenses, digests of long ones, and one-line notices."""

from collections.abc import Iterator
from itertools import product

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, NO_DERIVATIVES, NON_COMMERCIAL, PROPRIETARY = (
    LICENSE_CATEGORIES
)

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. {} be used to endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_THIRD_CLAUSE_SUBJECTS = (
    "Neither the name of the copyright holder nor the names of its contributors may",
    "The name of the author may not",
)
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

# Canonical digests of long licenses: the published text first, then any variants that omit the appendix.
LICENSE_DIGESTS = {
    "Apache-2.0": (
        "9933ef71419e3300b420750a0db0df3e039a8a615a311b1c6ae6fa93ea8583e3",
        "e0ff3ddab972fb7fdc1744bf9521f9268c9632e79150fa74c2c43b108f8722b5",
        "7c883dc079800105a25b2e1d7bc153450aa6f295ef1ab11d100c64ac9336bbf6",
    ),
    "CC0-1.0": ("b721575ca5fb1bf68a95a5bfbee82f7452e409712204268fb6af0fa054b2d22a",),
    "GPL-2.0": (
        "d1b6f1ad9f103bb3e13064789167f83386f52867f64064a3c360e4b3fe2d172e",
        "2a11f3c702bf3c671da9265de1409820da83b9d75424efe64a27cf55b5a23cc2",
    ),
    "GPL-3.0": (
        "b9f4844a90d43a00c24f2bd4fad39059ae8dc75f427cbe7c3a815f85e4f72ebf",
        "526a01de97784f2b49c167dfefbec19a7f2ee390c39ec90e226afb0de5c369d0",
    ),
    "LGPL-2.1": (
        "e5e2e5cd67ccf54320313a1f389251935ab848290e99caef0d9cb3a996791685",
        "f1a17f49391f81a345d7b732a3fd42883522eabdf4d27701a0baf4ff968cda76",
    ),
    "LGPL-3.0": ("b71725bbf49d51a998bd1759e9bc8c23683cbb84c58b3279aa1c5919e21bea59",),
    "MPL-2.0": ("12e2f9723a39c7068d62673ab4fc24de1dd4bde44c56e64712b2eb6710130e15",),
}

# Opening and closing phrases, in canonical spelling, of licenses that are often embedded in other text.
BOUNDARY_PHRASES = (
    ("permission is hereby granted", "dealings in the software"),
    ("permission to use copy modify", "performance of this software"),
    ("redistribution and use in source", "possibility of such damage"),
    ("licensed under the apache license", "limitations under the license"),
    (
        "apache license version 20 january 2004",
        "any such warranty or additional liability",
    ),
    ("gnu general public license version", "end of terms and conditions"),
    ("gnu lesser general public license version", "end of terms and conditions"),
    (
        "mozilla public license version 20 definitions",
        "as defined by the mozilla public license v 20",
    ),
)

# (abbreviation, name, versions) for each GNU license.
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)

# (abbreviation, name, category) for each Creative Commons license.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", NO_DERIVATIVES),
    ("BY-NC", "Attribution-NonCommercial", NON_COMMERCIAL),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", NON_COMMERCIAL),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", NON_COMMERCIAL),
)

# A notice has the form "<subject> <verb> under <license name>".
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Content is",
)
_NOTICE_VERBS = ("licensed", "released", "distributed", "available")
_NOTICE_CONNECTORS = ("under", "under a", "under the", "under the terms of the")
NOTICE_PREFIXES = (
    *map(" ".join, product(_NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_CONNECTORS)),
    "License:",
    "SPDX-License-Identifier:",
)


def licenses() -> Iterator[tuple[str, str, list[str], list[str]]]:
    """Yield the SPDX identifier, category, aliases and text variants of each known license."""
    yield "MIT", PERMISSIVE, [
        "MIT License",
        "The MIT License",
        "The MIT License (MIT)",
    ], [_MIT_TEXT]
    yield "ISC", PERMISSIVE, ["ISC License"], [
        _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER
    ]
    yield "0BSD", PERMISSIVE, ["BSD Zero Clause License"], [
        _ISC_GRANT + _ISC_DISCLAIMER
    ]
    yield "BSD-2-Clause", PERMISSIVE, ["BSD 2-Clause License"], [
        _BSD_GRANT + _BSD_DISCLAIMER
    ]
    bsd3_texts = [
        _BSD_GRANT + _BSD_THIRD_CLAUSE.format(subject) + _BSD_DISCLAIMER
        for subject in _BSD_THIRD_CLAUSE_SUBJECTS
    ]
    yield "BSD-3-Clause", PERMISSIVE, ["BSD 3-Clause License"], bsd3_texts
    apache_aliases = [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ]
    yield "Apache-2.0", PERMISSIVE, apache_aliases, [_APACHE_HEADER]
    yield "MPL-2.0", COPYLEFT, [
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
    ], [_MPL_HEADER]
    yield "CC0-1.0", PUBLIC_DOMAIN, ["CC0", "CC0 1.0 Universal"], []
    yield "Unlicense", PUBLIC_DOMAIN, [], [
        "This is free and unencumbered software released into the public domain."
    ]
    yield RIGHTS_RESERVED, PROPRIETARY, [], ["All rights reserved."]
    for code, name, versions in _GNU_LICENSES:
        for version in versions:
            short_version = version.removesuffix(".0")
            alias_parts = product(
                (name, code, f"GNU {code}"), ("version ", "v"), (short_version, version)
            )
            aliases = [
                f"{title} {prefix}{number}" for title, prefix, number in alias_parts
            ]
            yield f"{code}-{version}", COPYLEFT, aliases, [
                _GPL_HEADER.format(name=name, version=short_version)
            ]
    for (code, name, category), version in product(
        _CREATIVE_COMMONS_LICENSES, ("2.0", "3.0", "4.0")
    ):
        title_parts = product(
            (f"CC {code}", f"Creative Commons {name}"),
            ("", "License", "International License"),
        )
        yield f"CC-{code}-{version}", category, [
            f"{title} {version} {suffix}" for title, suffix in title_parts
        ], []
