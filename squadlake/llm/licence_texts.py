"""Texts of common licences and of the notices that refer to them, by SPDX identifier.

Long licences are files of the package. Notices are made of the usual names of
each licence; matching brings the phrasings around a name to one form.
Placeholders for years and holders stand only on copyright lines, which
matching ignores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

MIT = """
Copyright (c) <year> <holder>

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

ISC = """
Copyright (c) <year> <holder>

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

BSD_2_CLAUSE = """
Copyright (c) <year> <holder>

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

BSD_3_CLAUSE = BSD_2_CLAUSE.replace("\nTHIS SOFTWARE IS", NO_ENDORSEMENT + "\nTHIS SOFTWARE IS", 1)

ZLIB = """
Copyright (c) <year> <holder>

This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution.
"""

APACHE_HEADER = """
Copyright <year> <holder>

Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

#: Where the terms of a licence end and advice on how to apply them begins.
TERMS_END = re.compile(r"(?m)^.*END OF TERMS AND CONDITIONS.*$")

#: Usual names of licences, without a closing "License".
NAMES = {
    "MIT": ["MIT", "Expat", "MIT (Expat)", "MIT License (MIT)"],
    "ISC": ["ISC"],
    "Zlib": ["zlib", "zlib/libpng"],
    "Unlicense": ["Unlicense"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "BSD 2-Clause \"Simplified\"", "FreeBSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD", "BSD 3-Clause \"New\" or \"Revised\""],
    "CC0-1.0": [
        "CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons CC0", "Creative Commons CC0 1.0", "Creative Commons Zero",
        "Creative Commons CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal",
        "https://creativecommons.org/publicdomain/zero/1.0/",
    ],
}
#: Licences whose names carry a version: identifier, versions, full names and short names.
VERSIONED = [
    ("Apache-{}", ["1.1", "2.0"], ["Apache", "Apache Software"], ["Apache", "ASL"]),
    ("MPL-{}", ["1.0", "1.1", "2.0"], ["Mozilla Public"], ["MPL"]),
    ("EPL-{}", ["1.0", "2.0"], ["Eclipse Public"], ["EPL"]),
    ("BSL-{}", ["1.0"], ["Boost Software"], ["BSL", "Boost"]),
    ("OFL-{}", ["1.0", "1.1"], ["SIL Open Font", "Open Font"], ["OFL", "SIL OFL"]),
    ("Artistic-{}", ["1.0", "2.0"], ["Artistic"], ["Artistic"]),
    ("GPL-{}-only", ["1.0", "2.0", "3.0"], ["GNU General Public", "General Public"], ["GNU GPL", "GPL"]),
    ("LGPL-{}-only", ["2.0", "2.1", "3.0"], ["GNU Lesser General Public", "GNU Library General Public"], ["GNU LGPL", "LGPL"]),
    ("AGPL-{}-only", ["1.0", "3.0"], ["GNU Affero General Public", "Affero General Public"], ["GNU AGPL", "AGPL"]),
    ("GFDL-{}-only", ["1.1", "1.2", "1.3"], ["GNU Free Documentation"], ["GNU FDL", "GFDL"]),
]
LATER = ["or later", "or any later version", "or (at your option) any later version", "or later version"]
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _versioned_names() -> Iterator[tuple[str, str]]:
    for spdx, versions, full, short in VERSIONED:
        for version in versions:
            numbers = {version, version.removesuffix(".0")}
            names = [f"{n} License{sep}{v}" for n in full for v in numbers for sep in (" ", ", version ", " v", " v. ")]
            names += [f"{n}{sep}{v}" for n in short for v in numbers for sep in (" ", "v", " v", " version ")]
            names += [f"version {v} of the {n}" for v in numbers for n in [*short, *(f"{f} License" for f in full)]]
            for name in names:
                yield spdx.format(version), name
                if spdx.endswith("-only"):
                    yield spdx.format(version), f"{name} only"
                    yield from ((spdx.format(version).replace("-only", "-or-later"), f"{name} {later}") for later in LATER)


def _creative_commons_names() -> Iterator[tuple[str, str]]:
    for code, full in CREATIVE_COMMONS.items():
        spaced = full.replace("ShareAlike", "Share Alike").replace("NonCommercial", "Non-Commercial").replace("NoDerivatives", "No Derivatives")
        for version in ["1.0", "2.0", "2.5", "3.0", "4.0"]:
            spdx, short = f"CC-{code}-{version}", f"CC {code} {version}"
            url = f"https://creativecommons.org/licenses/{code.lower()}/{version}/"
            scope = {"3.0": "Unported", "4.0": "International"}.get(version, "Generic")
            names = [short, f"Creative Commons {code} {version}"]
            for spelling in dict.fromkeys([full, spaced, full.replace("NoDerivatives", "NoDerivs")]):
                for name in (f"Creative Commons {spelling} {version}", f"{spelling} {version}"):
                    names += [name, f"{name} {scope}"]
            whole = [*names, *(f"{n} License" for n in names)]
            yield from ((spdx, name) for name in [url, *whole, *(f"{n} {url}" for n in whole), *(f"{n} ({short})" for n in whole[2:])])


def notices() -> Iterator[tuple[str, str]]:
    """Identifier and notice for every usual name of a licence."""
    plain = ((spdx, name) for spdx, names in NAMES.items() for name in [spdx, *names])
    for spdx, name in [*plain, *_versioned_names(), *_creative_commons_names()]:
        yield spdx, f"Licensed under {name}"
        yield spdx, f"Licensed under {name} License"


def long_licences() -> Iterator[tuple[str, str]]:
    """Identifier and text of the licences kept as files, with and without what follows the terms."""
    for file in (files("squadlake.llm") / "data" / "licences").iterdir():
        spdx, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        yield spdx, text
        if end := TERMS_END.search(text):
            yield spdx, text[: end.end()]
            yield spdx, text[: end.start()]


LICENCES = [
    ("MIT", MIT),
    ("MIT", "The MIT License (MIT)\n" + MIT),
    ("MIT", "MIT License\n" + MIT),
    ("ISC", ISC),
    ("ISC", "ISC License\n" + ISC),
    ("BSD-2-Clause", BSD_2_CLAUSE),
    ("BSD-2-Clause", "BSD 2-Clause License\n" + BSD_2_CLAUSE),
    ("BSD-3-Clause", BSD_3_CLAUSE),
    ("BSD-3-Clause", "BSD 3-Clause License\n" + BSD_3_CLAUSE),
    ("Zlib", ZLIB),
    ("Apache-2.0", APACHE_HEADER),
    *long_licences(),
    *dict.fromkeys(notices()),
]
