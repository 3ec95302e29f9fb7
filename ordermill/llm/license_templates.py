"""Templates for common licence texts and licence notices, labelled with their SPDX identifiers."""

import string
from dataclasses import dataclass
from importlib.resources import files


@dataclass(frozen=True)
class LicenseTemplate:
    """One text variant of a licence. A match must include every word in ``key_words``.

    Keywords distinguish notices that differ in little more than a name or a version.
    """

    license: str
    text: str
    key_words: str = ""


# SPDX identifier, licence name as cited in short notices, and required keywords.
_LICENSE_NAMES = (
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("Zlib", "the zlib License", "zlib"),
    ("Unlicense", "the Unlicense", "Unlicense"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0", "Mozilla 2"),
    ("EPL-2.0", "the Eclipse Public License 2.0", "Eclipse 2"),
    ("BSL-1.0", "the Boost Software License, Version 1.0", "Boost"),
    ("GPL-2.0", "the GNU General Public License, version 2", "General Public 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "General Public 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "Lesser 2 1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero"),
    (
        "GFDL-1.3",
        "the GNU Free Documentation License, Version 1.3",
        "Documentation 1 3",
    ),
    ("CC0-1.0", "CC0 1.0", "CC0"),
)
_NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under the terms of",
    "this work is licensed under",
)

# The Creative Commons licences, by abbreviation and full name.
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_NAMES = tuple(
    (f"CC-{short_name}-{version}", citation, f"{key_words} {version}")
    for short_name, full_name in _CREATIVE_COMMONS
    for version in ("3.0", "4.0")
    for citation, key_words in (
        (f"CC {short_name} {version}", f"CC {short_name}"),
        (f"a Creative Commons {full_name} {version}", full_name),
    )
)

# Titles of long licences and their required keywords. A title on its own also counts as a notice.
_LICENSE_TITLES = (
    ("Apache-2.0", "Apache License Version 2.0, January 2004", "Apache 2004"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991", "2 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "3 June 2007"),
    (
        "LGPL-2.0",
        "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
        "Library 1991",
    ),
    (
        "LGPL-2.1",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
        "Lesser 1999",
    ),
    (
        "LGPL-3.0",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "Lesser 2007",
    ),
    (
        "AGPL-3.0",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        "Affero 2007",
    ),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal", "CC0"),
)

# Licences in license_texts/: SPDX identifier, opening heading of the terms section, and required keywords.
# GPL-3.0 shares nearly all its terms with AGPL-3.0; its keyword is from section 13, where they differ.
_LONG_LICENSES = (
    ("Apache-2.0", "TERMS AND CONDITIONS", ""),
    ("GPL-2.0", "TERMS AND CONDITIONS", ""),
    ("GPL-3.0", "TERMS AND CONDITIONS", "concerning"),
    ("LGPL-2.0", "TERMS AND CONDITIONS", ""),
    ("LGPL-2.1", "TERMS AND CONDITIONS", ""),
    ("LGPL-3.0", "0. Additional Definitions", ""),
    ("CC0-1.0", "1. Copyright and Related Rights", ""),
)
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution. {third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software. Permission is granted to anyone to use
this software for any purpose, including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions: 1. The origin of this software must not be misrepresented;
you must not claim that you wrote the original software. If you use this software in a product, an
acknowledgment in the product documentation would be appreciated but is not required. 2. Altered source
versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution.
"""

_UNLICENSE_GRANT = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}
Public License as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version. This program is distributed in the hope that it will be useful, but
WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
PURPOSE. See the GNU {kind} Public License for more details.
"""
_GNU_VARIANTS = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)


def _build_long_templates(
    spdx_id: str, heading: str, key_words: str
) -> list[LicenseTemplate]:
    """Build full-text and terms-only templates, since the terms are often copied without preamble or appendix."""
    full_text = (files(__package__) / "license_texts" / f"{spdx_id}.txt").read_text(
        encoding="utf-8"
    )
    terms = full_text[full_text.index(heading) :].partition(_END_OF_TERMS)[0]
    return [
        LicenseTemplate(
            spdx_id, text.strip(string.whitespace + string.punctuation), key_words
        )
        for text in (full_text, terms)
    ]


COMMON_TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD.format(third_clause="")),
    LicenseTemplate(
        "BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE), "endorse"
    ),
    LicenseTemplate("Zlib", _ZLIB),
    LicenseTemplate("Unlicense", _UNLICENSE_GRANT),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER, "Apache"),
    LicenseTemplate("MPL-2.0", _MOZILLA_HEADER, "Mozilla"),
    *(
        LicenseTemplate(
            spdx_id, _GNU_HEADER.format(kind=kind, version=version), f"{kind} {version}"
        )
        for spdx_id, kind, version in _GNU_VARIANTS
    ),
    *(
        LicenseTemplate(spdx_id, f"{prefix} {citation}", f"under {key_words}")
        for spdx_id, citation, key_words in _LICENSE_NAMES + _CREATIVE_COMMONS_NAMES
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        LicenseTemplate(
            spdx_id, f"SPDX-License-Identifier: {spdx_id}", f"SPDX {spdx_id}"
        )
        for spdx_id in dict.fromkeys(
            spdx_id for spdx_id, *_ in _LICENSE_NAMES + _CREATIVE_COMMONS_NAMES
        )
    ),
    *(LicenseTemplate(*title) for title in _LICENSE_TITLES),
    *(
        template
        for entry in _LONG_LICENSES
        for template in _build_long_templates(*entry)
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved", "all rights reserved"
    ),
)
