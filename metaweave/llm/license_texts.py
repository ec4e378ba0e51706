"""Licence texts and notices by SPDX identifier, in any layout; only their words count.

Long licences are files of ``license_files``, named by their identifier.
"""

import re
from importlib.resources import files

PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
)
AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
    "IN THE SOFTWARE."
)
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ISC_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
    "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
    "PERFORMANCE OF THIS SOFTWARE."
)
BSD_TWO = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. "
)
BSD_THIRD = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
BSD_AS_IS = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

#: Titles that stand above a licence or are left out.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "BSD 0-Clause License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License", "BSD License"),
}

APACHE_FROM = (
    '(the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'
)
APACHE_AS_IS = (
    " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed "
    'under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or '
    "implied. See the License for the specific language governing permissions and limitations under the License."
)
ASF = (
    "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file "
    "distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to you "
    "under the Apache License, Version 2.0 "
)
MPL_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
)

#: Name of each GNU licence, its versions, and what its file headers call the work.
GNU = {
    "GPL": ("GNU General Public License", ("2.0", "3.0"), ("program", "file", "software", "library")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0"), ("library", "program", "file", "software")),
    "AGPL": ("GNU Affero General Public License", ("3.0",), ("program", "file", "software", "library")),
}


def _gnu_headers() -> list[tuple[str, str]]:
    """The grants of GNU file headers, and whole headers with the paragraphs on warranty and on where the licence is."""
    found = []
    for short, (name, versions, works) in GNU.items():
        for version in versions:
            number = version.removesuffix(".0")
            for work in works:
                grant = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, "
                warranty = (
                    f" This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
                    f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
                )
                received = f" You should have received a copy of the {name} along with this {work}"
                ends = (
                    "",
                    warranty,
                    f"{warranty}{received}. If not, see <http://www.gnu.org/licenses/>.",
                    f"{warranty}{received}; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
                )
                for end in ends:
                    found += [
                        (f"{short}-{version}-or-later", f"{grant}either version {number} of the License, or (at your option) any later version.{end}"),
                        (f"{short}-{version}-only", f"{grant}version {number} of the License.{end}"),
                        (f"{short}-{version}-only", f"{grant}version {number}.{end}"),
                    ]
    return found


def _full_texts() -> list[tuple[str, str]]:
    """Long licences, each with and without the appendix on how to apply it."""
    found = []
    for file in sorted(files(__package__).joinpath("license_files").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        terms = re.match(r"(?s).*?END OF TERMS AND CONDITIONS", text)
        # The appendix of the Apache License has a line for the holder, which is filled in or not.
        filled = re.sub(r"(?m)^ *Copyright \[yyyy\].*$", "", text)
        found += [(name, x) for x in dict.fromkeys((text, filled, *([terms[0]] if terms else [])))]
    return found


def _with_titles(known: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Also under the usual titles, and with clauses that have no numbers."""
    plain = [(name, x) for name, text in known for x in dict.fromkeys((text, re.sub(r"\b[1-3]\. ", "", text)))]
    return plain + [(name, f"{title} {text}") for name, text in plain for title in TITLES[name]]


#: (SPDX identifier, text). A licence may have several texts.
KNOWN = [
    *_with_titles(
        [
            ("MIT", PERMISSION + AS_IS),
            ("ISC", ISC_GRANT + ", provided that the above copyright notice and this permission notice appear in all copies. " + ISC_AS_IS),
            ("0BSD", ISC_GRANT + ". " + ISC_AS_IS),
            ("BSD-2-Clause", BSD_TWO + BSD_AS_IS),
            ("BSD-3-Clause", BSD_TWO + BSD_THIRD + BSD_AS_IS),
        ]
    ),
    *_full_texts(),
    *_gnu_headers(),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 " + APACHE_FROM),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 " + APACHE_FROM + APACHE_AS_IS),
    ("Apache-2.0", ASF + APACHE_FROM),
    ("Apache-2.0", ASF + APACHE_FROM + APACHE_AS_IS),
    ("MPL-2.0", MPL_HEADER),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
]

#: Spellings that count as equal: each word on the left is read as the one on the right.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "organisation": "organization",
    "per cent": "percent",
    "noncommercial": "non commercial",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "https": "http",
}
