"""Reference texts of licences and standard licence notices, by SPDX identifier."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from importlib import resources

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_GNU_NOTICE = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
"""

_MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_LICENCES = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]
_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_COMMONS_LICENCES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def standard_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(licence, text)`` pairs for all built-in licence texts and notices."""
    full_texts = {
        "MIT": _MIT,
        "ISC": _ISC.format(condition=_ISC_CONDITION),
        "0BSD": _ISC.format(condition=""),
        "BSD-2-Clause": _BSD.format(third_clause=""),
        "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    }
    for licence, text in full_texts.items():
        for title in ("", f"{licence} License", f"The {licence} License ({licence})"):
            yield licence, f"{title}\n{text}"
    yield "Apache-2.0", _APACHE_NOTICE
    yield "MPL-2.0", _MOZILLA_NOTICE
    for (licence, name, version), work_type in itertools.product(
        _GNU_LICENCES, ("program", "library")
    ):
        yield f"{licence}-or-later", _GNU_NOTICE.format(
            work=work_type, name=name, version=version
        )
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    for (licence, name), subject, verb, article in itertools.product(
        _licence_aliases(),
        ("", "This work is"),
        ("licensed", "released", "distributed"),
        ("", "the"),
    ):
        yield licence, f"{subject} {verb} under {article} {name}."
    for licence in dict(_licence_aliases()):
        yield licence, f"SPDX-License-Identifier: {licence}"
    yield from _load_full_texts()


def _load_full_texts() -> Iterator[tuple[str, str]]:
    """Yield each text in ``licence_files``, with and without its often-omitted usage appendix.

    GNU texts map to ``-only`` identifiers, since later versions require an explicit notice.
    """
    folder = resources.files("tallyhouse.llm") / "licence_files"
    for file in sorted(folder.iterdir(), key=lambda file: file.name):
        licence = file.name.removesuffix(".txt")
        text = file.read_text(encoding="utf-8")
        yield licence, text
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        if end_marker:
            yield licence, terms + end_marker
            yield licence, terms


def _licence_aliases() -> Iterator[tuple[str, str]]:
    """Yield ``(licence, alias)`` pairs for the licence names used in one-line notices."""
    for licence in (
        "MIT",
        "ISC",
        "0BSD",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Apache-2.0",
        "MPL-2.0",
    ):
        yield licence, f"{licence} License"
    yield "Apache-2.0", "Apache License, Version 2.0"
    yield "MPL-2.0", "Mozilla Public License, Version 2.0"
    yield "CC0-1.0", "CC0 1.0"
    for licence, name, version in _GNU_LICENCES:
        yield f"{licence}-only", f"{name}, version {version}"
        yield f"{licence}-or-later", f"{name}, version {version} or later"
    for code in _COMMONS_LICENCES:
        terms = "-".join(_COMMONS_TERMS[term] for term in code.split("-"))
        yield f"CC-{code}-3.0", f"CC {code} 3.0"
        yield f"CC-{code}-4.0", f"CC {code} 4.0"
        yield f"CC-{code}-4.0", f"Creative Commons {terms} 4.0 International License"
