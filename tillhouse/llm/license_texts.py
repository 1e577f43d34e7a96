"""Reference texts for common licenses and their notices."""

import re
from collections.abc import Iterator
from itertools import product

PERMISSIVE, COPYLEFT, RESTRICTED, PROPRIETARY = TERMS = (
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)
RIGHTS_RESERVED = "All-Rights-Reserved"

MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_TEMPLATE = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. {third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_2_CLAUSE = _BSD_TEMPLATE.format(third_clause="")
BSD_3_CLAUSE = _BSD_TEMPLATE.format(
    third_clause="""
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
)

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

_GNU_GRANT_TEMPLATE = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the {title} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)
_CREATIVE_COMMONS = {
    "BY": ("Attribution", PERMISSIVE),
    "BY-SA": ("Attribution-ShareAlike", COPYLEFT),
    "BY-ND": ("Attribution-NoDerivatives", RESTRICTED),
    "BY-NC": ("Attribution-NonCommercial", RESTRICTED),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", RESTRICTED),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", RESTRICTED),
}
# Fragments used to generate notices such as "This work is licensed under the ...".
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed", "released", "distributed")
_ARTICLES = ("", "a", "the", "the terms of the")
# Used to generate bulleted variants of clauses, which are as common as numbered ones.
_CLAUSE_NUMBER_PATTERN = re.compile(r"^\d\. ", re.MULTILINE)


def iter_known_texts() -> Iterator[tuple[str, str, str]]:
    """Yield the SPDX id, terms category and text of every known license and notice."""
    yield RIGHTS_RESERVED, PROPRIETARY, "All rights reserved."
    for spdx_id, terms, names, texts in _iter_licenses():
        notices = [
            f"SPDX-License-Identifier: {spdx_id}{suffix}"
            for suffix in ("", "-only", "-or-later")
        ]
        notices += [f"License: {name}" for name in (spdx_id, *names)]
        notices += map(
            " ".join,
            product(_SUBJECTS, _VERBS, ["under"], _ARTICLES, (spdx_id, *names)),
        )
        for text in dict.fromkeys(
            [*texts, *(_CLAUSE_NUMBER_PATTERN.sub("* ", text) for text in texts)]
        ):
            titles = ("", "All rights reserved.", *names, f"The {names[0]} ({spdx_id})")
            notices += [f"{title}\n{text}" for title in titles]
            notices += [
                f"{names[0]}\nAll rights reserved.\n{text}",
                text.split("\n\n")[0],
            ]
        yield from ((spdx_id, terms, notice) for notice in notices)


def _iter_licenses() -> Iterator[tuple[str, str, list[str], list[str]]]:
    def build_versioned_names(title: str, *versions: str) -> list[str]:
        return [
            f"{title} {prefix} {number}"
            for prefix in ("", "v", "version")
            for number in versions
        ]

    yield "MIT", PERMISSIVE, ["MIT License"], [MIT]
    yield "ISC", PERMISSIVE, ["ISC License"], [ISC]
    yield "BSD-2-Clause", PERMISSIVE, ["BSD 2-Clause License"], [BSD_2_CLAUSE]
    yield "BSD-3-Clause", PERMISSIVE, ["BSD 3-Clause License"], [BSD_3_CLAUSE]
    yield "Apache-2.0", PERMISSIVE, build_versioned_names("Apache License", "2.0"), [
        APACHE_HEADER
    ]
    yield "MPL-2.0", COPYLEFT, build_versioned_names("Mozilla Public License", "2.0"), [
        MPL_HEADER
    ]
    yield "CC0-1.0", PERMISSIVE, ["CC0", "CC0 1.0 Universal"], []
    for short_name, title, versions in _GNU_LICENSES:
        for version in versions:
            spdx_version = f"{float(version):.1f}"
            grants = [
                _GNU_GRANT_TEMPLATE.format(work=work, title=title, version=version)
                for work in ("program", "library")
            ]
            names = [
                *build_versioned_names(title, version, spdx_version),
                f"{short_name}v{version}",
            ]
            yield f"{short_name}-{spdx_version}", COPYLEFT, names, grants
    for (code, (title, terms)), version in product(
        _CREATIVE_COMMONS.items(), ("3.0", "4.0")
    ):
        suffixes = ("License", "International License", "Unported License")
        names = [f"Creative Commons {title} {version} {suffix}" for suffix in suffixes]
        yield f"CC-{code}-{version}", terms, names, []
