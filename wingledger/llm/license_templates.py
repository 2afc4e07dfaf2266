"""License templates: full texts of short public licenses, standard file headers, and license notices."""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for a license. ``license`` is the SPDX identifier, if one exists."""

    license: str
    text: str


# Names used for each license in notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "MPL-2.0": [
        "the Mozilla Public License, Version 2.0",
        "the Mozilla Public License 2.0",
    ],
    "EPL-2.0": [
        "the Eclipse Public License, Version 2.0",
        "the Eclipse Public License 2.0",
    ],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0"],
}
_GNU_LICENSES = {
    "GPL-2.0": ("General Public", "2"),
    "GPL-3.0": ("General Public", "3"),
    "LGPL-2.1": ("Lesser General Public", "2.1"),
    "LGPL-3.0": ("Lesser General Public", "3"),
    "AGPL-3.0": ("Affero General Public", "3"),
    "GFDL-1.3": ("Free Documentation", "1.3"),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "3.0", "4.0")
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# Standard license texts and file headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

_GNU_WARRANTY = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} License for more
details."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."


def get_builtin_templates() -> list[Template]:
    """Return the built-in templates. Use ``read_templates`` to load the full texts of longer licenses."""
    templates = [
        Template("MIT", _MIT),
        Template("ISC", _ISC),
        Template("BSD-2-Clause", f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}"),
        Template(
            "BSD-3-Clause",
            f"{_BSD_CONDITIONS}\n\n{_BSD_THIRD_CLAUSE}\n\n{_BSD_DISCLAIMER}",
        ),
        Template("Apache-2.0", _APACHE_HEADER),
        Template("MPL-2.0", _MOZILLA_HEADER),
        Template("Unlicense", _UNLICENSE),
        Template("All-Rights-Reserved", "All rights reserved."),
    ]
    for license_id, (name, version) in _GNU_LICENSES.items():
        headers = (
            (_GNU_HEADER, f"{_GNU_HEADER}\n\n{_GNU_WARRANTY}")
            if "GPL" in license_id
            else ()
        )
        templates += [
            Template(license_id, header.format(name=name, version=version))
            for header in headers
        ]
    for license_id, names in _iter_license_names():
        templates.append(Template(license_id, f"SPDX-License-Identifier: {license_id}"))
        templates += [
            Template(license_id, f"{prefix} {name}.")
            for name in names
            for prefix in _NOTICE_PREFIXES
        ]
    return templates


def read_templates(directory: str) -> list[Template]:
    """Load one template from each ``<license>.txt`` file in a local directory."""
    return [
        Template(path.stem, path.read_text(encoding="utf-8"))
        for path in sorted(Path(directory).glob("*.txt"))
    ]


def _iter_license_names() -> Iterator[tuple[str, list[str]]]:
    yield from _LICENSE_NAMES.items()
    for license_id, (name, version) in _GNU_LICENSES.items():
        yield license_id, [f"the GNU {name} License, version {version}"]
    for variant in _CC_VARIANTS:
        terms = "-".join(_CC_TERMS[code] for code in variant.split("-"))
        for version in _CC_VERSIONS:
            yield f"CC-{variant}-{version}", [
                f"CC {variant} {version}",
                f"a Creative Commons {terms} {version}",
            ]
