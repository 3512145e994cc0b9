"""Notice templates for common licenses."""

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice template. `required` holds the words of `text` that every match must contain."""

    license: str
    text: str
    required: str = ""


# Standard license texts and file headers, as published by the license stewards.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""
_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""
_GNU_DOCUMENTATION = """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU
{name}, Version {version} or any later version published by the Free Software Foundation"""
_MOZILLA_1_1 = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License");
you may not use this file except in compliance with the License."""
_ARTISTIC = """The intent of this document is to state the conditions under which a Package may be copied, such that the
Copyright Holder maintains some semblance of artistic control over the development of the package"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

# License names used in notices, keyed by SPDX identifier. GNU and Creative Commons names are generated below.
_LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "MPL-1.1": ["Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "CC0-1.0": ["CC0 1.0"],
}

# SPDX identifier -> (license name, date in the full text's heading, notice template).
_GNU_FAMILY = {
    "GPL-1.0": ("General Public License", "February 1989", _GNU),
    "GPL-2.0": ("General Public License", "June 1991", _GNU),
    "GPL-3.0": ("General Public License", "29 June 2007", _GNU),
    "LGPL-2.0": ("Library General Public License", "June 1991", _GNU),
    "LGPL-2.1": ("Lesser General Public License", "February 1999", _GNU),
    "LGPL-3.0": ("Lesser General Public License", "29 June 2007", _GNU),
    "AGPL-3.0": ("Affero General Public License", "19 November 2007", _GNU),
    "GFDL-1.2": ("Free Documentation License", "November 2002", _GNU_DOCUMENTATION),
    "GFDL-1.3": ("Free Documentation License", "3 November 2008", _GNU_DOCUMENTATION),
}
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_VARIANTS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_VERSIONS = ["3.0", "4.0"]


def _build_heading_template(spdx_id: str, text: str) -> LicenseTemplate:
    """Build a template for a license's heading. Every word is required, since a partial match is only a mention."""
    return LicenseTemplate(spdx_id, text, required=text)


def _build_standard_templates() -> Iterator[LicenseTemplate]:
    yield LicenseTemplate("MIT", _MIT, "sublicense sell")
    yield LicenseTemplate("ISC", _ISC, "fee notice")
    yield LicenseTemplate("BSD-2-Clause", f"{_BSD_TERMS} {_BSD_DISCLAIMER}")
    yield LicenseTemplate(
        "BSD-3-Clause", f"{_BSD_TERMS} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}", "endorse"
    )
    yield LicenseTemplate("Apache-2.0", _APACHE, "Apache 2.0")
    yield _build_heading_template(
        "Apache-2.0", "Apache License Version 2.0, January 2004"
    )
    yield LicenseTemplate("MPL-1.1", _MOZILLA_1_1, "Mozilla 1.1")
    yield LicenseTemplate("MPL-2.0", _MOZILLA, "Mozilla 2.0")
    yield LicenseTemplate("Artistic-1.0", _ARTISTIC, "artistic control")
    yield _build_heading_template(
        "CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"
    )
    yield LicenseTemplate("Unlicense", _UNLICENSE, "unencumbered public domain")
    yield LicenseTemplate(
        "All-Rights-Reserved", "All rights reserved.", "all rights reserved"
    )

    aliases_by_id = dict(_LICENSE_NAMES)
    for spdx_id, (name, date, notice) in _GNU_FAMILY.items():
        short_name, version = spdx_id.split("-")
        yield LicenseTemplate(
            spdx_id, notice.format(name=name, version=version), f"{name} {version}"
        )
        yield _build_heading_template(spdx_id, f"GNU {name} Version {version}, {date}")
        aliases_by_id[spdx_id] = [
            f"GNU {name}, version {version}",
            f"{short_name} {version}",
        ]
    for variant in _CC_VARIANTS:
        full_name = "-".join(map(_CC_ELEMENTS.get, variant.split("-")))
        for version in _CC_VERSIONS:
            aliases_by_id[f"CC-{variant}-{version}"] = [
                f"CC {variant} {version}",
                f"Creative Commons {full_name} {version}",
            ]
    for spdx_id, aliases in aliases_by_id.items():
        yield LicenseTemplate(
            spdx_id, f"SPDX-License-Identifier: {spdx_id}", f"SPDX {spdx_id}"
        )
        yield from (
            LicenseTemplate(spdx_id, f"Licensed under the {name}.", f"under {name}")
            for name in aliases
        )


STANDARD_TEMPLATES = tuple(_build_standard_templates())
