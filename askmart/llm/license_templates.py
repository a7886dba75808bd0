"""Text templates for detecting common licences, labelled with their SPDX identifiers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

# Licence categories, ordered from least to most restrictive.
TERMS = ("public_domain", "permissive", "copyleft", "restricted", "reserved")
RESERVED = "LicenseRef-All-Rights-Reserved"


class LicenseTemplate(NamedTuple):
    """A reference text for a licence. ``terms`` is its category, one of ``TERMS``."""

    license: str
    terms: str
    text: str


# SPDX identifier -> (category, *names used in notices).
_LICENSES = {
    "CC0-1.0": ("public_domain", "CC0 1.0", "CC0 1.0 Universal"),
    "Unlicense": ("public_domain", "the Unlicense"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "ISC": ("permissive", "the ISC License"),
    "MIT": ("permissive", "the MIT License"),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, version 2.0"),
}
# GNU licences: SPDX identifier -> (title, version).
_GNU = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}
# Creative Commons licences: code -> (category, title).
_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}
# Phrases that precede the licence name in a one-sentence notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Distributed under the terms of",
    "This work is licensed under",
    "This project is licensed under",
)

# Published licence texts and file headers, split into paragraphs.
_MIT = (
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:""",
    """The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software.""",
    """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
)
_ISC = (
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.""",
)
_BSD = (
    """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met:""",
    """Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.""",
)
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""
_APACHE = (
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at""",
    "http://www.apache.org/licenses/LICENSE-2.0",
    """Unless required by applicable law or agreed to in writing, software distributed under the
    License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
    express or implied. See the License for the specific language governing permissions and
    limitations under the License.""",
)
_MOZILLA = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    """If a copy of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/.""",
)
_UNLICENSE = (
    "This is free and unencumbered software released into the public domain.",
)
_GNU_HEADER = (
    """This program is free software: you can redistribute it and/or modify it under the terms of
    the {title} as published by the Free Software Foundation, either version {version} of the
    License, or (at your option) any later version.""",
    """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
    without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See
    the {title} for more details.""",
)


def standard_templates() -> list[LicenseTemplate]:
    """Return the built-in templates: notices, SPDX tags, licence texts and "All rights reserved"."""
    terms_by_license = {}
    templates = [LicenseTemplate(RESERVED, "reserved", "All rights reserved.")]
    for spdx_id, terms, *names in _iter_named_licenses():
        terms_by_license[spdx_id] = terms
        notices = [f"{prefix} {name}" for name in names for prefix in _NOTICE_PREFIXES]
        for text in [*notices, f"SPDX-License-Identifier: {spdx_id}"]:
            templates.append(LicenseTemplate(spdx_id, terms, text))
    for spdx_id, paragraphs in _iter_license_texts():
        # Also add the first paragraph on its own, to match texts where other content follows it.
        for text in dict.fromkeys([paragraphs[0], " ".join(paragraphs)]):
            templates.append(LicenseTemplate(spdx_id, terms_by_license[spdx_id], text))
    return templates


def _iter_named_licenses() -> Iterator[tuple[str, ...]]:
    for spdx_id, details in _LICENSES.items():
        yield spdx_id, *details
    for spdx_id, (title, version) in _GNU.items():
        yield spdx_id, "copyleft", f"the {title}, version {version}", f"the {spdx_id} License"
    for code, (terms, title) in _CREATIVE_COMMONS.items():
        full_name = f"a Creative Commons {title} 4.0 International License"
        yield f"CC-{code}-4.0", terms, f"CC {code} 4.0", full_name


def _iter_license_texts() -> Iterator[tuple[str, tuple[str, ...]]]:
    yield "Apache-2.0", _APACHE
    yield "BSD-2-Clause", _BSD
    yield "BSD-3-Clause", (_BSD_THIRD_CLAUSE,)
    yield "BSD-3-Clause", (" ".join([*_BSD, _BSD_THIRD_CLAUSE]),)
    yield "ISC", _ISC
    yield "MIT", _MIT
    yield "MPL-2.0", _MOZILLA
    yield "Unlicense", _UNLICENSE
    for spdx_id, (title, version) in _GNU.items():
        yield spdx_id, tuple(
            text.format(title=title, version=version) for text in _GNU_HEADER
        )
