"""Built-in licence templates: one-line notices, standard headers and full texts of short licences."""

from collections.abc import Iterator
from itertools import product
from pathlib import Path
from typing import NamedTuple


class Template(NamedTuple):
    licence: str  # SPDX identifier
    text: str


def _creative_commons_names() -> Iterator[tuple[str, list[str]]]:
    """Yield the SPDX identifier and names of each Creative Commons licence.

    Every combination of conditions is listed, because a missing one would be misclassified as the
    most similar variant.
    """
    editions = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}
    codes = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    for code, version in product(codes, editions):
        conditions = {
            "BY": "Attribution",
            "NC": "NonCommercial",
            "ND": "NoDerivatives" if version == "4.0" else "NoDerivs",
            "SA": "ShareAlike",
        }
        title = "-".join(conditions[part] for part in code.split("-"))
        full_name = f"a Creative Commons {title} {version} {editions[version]} License"
        yield f"CC-{code}-{version}", [f"CC {code} {version}", full_name]


# Prefixes and licence names that are combined into one-line notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)
_LICENCE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    **dict(_creative_commons_names()),
    "CC0-1.0": ["CC0 1.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "Zlib": ["the zlib License"],
}

# Standard grant or file header wording, as prescribed by each licence.
_LICENCE_NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        http://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU {} Public License as published by the Free Software Foundation, either version
    {} of the License, or (at your option) any later version."""
_GNU_LICENCES = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}

# Paragraphs of the short licences, which are usually quoted in full.
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met:

    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.

    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its
    contributors may be used to endorse or promote products derived from this software without
    specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
    ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
    MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
    COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND
    ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
    OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
    REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
    EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
    ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
    CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE."""
_MIT_CONDITIONS = """The above copyright notice and this permission notice shall be included in all
    copies or substantial portions of the Software.

    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
    will the authors be held liable for any damages arising from the use of this software.

    Permission is granted to anyone to use this software for any purpose, including commercial
    applications, and to alter it and redistribute it freely, subject to the following restrictions:

    1. The origin of this software must not be misrepresented; you must not claim that you wrote the
    original software. If you use this software in a product, an acknowledgment in the product
    documentation would be appreciated but is not required.

    2. Altered source versions must be plainly marked as such, and must not be misrepresented as
    being the original software.

    3. This notice may not be removed or altered from any source distribution."""
# 0BSD is omitted because ISC's disclaimer alone would match it; it is classified as the stricter ISC.
_FULL_TEXTS = {
    "BSD-2-Clause": (_BSD_GRANT, _BSD_DISCLAIMER),
    "BSD-3-Clause": (_BSD_GRANT, _BSD_NO_ENDORSEMENT, _BSD_DISCLAIMER),
    "ISC": (_LICENCE_NOTICES["ISC"], _ISC_DISCLAIMER),
    "MIT": (_LICENCE_NOTICES["MIT"], _MIT_CONDITIONS),
    "Zlib": (_ZLIB,),
}

BUILT_IN_TEMPLATES = (
    *(
        Template(licence, f"{prefix} {name}")
        for licence, names in _LICENCE_NAMES.items()
        for prefix, name in product(_NOTICE_PREFIXES, names)
    ),
    *(
        Template(licence, f"SPDX-License-Identifier: {licence}")
        for licence in _LICENCE_NAMES
    ),
    *(
        Template(licence, f"SPDX-License-Identifier: {licence}-{suffix}")
        for licence, suffix in product(_GNU_LICENCES, ("only", "or-later"))
    ),
    *(Template(licence, text) for licence, text in _LICENCE_NOTICES.items()),
    *(
        Template(licence, "\n\n".join(paragraphs))
        for licence, paragraphs in _FULL_TEXTS.items()
    ),
    *(
        Template(licence, _GNU_HEADER.format(*args))
        for licence, args in _GNU_LICENCES.items()
    ),
)


def read_templates(directory: str) -> list[Template]:
    """Read additional templates, such as full licence texts, from local ``<licence>.txt`` files."""
    files = sorted(Path(directory).glob("*.txt"))
    return [Template(file.stem, file.read_text(encoding="utf-8")) for file in files]
