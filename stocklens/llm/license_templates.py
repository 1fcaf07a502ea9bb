"""Text templates for detecting common licenses, keyed by SPDX identifier."""

from importlib.resources import files
from importlib.resources.abc import Traversable

PROPRIETARY = "LicenseRef-Proprietary"

# Common names of each license. Every name and identifier is substituted into all NOTICE_TEMPLATES.
LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-NC-ND-4.0": ["Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"],
    "CC-BY-NC-SA-4.0": ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0"],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "Unlicense": [],
}
NOTICE_TEMPLATES = [
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under the {}",
    "Distributed under the terms of the {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
]

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version {} of "
    "the License, or (at your option) any later version."
)

# The distinguishing paragraph of each license or of its standard header.
LICENSE_PARAGRAPHS = {
    "AGPL-3.0": _GNU_HEADER.format("Affero General", "3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:"
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written "
        "permission."
    ),
    "GPL-2.0": _GNU_HEADER.format("General", "2"),
    "GPL-3.0": _GNU_HEADER.format("General", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", "3"),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    PROPRIETARY: "All rights reserved.",
}

# Remaining paragraphs of the short licenses. Long licenses are stored as files in license_texts.
_NO_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING '
    "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
    "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, "
    "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING "
    "FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_MIT_CONDITION = (
    "The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software."
)
_ISC_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS '
    "SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL "
    "THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY "
    "DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
    "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE "
    "OR PERFORMANCE OF THIS SOFTWARE."
)
_BSD_CONDITIONS = (
    f"{LICENSE_PARAGRAPHS['BSD-2-Clause']} Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer. Redistributions in binary form "
    "must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the "
    "following acknowledgement: This product includes software developed by the copyright holder."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS '
    "OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED "
    "AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED "
    "OF THE POSSIBILITY OF SUCH DAMAGE."
)
_BSD_ENDORSEMENT = LICENSE_PARAGRAPHS["BSD-3-Clause"]
SHORT_LICENSES = {
    "BSD-2-Clause": [_BSD_CONDITIONS, _BSD_DISCLAIMER],
    "BSD-3-Clause": [_BSD_CONDITIONS, _BSD_ENDORSEMENT, _BSD_DISCLAIMER],
    "BSD-4-Clause": [
        _BSD_CONDITIONS,
        _BSD_ADVERTISING,
        _BSD_ENDORSEMENT,
        _BSD_DISCLAIMER,
    ],
    "ISC": [LICENSE_PARAGRAPHS["ISC"], _ISC_DISCLAIMER],
    "MIT": [LICENSE_PARAGRAPHS["MIT"], _MIT_CONDITION, _NO_WARRANTY],
}
# The text after this marker is an appendix on how to apply the license, which many copies omit.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def load_license_texts(directory: Traversable) -> list[tuple[str, str]]:
    """Load ``(license, text)`` pairs from ``<license>.txt`` files, with and without the appendix."""
    full_texts = {
        f.name[:-4]: f.read_text("utf-8")
        for f in directory.iterdir()
        if f.name.endswith(".txt")
    }
    without_appendix = {
        name: text.partition(END_OF_TERMS)[0] for name, text in full_texts.items()
    }
    return sorted({*full_texts.items(), *without_appendix.items()})


def load_standard_texts() -> list[tuple[str, str]]:
    """Return ``(license, full text)`` pairs for the built-in licenses."""
    short_texts = [
        (name, "\n\n".join(paragraphs)) for name, paragraphs in SHORT_LICENSES.items()
    ]
    return [*short_texts, *load_license_texts(files("stocklens.llm") / "license_texts")]


def build_standard_templates() -> list[tuple[str, str]]:
    """Build ``(license, template)`` pairs from titles, notices and distinguishing paragraphs."""
    titles = [(spdx, name) for spdx, names in LICENSE_NAMES.items() for name in names]
    aliases = [*titles, *zip(LICENSE_NAMES, LICENSE_NAMES)]
    notices = [
        (spdx, template.format(name))
        for spdx, name in aliases
        for template in NOTICE_TEMPLATES
    ]
    return [*titles, *notices, *LICENSE_PARAGRAPHS.items()]
