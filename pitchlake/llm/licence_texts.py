"""Known licence texts by SPDX identifier: whole licences, paragraphs that only one of them has, and one-line notices that name a licence.

Long licences are in the folder ``full_texts``, one file each.
"""

from __future__ import annotations

import re
from importlib.resources import files

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

PERMISSION_TO_USE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
SOFTWARE_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""

NO_ENDORSEMENT = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."

TEXTS = [
    ("MIT", MIT_GRANT),
    ("MIT", "MIT License\n" + MIT_GRANT),
    ("MIT", "The MIT License (MIT)\n" + MIT_GRANT),
    ("ISC", PERMISSION_TO_USE + ", provided that the above copyright notice and this permission notice appear in all copies.\n" + SOFTWARE_AS_IS),
    ("0BSD", PERMISSION_TO_USE + ".\n" + SOFTWARE_AS_IS),
    ("Apache-2.0", APACHE_NOTICE),
    ("Zlib", ZLIB),
]

FULL_TEXTS = ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0")
# Paragraphs by which a licence is known inside a longer text.
PARAGRAPHS = [
    ("MIT", MIT_GRANT.split("\n")[0]),
    ("ISC", PERMISSION_TO_USE + ", provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", PERMISSION_TO_USE + "."),
    ("Zlib", ZLIB.split("\n")[1]),
    ("Apache-2.0", APACHE_NOTICE.split("\n")[0]),
    ("BSD-3-Clause", NO_ENDORSEMENT),
    ("BSD-3-Clause", "3. " + NO_ENDORSEMENT),
]
# How such paragraphs begin in the long licences.
BEGINNINGS = {
    "Apache-2.0": "2. Grant of Copyright License.",
    "GPL-2.0": "This program is free software",
    "GPL-3.0": "This program is free software",
    "LGPL-3.0": "This version of the GNU Lesser General Public License",
    "MPL-2.0": "This Source Code Form is subject to the terms",
    "CC0-1.0": "2. Waiver.",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International Public",
}

# Names that notices use for a licence.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "BSD-3-Clause"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0", "GPLv3"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL-3.0", "LGPLv3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL-3.0", "AGPLv3"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
}
SUBJECTS = ("", "This work is ", "This file is ", "This software is ", "This project is ", "This document is ", "This text is ")
VERBS = ("licensed under", "released under", "distributed under", "available under", "published under")


def _read(name: str) -> str:
    return (files(__package__) / "full_texts" / f"{name}.txt").read_text(encoding="utf-8")


def _unwrapped(text: str) -> str:
    """``text`` with every paragraph on one line, but for those that open with whose copyright it is."""
    return "\n\n".join(p if re.match(r"\s*copyright \(c\)", p, re.I) else " ".join(p.split()) for p in re.split(r"\n[ \t]*\n", text))


def _bsd() -> list[tuple[str, str]]:
    """Both BSD licences, with and without title and numbers."""
    two = _read("BSD-2-Clause")
    head, warranty = two.split("THIS SOFTWARE IS PROVIDED")
    three = f"{head}3. {NO_ENDORSEMENT}\n\nTHIS SOFTWARE IS PROVIDED{warranty}"
    texts = [(spdx, title + text) for spdx, text, titles in (("BSD-2-Clause", two, ("", "BSD 2-Clause License\n\n")), ("BSD-3-Clause", three, ("", "BSD 3-Clause License\n\n")))
             for title in titles]
    return texts + [(spdx, re.sub(r"(?m)^[123]\. ", "", text)) for spdx, text in texts]


def _long() -> list[tuple[str, str]]:
    """Long licences, as wrapped and with a line for each paragraph, with and without what follows their terms."""
    found = []
    for spdx in FULL_TEXTS:
        text = _read(spdx)
        terms = re.match(r"(?s).*END OF TERMS AND CONDITIONS", text)
        for form in (text, *([terms[0]] if terms else [])):
            found += [(spdx, form), (spdx, _unwrapped(form))]
        found += [(spdx, p) for p in _unwrapped(text).split("\n\n") if p.startswith(BEGINNINGS[spdx])]
    return found


def known_licences() -> list[tuple[str, str]]:
    """(identifier, text) of all known texts and notices."""
    notices = [(spdx, f"{subject}{verb} {article}{name}") for spdx, names in NAMES.items() for name in names
               for subject in SUBJECTS for verb in VERBS for article in ("", "the ", "a ")]
    tags = [(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in NAMES]
    return TEXTS + PARAGRAPHS + _bsd() + _long() + notices + tags
