"""Built-in license texts and notices for license detection, keyed by SPDX identifier."""

from __future__ import annotations

from itertools import product

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""

_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies."

_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR
THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License.
"""

_GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
General Public License as published by the Free Software Foundation, either version {} of the License,
or (at your option) any later version.
"""

# Full text for short licenses, and the standard notice for long ones.
LICENSE_TEXTS = {
    "0BSD": _ISC_GRANT + "." + _ISC_DISCLAIMER,
    "AGPL-3.0-or-later": _GNU_NOTICE.format("Affero", 3),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "GPL-2.0-or-later": _GNU_NOTICE.format("", 2),
    "GPL-3.0-or-later": _GNU_NOTICE.format("", 3),
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "LGPL-3.0-or-later": _GNU_NOTICE.format("Lesser", 3),
    "MIT": _MIT,
}

# SHA-256 digests of long licenses from Debian's /usr/share/common-licenses, after ``canonicalize_text``. Extra
# entries cover variants without the "how to apply" appendix and, for Apache, with the copyright line filled in.
# GNU license texts map to "-only" identifiers because only a notice can grant later versions.
FULL_TEXT_DIGESTS = (
    ("Apache-2.0", "7fccd86e93aa42ebe058b76253c8deb568ee65d2a6368b250e74fea74e919dcc"),
    ("Apache-2.0", "24ba171ebbbd6eca7b8e3ff38b568cbcf55acee49ca31ff39168122f6ddc98fe"),
    ("Apache-2.0", "f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2"),
    (
        "Artistic-1.0-Perl",
        "b06eda62b7e0c69e6f8a5960610095b69349654af941a79eca834edcd5e64e49",
    ),
    ("CC0-1.0", "888ab175b43ed137ae3c3f8f32a1f0e1677fe31f7a9f09890c39b11b1934ad6c"),
    (
        "GFDL-1.2-only",
        "11b443626816c538e555b7fb60eaba9f2a83a9ecb67ad4a1663e07c118b8e550",
    ),
    (
        "GFDL-1.3-only",
        "cc84a6c6a2b84e8cde0619ed37d987e1a9b39e53ddcaf34f4735e2138dfe6e4a",
    ),
    (
        "GPL-1.0-only",
        "07b6d65f3e28ea018e854dd3a7e34e4cb953377a10617a5f157b3bbe963aeb8f",
    ),
    (
        "GPL-1.0-only",
        "8779beee967ecd6ba7edd9e3c1f997470b1a2e73d9a5873e9f077a85b1e41497",
    ),
    (
        "GPL-2.0-only",
        "b7e010ddf51e1a709760f2fef3a4ac5acfd14a0d622e37af3f3252baff38d220",
    ),
    (
        "GPL-2.0-only",
        "7314c07a2d29e5446bcf514fee47b5f438deff8b1eed122fa2ee257c02b47bb7",
    ),
    (
        "GPL-3.0-only",
        "819b06c3996f37850917e7a4bd9811c4ff2e4e1b9fa0722a8cfb495eab6588cf",
    ),
    (
        "GPL-3.0-only",
        "8c24ccf35998bd73317aa0801f6e6cbd865514baf55f246a48a8e890d1abc3d1",
    ),
    (
        "LGPL-2.0-only",
        "515d9244f594c64765c484008a5d5ec19537e854ed69339b22909e67f5ed0774",
    ),
    (
        "LGPL-2.0-only",
        "60a57d5c27c9e17b09b270fac9dc922bcf9e4d0e88247b5e4953eea523993c29",
    ),
    (
        "LGPL-2.1-only",
        "13087aae38e6a2eb04ef3096e7776ae0675ebf204b93a2b7d9dd0d04e66c4686",
    ),
    (
        "LGPL-2.1-only",
        "fc956b94c2648213f33a6d97d5d091ed6f082bac4e64a8f1ef02e9643a7a502c",
    ),
    (
        "LGPL-3.0-only",
        "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45",
    ),
    ("MPL-1.1", "16081ee9a65186f454426c45c57a9975d16e58534051db8dad1cf32de973647f"),
    ("MPL-2.0", "a1fecca9decc66bec1acc5ba543c84f771a1a051fe4356cae41b714468bfc759"),
)

# Aliases used for each license in one-line notices.
LICENSE_NAMES = {
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT License", "MIT License (MIT)"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": (),
}

# Maps Creative Commons condition abbreviations to their full names.
_CREATIVE_COMMONS_CONDITIONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def get_license_texts() -> list[tuple[str, str]]:
    """Return (license, text) pairs for all license texts, with and without titles, and all one-line notices."""
    creative_commons_aliases = {
        f"CC-{abbreviation}-{version}": (
            f"Creative Commons {full_name} {version} {scope} License",
        )
        for abbreviation, full_name in _CREATIVE_COMMONS_CONDITIONS.items()
        for version, scope in (("3.0", "Unported"), ("4.0", "International"))
    }
    aliases_by_license = (
        dict.fromkeys(LICENSE_TEXTS, ()) | LICENSE_NAMES | creative_commons_aliases
    )
    prefixes = list(
        product(
            ("", "This work is", "This project is"),
            ("licensed", "released", "distributed"),
        )
    )
    texts = [(RIGHTS_RESERVED, "All rights reserved.")]
    for license_id, aliases in aliases_by_license.items():
        titles = [
            article + name
            for article in ("", "the ")
            for name in (license_id, *aliases)
        ]
        variants = [
            f"{subject} {verb} under {title}."
            for subject, verb in prefixes
            for title in titles
        ]
        variants += [
            f"{title}\n{LICENSE_TEXTS[license_id]}"
            for title in ("", *titles)
            if license_id in LICENSE_TEXTS
        ]
        texts += [
            (license_id, text)
            for text in (*variants, f"SPDX-License-Identifier: {license_id}")
        ]
    return texts
