"""Text templates for detecting common licences, keyed by SPDX identifier."""

# Names used for each licence in notices.
LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
}
NOTICE_FORMATS = ["{}", "Released under {}", "This work is licensed under {}"]

# Standard licence headers and the texts of short licences.
_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""
_GNU_WARRANTY = """This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
See the {name} for more details."""
_GNU_COPY = (
    "You should have received a copy of the {name} along with this program. If not,"
)
_GNU_BODY = f"{_GNU_GRANT}\n\n{_GNU_WARRANTY}\n\n{_GNU_COPY}"
_GNU_HEADER = f"{_GNU_BODY} see <https://www.gnu.org/licenses/>."
_GNU_POSTAL_HEADER = f"""{_GNU_BODY} write to the Free Software Foundation, Inc.,
51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."""
_GNU = {
    "AGPL-3.0": {"name": "GNU Affero General Public License", "version": 3},
    "GPL-2.0": {"name": "GNU General Public License", "version": 2},
    "GPL-3.0": {"name": "GNU General Public License", "version": 3},
    "LGPL-3.0": {"name": "GNU Lesser General Public License", "version": 3},
}
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
_ISC_TERMS = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""
_MIT_TERMS = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

LICENSE_TEXTS = {
    **{spdx_id: _GNU_HEADER.format(**params) for spdx_id, params in _GNU.items()},
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": f"{_BSD_TERMS}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_TERMS}\n{_BSD_THIRD_CLAUSE}\n\n{_BSD_DISCLAIMER}",
    "ISC": _ISC_TERMS,
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": _MIT_TERMS,
    "MPL-2.0": _MOZILLA_HEADER,
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# All (SPDX identifier, template text) pairs.
TEMPLATES = (
    *LICENSE_TEXTS.items(),
    *(
        (spdx_id, template.format(**params))
        for spdx_id, params in _GNU.items()
        for template in (_GNU_GRANT, _GNU_POSTAL_HEADER)
    ),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in LICENSE_NAMES),
    *(
        (spdx_id, template.format(name))
        for spdx_id, names in LICENSE_NAMES.items()
        for name in names
        for template in NOTICE_FORMATS
    ),
)
