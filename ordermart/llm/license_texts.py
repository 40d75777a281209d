"""Licence texts and notices by SPDX identifier, as published. Copyright lines are left out: they don't count."""

_MIT_CONDITIONS = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"""

_ISC_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.

3. This notice may not be removed or altered from any source distribution.
"""

_BODIES = (
    ("MIT", _MIT_CONDITIONS),
    ("ISC", _ISC_GRANT + ", provided that the above copyright notice and this permission notice appear in all copies.\n"
     + _ISC_WARRANTY),
    ("0BSD", _ISC_GRANT + ".\n" + _ISC_WARRANTY),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_WARRANTY),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_WARRANTY),
    ("Zlib", _ZLIB),
)

#: Title lines that copies of these licences begin with.
TITLES = (
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "The MIT License"),
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("ISC", "The ISC License"),
    ("ISC", "ISC License (ISC)"),
    ("0BSD", "BSD Zero Clause License"),
    ("0BSD", "Zero-Clause BSD"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", "The 2-Clause BSD License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "The 3-Clause BSD License"),
    ("Zlib", "zlib License"),
    ("Zlib", "The zlib License"),
)

#: Whole licences, without and with a title.
LICENSES = (
    *_BODIES,
    *((spdx, title + "\n" + body) for spdx, body in _BODIES for titled, title in TITLES if titled == spdx),
)

#: MD5 digests of the normal form of longer licences: the published texts, with and without title lines and appendix, and
#: with http or https in their links. AGPL-3.0-only and the CC-BY licences other than CC-BY-SA-4.0 are missing.
DIGESTS = (
    ("Apache-2.0", "0a0f73af27c03c9dcd89412f9008b49d"),
    ("Apache-2.0", "184d4af64a58c708bcf4cb2468396a96"),
    ("Apache-2.0", "2907559bf696d33fdfdc7da57023e979"),
    ("Apache-2.0", "3e1b75ad2a9f1a12a13895c2e3d5eb0d"),
    ("Apache-2.0", "6cc0613fadf3b7e1aafd985b6449e81e"),
    ("Apache-2.0", "77e1a2c8e9671a8095fa8108104daeae"),
    ("Apache-2.0", "8d99569c7b33d2f613388e7f7b6676c3"),
    ("Apache-2.0", "a02e7fdaec4bbb8d7c40849681d17838"),
    ("Apache-2.0", "d44d7dd7bb33c43e91c9d5e48b1d489e"),
    ("Apache-2.0", "dc59ecd5879caf8612f2cd0c21fc5e05"),
    ("CC-BY-SA-4.0", "523e1ae67034d876937bf1d3b440b9ea"),
    ("CC-BY-SA-4.0", "89789327bc44590bea0debe8a8c5f080"),
    ("CC0-1.0", "8fb0e14e19338d959f2006bd9aa88fc7"),
    ("CC0-1.0", "93a180096f6cfcf2c0dd24f75c2eec48"),
    ("GPL-2.0-only", "2478f3b1c651147288a06b532fe61086"),
    ("GPL-2.0-only", "2af12504d93e23c3d6460cf3f00b7297"),
    ("GPL-2.0-only", "389f4f50cf94c03f3e37ccf42e3b3dc9"),
    ("GPL-2.0-only", "5e39ace6e62f5a7fe9c17b4da986ad8c"),
    ("GPL-2.0-only", "68380dbeadb093b94ecf563db7312db7"),
    ("GPL-2.0-only", "6c7d0602faf79543801dae9e38bc086d"),
    ("GPL-2.0-only", "921f117ea150696802f3dbf727ef0dc4"),
    ("GPL-2.0-only", "9a678ea1f1461b231011da51b34f12e8"),
    ("GPL-2.0-only", "b8a886a838964c57136b6c902c9c86e4"),
    ("GPL-2.0-only", "e0b7635c5df0abca544f6e8bbe326fde"),
    ("GPL-2.0-only", "f2c06efe640b4a281cbe5337cdde80ab"),
    ("GPL-2.0-only", "f6f2ee28bb9deb2ccb29a1246fb2e88d"),
    ("GPL-3.0-only", "17e434cc6db7003444b088cb4cc81e91"),
    ("GPL-3.0-only", "31c6b71764ac7d9597d49f27ea1bdcd2"),
    ("GPL-3.0-only", "444f95dc767ede978b60cfb20fbd0bca"),
    ("GPL-3.0-only", "5eaa767cc0a56c87c3852144458a3bf1"),
    ("GPL-3.0-only", "70ec10b9874c45fcd6727ddbd51f2ffa"),
    ("GPL-3.0-only", "97ed56e5c55a6d427bdbf2e5ad0d5800"),
    ("GPL-3.0-only", "b585be0cf2ff3e9362303bb637995e26"),
    ("GPL-3.0-only", "b79359b5e391fd47146ff34ae3db7ec0"),
    ("LGPL-3.0-only", "1b8dd7a9c66d7a25c54515f3aa622e66"),
    ("LGPL-3.0-only", "b31b7335bc37919e8cdd79154e04d88d"),
    ("MPL-2.0", "1ca3284d047bb28a3ef7c11ffd19f037"),
    ("MPL-2.0", "310bebfffc41fb4428c07a91abbe6c86"),
    ("MPL-2.0", "9da8a003e38a2f53dddc9e31a2b47066"),
    ("MPL-2.0", "aac16bdf81a0e07d032c09a355616d76"),
    ("MPL-2.0", "b5b7a0cf4994910cd0204fba4637d6ec"),
    ("MPL-2.0", "db12a21e89062c14ac06f7d6aa8123d5"),
)

#: What a licence is called in a notice.
NAMES = (
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("GPL-2.0-only", "GNU General Public License, version 2"),
    ("GPL-3.0-only", "GNU General Public License, version 3"),
    ("LGPL-3.0-only", "GNU Lesser General Public License, version 3"),
    ("AGPL-3.0-only", "GNU Affero General Public License, version 3"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
)

#: Sentences that put a work under the licence named in place of {}.
NOTICES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    'Licensed under the {} (the "License");',
    "Released under {}.",
    "Released under the {}.",
    "Distributed under the {}.",
    "This work is licensed under {}.",
    "This work is licensed under the {}.",
    "This project is licensed under the {}.",
    "This software is released under the {}.",
)

#: Lines of the header that a licence asks to put into each file, as far as a line tells the licence.
HEADERS = (
    ("MPL-2.0", "License, v. 2.0. If a copy of the MPL was not distributed with this"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
     "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
)

#: Spellings that count as equal: the first, also within longer words, is replaced by the second.
SPELLINGS = (
    ("licence", "license"),
    ("acknowledgement", "acknowledgment"),
    ("favour", "favor"),
    ("fulfilment", "fulfillment"),
    ("merchantibility", "merchantability"),
    ("organisation", "organization"),
    ("whilst", "while"),
    ("wilful", "willful"),
)
