"""Whole licence texts are known under their usual headings and however their lines are wrapped."""

from __future__ import annotations

import re
import textwrap
from importlib.resources import files

from profilekit.llm.licenses import scan_licenses

ISC = """ISC License

Copyright (c) 2021 Example Holder

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
MIT = """The MIT License (MIT)

Copyright © 2019-2021 Example Holder

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
BSD3 = """BSD 3-Clause License

Copyright Example Holder Inc.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
BSD2 = re.sub(r"3\. Neither.*?permission\.\n\n", "", BSD3, flags=re.S).replace("3-Clause", "2-Clause")
ZERO = re.sub(r", provided that.*?copies\.", ".", ISC, flags=re.S).replace("ISC License", "BSD Zero Clause License")
SHORT = {"ISC": ISC, "MIT": MIT, "BSD-3-Clause": BSD3, "BSD-2-Clause": BSD2, "0BSD": ZERO}


def wrapped(text: str, width: int) -> str:
    """Paragraphs without a copyright statement in lines of another width."""
    parts = re.split(r"\n\s*\n", text)
    return "\n\n".join(p if re.search(r"Copyright (\(C\)|©|\[|Example)", p, re.I) else textwrap.fill(p, width, break_long_words=False) for p in parts)


def test_whole_texts(spark):
    whole = {f.name.removesuffix(".txt"): f.read_text() for f in files("profilekit.llm").joinpath("license_files").iterdir()}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= set(whole)
    rows = [(f"{spdx} as published", spdx, text) for spdx, text in (whole | SHORT).items()]
    rows += [(f"{spdx} at {n}", spdx, wrapped(text, n)) for spdx, text in (whole | SHORT).items() for n in range(50, 80, 3)]
    rows += [(f"{spdx} without heading", spdx, text.split("\n", 1)[1]) for spdx, text in SHORT.items()]
    rows += [
        ("Apache-2.0 with a holder", "Apache-2.0", whole["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Example Holder")),
        ("Apache-2.0 terms", "Apache-2.0", whole["Apache-2.0"].split("   APPENDIX")[0]),
        ("more than a licence", None, MIT + "\nThis product also holds other parts."),
        ("a clause is missing", None, ISC.replace("copyright notice and this permission notice appear in all copies.", "")),
    ]
    docs = spark.createDataFrame([(name, text) for name, _, text in rows], "doc_id string, text string")
    got = {r.doc_id: r.whole_text_license for r in scan_licenses(docs).collect()}
    assert got == {name: spdx for name, spdx, _ in rows}
