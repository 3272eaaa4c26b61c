import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerline.llm.licenses import PHRASES, TokenAutomaton, document_licenses, scan, scan_licenses, words_of
from tests.llm.helpers import documents, folder


@given(st.text(max_size=80))
def test_words_are_the_runs_of_letters_digits_and_other_characters(text):
    text = text.encode("utf-8", "ignore").decode()
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    wanted = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    assert [w.decode() for w in words_of(text.encode())] == wanted


def found(text, *templates):
    return scan(text.encode(), templates)[1]


def test_optional_and_replaceable_regions():
    assert found("x Apache License, Version 2.0.", "apache license [version] 2 0") == [(0, 1, 6)]
    assert found("apache license 2 0", "apache license [version] 2 0") == [(0, 0, 4)]
    assert found("apache license edition 2 0", "apache license [version] 2 0") == []
    assert found("copyright 1999 Some Body all rights reserved", "copyright {1-3} all rights") == [(0, 0, 6)]
    assert found("copyright all rights", "copyright {1-3} all rights") == []
    assert found("a a a", "a a") == [(0, 0, 2), (0, 1, 3)]
    assert found("a b c d", "a [b [c]] d") == [(0, 0, 4)]


def test_a_template_must_begin_with_wording():
    for template in ("[a] b", "{1-2} b", "", "a [b"):
        with pytest.raises(ValueError):
            TokenAutomaton().add(template, 0)


def test_document_query(spark, tmp_path):
    texts = [None, "", "The MIT License. MIT license!", "mit licenses", "GNU General Public License, version 3", "w " * 50_000]
    path = folder(tmp_path, documents=documents(spark, texts).withColumnRenamed("source", "labels"))
    rows = document_licenses(spark, path).orderBy("doc_id").collect()
    assert [r["n_words"] for r in rows] == [0, 0, 5, 2, 6, 50_000]
    assert [(r["n_base"], r["first_word"], r["last_word"]) for r in rows] == [
        (0, None, None), (0, None, None), (2, 1, 3), (0, None, None), (1, 1, 1), (0, None, None)]
    assert [r["base_labels"] for r in rows] == ["", "", "mit", "", "gpl", ""]
    assert [r["labels"] for r in rows] == ["", "", "mit", "", "gpl,gpl-3.0", ""]
    assert rows[2]["score"] == pytest.approx(0.8) and rows[0]["score"] == 0
    assert set(PHRASES.values()) == {"mit", "apache", "gpl"}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
%sTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""
NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""


def test_whole_wording_decides_the_license(spark):
    wanted = {
        MIT: "mit,mit-grant", MIT.replace('"AS IS"', "“AS IS”").replace('"Software"', "“Software”"): "mit,mit-grant",
        MIT.replace("THE SOFTWARE IS", "The Software shall be used for Good, not Evil.\nTHE SOFTWARE IS"): "mit-grant",
        BSD % "": "bsd-2-clause,bsd-grant", BSD % NAMES: "bsd-3-clause,bsd-grant", BSD % "3. Pay first.\n": "bsd-grant",
        BSD % ("3. All advertising materials mentioning features or use of this software must display the following"
               " acknowledgement: This product includes software developed by the University.\n" + NAMES): "bsd-4-clause,bsd-grant",
        "licensed under CC BY 2.5": "cc-by", "licensed under a CC BY-SA 4.0": "cc-by-sa", "licensed under CC BY and more": "",
    }
    rows = scan_licenses(documents(spark, list(wanted))).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == list(wanted.values())
