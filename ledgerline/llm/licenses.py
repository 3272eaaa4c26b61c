"""License scans with templates that have optional and replaceable regions.

A template is wording with markup: ``[...]`` may be left out, and ``{n-m}``
stands for n to m words of any kind, such as a name or a year, and ``#`` for a
number.  Each template becomes an automaton over words.  A text is accepted where all of the mandatory
wording follows word for word.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import tables

# Short names by which licenses are recognised, with their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
_MIT_GRANT = ("permission is hereby granted free of charge to any person obtaining a copy of this software"
              " and associated documentation files [the {1-1}] to deal in the software without restriction")
_MIT = _MIT_GRANT + (
    " including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of"
    " the software and to permit persons to whom the software is furnished to do so subject to the following conditions"
    " the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies"
    " or substantial portions of the software the software is provided as is without warranty of any kind express or"
    " implied including but not limited to the warranties of merchantability fitness for a particular purpose and"
    " noninfringement in no event shall {1-12} be liable for any claim damages or other liability whether in an action of"
    " contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in"
    " the software")
_BSD_GRANT = ("redistribution and use in source and binary forms with or without modification are permitted"
              " provided that the following conditions are met")
_BSD_SOURCE_AND_BINARY = _BSD_GRANT + (
    " [#] redistributions of source code must retain the above copyright notice this list of conditions and the following"
    " disclaimer [#] redistributions in binary form must reproduce the above copyright notice this list of conditions and"
    " the following disclaimer in the documentation and or other materials provided with the distribution")
_BSD_ADVERTISING = (" [#] all advertising materials mentioning features or use of this software must display the following"
                    " acknowledgement this product includes software developed by {1-20}")
_BSD_NAMES = (" [#] neither the name of {1-12} nor the names of {0-3} contributors may be used to endorse or promote products"
              " derived from this software without specific prior written permission")
_BSD_DISCLAIMER = (
    " this software is provided by {1-12} as is and any express or implied warranties including but not limited to the"
    " implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {1-12} be"
    " liable for any direct indirect incidental special exemplary or consequential damages including but not limited to"
    " procurement of substitute goods or services loss of use data or profits or business interruption however caused and"
    " on any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in"
    " any way out of the use of this software even if advised of the possibility of such damage")


def _quoted(template: str) -> list[str]:
    """The template, and its form with typographic quotes, which count as parts of words."""
    return [template, template.replace(" as is ", " “as is” ")]


# Whole licenses, and notices that name or begin one.
TEMPLATES = {
    "apache-2.0": ["apache license [version] 2 0"],
    "gpl-2.0": ["gnu general public license [as published by the free software foundation] [either] version 2"],
    "gpl-3.0": ["gnu general public license [as published by the free software foundation] [either] version 3"],
    "cc-by": ["licensed under [a] [the] cc by # #", "creative commons attribution # #"],
    "cc-by-nc": ["licensed under [a] [the] cc by nc # #",
                 "creative commons attribution noncommercial # #"],
    "cc-by-sa": ["licensed under [a] [the] cc by sa # #",
                 "creative commons attribution sharealike # #"],
    "mit": _quoted(_MIT),
    "mit-grant": [_MIT_GRANT],
    "bsd-2-clause": _quoted(_BSD_SOURCE_AND_BINARY + _BSD_DISCLAIMER),
    "bsd-3-clause": _quoted(_BSD_SOURCE_AND_BINARY + _BSD_NAMES + _BSD_DISCLAIMER),
    "bsd-4-clause": _quoted(_BSD_SOURCE_AND_BINARY + _BSD_ADVERTISING + _BSD_NAMES + _BSD_DISCLAIMER),
    "bsd-grant": [_BSD_GRANT],
    "copyright": ["copyright [c] {1-8} all rights reserved"],
}
ANY = None
NUMBER = b"#"  # never a word of a text
# Lower-cases A-Z, keeps a-z, digits and all bytes of non-ASCII letters, and blanks the rest.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return text.translate(_FOLD).split()


@dataclass
class TokenAutomaton:
    """All templates as one automaton; a state is a number, 0 the start."""

    steps: list[dict] = field(default_factory=lambda: [{}])  # word or ANY -> next states
    skips: list[list[int]] = field(default_factory=lambda: [[]])  # states reached without a word
    accepts: dict[int, int] = field(default_factory=dict)  # state -> template number

    def _state(self) -> int:
        self.steps.append({})
        self.skips.append([])
        return len(self.steps) - 1

    def _step(self, at: int, word: bytes | None) -> int:
        to = self._state()
        self.steps[at].setdefault(word, []).append(to)
        return to

    def add(self, template: str, number: int) -> None:
        """Compile one template; it must begin with a mandatory word."""
        parts = re.findall(r"\[|\]|\{\d+-\d+\}|[^\s\[\]{}]+", template.lower())
        if not parts or parts[0][0] in "[{#":
            raise ValueError(f"a template must begin with a mandatory word: {template!r}")
        at, opened = 0, []
        for part in parts:
            if part == "[":
                opened.append(at)
            elif part == "]":
                end = self._state()  # reached through the region or past it
                self.skips[at].append(end)
                self.skips[opened.pop()].append(end)
                at = end
            elif part[0] == "{":
                least, most = map(int, part[1:-1].split("-"))
                ends = []
                for n in range(most):
                    if n >= least:
                        ends.append(at)
                    at = self._step(at, ANY)
                for end in ends:
                    self.skips[end].append(at)
            else:
                at = self._step(at, part.encode())
        if opened:
            raise ValueError(f"an optional region does not end: {template!r}")
        self.accepts[at] = number

    def _open(self, states: list[int]) -> set[int]:
        found, queue = set(), list(states)
        while queue:
            if (s := queue.pop()) not in found:
                found.add(s)
                queue.extend(self.skips[s])
        return found

    def matches_at(self, words: list[bytes], start: int) -> dict[int, int]:
        """Templates accepted from ``start`` on, each with the end of its longest match."""
        ends: dict[int, int] = {}
        states = {0}
        for at in range(start, len(words)):
            kinds = (words[at], ANY, NUMBER) if words[at].isdigit() else (words[at], ANY)
            states = self._open([to for s in states for word in kinds for to in self.steps[s].get(word, ())])
            if not states:
                break
            for s in states & self.accepts.keys():
                ends[self.accepts[s]] = at + 1
        return ends


@lru_cache(maxsize=4)
def _compiled(templates: tuple[str, ...]) -> TokenAutomaton:
    automaton = TokenAutomaton()
    for number, template in enumerate(templates):
        automaton.add(template, number)
    return automaton


def scan(text: bytes, templates: tuple[str, ...]) -> tuple[int, list[tuple[int, int, int]]]:
    """The number of words, and every match as (template number, first word, end), by first word."""
    automaton, words = _compiled(templates), words_of(text)
    first = automaton.steps[0]
    return len(words), [(number, at, end) for at, word in enumerate(words) if word in first
                        for number, end in sorted(automaton.matches_at(words, at).items())]


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  templates: dict[str, list[str]] | None = None) -> DataFrame:
    """License wording in ``docs`` (doc_id, text), one row per document.

    - ``n_words``: words of the text.
    - ``n_base``, ``first_word``, ``last_word``: places where a phrase stands,
      and the smallest and largest of them, counted in words from 0.
    - ``base_labels``, ``labels``: labels of the phrases found, and those of all
      templates found; distinct, sorted, joined by commas.
    - ``score``: share of the words that belong to license wording.

    NULL and empty texts have no words, no labels and score 0.
    """
    phrases = PHRASES if phrases is None else phrases
    templates = TEMPLATES if templates is None else templates
    label_of = [*phrases.values(), *(label for label, forms in templates.items() for _ in forms)]
    patterns = (*phrases, *(form for forms in templates.values() for form in forms))
    n_phrases = len(phrases)

    def rows(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            n, found = scan(text, patterns)
            base = [at for number, at, _ in found if number < n_phrases]
            covered = reach = 0
            for _, at, end in found:
                covered += max(0, end - max(at, reach))
                reach = max(reach, end)
            out.append((n, len(base), min(base, default=None), max(base, default=None),
                        ",".join(sorted({label_of[k] for k, _, _ in found if k < n_phrases})),
                        ",".join(sorted({label_of[k] for k, _, _ in found})), covered / n if n else 0.0))
        return pd.DataFrame(out, columns=names).astype({"first_word": "Int64", "last_word": "Int64"})

    schema = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,"
              " score double")
    names = [part.split()[0] for part in schema.split(",")]
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", F.pandas_udf(rows, schema)(text).alias("found")).select("doc_id", "found.*")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License wording in every document; see ``scan_licenses`` for the columns."""
    return scan_licenses(tables.read(spark, tables_dir, "documents"))
