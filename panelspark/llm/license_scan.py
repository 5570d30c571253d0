"""License notices in text: winnowed fingerprints, then banded alignment.

Templates are whole licenses (the long ones are the text files in ``licenses/``),
their standard notices and sentences that name them. Runs of three words are
hashed, and of every three neighbouring hashes the smallest is a fingerprint
(winnowing). An inverted index from fingerprint to template positions is probed
with every run of three words of a text, so any stretch of five equal words is
found, and gives candidates with the diagonal on which they lie; there the template is aligned with the text in a
narrow band, which allows inserted, missing and changed words, and reported with
the share of its words that matched and the span they cover. Names, versions and
words such as "Lesser" must be the same, as they tell a license from its siblings.

A long license is aligned in sections of about ``SECTION_WORDS`` words. The first
one, which holds the title, must be there; the others follow in order, and their
matched words add up to the coverage of the whole.

``SPDX-License-Identifier`` lines are read as they stand, so they may name a
license that has no template.

Offsets are characters of the whole text, the end exclusive. A null or empty text
has no findings; of findings that overlap, the fullest stays.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from panelspark.llm.rows import map_rows, read_table

LICENSE_TEXTS = Path(__file__).parent / "licenses"

GRAM_WORDS = 3
WINDOW_GRAMS = 3
BAND = 6
MIN_COVERAGE = 0.8
#: Words of a section of a long license, and the share of them that must match for it to count.
SECTION_WORDS = 100
MIN_SECTION = 0.5
#: Template words per fingerprint that must be found before an alignment is tried.
WORDS_PER_HIT = 32

WORD = re.compile(r"[a-z0-9]+")
SPDX_LINE = re.compile(
    r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]*[\w+]\)*"
    r"(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]*[\w+]\)*)*)", re.ASCII)

#: Names of licenses, and words that tell a license from its siblings. With the version numbers
#: they must be the same in a template and in the text it matches.
TELLING = {"apache", "artistic", "boost", "bsd", "eclipse", "gnu", "isc", "mit", "mozilla", "zlib",
           "lesser", "library", "affero", "nc", "sa", "nd", "noncommercial", "sharealike",
           "noderivatives", "noderivs", "endorse", "advertising"}
BEFORE_VERSION = TELLING | {"version", "v", "by", "cc0", "attribution", "license"}

AS_IS = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, "
         "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
         "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE "
         "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
         "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
         "DEALINGS IN THE SOFTWARE. ")
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files (the \"Software\"), to deal in the "
    "Software without restriction, including without limitation the rights to use, copy, "
    "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software")
MIT_PERSONS = ", and to permit persons to whom the Software is furnished to do so"
BSD_GRANT = ("Redistribution and use in source and binary forms, with or without "
             "modification, are permitted provided that the following conditions are met")
BSD_CLAUSES = (
    ": Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. ")
BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the "
    "following acknowledgement: This product includes software developed by the organization. ")
BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission. ")
BSD_AS_IS = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS "
    "OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND "
    "ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF "
    "THE POSSIBILITY OF SUCH DAMAGE.")
ISC_GRANT = ("Permission to use, copy, modify, and/or distribute this software for any purpose with "
             "or without fee is hereby granted")
ISC_NOTICE = (", provided that the above copyright notice and this permission notice appear in all "
              "copies. ")
ISC_AS_IS = (
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS "
    "SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE "
    "AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES "
    "WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
    "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
    "PERFORMANCE OF THIS SOFTWARE.")

#: GNU licenses: SPDX identifier, name, version, and the date in the title of the license text.
GNU = [("GPL-2.0", "General", "2", "June 1991"), ("GPL-3.0", "General", "3", "29 June 2007"),
       ("LGPL-2.0", "Library General", "2", "June 1991"),
       ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
       ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
       ("AGPL-3.0", "Affero General", "3", "19 November 2007")]
GNU_WORDING = [
    "licensed under the GNU {} Public License, version {}",
    "is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at "
    "your option) any later version",
    "GNU {} Public License Version {}, {} Copyright (C) Free Software Foundation, Inc."]

#: Licenses by the names that texts call them, with their SPDX identifiers.
NAMED = [("MIT", "MIT License"), ("Zlib", "Zlib License"), ("ISC", "ISC License"),
         ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-2-Clause", "2-Clause BSD License"),
         ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-3-Clause", "3-Clause BSD License"),
         ("Artistic-1.0 OR Artistic-2.0", "Artistic License"), ("Artistic-2.0", "Artistic License 2.0"),
         ("MPL-2.0", "Mozilla Public License 2.0"), ("BSL-1.0", "Boost Software License 1.0")]

#: Wording of public licenses and notices, by SPDX identifier. Wording that siblings share
#: stands for either of them where nothing longer matches.
TEMPLATES = [
    *((spdx, f"{start} the {name}") for spdx, name in NAMED
      for start in ("under", "Released under", "Licensed under")),
    ("MIT", MIT_GRANT),
    ("MIT", MIT_GRANT + MIT_PERSONS + ", subject to the following conditions: The above copyright "
            "notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software. " + AS_IS),
    ("MIT-0", MIT_GRANT + MIT_PERSONS + ". " + AS_IS),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
                   "this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
                   "applicable law or agreed to in writing, software distributed under the License "
                   "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
                   "KIND, either express or implied. See the License for the specific language "
                   "governing permissions and limitations under the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS "
                   "AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    *((spdx, GNU_WORDING[0].format(name, version)) for spdx, name, version, _ in GNU),
    *((spdx, GNU_WORDING[1].format(name, version)) for spdx, name, version, _ in GNU),
    *((spdx, GNU_WORDING[2].format(name, version, date)) for spdx, name, version, date in GNU),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each "
                "individual or legal entity that creates, contributes to the creation of, or owns "
                "Covered Software."),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v. 2.0"),
    ("BSD-2-Clause OR BSD-3-Clause", BSD_GRANT),
    ("BSD-2-Clause", BSD_GRANT + BSD_CLAUSES + BSD_AS_IS),
    ("BSD-3-Clause", BSD_GRANT + BSD_CLAUSES + BSD_NAMES + BSD_AS_IS),
    ("BSD-4-Clause", BSD_GRANT + BSD_CLAUSES + BSD_ADVERTISING + BSD_NAMES + BSD_AS_IS),
    ("0BSD OR ISC", ISC_GRANT),
    ("0BSD", ISC_GRANT + ". " + ISC_AS_IS),
    ("ISC", ISC_GRANT + ISC_NOTICE),
    ("ISC", ISC_GRANT + ISC_NOTICE + ISC_AS_IS),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event "
             "will the authors be held liable for any damages arising from the use of this software. "
             "Permission is granted to anyone to use this software for any purpose, including "
             "commercial applications, and to alter it and redistribute it freely, subject to the "
             "following restrictions: 1. The origin of this software must not be misrepresented; you "
             "must not claim that you wrote the original software. If you use this software in a "
             "product, an acknowledgment in the product documentation would be appreciated but is not "
             "required. 2. Altered source versions must be plainly marked as such, and must not be "
             "misrepresented as being the original software. 3. This notice may not be removed or "
             "altered from any source distribution."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining "
                "a copy of the software and accompanying documentation covered by this license (the "
                "\"Software\") to use, reproduce, display, distribute, execute, and transmit the "
                "Software, and to prepare derivative works of the Software"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                     "License"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License"),
    ("CC0-1.0", "dedicated to the public domain under CC0 1.0"),
]


def whole_texts() -> list[tuple[str, str]]:
    """Texts of the long licenses, by SPDX identifier."""
    return [(path.stem, path.read_text()) for path in sorted(LICENSE_TEXTS.glob("*.txt"))]


def telling(words: list[str]) -> set[str]:
    """Telling words and version numbers, these without a final zero."""
    out, version = set(), False
    for i, word in enumerate(words):
        version = word.lstrip("v").isdigit() and (
            version or word[0] == "v" or i > 0 and words[i - 1] in BEFORE_VERSION
            or words[i + 1:i + 2] == ["clause"])
        if word in TELLING or version and word != "0":
            out.add(word.lstrip("v") if version else word)
    return out


def grams(words: list[str], first: int, last: int) -> list[tuple[int, int]]:
    """(hash, word number) of each run of words from ``first`` up to ``last``."""
    return [(zlib.crc32(" ".join(words[i:i + GRAM_WORDS]).encode()), i)
            for i in range(first, last - GRAM_WORDS + 1)]


def winnow(words: list[str]) -> set[tuple[int, int]]:
    """Fingerprints: the smallest of every few neighbouring hashes."""
    every = grams(words, 0, len(words))
    return {min(every[i:i + WINDOW_GRAMS])
            for i in range(max(1, len(every) - WINDOW_GRAMS + 1))} if every else set()


class Scanner:
    """Index of all templates and the scan of one text.

    A template is a notice, or one section of a long license; ``sections`` tells
    for the latter which license it belongs to and where in it the section is.
    """

    def __init__(self, notices: list[tuple[str, str]], licenses: list[tuple[str, str]] = ()):
        self.templates = [(name, WORD.findall(text.lower())) for name, text in notices]
        self.sections: dict[int, tuple[str, int]] = {}
        self.license_words = {}
        for name, text in licenses:
            words = WORD.findall(text.lower())
            self.license_words[name] = len(words)
            parts = max(1, len(words) // SECTION_WORDS)
            for k in range(parts):
                self.sections[len(self.templates)] = name, k
                self.templates.append(
                    (name, words[len(words) * k // parts:len(words) * (k + 1) // parts]))
        self.telling = [telling(words) for _, words in self.templates]
        self.pairs = {pair for _, words in self.templates for pair in zip(words, words[1:])}
        self.index = defaultdict(list)
        for t, (_, words) in enumerate(self.templates):
            for fingerprint, at in winnow(words):
                self.index[fingerprint].append((t, at))

    def candidates(self, words: list[str]) -> list[tuple[int, int]]:
        """(template, word number where it would start), with enough fingerprints near by.

        Only runs of words that follow each other in some template are looked up.
        """
        known = [i for i, pair in enumerate(zip(words, words[1:])) if pair in self.pairs]
        hits, run = Counter(), 0
        for k in range(1, len(known) + 1):
            if k == len(known) or known[k] != known[k - 1] + 1:
                if k - run >= GRAM_WORDS - 1:
                    for fingerprint, at in grams(words, known[run], known[k - 1] + 2):
                        hits.update((t, at - place) for t, place in self.index.get(fingerprint, ()))
                run = k
        return [(t, start) for t, start in hits
                if sum(hits[t, d] for d in range(start - BAND, start + BAND + 1))
                > len(self.templates[t][1]) // WORDS_PER_HIT]

    def align(self, words: list[str], template: list[str], start: int) -> tuple[int, int, int]:
        """Most words matched in order within the band: (matches, first, last word)."""
        none = (0, 0, 0)
        row = [none] * (2 * BAND + 2)
        for i, expected in enumerate(template):
            new = [none] * (2 * BAND + 2)
            for k in range(2 * BAND + 1):
                j = start + i + k - BAND
                best = max(row[k + 1], new[k - 1] if k else none, row[k], key=lambda x: x[0])
                if 0 <= j < len(words) and words[j] == expected and row[k][0] + 1 > best[0]:
                    n, first, _ = row[k]
                    best = (n + 1, first if n else j, j)
                new[k] = best
            row = new
        return max(row, key=lambda x: (x[0], x[1] - x[2]))

    def whole_licenses(self, matches: dict[str, list[tuple]]) -> dict[tuple[str, int, int], float]:
        """Long licenses put together from (first, last, section, matched words) of their sections."""
        found = {}
        for name, parts in matches.items():
            places: list[tuple] = []
            for part in sorted(parts):  # of sections that match at one place, the fullest stays
                if not places or part[0] + part[1] > 2 * places[-1][1]:
                    places.append(part)
                elif part[3] > places[-1][3]:
                    places[-1] = part
            copies: list[list] = []
            for first, last, section, n in places:
                if section == 0:
                    copies.append([first, last, 0, n])
                elif copies and section > copies[-1][2]:
                    copies[-1][1:] = last, section, copies[-1][3] + n
            for first, last, _, n in copies:
                if n >= MIN_COVERAGE * self.license_words[name]:
                    found[name, first, last] = n / self.license_words[name]
        return found

    def scan(self, original: str) -> list[dict]:
        text = original if original.isascii() else re.sub(r"[^\x00-\x7F]", "\x7f", original)
        text = text.lower()
        places = list(WORD.finditer(text))
        words = [m[0] for m in places]
        found, matches = {}, defaultdict(list)
        for t, start in self.candidates(words):
            name, template = self.templates[t]
            n, first, last = self.align(words, template, start)
            _, section = self.sections.get(t, (name, None))
            if n < (MIN_COVERAGE if section is None else MIN_SECTION) * len(template):
                continue
            if section or telling(words[first:last + 1]) == self.telling[t]:
                if section is None:
                    found[name, first, last] = max(found.get((name, first, last), 0), n / len(template))
                else:
                    matches[name].append((first, last, section, n))
        found |= self.whole_licenses(matches)
        kept: list[tuple[str, int, int]] = []
        for name, first, last in sorted(found, key=lambda f: ((f[1] - f[2] - 1) * found[f], f)):
            if all(last < k[1] or first > k[2] for k in kept):
                kept.append((name, first, last))
        spans = [(places[a].start(), places[b].end(), name, found[name, a, b]) for name, a, b in kept]
        spans += [(*m.span(), m[1], 1.0) for m in SPDX_LINE.finditer(original)
                  if all(m.end() <= a or m.start() >= b for a, b, _, _ in spans)]
        return [{"license": name, "coverage": coverage, "start": a, "end": b}
                for a, b, name, coverage in sorted(spans)]


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None,
                  licenses: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per row of ``docs`` with the licenses and notices found in its text.

    ``notices`` (name, wording) are matched in one piece, ``licenses`` (name, text)
    in sections; both default to the common public licenses.
    """
    notices = TEMPLATES if notices is None else notices
    licenses = whole_texts() if licenses is None else licenses

    def start():
        scanner = Scanner(notices, licenses)

        def scan(doc_id, text):
            found = scanner.scan(text or "")
            yield doc_id, len(found), found
        return scan

    return map_rows(docs.select("doc_id", "text"), start,
                    "doc_id long, n_licenses long, licenses array<struct<license: string,"
                    " coverage: double, start: long, end: long>>")


def find_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_licenses(read_table(spark, data_dir, "documents"))
