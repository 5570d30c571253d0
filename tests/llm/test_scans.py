"""Scans of single texts. Credentials and pages here are made up for the tests."""

import hashlib
import random
import re
import time

from panelspark.llm import decontaminate, license_scan, main_text, quality, secrets


def test_benchmark_windows(spark):
    ten = "One two, three four five six seven eight nine ten"
    items = spark.createDataFrame([(1, ten + " eleven"), (2, "short item"), (3, None), (4, "..."),
                                   (2, "short item")], "item_id INT, text STRING")
    docs = spark.createDataFrame(
        [(1, "Zero é " + ten.upper() + "!"), (2, "a SHORT-item b"), (3, "shortitem"), (4, None)],
        "doc_id LONG, text STRING")
    for block_chars in (decontaminate.BLOCK_CHARS, 20):
        got = {r.doc_id: r for r in decontaminate.find_benchmark_text(docs, items,
                                                                      block_chars).collect()}
        assert [(got[i].n_words, got[i].n_hit, got[i].n_items) for i in (1, 2, 3, 4)] == [
            (12, 10, 1), (4, 2, 1), (1, 0, 0), (0, 0, 0)]
        span = got[1].spans[0]
        assert ("Zero é " + ten.upper() + "!")[span.start:span.end] == ten.upper()
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()] == [3, 4]


def test_secret_patterns_and_constants():
    text = 'key = "Zx81kq02Lm"\ndb_password = key\nmode = "fast"\napi_key: abc12\ntoken=abcdef9'
    assert [k for _, _, k in secrets.pattern_findings(text)] == ["assign"]
    found = {text[a:b] for a, b, _ in secrets.assigned_literals(text)}
    assert "Zx81kq02Lm" in found and "fast" not in found
    assert secrets.pattern_findings("AKIA" + "A1" * 8 + " " + "0f" * 12) == [
        (0, 20, "access"), (21, 45, "hex")]


def test_secrets_in_aligned_settings_and_typed_declarations():
    """The credentials are made up for the test."""
    for before in ("private_key" + " " * 10 + "= ", "private_key" + " " * 200 + ": ",
                   "client_secret: str = ", "client_secret: Optional[str] = ",
                   "let clientSecret: string | null = ", "const API_SECRET: &'static str = ",
                   "var apiSecret string = ", "const string apiSecret = ", "String apiSecret = ",
                   "declare @db_password varchar(20) = ", "x: int = 1; client_secret: str = "):
        text = f'a = 1\n{before}"Zx81kq02Lm"\n'
        assert "Zx81kq02Lm" in {text[a:b] for a, b, _ in secrets.assigned_literals(text)}, before
    text = 'key: str = "Zx81kq02Lm"\ntitle: str = "Zx81kq02Ln"\ndb_password = key'
    assert {text[a:b] for a, b, _ in secrets.assigned_literals(text)} == {"Zx81kq02Lm"}


def test_secrets_in_all_kinds_of_values():
    """The credentials are made up for the test; each text names what must be found in it."""
    key = "Zx81kq02Lm"
    for text, *expected in [
            (r'db_secret = "Zx81\"kq02Lm"', r'Zx81\"kq02Lm'),
            ('passphrase = "correct horse battery staple"', "correct horse battery staple"),
            (f'client_secret = """\n{key}\n{key}\n"""', f"{key}\n{key}"),
            (f"a:\n  private_key: |\n    {key}\n\n    x\n  mode: {key}2", f"{key}\n\n    x"),
            (f'db_password = later\nother = "{key}1"\nlater = "{key}"', key),
            (f'run(os.getenv("DBPWD", "{key}"))', key),
            (f'password = env.get("HOME", "{key}")', key),
            (f'a = "{key}"\ndb_password = a + "Qr55tt77"', key, "Qr55tt77"),
            ('db_password = ("Zx81" +\n  "kq02Lm")', "Zx81", "kq02Lm"),
            (f'db_password = /* main */ "{key}"', key), (f'dbpassword =\n    "{key}"', key),
            (f'a = b\nb = a\ndb_password = a\nc = "{key}"',), ('password = "C:\\"\nx = 1',),
            ('password_hint = "enter your new password"',), ('password:\n"user_name": "b"',)]:
        found = {text[a:b] for a, b, _ in secrets.assigned_literals(text)}
        assert found == set(expected), text


def test_texts_are_searched_only_for_patterns_that_can_match(monkeypatch):
    """Made-up pieces: the quick tests before a search lose no finding."""
    one_pass = re.compile(r"=>|:=|(?<![=!<>:])[:=](?![=:/])")
    pieces = ["passWord", "Secret", "\u017fecret", "TOKEN", "api_Key", "apikey", "0123456789ab", "cdef01234567",
              "f", "G", ":", "=", ">", "!", "/", "'", " ", "\n", "\u0130", "\u6f22", "\ud800", "A1b2C3"]
    rng = random.Random(3)
    for _ in range(20000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 12)))
        assert sorted(m.span() for p in secrets.OPERATORS for m in p.finditer(text)) == [
            m.span() for m in one_pass.finditer(text)], text
        assert secrets.may_assign(text) or not secrets.ASSIGN.search(text), text
        assert secrets.has_long_hex(text) == bool(secrets.HEX.search(text)), text
    monkeypatch.setattr(secrets, "ASSIGN", None)
    monkeypatch.setattr(secrets, "HEX", None)
    assert secrets.pattern_findings("Note: the deed was faded = 12 decades \u00e9") == []


def test_secret_scan_takes_time_in_proportion_to_the_text():
    """Long made-up chains of constants, joined values, open quotes and nested blocks."""
    chain = "\n".join(f"k{i} = k{i + 1}" for i in range(20000)) + '\nk20000 = "Zx81kq02Lm"\npassword = k0'
    assert {chain[a:b] for a, b, _ in secrets.assigned_literals(chain)} == {"Zx81kq02Lm"}
    for text in ("token: a + " * 20000, 'token = """ \'' * 20000, "token='\\" * 20000,
                 "\n".join(" " * i + "token: |" for i in range(500)), "token = " + " " * 200000,
                 'f("token"' + " " * 200000):
        started = time.perf_counter()
        secrets.assigned_literals(text)
        assert time.perf_counter() - started < 5


def test_quality_measures_and_verdict(spark, no_docs):
    p = quality.Profile("a b c d a b c\nx\nx\n\n")
    assert (len(p.words), p.word_chars, p.duplicate_lines, p.repeated_words) == (9, 9, 1, 6)
    prose = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(1, prose), (2, None), (3, "spam spam " * 60), (4, "# " * 60 + prose)],
                                 "doc_id LONG, text STRING")
    report = {r.doc_id: (r.base_failed, r.kept) for r in quality.quality_report(docs).collect()}
    assert report == {1: (False, True), 2: (True, False), 3: (True, False), 4: (False, False)}
    assert [r.doc_id for r in quality.keep_good(docs).collect()] == [1]
    assert quality.quality_report(no_docs).count() == 0


def test_licenses_with_changed_words():
    scan = license_scan.Scanner(license_scan.TEMPLATES, license_scan.whole_texts()).scan
    text = "Über uns. Licensed under the Apache License, Version 2.0. Ende"
    (found,) = scan(text)
    assert found["license"] == "Apache-2.0" and text[found["start"]:found["end"]].endswith("2.0")
    assert [f["license"] for f in scan("subject to the terms of the Mozilla Public Licence, v. 2.0, "
                                       "this source code form is")] in ([], ["MPL-2.0"])
    assert scan("") == [] and scan("a license to thrill") == []


def test_licenses_are_told_from_their_siblings():
    scan = license_scan.Scanner(license_scan.TEMPLATES, license_scan.whole_texts()).scan
    header = ("This program is free software; you can redistribute it and/or modify it under the terms "
              "of the GNU {} Public License as published by the Free Software Foundation; either "
              "version {} of the License, or (at your option) any later version.")
    for name, version, expected in [
            ("General", "2", "GPL-2.0"), ("General", "3", "GPL-3.0"), ("Lesser General", "3", "LGPL-3.0"),
            ("Lesser General", "2.1", "LGPL-2.1"), ("Affero General", "3", "AGPL-3.0")]:
        assert [f["license"] for f in scan(header.format(name, version))] == [expected]
    for expected, text in license_scan.TEMPLATES:
        (found,) = scan("Copyright (c) 2020 A. Person. " + text)
        assert (found["license"], found["coverage"]) == (expected, 1.0)
    two = next(text for name, text in license_scan.TEMPLATES if name == "BSD-2-Clause")
    numbered = two.replace(": Redis", ": 1. Redis").replace(". Redis", ". 2. Redis")
    assert [f["license"] for f in scan(numbered)] == ["BSD-2-Clause"]
    assert [f["license"] for f in scan("Licensed under CC BY-ND 4.0")] == []


def test_licenses_named_in_a_sentence_or_an_identifier_line():
    scan = license_scan.Scanner(license_scan.TEMPLATES, license_scan.whole_texts()).scan
    for text, expected in [
            ("Licensed under the Artistic License", "Artistic-1.0 OR Artistic-2.0"),
            ("licensed under the Zlib License", "Zlib"), ("available under the MIT License", "MIT"),
            ("Licensed under the BSD 3-Clause License", "BSD-3-Clause"),
            ("Released under the 2-clause BSD license", "BSD-2-Clause"),
            ("It uses Apache License 2.0 now", "Apache-2.0"),
            ("// SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
            ("SPDX-License-Identifier: (MIT OR Foo-1.0) AND ISC.", "(MIT OR Foo-1.0) AND ISC"),
            ("Licensed under the same license", None), ("Licensed under the Foo License", None),
            ("Licensed under the Apache License, Version 1.1", None)]:
        assert [f["license"] for f in scan(text)] == ([expected] if expected else []), text


def test_whole_license_texts_are_found_in_full():
    """Also with changed words, twice in one text, and not by their first half alone."""
    texts = license_scan.whole_texts()
    scan = license_scan.Scanner(license_scan.TEMPLATES, texts).scan
    for name, text in texts:
        (found,) = scan("é Before this. " + text)
        span = license_scan.WORD.findall(("é Before this. " + text)[found["start"]:found["end"]].lower())
        assert (found["license"], found["coverage"]) == (name, 1.0)
        assert span == license_scan.WORD.findall(text.lower())
    text = dict(texts)["Apache-2.0"]
    words = text.split()
    words[60::25] = ["changed"] * len(words[60::25])
    twice = scan(" ".join(words) + "\n\n" + text)
    assert [f["license"] for f in twice] == ["Apache-2.0"] * 2
    assert 0.9 < twice[0]["coverage"] < 1.0 == twice[1]["coverage"]
    assert all(f["coverage"] == 1.0 and f["end"] < 1000 for f in scan(text[:len(text) // 2]))
    affero = dict(texts)["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL", 1)
    assert "GPL-3.0" not in {f["license"] for f in scan(affero) if f["end"] - f["start"] > 9999}


def test_alignment_equals_the_longest_common_subsequence():
    """Where the band holds the whole table, the band changes nothing."""
    rng = random.Random(4)
    scanner = license_scan.Scanner([])
    for _ in range(200):
        a, b = ([rng.choice("abc") for _ in range(rng.randint(1, 6))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert scanner.align(b, a, 0)[0] == table[-1][-1]


def test_main_text_of_a_page_with_and_without_article():
    prose = "It is the story of a town that was built by the sea and of the people in it. " * 2
    body = (f"<nav><a href=x>Home</a></nav><div class='cookie-notice'>{prose}</div>"
            f"%s<h1>A &amp; B</h1><p>{prose}<b>bo</b>ld<script>var a='<p>';</script></p><p>Short.</p>%s"
            f"<div id=comments><p>{prose}</p></div><footer>{prose}</footer>")
    expected = " ".join(f"A & B {prose}bold Short.".split())
    assert main_text.main_text(body % ("<article>", "</article>")) == expected
    assert main_text.main_text(body % ("", "")) == expected
    assert main_text.main_text(None) == main_text.main_text("<p") == ""


def test_main_text_in_languages_without_listed_function_words():
    articles = [
        "Вчера в городе открылась новая библиотека, и жители пришли посмотреть на книги. " * 2,
        "Wczoraj w mieście otwarto nową bibliotekę, którą odwiedziło wielu mieszkańców. " * 2,
        "昨天城里新开了一家图书馆,许多居民前来参观,并借走了他们喜欢的书籍。"]
    for article in articles:
        page = (f"<nav><a href=x>A</a></nav><h1>B</h1><p>{article}</p><p>{article}</p>"
                f"<footer>{article}</footer>")
        assert main_text.main_text(page) == " ".join(f"B {article} {article}".split())


def test_main_text_inside_wrappers_named_after_other_parts():
    prose = "It is the story of a town that was built by the sea and of the people in it. " * 2
    expected = " ".join(prose.split())
    for before, after in [("<body class='has-sidebar'>", "</body>"), ("<body class=sidebar>", "</body>"),
                          ("<div id='content' class='with-sidebar'>", "</div>"),
                          ("<article class='post comments-open'>", "</article>")]:
        page = f"{before}<p>{prose}</p>{after}"
        assert main_text.main_text(page) == expected
    for name in ("site-footer", "sidebar", "widget-area left", "related-posts", "c-nav__inner"):
        assert main_text.main_text(f"<p>{prose}</p><div class='{name}'>{prose}</div>") == expected


def test_main_text_of_short_pages_and_named_elements():
    prose = "It is the story of a town that was built by the sea and of the people in it. " * 2
    expected = " ".join(prose.split())
    assert main_text.main_text("<nav><a href=x>Home</a></nav><p>Opening soon.</p>") == "Opening soon."
    for wrapper in ('class="prose hidden md:block"', 'style="overflow: hidden !important"',
                    "data-state='not hidden'"):
        assert main_text.main_text(f"<div {wrapper}><p>{prose}</p></div>") == expected
    for wrapper in ("hidden", 'id="x" hidden=""', 'style="color: red; display: none"'):
        assert main_text.main_text(f"<p>{prose}</p><div {wrapper}><p>{prose}</p></div>") == expected
    comment = f'<article class="comment"><p>{prose}</p></article>'
    assert main_text.main_text(f"<article><p>{prose}</p>{comment}</article>{comment}") == expected


def test_page_and_secret_and_license_jobs_on_odd_rows(spark):
    """Null, empty and repeated rows, columns with names used inside, and empty tables."""
    html = "<p>Opening soon.</p>"
    pages = spark.createDataFrame([(1, "u", html, "x"), (1, "u", html, "x"), (2, None, None, None),
                                   (None, "v", "", "y")],
                                  "page_id long, url string, html string, text string")
    got = [tuple(r) for r in main_text.extract_main_text(pages).collect()]
    assert sorted(got, key=str) == sorted([(1, "u", "Opening soon.", 13)] * 2 + [
        (2, None, "", 0), (None, "v", "", 0)], key=str)
    assert main_text.extract_main_text(pages.filter("page_id > 9")).count() == 0

    text = "é password = Zx81kq02Lm"  # made up
    docs = spark.createDataFrame([(1, text, 5), (1, text, 5), (2, None, 5), (3, "", 5)],
                                 "doc_id long, text string, spans int")
    found = sorted((r.doc_id, r.n_assign, r.base_sha256, r.spans)
                   for r in secrets.find_secrets(docs).collect())
    digest, nothing = (hashlib.sha256(s).hexdigest() for s in (b"assign:2:23", b""))
    assert [r[:3] for r in found] == [(1, 1, digest)] * 2 + [(2, 0, nothing), (3, 0, nothing)]
    assert "assign:2:23" in found[0][3] and found[2][3] == ""
    assert secrets.find_secrets(docs.filter("doc_id > 9")).count() == 0
    assert license_scan.find_licenses(docs).count() == 4
    assert license_scan.find_licenses(docs.filter("doc_id > 9")).count() == 0


def test_benchmark_hits_equal_brute_force(spark):
    """Random words; items without an id count as one with an empty id."""
    rng = random.Random(6)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randint(0, 40))) for _ in range(60)]
    items = [(str(i) if i else None, t) for i, t in enumerate(texts[:12])]
    docs = list(enumerate(texts[12:]))
    got = decontaminate.find_benchmark_text(spark.createDataFrame(docs, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id string, text string"))
    for r in got.collect():
        words, hit, ids = docs[r.doc_id][1].split(), set(), set()
        for item_id, text in items:
            item = text.split()
            n = min(10, len(item))
            windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if n and tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    ids.add(item_id or "")
        assert (r.n_words, r.n_hit, r.n_items) == (len(words), len(hit), len(ids))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
