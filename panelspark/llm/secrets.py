"""Secrets in text: fixed patterns plus an assignment-aware lexer.

The patterns find assignments to the usual names, cloud access keys and long
hexadecimal strings. The lexer reads the assignment syntax of source and
configuration files into names and the values they receive: ``name = "x"``,
``name: x``, ``"name" => 'x'``, declarations with a type, and calls that pair a
name with a value, such as ``getenv("NAME", "x")``. Values are strings with
escapes, strings over several lines, indented blocks, single words, and any of
these joined by ``+``.

A value may name a constant. It then stands for that constant's value: the last
one assigned before, or else the first one after. So sensitivity runs from the
names that say "secret" through constants to literals, and a literal is reported
when it also looks like a value. The lexer only adds findings; what the patterns
found stays.

Offsets are code points of the whole text, the end exclusive. A null or empty
text has no findings; repeated rows are scanned each on their own.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from panelspark.llm.rows import map_rows, read_table

#: Kinds in the order that breaks ties between findings with the same start.
KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: What every ``ASSIGN`` match has in it, in lower case.
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Turns hexadecimal digits into "x" and all other bytes into spaces.
HEX_DIGITS = bytes(ord("x" if chr(b) in "0123456789abcdef" else " ") for b in range(256))

#: The operators ``=>``, ``:=``, ``:`` and ``=``. Each pattern begins with a fixed character,
#: because texts are searched for that many times faster than for a choice of characters.
OPERATORS = (re.compile(r":(?:=|(?<![=!<>:]:)(?![=:/]))"),
             re.compile(r"=(?<!:=)(?:>|(?<![=!<>]=)(?![=:/]))"))
NAME = re.compile(r"""([A-Za-z_$][\w$.-]{0,79})["'\]]{0,2}[ \t]{0,8}$""", re.ASCII)
#: A declared name and its type, up to the operator.
TYPED = re.compile(
    r"""([A-Za-z_$][\w$.-]{0,79})["']?[ \t]*[?!]?:[ \t]*"""
    r"""[&*]?["']?(?:\w+[ \t]+)?[A-Za-z_][\w.]*(?:[<\[][^=\n]*[>\]])?[?!"']?"""
    r"""(?:[ \t]*\|[ \t]*[\w.]+)*$"""
    r"""|\b(?:var|let|const|val|declare)[ \t]+@?([A-Za-z_$][\w$]{0,79})[ \t]+[*\w.\[\]]+(?:\(\w+\))?$"""
    r"""|([A-Za-z_$][\w$]{0,79})[ \t]+(?i:str|string|bytes?|n?(?:var)?char2?|text)(?:\(\w+\))?$""",
    re.ASCII)
TYPES = {"str", "string", "byte", "bytes", "char", "varchar", "varchar2", "nvarchar", "text"}
TYPED_CHARS = 200
#: A call that pairs a name with a value, from its bracket up to the value.
NAMED_ARGUMENT = re.compile(r"""\((?<=\w\()\s*+["']([A-Za-z_][\w.-]{0,79})["']\s*+,\s*+(?=[A-Za-z]{0,2}["'])""")
#: What may stand before a value: spaces, a comment, a bracket, a line break before a string.
GAP = re.compile(r"""(?:[ \t]|/\*[^*\n]*+\*/)*+"""
                 r"""(?:\(?[ \t]*+\\?\n[ \t]*+(?=(["'])[^"'\n]*+\1(?!\s*+[:=]))|\([ \t]*+(?=["']))?""")
STRING = (r'"""((?:[^\\"]++|\\[\s\S]|"(?!""))*+)"""|' r"'''((?:[^\\']++|\\[\s\S]|'(?!''))*+)'''|"
          r'"((?:[^"\\\n]++|\\[\s\S])*+)"|' r"'((?:[^'\\\n]++|\\[\s\S])*+)'|"
          r'"([^"\n]*+)"|' r"'([^'\n]*+)'")
VALUE = re.compile(rf"""[A-Za-z]{{0,2}}(?:{STRING})|([^\s"'`,;(){{}}\[\]]+?)(?=\+["']|[\s"'`,;(){{}}\[\]]|$)""")
WORD_GROUP = VALUE.groups
#: From a called function to the default value beside the first argument.
DEFAULT = re.compile(r"""\(\s*+["'][^"'\n]*+["']\s*+,\s*+(?=[A-Za-z]{0,2}["'])""")
JOIN = re.compile(r"""[ \t]*+(?:\\?\n[ \t]*+)?\+[ \t]*+(?:\\?\n[ \t]*+)?(?=["'\w$])""")
#: An indented block of lines after a colon.
BLOCK = re.compile(r"[ \t]*+[|>][+-]?[1-9]?[ \t]*+\n([ \t]++)([^\n]++(?:\n\1[^\n]*+|\n[ \t]*+(?=\n))*+)")
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

#: How strongly a part of a name says that its value is secret.
SENSITIVE = {"password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "token": 2,
             "credential": 2, "credentials": 2, "apikey": 3, "private": 1, "access": 1,
             "api": 1, "auth": 1, "signing": 1, "encryption": 1, "key": 1}
#: Values that stand for a secret to be filled in.
PLACEHOLDERS = {"null", "none", "true", "false", "changeme", "example", "password", "secret",
                "token", "undefined", "required", "string"}
#: Words of messages to people, which passphrases do without.
MESSAGE_WORDS = {"a", "an", "the", "your", "is", "are", "to", "of", "for", "not", "must", "enter",
                 "please", "invalid", "wrong", "missing", "password", "secret", "token"}
MIN_SCORE = 3
MIN_LITERAL_CHARS = 6


def may_assign(text: str) -> bool:
    """Whether ``ASSIGN`` can match at all; most texts are told apart without a search for it."""
    if ":" not in text and "=" not in text:
        return False
    lower = text.lower()
    return any(word in lower for word in ASSIGN_WORDS)


def has_long_hex(text: str) -> bool:
    return b"x" * 24 in text.encode("utf-8", "replace").translate(HEX_DIGITS)


def pattern_findings(text: str) -> list[tuple[int, int, str]]:
    found = []
    if may_assign(text):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if has_long_hex(text):
        found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return found


def name_score(name: str) -> int:
    """Sum over the parts of a name; a part like "dbpassword" counts by how it ends."""
    score = 0
    for part in map(str.lower, NAME_PART.findall(name)):
        score += SENSITIVE.get(part) or max(
            (n for word, n in SENSITIVE.items() if n > 1 and part.endswith(word)), default=0)
    return score


def mixed(word: str) -> bool:
    return any(c.isdigit() for c in word) and any(c.isalpha() for c in word)


def literal_score(literal: str, quoted: bool) -> int:
    """1 for a mix of letters and digits, 0 for other quoted values and passphrases, else negative."""
    words = literal.split()
    if (len(literal) < MIN_LITERAL_CHARS or literal.lower() in PLACEHOLDERS
            or len(set(literal)) < 4 or literal[0] in "<$%{"):
        return -9
    if any(len(w) >= MIN_LITERAL_CHARS and mixed(w) for w in words):
        return 1
    phrase = len(words) > 2 and all(w.isalnum() and w == w.lower() for w in words)
    return 0 if quoted and (len(words) == 1 or phrase and not MESSAGE_WORDS & set(words)) else -9


def receivers(text: str, operator: re.Match) -> list[str]:
    """Names that the value after the operator may be assigned to."""
    end = operator.start()
    while end and text[end - 1] in " \t":
        end -= 1
    near = NAME.search(text, max(0, end - 96), end)
    names = [near[1]] if near else []
    if "=" in operator[0]:
        line = max(text.rfind("\n", max(0, end - TYPED_CHARS), end) + 1, end - TYPED_CHARS)
        typed = TYPED.search(text, line, end)
        if typed:
            names = [n for n in names if n.lower() not in TYPES] + [typed[typed.lastindex]]
    return names


def value_parts(text: str, at: int, may_join: bool) -> tuple[list[tuple[int, int, bool]], int]:
    """(start, end, quoted) of each part of the value at ``at``, and where the value ends."""
    parts = []
    while value := VALUE.match(text, GAP.match(text, at).end()):
        group, at = value.lastindex, value.end()
        default = DEFAULT.match(text, at) if group == WORD_GROUP else None
        if default and (value := VALUE.match(text, default.end())):
            group, at = value.lastindex, value.end()
        parts.append((*trimmed(text, *value.span(group)), group != WORD_GROUP))
        join = JOIN.match(text, at) if may_join else None
        if not join:
            break
        at = join.end()
    return parts, at


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without white space around it, if it has several lines."""
    literal = text[start:end]
    if "\n" not in literal:
        return start, end
    start += len(literal) - len(literal.lstrip())
    return start, start + len(literal.strip())


def assignments(text: str) -> list[tuple[list[str], list[tuple[int, int, bool]]]]:
    """Names and the parts of the value they receive, in the order of the text."""
    places = [(op.start(), op.end(), receivers(text, op), op[0])
              for operator in OPERATORS for op in operator.finditer(text)]
    places += [(m.start() - 1, m.end(), [m[1]], "(") for m in NAMED_ARGUMENT.finditer(text)]
    found, read, block_end = [], 0, 0
    for start, at, names, operator in sorted(places):
        if not names:
            continue
        block = BLOCK.match(text, at) if operator == ":" and start >= block_end else None
        if block and max(map(name_score, names)):
            block_end = block.end()
            parts = [(*trimmed(text, *block.span(2)), True)]
        else:  # a value inside another one is read without what is joined to it, so each part
            parts, end = value_parts(text, at, start >= read)  # is read a fixed number of times
            read = max(read, end)
        if parts:
            found.append((names, parts))
    return found


def assigned_literals(text: str) -> list[tuple[int, int, str]]:
    """Literals that reach a sensitive name, directly or through constants."""
    pairs = assignments(text)
    scores = [max(map(name_score, names)) for names, _ in pairs]
    if not any(scores):
        return []
    known = {name for names, _ in pairs for name in names}
    constants = defaultdict(list)
    for i, (names, parts) in enumerate(pairs):
        if any(quoted or text[a:b] in known or mixed(text[a:b]) for a, b, quoted in parts):
            for name in names:
                constants[name].append(i)

    found, seen = [], set()
    for first in sorted(range(len(pairs)), key=lambda i: -scores[i]):
        reached = [first] if scores[first] else []
        while reached:
            i = reached.pop()
            if i in seen:
                continue
            seen.add(i)
            literals = []
            for a, b, quoted in pairs[i][1]:
                places = () if quoted else constants.get(text[a:b], ())
                if places:
                    reached.append(places[max(0, bisect_left(places, i) - 1)])
                elif quoted or len(pairs[i][1]) == 1:
                    literals.append((a, b, quoted))
            value = "".join(text[a:b] for a, b, _ in literals)
            if literals and scores[first] + literal_score(value, literals[0][2]) >= MIN_SCORE:
                found += [(a, b, "literal") for a, b, _ in literals if a < b]
    return found


def joined(findings: set[tuple[int, int, str]]) -> str:
    ordered = sorted(findings, key=lambda f: (f[0], KINDS.index(f[2]), f[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: counts per pattern and all spans."""

    def start():
        def scan(doc_id, text):
            text = text or ""
            base = pattern_findings(text)
            kinds = [kind for _, _, kind in base]
            yield (doc_id, kinds.count("assign"), kinds.count("access"), kinds.count("hex"),
                   hashlib.sha256(joined(set(base)).encode()).hexdigest(),
                   joined({*base, *assigned_literals(text)}))
        return scan

    return map_rows(docs.select("doc_id", "text"), start,
                    "doc_id long, n_assign long, n_access long, n_hex long,"
                    " base_sha256 string, spans string")


def find_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_secrets(read_table(spark, data_dir, "documents"))
