"""Plain, slow versions of the text operators, and odd rows to try them on."""

import hashlib
import re
from collections import defaultdict

#: Made up for the tests: odd texts, some of them corrupted on purpose.
ODD_TEXTS = [
    None, "", " ", "\n\t ", "a", "A b", "one two three four", "one two three four five", "One  two\tTHREE four five",
    "wörd é ß 漢字 漢字漢字", "\x00\x1c\x1d a\x85b\xa0c d", "Licensed under the MIT License. MIT license, mit-license",
    "Licensd under the Apache Licence, Version 2.0; the GNU General Public License, version 3.",
    "mail a@b.co, x.y+z@mail-1.example.com@c.d ip 1.2.3.4.5.6.7.8 999.1.1.1 card 4111 1111-1111 1111 tel +1 (415) 555-0100",
    "@b.c@d.e a@b a@b.c_x@d.e +1+1234567890 " + "1" * 5000 + ".1.1.1", "x" * 30_000, "ab " * 9_000, " " * 20_000 + "end",
    "don't stop'S \n\n  12345 ...!!! <|endoftext|> <|startoftext|>", "é ́ äb \U0001F600\U0001F600",
]

_UPPER = {c: c + 32 for c in range(65, 91)}


def lower(text):
    return (text or "").translate(_UPPER)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if 0 < len(words) < 5:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def near_groups(rows):
    """``{doc_id: (set size, least id of its group)}`` by comparing all pairs that share a shingle."""
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = defaultdict(list)
    for i, own in sets.items():
        for s in own:
            holders[s].append(i)
    for a, b in {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}:
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            x, y = root(a), root(b)
            parent[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), root(i)) for i in sets}


def duplicate_groups(rows):
    """``{doc_id: (keep_id, group size, digest)}``."""
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    return {i: (min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}


def license_names(text):
    """Number of words, and places and labels of the exact licence names."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    found = [(i, label) for phrase, label in (("mit license", "mit"), ("apache license", "apache"),
                                              ("general public license", "gpl"))
             for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in found})))


def certain_spans(text):
    """Personal data by the plain patterns, one after the other."""
    text, out = text or "", []
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(d[::-1])) % 10 == 0
    patterns = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(len(p) < 9 and int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    )
    for order, (kind, pattern, holds) in enumerate(patterns):
        out += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if holds(m[0])]
    return [s for *_, s in sorted(out)]
