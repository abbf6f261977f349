"""Licence notices in texts, from ordered signature rules.

A rule pairs one licence with one way to name it: an SPDX tag, a grant
("licensed under ..."), the licence's address, or its plain name.  A rule is
tried only on texts that hold one of its keywords, and every match of its
pattern holds one, so the prefilter loses nothing.  A match that lies inside one
of a rule with higher priority is suppressed, so "licensed under the GNU Lesser
General Public License" names one licence and not two.

Three phrases are always looked for word by word, whatever the rules find.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.arrays import WordHasher, text_blocks

SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licences: label, keywords of which every match of the name holds one, the name as a pattern, and the address.
LICENCES = [
    ("agpl-3.0", "affero|agpl", r"(?:gnu )?affero general public licen[sc]e|\bagpl", r"gnu\.org/licenses/agpl"),
    ("lgpl", "lesser|lgpl", r"(?:gnu )?lesser general public licen[sc]e|gnu lesser gpl|\blgpl", r"gnu\.org/licenses/lgpl"),
    ("gpl-2.0", "general public|gpl", r"(?:gnu )?general public licen[sc]e,? (?:version |v)2(?:\.0)?\b|\bgpl[ -]?v?2(?:\.0)?\b", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2"),
    ("gpl-3.0", "general public|gpl", r"(?:gnu )?general public licen[sc]e,? (?:version |v)3(?:\.0)?\b|\bgpl[ -]?v?3(?:\.0)?\b", r"gnu\.org/licenses/gpl-3"),
    ("gpl", "gnu", r"gnu (?:general public licen[sc]e|gpl)", r"gnu\.org/licenses/gpl"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[sc]e", r"gnu\.org/licenses/fdl"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[sc]e,? (?:version |v)?1\.1", r"apache\.org/licenses/license-1\.1"),
    ("apache-2.0", "apache", r"apache (?:software )?licen[sc]e(?:,? (?:version |v)?2(?:\.0)?)?\b", r"apache\.org/licenses/license-2\.0"),
    ("mit", "mit licen|mit/x11", r"(?:the )?\bmit(?:/x11)? licen[sc]e", r"opensource\.org/licenses?/mit"),
    ("x11", "x11", r"x11 licen[sc]e", r"x\.org/releases/current/doc/xorg-docs/license"),
    ("bsd-2-clause", "bsd", r"(?:simplified |freebsd |2-clause )bsd(?: licen[sc]e)?|bsd 2-clause(?: licen[sc]e)?", r"opensource\.org/licenses?/bsd-2-clause"),
    ("bsd-3-clause", "bsd", r"(?:new |modified |revised |3-clause )bsd(?: licen[sc]e)?|bsd 3-clause(?: licen[sc]e)?", r"opensource\.org/licenses?/bsd-3-clause"),
    ("bsd-4-clause", "bsd", r"(?:original |4-clause )bsd(?: licen[sc]e)?|bsd 4-clause(?: licen[sc]e)?", r"spdx\.org/licenses/bsd-4-clause"),
    ("bsd", "bsd", r"bsd(?:-style)? licen[sc]e", r"opensource\.org/licenses?/bsd-license"),
    ("isc", "isc licen", r"\bisc licen[sc]e", r"opensource\.org/licenses?/isc"),
    ("zlib", "zlib", r"zlib(?:/libpng)? licen[sc]e", r"opensource\.org/licenses?/zlib"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e,? (?:version |v)?1\.1", r"mozilla\.org/mpl/1\.1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e(?:,? (?:version |v)?2(?:\.0)?)?\b", r"mozilla\.org/mpl/2\.0"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e,? (?:- ?|version |v)?1\.0", r"eclipse\.org/legal/epl-v10"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e(?:,? (?:- ?|version |v)?2\.0)?", r"eclipse\.org/legal/epl-2\.0"),
    ("cddl-1.0", "development and distribution", r"common development and distribution licen[sc]e", r"opensource\.org/licenses?/cddl"),
    ("cpl-1.0", "common public", r"common public licen[sc]e", r"opensource\.org/licenses?/cpl"),
    ("artistic-2.0", "artistic licen", r"artistic licen[sc]e(?: 2\.0)?", r"opensource\.org/licenses?/artistic"),
    ("bsl-1.0", "boost software", r"boost software licen[sc]e", r"boost\.org/license"),
    ("busl-1.1", "business source", r"business source licen[sc]e", r"mariadb\.com/bsl"),
    ("eupl-1.2", "european union public", r"european union public licen[sc]e", r"joinup\.ec\.europa\.eu/.{0,40}eupl"),
    ("ms-pl", "microsoft public", r"microsoft public licen[sc]e", r"opensource\.org/licenses?/ms-pl"),
    ("ofl-1.1", "open font", r"sil open font licen[sc]e", r"scripts\.sil\.org/ofl"),
    ("odbl-1.0", "database licen", r"open (?:data commons open )?database licen[sc]e", r"opendatacommons\.org/licenses/odbl"),
    ("odc-by-1.0", "commons attribution", r"open data commons attribution licen[sc]e", r"opendatacommons\.org/licenses/by"),
    ("pddl-1.0", "dedication and licen", r"public domain dedication and licen[sc]e", r"opendatacommons\.org/licenses/pddl"),
    ("python-2.0", "python software|psf licen", r"python software foundation licen[sc]e|psf licen[sc]e", r"docs\.python\.org/.{0,20}license"),
    ("php-3.01", "php licen", r"\bphp licen[sc]e", r"php\.net/license"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e", r"postgresql\.org/about/licence"),
    ("unlicense", "the unlicense", r"the unlicense", r"unlicense\.org"),
    ("wtfpl", "wtfpl", r"\bwtfpl\b", r"wtfpl\.net"),
    ("cc0-1.0", "cc0|creative commons", r"\bcc0(?:[ -]1\.0)?\b|creative commons zero", r"creativecommons\.org/publicdomain/zero"),
    ("cc-by-nc-nd", "cc by|cc-by|cc attribution|cc-attribution|creative commons", r"(?:cc|creative commons)[ -](?:by|attribution)[ -](?:nc|non-?commercial)[ -](?:nd|no-?deriv\w*)", r"creativecommons\.org/licenses/by-nc-nd"),
    ("cc-by-nc-sa", "cc by|cc-by|cc attribution|cc-attribution|creative commons", r"(?:cc|creative commons)[ -](?:by|attribution)[ -](?:nc|non-?commercial)[ -](?:sa|share-?alike)", r"creativecommons\.org/licenses/by-nc-sa"),
    ("cc-by-nc", "cc by|cc-by|cc attribution|cc-attribution|creative commons", r"(?:cc|creative commons)[ -](?:by|attribution)[ -](?:nc|non-?commercial)", r"creativecommons\.org/licenses/by-nc/"),
    ("cc-by-nd", "cc by|cc-by|cc attribution|cc-attribution|creative commons", r"(?:cc|creative commons)[ -](?:by|attribution)[ -](?:nd|no-?deriv\w*)", r"creativecommons\.org/licenses/by-nd"),
    ("cc-by-sa", "cc by|cc-by|cc attribution|cc-attribution|creative commons", r"(?:cc|creative commons)[ -](?:by|attribution)[ -](?:sa|share-?alike)", r"creativecommons\.org/licenses/by-sa"),
    ("cc-by", "cc by|cc-by|cc attribution|cc-attribution|creative commons", r"\bcc[ -]by\b|creative commons attribution", r"creativecommons\.org/licenses/by/"),
    ("public-domain", "public domain", r"(?:in|to) the public domain", r"creativecommons\.org/publicdomain/mark"),
    ("proprietary", "proprietary", r"proprietary (?:and confidential|licen[sc]e|software)", None),
]
#: Ways to name a licence by its name, first wins: the keywords that it adds, the pattern, and how sure it is.
GRANTS = [
    ("licensed under|licenced under", r"licen[sc]ed under (?:the )?(?:terms of (?:the )?)?(?:{name})(?:[ ,]+(?:version )?v?\d(?:\.\d)*)?", 0.95),
    ("released under|distributed under|available under|published under",
     r"(?:released|distributed|available|published) under (?:the )?(?:terms of (?:the )?)?(?:{name})(?:[ ,]+(?:version )?v?\d(?:\.\d)*)?", 0.95),
]
RIGHTS = [("copyright", "copyright|(c)|©", r"(?:copyright|\(c\)|©)\s*(?:\(c\)|©)?\s*(?:19|20)\d\d", 0.5),
          ("reserved", "all rights reserved", r"all rights reserved", 0.6)]


def signature_rules() -> list[tuple[tuple[str, ...], str, str, float]]:
    """``(keywords, label, pattern, confidence)`` in order of priority.

    Each of the keywords is a list of alternatives, joined by ``|``, of which every match holds at least one.
    """
    rules = [(("spdx-license-identifier:",), label, rf"spdx-license-identifier:\s*{re.escape(label)}(?:-only|-or-later)?\b", 1.0)
             for label, *_ in LICENCES]
    for grant, form, sure in GRANTS:
        rules += [((grant, keywords), label, form.format(name=name), sure) for label, keywords, name, _ in LICENCES]
    rules += [((re.match(r"[a-z.\\]+", address)[0].replace("\\", ""),), label, rf"https?://(?:www\.)?{address}[\w./-]*", 0.9)
              for label, _, _, address in LICENCES if address]
    rules += [((keywords,), label, name, 0.7) for label, keywords, name, _ in LICENCES]
    return rules + [((keywords,), label, pattern, sure) for label, keywords, pattern, sure in RIGHTS]


def detections(text: str, rules: list[tuple], held: set[str]) -> list[tuple[int, int, str, float]]:
    """Matches ``(start, end, label, confidence)`` in lower-cased ``text`` that no earlier rule's match contains.

    ``held`` names the lists of keywords of which the text holds one.
    """
    kept: list[tuple[int, int, str, float]] = []
    starts: list[int] = []
    reach: list[int] = []
    for keywords, label, pattern, sure in rules:
        if not held.issuperset(keywords):
            continue
        found = []
        for match in pattern.finditer(text):
            start, end = match.span()
            before = bisect_right(starts, start)
            if not before or reach[before - 1] < end:
                found.append((start, end, label, sure))
        if found:
            kept = sorted(kept + found)
            starts = [n[0] for n in kept]
            reach = list(accumulate((n[1] for n in kept), max))
    return kept


def holders(data: bytes, offsets: np.ndarray, word: bytes) -> list[int]:
    """The texts of a block in which ``word`` occurs; one that only starts there may be named too."""
    found, at = [], data.find(word)
    while at >= 0:
        found.append(int(np.searchsorted(offsets, at, side="right")) - 1)
        at = data.find(word, int(offsets[found[-1] + 1]))
    return found


SCAN_SCHEMA = ("id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
               "score double, notices array<struct<start:int,end:int,label:string,confidence:double>>")


def _scanner():
    patterns = signature_rules()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SEPARATORS)
        one_line = bytes.maketrans(b"\t\n\r", b"   ")

        def named(words: str) -> np.ndarray:
            data = np.frombuffer(words.encode(), np.uint8)
            return hasher(data, np.array([0, len(data)]))[0]

        rules = [(keywords, label, re.compile(pattern), sure) for keywords, label, pattern, sure in patterns]
        listed: dict[str, list[str]] = {}
        for keywords in sorted({k for r in rules for k in r[0]}):
            for word in keywords.split("|"):
                listed.setdefault(word, []).append(keywords)
        phrases = [(named(p), label) for p, label in PHRASES.items()]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("label", pa.string()), ("confidence", pa.float64())]))
        kinds = [pa.int64()] * 5 + [pa.string(), pa.string(), pa.float64(), kind]
        fields = ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"]
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                names, _, _, words = hasher(data, offsets)
                base: dict[int, list[tuple[int, str]]] = {}
                for phrase, label in phrases:
                    at = np.flatnonzero(names[:len(names) - len(phrase) + 1] == phrase[0]) if len(names) >= len(phrase) else []
                    for i in at:
                        owner = int(np.searchsorted(words, i, side="right")) - 1
                        if i + len(phrase) <= words[owner + 1] and (names[i:i + len(phrase)] == phrase).all():
                            base.setdefault(owner, []).append((int(i - words[owner]), label))
                lowered = data.tobytes().lower().translate(one_line)
                held: dict[int, set[str]] = {}
                for word, lists in listed.items():
                    for owner in holders(lowered, offsets, word.encode()):
                        held.setdefault(owner, set()).update(lists)
                rows = []
                for k, count in enumerate(np.diff(words).tolist()):
                    places = base.get(k, [])
                    notices = []
                    if k in held:
                        notices = detections(lowered[offsets[k]:offsets[k + 1]].decode("utf-8", "replace"), rules, held[k])
                    own = {label for _, label in places}
                    starts = [p for p, _ in places]
                    score = max([n[3] for n in notices] + [0.6] * bool(own) + [0.0])
                    rows.append((count, len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(own)),
                                 ",".join(sorted(own | {n[2] for n in notices})), score,
                                 [dict(zip(("start", "end", "label", "confidence"), n, strict=True)) for n in notices]))
                columns = [batch.column(0).slice(first, end - first)]
                columns += [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=fields)

    return scan


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every text, one row per document.

    ``n_words`` counts words (letters, digits and non-ASCII characters, A-Z
    lower-cased).  ``n_base``, ``first_word``, ``last_word`` and ``base_labels``
    describe where the fixed phrases stand; ``labels`` adds those of the rules.
    ``score`` is the confidence of the surest notice, 0 without any, and
    ``notices`` lists the rules' matches by character offset.  A null text is an
    empty one, with no words and no labels.
    """
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(_scanner(), SCAN_SCHEMA))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Which licences each document names, and where its standard phrases stand."""
    return scan_licences(spark.read.parquet(f"{root}/documents.parquet")).withColumnRenamed("id", "doc_id")
