"""Finds the licences that documents state, sentence by sentence.

A text is reduced to words, line ends and sentence ends, so that wrapping, indents,
comment marks and list numbers do not matter.  A known sentence must end where a
sentence or line ends, and a short one must also start where one starts; both may run
over several lines.

Some sentences name a licence by themselves: notices ("Licensed under ..."), titles
of full texts, and tags for machines.  Other licences are ordered rules over several
sentences; other text may lie between them.  Rules are tried in order, and a rule
that matches uses up its sentences, so the longer of two related licences wins.

Null and empty texts state no licence.  Repeated rows are each searched, alike.
"""

from __future__ import annotations

import json
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known sentences by name, from the licences' published texts; ``___`` stands for up to twelve words.
#: A sentence whose name is a licence's (with a capital or digit first) is enough for that licence.
SENTENCES = {
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                  "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                  "subject to the following conditions"],
    "mit-keep-notice": ["The above copyright notice and this permission notice shall be included in all copies or "
                        "substantial portions of the Software",
                        "The above copyright notice and this permission notice (including the next paragraph) shall be "
                        "included in all copies or substantial portions of the Software"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and "
                   "the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the distribution"],
    "bsd-advertising": ["All advertising materials mentioning features or use of this software must display the following "
                        "acknowledgement"],
    "bsd-endorse": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                    "promote products derived from this software without specific prior written permission",
                    "Neither the name of ___ nor the names of ___ may be used to endorse or promote products derived from "
                    "this software without specific prior written permission",
                    "The name of ___ may not be used to endorse or promote products derived from this software without "
                    "specific prior written permission"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted"],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
             "to alter it and redistribute it freely, subject to the following restrictions"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    "CC0-1.0": ["Creative Commons Legal Code\n\nCC0 1.0 Universal",
                "To the extent possible under law, ___ has waived all copyright and related or neighboring rights to ___"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License",
                   "Apache License\nVersion 2.0, January 2004"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "\"Contributor\" means each individual or legal entity that creates, contributes to the creation of, or owns "
                "Covered Software"],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may "
                "not use this file except in compliance with the License",
                "Mozilla Public License\nVersion 1.1"],
    "gpl1-text": ["GNU General Public License\nVersion 1, February 1989"],
    "gpl2-text": ["GNU General Public License\nVersion 2, June 1991"],
    "gpl3-text": ["GNU General Public License\nVersion 3, 29 June 2007"],
    "lgpl2-text": ["GNU Library General Public License\nVersion 2, June 1991"],
    "lgpl21-text": ["GNU Lesser General Public License\nVersion 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License\nVersion 3, 29 June 2007"],
    "agpl3-text": ["GNU Affero General Public License\nVersion 3, 19 November 2007"],
}

#: Sentences of this many words are unmistakable, so that text without a full stop may precede them.
LONG = 12

#: Licences of several sentences in the order they are tried: name and the sentences it takes, in order.
#: The full GNU texts end with a sample notice, which says nothing about later versions of this text.
RULES = [
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-keep-notice"]),
    *[(licence, [text, *sample]) for licence, text, notice in [
        ("GPL-1.0", "gpl1-text", "GPL-1.0-or-later"), ("GPL-2.0", "gpl2-text", "GPL-2.0-or-later"),
        ("GPL-3.0", "gpl3-text", "GPL-3.0-or-later"), ("LGPL-2.0", "lgpl2-text", "LGPL-2.0-or-later"),
        ("LGPL-2.1", "lgpl21-text", "LGPL-2.1-or-later"), ("AGPL-3.0", "agpl3-text", "AGPL-3.0-or-later"),
    ] for sample in ([notice], [])],
]

#: How notices name licences, as patterns over normalised text; a blank also stands for a line end.
NAMES = {
    "MIT": "mit(?: x11)?",
    "Apache-2.0": "apache(?: software)?(?: license)?(?: version| v)? ?v?2(?:[.]0)?",
    "Apache-1.1": "apache(?: software)?(?: license)?(?: version| v)? ?v?1[.]1",
    "MPL-2.0": r"(?:mpl|mozilla public license)(?: mpl)?(?: version| v[|\s]*)? ?v?2(?:[.]0)?",
    "MPL-1.1": r"(?:mpl|mozilla public license)(?: mpl)?(?: version| v[|\s]*)? ?v?1[.]1",
    "EPL-2.0": r"(?:epl|eclipse public license)(?: version| v[|\s]*)? ?v?2(?:[.]0)?",
    "EPL-1.0": r"(?:epl|eclipse public license)(?: version| v[|\s]*)? ?v?1(?:[.]0)?",
    "BSD-4-Clause": "(?:bsd 4 clause|(?:4|four) clause bsd|original bsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|(?:3|three) clause bsd|(?:new|revised|modified) bsd)",
    "BSD-2-Clause": "(?:bsd 2 clause|(?:2|two) clause bsd|(?:simplified|freebsd) bsd)",
    "0BSD": "(?:0bsd|zero clause bsd)",
    "ISC": "isc",
    "Zlib": "zlib",
    "Unlicense": "unlicense",
    "BSL-1.0": "(?:bsl|boost software license)(?: version| v)? ?1[.]0",
    "CC0-1.0": "(?:(?:creative commons )?cc0|creative commons zero)(?: v?1[.]0)?(?: universal)?(?: public domain dedication)?",
}
_CC = {"by": "attribution", "nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s?(?: works)?"}
_CC_TEXTS = []
for _kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"):
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _name, _number = f"CC-{_kind.upper()}-{_version}", re.escape(_version)
        _long = " ".join(_CC[part] for part in _kind.split("-"))
        NAMES[_name] = (f"(?:(?:cc|creative commons) {_kind.replace('-', ' ')}|(?:creative commons )?{_long})(?: license)?"
                        f"(?: version)? v?{_number}(?: international| unported| generic|(?: [a-z]+){{1,3}} license)?"
                        f"(?: public)?(?: license)?(?: cc {_kind.replace('-', ' ')} {_number})?")
        _CC_TEXTS.append((_name, f"creative commons {_long} {_number} international public license"))
        _CC_TEXTS.append((_name, f"creative commons legal code {_long} {_number}(?: unported| generic)?"))

#: Notices that the GNU licences recommend.
_WORD, _GAP = r"[^\s|]+", r"(?:\s{1,2})"
_LATER = "(?:[+]| or(?: at your option)?(?: any)? (?:later|newer)(?: version)?)"
_GNU_NOTICES = []
for _short, _kind, _versions in (("GPL", "general", ("1.0", "2.0", "3.0")), ("AGPL", "affero general", ("3.0",)),
                                 ("LGPL", "(?:lesser|library) general", ("2.0", "2.1", "3.0"))):
    for _version in _versions:
        _number = re.escape(_version).replace(r"\.0", r"(?:\.0)?")
        _full = f"gnu {_kind} public license"
        for _name, _end in ((f"{_short}-{_version}-or-later", _LATER), (f"{_short}-{_version}", "(?: only)?")):
            NAMES[_name] = (rf"(?:(?:(?:gnu )?{_short.lower()}|{_full})(?: {_short.lower()})?(?: license)?"
                            rf"(?: version| v[|\s]*)? ?v?{_number}{_end}|version {_number}{_end} of the {_full})")
            _GNU_NOTICES.append((_name, (
                rf"free software[|\s]+you (?:can|may) redistribute it and or modify it under the terms of "
                rf"(?:the )?{_full}(?: as published by the free software foundation[|\s]+(?:either )?version {_number}"
                rf"(?: of the license)?{_end}| version {_number}{_end} as published by the free software foundation)")))

#: What comes before a licence's name in a notice, anywhere in a sentence unless it is denied.
_NOTICE = (r"(?<![^\s|])(?<!(?:\bnot|n t|\bnever|\bno longer|\bcannot)(?: be| been| yet| also)? )"
           r"(?:(?:licensed|released|distributed|published|available|provided) under (?:(?:the )?terms of )?"
           r"(?:(?:either|both|any|one)(?: of)? )?(?:the |an? )?"
           r"|licenses this (?:file|work|software) to you under (?:the )?"
           r"|spdx license identifier[|\s]+)")
#: A line or heading of its own: "License: MIT".
_HEADING = r"(?:(?:project|software|code) )?licenses?[|\s]{1,3}(?:the )?"
#: A notice may go on with further licences: "under the MIT License or the Apache License, and texts under CC BY 4.0".
_FURTHER = r"\G (?:(?:and|or|and or) )?(?:(?:(?!not |never )[a-z]+ ){0,3}?under )?(?:the )?"
#: "License", a number or "later" ends a name for certain; after other names only some words may follow.
_NAME_END = (r"(?![^\s|])(?! (?:style|like|compatible)\b)(?:(?![^|\n])|(?<=license|licenses|later|newer|version|[0-9])"
             r"|(?= (?:see|and|or|with|at your|unless|except|the license|https?|apache|mit|bsd|gpl|gnu|mpl|cc)\b))")

#: Texts without any of these state no known licence.
_HINTS = ["licen", "permission", "redistribution", "commons"]
_RARE_HINTS = r"(?:public|released|distributed|published|available|provided)\W+(?:domain|under)\b|extent\W+possible"

#: Replacements that leave words with single blanks or line ends between them, and ``|`` for the end of a sentence.
_NORMAL = [("licence", "license"), (r"[^a-z0-9\n.!?:+]+", " "), (" ?\n ?", "\n"), (r" ?[.!?:]+(?![^ \n]) ?", "|"), ("^ | $", "")]


def _pattern(sentence: str) -> str:
    """A known sentence as a pattern over normalised text."""
    for old, new in _NORMAL:
        sentence = re.sub(old, new, sentence.lower().replace("___", "+++"))
    return re.escape(sentence).replace(r"\ ", " ").replace("\\\n", " ").replace(r"\|", r"[|\s]+").replace(
        r"\+\+\+ ", rf"(?:{_WORD}[|\s]+){{1,12}}?").replace(r"\+\+\+", rf"{_WORD}(?:[|\s]+{_WORD}){{0,11}}?")


def _patterns() -> tuple[str, list[tuple[str, str]]]:
    """One pattern that finds all known sentences, and one per name that tells them apart."""
    texts = [(name, _pattern(s), len(s.split()) >= LONG) for name, sentences in SENTENCES.items() for s in sentences]
    long = [(name, p) for name, p, is_long in texts if is_long] + _GNU_NOTICES
    short = [(name, p) for name, p, is_long in texts if not is_long] + _CC_TEXTS
    named = [(name, f"{words}(?: public)?(?: licenses?){{0,2}}") for name, words in NAMES.items()]
    start, end = r"(?<![^|\n])(?:(?:[0-9]{1,2}|[a-z]) )?", r"(?:(?![^|\n])|(?= (?:see|and|or|with|the license|https?)\b))"
    any_long, any_short, any_name = ("|".join(pattern for _, pattern in group) for group in (long, short, named))
    notice = rf"(?:{_NOTICE}|{start}{_HEADING}|{_FURTHER})(?:{any_name}){_NAME_END}"
    every = rf"(?:(?<![^\s|])(?:{any_long})|{start}(?:{any_short})){end}|{notice}"
    return every.replace(" ", _GAP), [
        (name, rf"(?<![^\s|])(?:{p})\z".replace(" ", _GAP)) for name, p in long + short + named]


def _names(text: Column) -> Column:
    """The names of the known sentences in a text, in order, as ``<a><b>``."""
    every, each = _patterns()
    for old, new in _NORMAL:
        text = F.regexp_replace(text, old, new)
    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(every), F.lit(0)), lambda s: F.coalesce(
        *[F.when(s.rlike(pattern), f"<{name}>") for name, pattern in each])), "")


def _licences(names: Column) -> Column:
    """Applies the rules in order to the sentences' names, then takes the sentences that are enough by themselves."""
    rules = F.from_json(F.lit(json.dumps([
        {"licence": licence, "pattern": "(.*?)".join(f"<{re.escape(s)}>" for s in sentences),
         "rest": "".join(f"${i}" for i in range(1, len(sentences)))} for licence, sentences in RULES])),
        "array<struct<licence:string,pattern:string,rest:string>>")
    start = F.struct(names.alias("names"), F.array().cast("array<string>").alias("found"))
    return F.aggregate(rules, start, lambda state, rule: F.when(
        F.rlike(state["names"], rule["pattern"]),
        F.struct(F.regexp_replace(state["names"], rule["pattern"], rule["rest"]).alias("names"),
                 F.array_append(state["found"], rule["licence"]).alias("found"))).otherwise(state),
        lambda state: F.array_union(state["found"], F.regexp_extract_all(state["names"], F.lit("<([A-Z0-9][^>]*)>"), F.lit(1))))


def licences(text: Column) -> Column:
    """The different licences that a text states, sorted by name."""
    plain = F.lower(text)
    hinted = reduce(or_, [plain.contains(hint) for hint in _HINTS]) | plain.rlike(_RARE_HINTS)
    # A list of one, so that the names are found once and not for every rule.
    found = F.flatten(F.transform(F.array(_names(plain)), _licences))
    return F.when(hinted, F.array_sort(found)).otherwise(F.array().cast("array<string>"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that every document states."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select("doc_id", licences(F.col("text")).alias("licences"))
