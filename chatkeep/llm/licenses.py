"""Licence notices, recognized sentence by sentence.

Each sentence of a text is normalised (lower case, words only) and looked up
among the sentences that licences are made of. The identifiers found, in
their order, are then matched against rules, each an ordered sequence of
identifiers. All of it runs as built-in column functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _gnu_notices() -> list[tuple[str, list[str]]]:
    """The notices of the GNU licences, which may be one sentence or be cut by a semicolon."""
    rules = []
    for name, title, version in (
        ("AGPL-3.0", "Affero General", "3"), ("LGPL-3.0", "Lesser General", "3"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-2.0", "Library General", "2"), ("LGPL-2.0", "Lesser General", "2"),
        ("GPL-3.0", "General", "3"), ("GPL-2.0", "General", "2"), ("GPL-1.0", "General", "1"),
    ):
        terms = f"you can redistribute it and/or modify it under the terms of the GNU {title} Public License"
        for which in (f"either version {version} of the License, or (at your option) any later version", f"either version {version} of the License, or any later version", f"version {version} of the License"):
            rules += [(name, [f"{terms} as published by the Free Software Foundation, {which}"]), (name, [f"{terms} as published by the Free Software Foundation", which])]
        rules += [(name, [f"{terms}{comma} version {version}{rest}"]) for comma in ("", ",") for rest in ("", " as published by the Free Software Foundation", ", as published by the Free Software Foundation")]
    return rules


def _named_notices() -> list[tuple[str, list[str]]]:
    """One-sentence notices that name the licence."""
    rules = []
    for licence, title in (
        ("MIT", "MIT License"), ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache License, Version 2.0"), ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-2-Clause", "BSD 2-Clause License"),
        ("GPL-3.0", "GNU General Public License v3.0"), ("MPL-2.0", "Mozilla Public License 2.0"), ("ISC", "ISC License"),
    ):
        for rest in ("", " - see the LICENSE file for details", " - see the LICENSE.md file for details", " - see the [LICENSE](LICENSE) file for details", " - see the [LICENSE.md](LICENSE.md) file for details"):
            rules.append((licence, [f"This project is licensed under the {title}{rest}"]))
    for code, title in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ):
        rules += [(f"CC-{code}-4.0", [f"This work is licensed under {the} Creative Commons {title} 4.0 International License"]) for the in ("a", "the")]
    return rules


_BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
]
_ADVERTISING = "All advertising materials mentioning features or use of this software must display the following acknowledgement"
_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission",
)

#: Rules by order: licence and the sentences, one after the other, that state it.
RULES: list[tuple[str, list[str]]] = [
    ("MIT", [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ]),
    ("Apache-2.0", [
        "Licensed under the Apache License, Version 2.0 (the \"License\")",
        "you may not use this file except in compliance with the License",
    ]),
    ("ISC", [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ]),
    *(("BSD-3-Clause", [*_BSD, clause]) for clause in _ENDORSEMENT),
    ("BSD-2-Clause", _BSD),
    *(("BSD-4-Clause", [*_BSD, _ADVERTISING, clause]) for clause in _ENDORSEMENT),
    ("BSD-4-Clause", [*_BSD, _ADVERTISING]),
    ("MPL-2.0", [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ]),
    ("ISC", [
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ]),
    *_gnu_notices(),
    *_named_notices(),
    ("Zlib", ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"]),
    ("BSL-1.0", ["Distributed under the Boost Software License, Version 1.0"]),
    ("EPL-2.0", ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0"]),
    ("EPL-2.0", ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0 which accompanies this distribution, and is available at https://www.eclipse.org/legal/epl-2.0"]),
    ("EPL-1.0", ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"]),
    ("Unlicense", ["This is free and unencumbered software released into the public domain"]),
    ("CC0-1.0", ["To the extent possible under law, the author has waived all copyright and related or neighboring rights"]),
    ("CC0-1.0", ["To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"]),
    ("CC0-1.0", ["CC0 1.0 Universal"]),
    ("CC0-1.0", ["Licensed under CC0 1.0"]),
    ("GPL-3.0", ["This work is licensed under the GNU General Public License, version 3"]),
    ("GPL-2.0", ["This work is licensed under the GNU General Public License, version 2"]),
    ("Apache-2.0", ["Licensed under the Apache License, Version 2.0"]),
    ("MIT", ["Released under the MIT License"]),
    ("MIT", ["Licensed under the MIT License"]),
    ("CC-BY-4.0", ["Licensed under CC BY 4.0"]),
    ("CC-BY-SA-4.0", ["Licensed under CC BY-SA 4.0"]),
    ("CC-BY-NC-4.0", ["Licensed under CC BY-NC 4.0"]),
    ("all-rights-reserved", ["All rights reserved"]),
]

#: Identifiers that an SPDX line may name; those of the GNU licences without -only, -or-later or +.
SPDX = (
    "0BSD AFL-3.0 AGPL-1.0 AGPL-3.0 Apache-1.1 Apache-2.0 Artistic-1.0 Artistic-2.0 BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-4-Clause BSL-1.0 BUSL-1.1"
    " CC-BY-3.0 CC-BY-4.0 CC-BY-NC-4.0 CC-BY-NC-SA-4.0 CC-BY-NC-ND-4.0 CC-BY-ND-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 CECILL-2.1 CPL-1.0 ECL-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2"
    " GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 HPND ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 LPPL-1.3c MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA OFL-1.1 OpenSSL OSL-3.0 PHP-3.01 PostgreSQL"
    " PSF-2.0 Python-2.0 Ruby SSPL-1.0 Unicode-3.0 Unicode-DFS-2016 Unlicense UPL-1.0 Vim W3C WTFPL X11 Zlib ZPL-2.1"
).split()
_GAP = "[^a-z0-9]+"
#: Sentences that hold a name, and how the rules have them.
NAMED = [
    ("neither", rf"neither{_GAP}the{_GAP}names?\b(?s:.{{1,300}}?)\bnor{_GAP}(?:the{_GAP})?names?{_GAP}of{_GAP}(?:its|their|any|the|other|{_GAP})*contributors", "neither the name of the copyright holder nor the names of its contributors"),
    ("waived", rf"to the extent possible under law\b(?s:.{{1,300}}?)\bwaived{_GAP}all{_GAP}copyright{_GAP}and{_GAP}related{_GAP}or{_GAP}neighboring{_GAP}rights", "\nto the extent possible under law the author has waived all copyright and related or neighboring rights\n"),
]


def normalised(sentence: str) -> str:
    """Lower-case words with one space between them, as the scan sees them."""
    return " ".join(re.findall("[a-z0-9]+", sentence.lower()))


def _identifiers(text: Column, known: list[str]) -> Column:
    """Identifiers of the known sentences of a text in their order, as `` 3  4 ``."""
    ended = F.regexp_replace(text, r"[.!?:;]+[^a-z0-9\s]*(?=\s|$)", "\n")
    sentences = F.split(F.regexp_replace(ended, r"[^a-z0-9\n]+", " "), r" ?\n[ \n]*")
    places = F.transform(sentences, lambda s: F.array_position(F.lit(known), F.trim(s)))
    return F.array_join(F.transform(F.filter(places, lambda k: k > 0), lambda k: F.concat(F.lit(" "), k.cast("string"), F.lit(" "))), "")


def _spdx(text: Column) -> Column:
    """Licences that the SPDX lines of a lower-case text name, in their order."""
    lines = F.regexp_extract_all(text, F.lit(r"spdx-license-identifier:([^\n]*)"), F.lit(1))
    words = F.split(F.regexp_replace(F.array_join(lines, " "), r"(?<=[0-9])(?:-only|-or-later|\+)(?![a-z0-9-])", ""), r"[^a-z0-9.+-]+")
    names = F.create_map(*(F.lit(x) for name in SPDX for x in (name.lower(), name)))
    found = F.array_compact(F.transform(words, lambda w: F.try_element_at(names, w)))
    return F.when(text.contains("spdx-license-identifier:"), found).otherwise(F.array().cast("array<string>"))


def _paragraphs(text: Column) -> Column:
    """``text`` with its wrapped lines joined; a line without letters or digits, or with a copyright, ends a paragraph."""
    parted = F.regexp_replace(text, r"\n[^\p{L}\p{N}\n]*(?=\n)", "\n")
    parted = F.when(text.contains("copyright"), F.regexp_replace(parted, r"(copyright\s+(?:\(c\)|©|[0-9])[^\n]*\n)", "$1\n")).otherwise(parted)
    return F.regexp_replace(parted, r"(?<!\n)\n(?!\n)", " ")


def scan_licenses(docs: DataFrame, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """Licences stated in every whole text of ``docs`` (doc_id, text).

    Returns doc_id, license (the first of licenses, else NULL), licenses (those
    that SPDX lines name, then those of all matching rules in the order of
    ``rules``) and n_sentences (licence sentences and SPDX names found). A rule matches when its sentences
    follow one another with no other licence sentence between, and aren't part of a longer rule that matches. Sentences may
    end with the line or run over it. NULL and empty texts state nothing.
    """
    known = list(dict.fromkeys(normalised(s) for _, sentences in rules for s in sentences))
    patterns = [(name, "".join(f" {known.index(normalised(s)) + 1} " for s in sentences)) for name, sentences in rules]
    text = F.lower(F.coalesce("text", F.lit("")))
    for word, pattern, known_as in NAMED:
        text = F.when(text.contains(word), F.regexp_replace(text, pattern, known_as)).otherwise(text)
    # a notice stands on lines of its own, or is wrapped over several
    found = docs.select("doc_id", _spdx(text).alias("spdx"), _identifiers(text, known).alias("lines"), _identifiers(_paragraphs(text), known).alias("wrapped"))

    def holds(column: str, pattern: str) -> Column:
        """Whether the sentences of a rule stand in a text other than as part of a longer rule."""
        rest = F.col(column)
        for longer in sorted({p for _, p in patterns if pattern in p and p != pattern}, key=len, reverse=True):
            rest = F.replace(rest, F.lit(longer), F.lit("|"))
        return rest.contains(pattern)

    stated = [F.when(holds("lines", p) | holds("wrapped", p), F.lit(name)) for name, p in patterns]
    sentences = F.greatest(*(F.size(F.split(F.trim(c), " +")) - F.when(F.length(c) == 0, 1).otherwise(0) for c in ("lines", "wrapped"))) + F.size("spdx")
    found = found.select("doc_id", F.array_distinct(F.concat("spdx", F.array_compact(F.array(*stated)))).alias("licenses"), sentences.alias("n_sentences"))
    return found.select("doc_id", F.get("licenses", F.lit(0)).alias("license"), "licenses", "n_sentences")
