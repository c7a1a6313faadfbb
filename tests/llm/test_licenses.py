"""Licences that contain one another, and notices that name theirs."""

from chatkeep.llm.licenses import scan_licenses

from .test_documents import documents

TERMS = """Copyright (c) 2001, Jo Doe
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice,
   this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
ADVERTISING = """3. All advertising materials mentioning features or use of this software
   must display the following acknowledgement:
   This product includes software developed by Jo Doe.
"""
NAMES = """{}. Neither the name of Jo Doe nor the names of its contributors may be used
   to endorse or promote products derived from this software without specific
   prior written permission.
"""
CASES = [
    (TERMS, ["BSD-2-Clause"]),
    (TERMS + NAMES.format(3), ["BSD-3-Clause"]),
    (TERMS + ADVERTISING + NAMES.format(4), ["BSD-4-Clause"]),
    (TERMS + ADVERTISING, ["BSD-4-Clause"]),
    (TERMS + NAMES.format(3) + "\n\n" + TERMS, ["BSD-3-Clause", "BSD-2-Clause"]),
    ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.", ["MIT"]),
    ("# Terms\nThis project is licensed under the Apache License 2.0.", ["Apache-2.0"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0\nInternational License.", ["CC-BY-SA-4.0"]),
    ("// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file LICENSE_1_0.txt)", ["BSL-1.0"]),
    ("This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0 which is available at\nhttps://www.eclipse.org/legal/epl-2.0/\n\nMore text", ["EPL-2.0"]),
    ("Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and redistribute it\nfreely, subject to the following restrictions:\n\n1. The origin", ["Zlib"]),
    ("The project is licensed.", []),
]


def test_each_text_states_its_licence(spark):
    found = {r.doc_id: r.licenses for r in scan_licenses(documents(spark, [text for text, _ in CASES])).collect()}
    assert [[x for x in found[i] if x != "all-rights-reserved"] for i in range(len(CASES))] == [want for _, want in CASES]
