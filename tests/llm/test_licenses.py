from lotflow.llm import licenses


def test_notices_and_full_texts(spark):
    s = {name: texts[0] for name, texts in licenses.SENTENCES.items()}
    bsd = f"{s['bsd-grant']}:\n\n * {s['bsd-source']}.\n * {s['bsd-binary']}.\n"
    rows = [
        ("Some words\nLicensed under CC BY-NC 4.0.\nmore", ["CC-BY-NC-4.0"]),
        ("Words. Released under the MIT License. LICENSED under the Apache License,\nVersion 2.0.", ["Apache-2.0", "MIT"]),
        (bsd, ["BSD-2-Clause"]),
        (bsd + f" * {s['bsd-endorse']}.\n", ["BSD-3-Clause"]),
        (f"{s['bsd-binary']}.\n{s['bsd-source']}.\n{s['bsd-grant']}.", []),  # not in the licence's order
        (s["mit-grant"].replace("without limitation", "without\nlimitation") + f":\n\n{s['mit-keep-notice']}.\n", ["MIT"]),
        ("We talk about the MIT License here.", []), ("", []), (None, []),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "n int, text string")
    found = docs.select("n", licenses.licences(docs["text"]).alias("found")).orderBy("n").collect()
    assert [r.found for r in found] == [wanted for _, wanted in rows]


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of Example Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
MIT = """Copyright (c) 2020 Example

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""
APACHE = """Copyright 2020 Example
Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""


def check(spark, rows):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "n int, text string")
    found = docs.select("n", licenses.licences(docs["text"]).alias("found")).orderBy("n").collect()
    assert [(rows[r.n], r.found) for r in found if r.found != rows[r.n][1]] == []


def test_published_texts_wrapped_indented_and_in_comments(spark):
    rows = []
    for text, licence in [(BSD, "BSD-3-Clause"), (MIT, "MIT"), (GPL, "GPL-3.0-or-later"), (APACHE, "Apache-2.0")]:
        lines = text.split("\n")
        rows += [(form, [licence]) for form in (
            text, text.replace("\n", "\r\n"), " ".join(text.split()), "\n".join(f"# {line}".rstrip() for line in lines),
            "\n".join(f"\t//   {line}" for line in lines), "/*\n" + "\n".join(f" * {line}" for line in lines) + "\n */\nint x;")]
    check(spark, rows)


def test_common_licences_and_their_versions(spark):
    check(spark, [
        ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General "
         "Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) "
         "any later version.", ["LGPL-2.1-or-later"]),
        ("foo is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
         "published by the Free Software Foundation; version 2 of the License.", ["GPL-2.0"]),
        ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
         "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
         "any later version.", ["AGPL-3.0-or-later"]),
        ("        GNU GENERAL PUBLIC LICENSE\n           Version 3, 29 June 2007\n\nPreamble\n\n" + GPL, ["GPL-3.0"]),
        ("        GNU GENERAL PUBLIC LICENSE\n           Version 2, June 1991\n\nPreamble", ["GPL-2.0"]),
        ("    Apache License\n   Version 2.0, January 2004\n http://www.apache.org/licenses/", ["Apache-2.0"]),
        ("Released under the GPL v2 or later.", ["GPL-2.0-or-later"]),
        ("Distributed under version 2 of the GNU General Public License.", ["GPL-2.0"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", ["MPL-2.0"]),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
         "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.", ["ISC"]),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
         "granted.", ["0BSD"]),
        ("This is free and unencumbered software released into the public domain.\n", ["Unlicense"]),
        ("Creative Commons Legal Code\n\nCC0 1.0 Universal\n", ["CC0-1.0"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
        ("Released under CC BY-ND 4.0", ["CC-BY-ND-4.0"]),
        ("Creative Commons Legal Code\n\nAttribution-NonCommercial 2.5\n", ["CC-BY-NC-2.5"]),
        ("Creative Commons Attribution 4.0 International Public License\n\nBy exercising", ["CC-BY-4.0"]),
        ("// SPDX-License-Identifier: MIT OR Apache-2.0\n", ["Apache-2.0", "MIT"]),
        ("# SPDX-License-Identifier: LGPL-3.0-or-later", ["LGPL-3.0-or-later"]),
        ("This project is licensed under the [MIT License](LICENSE).", ["MIT"]),
        ("This is not licensed under the MIT License.", []),
    ])


def test_notices_within_sentences_lists_and_headings(spark):
    check(spark, [
        ("Licensed under either of Apache License, Version 2.0 / MIT license at your option.", ["Apache-2.0", "MIT"]),
        ("Licensed under either of\n\n * Apache License, Version 2.0\n * MIT license\n\nat your option.", ["Apache-2.0", "MIT"]),
        ("License: Apache-2.0", ["Apache-2.0"]),
        ("# Example\n\n## License\n\nMIT License\n", ["MIT"]),
        ("Unless noted, content is licensed under CC BY 4.0 and code under the MIT License.", ["CC-BY-4.0", "MIT"]),
        ("As of May this tool is released under the GPL v3 or later, as before.", ["GPL-3.0-or-later"]),
        ("It was never released under the MIT License.", []), ("It isn't available under the MIT License.", []),
        ("It must not be distributed under the MIT License.", []), ("Licensed under an MIT-style license.", []),
        ("A study published under MIT supervision. Work provided under zero conditions.", []),
        ("Licensed under the MIT License and not under the GPL v3.", ["MIT"]),
        ("You need a license. MIT is a university.", []),
    ])


def test_long_texts_and_empty_tables(spark):
    text = "plain words about a licence of some kind. " * 20_000
    check(spark, [(f"{text}Released under the MIT License. {text}", ["MIT"])])
    docs = spark.createDataFrame([], "text string")
    assert docs.select(licenses.licences(docs["text"])).count() == 0
