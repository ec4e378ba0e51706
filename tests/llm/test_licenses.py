"""Licences in the forms in which projects give them; holders are made up."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import functions as F

from metaweave.llm import license_texts, licenses


def found(spark, texts, known=None):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = licenses.find_licenses(table, known or licenses.known_licenses(spark)).collect()
    return [r.licenses for r in sorted(rows, key=lambda r: r.doc_id)]


def test_full_texts_headers_and_titled_licences_are_found(spark):
    apache, gpl = (files("metaweave.llm").joinpath("license_files", f"{n}.txt").read_text() for n in ("Apache-2.0", "GPL-3.0-only"))
    bsd = license_texts.BSD_TWO + license_texts.BSD_THIRD + license_texts.BSD_AS_IS
    header = """# Copyright 2020 A. Person
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     https://www.apache.org/licenses/LICENSE-2.0

print(1)"""
    gnu = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

More text."""
    texts = [
        apache,
        apache.replace("Copyright [yyyy] [name of copyright owner]", "Copyright 2020 A. Person"),
        apache[: apache.index("APPENDIX")],
        gpl,
        "BSD 3-Clause License\n\nCopyright (c) 2020, A. Person\nAll rights reserved.\n\n" + bsd.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* "),
        header,
        gnu,
    ]
    names = [*["Apache-2.0"] * 3, "GPL-3.0-only", "BSD-3-Clause", "Apache-2.0", "GPL-2.0-or-later"]
    assert found(spark, texts) == [[n] for n in names]


def test_known_texts_need_no_particular_words(spark):
    notice = spark.createDataFrame([("This work is in the public domain.", "public-domain")], "text string, license string")
    known = notice.select(F.sha2(licenses.canonical(F.col("text")), 256).alias("digest"), "license")
    assert found(spark, ["Some text.\nThis work is in the Public Domain!", "Other text.", None], known) == [["public-domain"], [], []]


MIT = """MIT License

Copyright (c) 2020 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""


def test_licences_of_several_paragraphs_are_found_inside_other_text(spark):
    readme = f"# A tool\n\nIt does things.\n\n## License\n\n{MIT}\n\n## Authors\n\nA. Person\n"
    source = "".join(f" * {line}".rstrip() + "\n" for line in MIT.splitlines())
    mozilla = license_texts.MPL_HEADER.replace(". ", ".\r\n")
    texts = [
        readme,
        readme.replace("\n", "\r\n"),
        f"/*\n{source} */\nint main() {{}}\n",
        f"{mozilla}\r\n\r\nimport x\r\n",
        # The last paragraph goes on, so this is another licence.
        readme.replace("\nSOFTWARE.\n", "\nSOFTWARE. Commercial use is forbidden.\n"),
        # Two licences, one after the other, and repeats.
        f"Text.\n\n{MIT}\n\n{MIT}\n\nReleased under the Apache terms.\n\nLicensed under CC BY 4.0.\n",
        readme.replace("free of charge, ", ""),
        "\n" * 50_000 + "a\n\n" * 50_000 + MIT,
        None,
        "",
    ]
    assert found(spark, texts) == [["MIT"], ["MIT"], ["MIT"], ["MPL-2.0"], [], ["CC-BY-4.0", "MIT"], [], ["MIT"], [], []]
