"""Find known licences by the digest of their canonical text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare
from .corpus import read_corpus

_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_ISC_TERMS = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
    "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
    "THIS SOFTWARE.")

#: Texts by SPDX identifier: short licences whole, and the usual one-line notices.
KNOWN_TEXTS = (
    ("MIT", "MIT License Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
            "the Software. " + _AS_IS),
    ("ISC", "ISC License Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
            + _ISC_TERMS),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted. " + _ISC_TERMS),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)

#: Spellings that mean the same, after lower-casing.
_SAME = (("licence", "license"), ("sub[- ]licens", "sublicens"), ("non[- ]infring", "noninfring"), ("non[- ]commercial", "noncommercial"),
         ("creative commons", "cc"), ("general public license", "gpl"), ("gnu gpl", "gpl"), (r"\bversion\s+(?=\d)|\bv(?=\d)", ""))
_COPYRIGHT_LINE = r"(?m)^\W*(copyright|\(c\)|©).*$"


def canonical(text: Column) -> Column:
    """Lower case, without copyright lines and punctuation, with one spelling for equal terms."""
    text = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, " ")
    for spelling, common in _SAME:
        text = F.regexp_replace(text, spelling, common)
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Which ``known`` (licence, text) licences each document (doc_id, text) carries.

    Two kinds of passage are compared, each as a whole: the document, and every one of its lines.
    One row per document and licence found: ``whole_text`` says whether the document is nothing but
    that licence, ``n_lines`` how many lines are it.  Null and empty texts, and documents without a known
    licence, give no row; so do known texts that are canonically empty.  Rows that repeat a doc_id
    count together.  Other columns are ignored.
    """
    digests = (known.select("licence", F.sha2(canonical(F.col("text")), 256).alias("digest"), canonical(F.col("text")).alias("text"))
               .filter("text <> ''").select("licence", "digest").distinct())
    lines = F.transform(F.split("text", r"\R"), lambda line: F.struct(F.lit(False).alias("whole"), line.alias("passage")))
    whole = F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("passage")))
    passages = docs.select("doc_id", F.explode(F.concat(whole, lines)).alias("p"))
    return (passages.select("doc_id", "p.whole", F.sha2(canonical(F.col("p.passage")), 256).alias("digest"))
            .join(digests, "digest").groupBy("doc_id", "licence")
            .agg(F.max("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines")))


def run_find_licences(spark: SparkSession, root: str) -> DataFrame:
    """Scan every document for the known licences."""
    known = prepare(spark).createDataFrame(list(KNOWN_TEXTS), "licence string, text string")
    return find_licences(read_corpus(spark, root, "documents"), known)
