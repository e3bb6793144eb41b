"""Recognise licences by digests of their canonical texts.

Texts that differ only in case, punctuation, line breaks, copyright lines or usual spellings have one
canonical form, so a join on its digest finds them. A document is looked up as a whole, and so is each
of its lines, since notices usually stand in a line of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that mean the same in licence texts, and the form they get.
EQUIVALENT = (
    (r"licence", "license"),
    (r"sub license", "sublicense"),
    (r"non commercial", "noncommercial"),
    (r"merchantibility", "merchantability"),
    (r"copyright holders", "copyright owners"),
    (r"copyright holder", "copyright owner"),
    (r"version ([0-9])", "v$1"),
    (r"\bv ([0-9])", "v$1"),
)

PERMISSION_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""

#: Licence texts and notices by SPDX identifier.
KNOWN = (
    ("MIT", PERMISSION_TEXT),
    ("MIT", "MIT License\n\n" + PERMISSION_TEXT),
    ("MIT", "The MIT License (MIT)\n\n" + PERMISSION_TEXT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC_GRANT + ", provided that the above copyright notice and this permission notice appear in all copies.\n\n" + ISC_DISCLAIMER),
    ("0BSD", ISC_GRANT + ".\n\n" + ISC_DISCLAIMER),
    ("Apache-2.0", APACHE_NOTICE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
)


#: Text must hold one of these for any of the spellings, or any copyright line, to be in it. Looking for them is cheap.
RESPELLED = ("licen", "non commercial", "merchantib", "copyright", "version", "v ")
COPYRIGHT = ("copyright", "©", "all rights", "c 1", "c 2")
#: A line that states who has the copyright. Licences also speak of copyright notices, holders and the like.
COPYRIGHT_LINE = r"^(?:©|c [12][0-9]{3}\b|(?:c )?copyright (?!notice|holder|owner|law|licen[cs]e|statement|disclaimer|and |or |in |the |to |of |is ).|all rights reserved)"


def _holds(text: Column, parts: tuple[str, ...]) -> Column:
    return reduce(Column.__or__, (F.contains(text, F.lit(part)) for part in parts))


def _respelled(form: Column) -> Column:
    """The text with one spelling for each of those that mean the same."""
    own = form
    for spelling, usual in EQUIVALENT:
        own = F.regexp_replace(own, spelling, usual)
    return F.when(_holds(form, RESPELLED), own).otherwise(form)


def canonical_lines(text: Column) -> Column:
    """The lines of a text in small letters, without punctuation, copyright lines and blank lines."""
    own = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n©]+", " ")
    stated = lambda line: _holds(line, COPYRIGHT) & line.rlike(COPYRIGHT_LINE)
    return F.filter(F.transform(F.split(own, "\n"), lambda line: F.trim(line)), lambda line: (line != "") & ~stated(line))


def digests(texts: DataFrame, text: str, *columns: Column) -> DataFrame:
    """The digests of each whole text (whole is true) and of each of its lines, beside the given columns.

    Spellings are made equal in the joined text, so it doesn't matter where its lines are broken.
    """
    lines = texts.select(*columns, canonical_lines(F.col(text)).alias("lines")).where("size(lines) > 0")
    whole = F.transform(F.array(F.array_join("lines", " ")), lambda joined: F.struct(F.lit(True).alias("whole"), _respelled(joined).alias("form")))
    each = F.transform("lines", lambda line: F.struct(F.lit(False).alias("whole"), _respelled(line).alias("form")))
    kept = [c for c in lines.columns if c != "lines"]
    return lines.select(*kept, F.inline(F.concat(whole, each))).select(*kept, "whole", F.sha2("form", 256).alias("digest"))


def find_licenses(docs: DataFrame, known: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id, licenses (all that it is or holds, sorted) and whole_text (the one it is as a whole).

    known: columns license and text; by default the licences of this module. Null and empty texts, and
    texts without letters or digits, have no licence. Rows that repeat an id get the same answer,
    from all of them; a row without an id gets none. Texts of any length are taken whole. A licence of
    several lines is found only where it is all of a document, but for its copyright lines.
    """
    if known is None:
        known = docs.sparkSession.createDataFrame(list(KNOWN), "license string, text string")
    listed = digests(known, "text", F.col("license")).where("whole").groupBy("digest").agg(F.min("license").alias("license"))
    found = digests(docs, text, F.col(doc_id).alias("of")).join(listed, "digest")
    matches = found.groupBy("of").agg(F.array_sort(F.collect_set("license")).alias("licenses"), F.min(F.when(F.col("whole"), F.col("license"))).alias("whole_text"))
    empty = F.array().cast("array<string>")
    return docs.select(F.col(doc_id).alias("doc_id")).join(matches, F.col("doc_id") == F.col("of"), "left").select("doc_id", F.coalesce("licenses", empty).alias("licenses"), "whole_text")
