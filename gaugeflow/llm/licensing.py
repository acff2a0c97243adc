"""Find licences by digest: texts that are a known licence or notice once trivial differences are gone.

Case, punctuation, copyright statements and equivalent spellings don't change a
licence.  A canonical form leaves them out, and its digest is looked up among
the digests of known texts, for a whole document and for each of its lines.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.work import given

#: Short notices that stand for a licence, as written in source files and page footers.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "SPDX-License-Identifier: MIT"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "Licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0-only"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under CC BY 4.0"],
}
#: What may stand above a licence's text.
TITLES = {
    "Apache-2.0": ["Apache License Version 2.0, January 2004 http://www.apache.org/licenses/", "Apache License Version 2.0, January 2004"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License", "BSD License"],
    "CC-BY-SA-4.0": ["Attribution-ShareAlike 4.0 International", "Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal", "CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "Mozilla Public License, version 2.0"],
}
#: The start of a copyright statement: the word or the mark, before a year or a holder.  "(c)" can also count items of a list.
STATEMENT = (r"(?:(?:\((?i:c)\)\s*)?(?i:copyright)[ \t]*(?:\((?i:c)\)|©|(?i:by)\b|[<\[{(]?(?:\d{4}|(?i:year|yyyy))"
             r"|(?!(?i:notice|licen[cs]e|holder|owner|law|statement|and|or)s?\b)\p{Lu}\p{Ll})"
             r"|©|\((?i:c)\)[ \t]*(?:[<\[{]?(?:\d{4}|(?i:year|yyyy))|\p{Lu}\p{Ll}+[ \t]+\p{Lu}\p{Ll}))")
#: Its end: that of the line, words that license something, or a full stop that doesn't belong to an initial or a company.
STATEMENT_END = (r"(?=$|\b(?i:licen[cs]ed|released|distributed)[ \t]+(?i:under)\b"
                 r"|(?<!\b\p{L}|\b[JDS]r|\bSt|\bCo)\.[ \t]+(?!Ltd|Inc|LLC)\p{Lu})")
#: Spellings that count as the same word, in canonical form on the right.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "non infringement": "noninfringement", "non commercial": "noncommercial", "organisation": "organization",
    "acknowledgement": "acknowledgment", "favour": "favor", "honour": "honor", "programme": "program", "https": "http",
    "copyright owner": "copyright holder", "per cent": "percent",
}


def plain(text: Column) -> Column:
    """Words with single spaces between them, without copyright statements."""
    rest = F.regexp_replace(text, rf"(?m)^[^\p{{L}}\p{{N}}\n(©]*{STATEMENT}[^\n]*?{STATEMENT_END}", " ")
    return F.trim(F.regexp_replace(F.lower(rest), r"[^\p{L}\p{N}]+", " "))


def spelled(words: Column) -> Column:
    """Plain words in one spelling, without reserved rights."""
    words = F.replace(F.concat(F.lit(" "), words, F.lit(" ")), F.lit(" all rights reserved"), F.lit(""))
    for other, usual in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {other} "), F.lit(f" {usual} "))
    return F.trim(words)


def canonical(text: Column) -> Column:
    """Lower case words with single spaces between them, without copyright statements and in one spelling."""
    return spelled(plain(text))


def usual_forms(licence_id: str, text: str) -> list[str]:
    """A licence's text with and without its title, what is printed around its terms, and the numbers of its clauses."""
    end = "END OF TERMS AND CONDITIONS"
    terms = text.split(end)[0]
    bodies = [text, terms, terms + end, max(re.split("={60,}", text), key=len)]
    bodies += [re.sub(r"(?m)^\d\. ", "", b) for b in bodies]
    return [f"{title}\n{body}" for body in dict.fromkeys(bodies) for title in ("", *TITLES.get(licence_id, []))]


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence_id, text) of the licences and notices that come with the library."""
    files = [f for f in resources.files("gaugeflow.llm").joinpath("licences").iterdir() if f.name.endswith(".txt")]
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in sorted(files, key=lambda f: f.name)]
    rows = [(k, form) for k, text in texts for form in usual_forms(k, text)]
    return spark.createDataFrame(rows + [(k, t) for k, texts in NOTICES.items() for t in texts], "licence_id string, text string")


def scan(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Licences in documents: doc_id, line (0 for the whole text, else from 1), licence_id and digest.

    ``docs`` has doc_id and text, ``licences`` licence_id and text; other
    columns are not read.  Null and blank texts match nothing.  Repeated rows
    of ``docs`` are reported as often as they come, licences with the same
    canonical text once each.
    """
    known = (licences.select("licence_id", canonical(licences["text"]).alias("canonical")).where("canonical != ''")
             .select("licence_id", F.sha2("canonical", 256).alias("digest")).distinct())
    # a text of one line is its own only line
    parts = given(F.transform(F.split("text", "\n"), plain), lambda lines: F.when(F.size(lines) > 1, F.concat(
        F.array(F.array_join(F.filter(lines, lambda line: line != ""), " ")), lines)).otherwise(lines))
    found = docs.select("doc_id", F.posexplode(parts).alias("line", "part")).where("part != ''").select(
        "doc_id", "line", F.sha2(spelled(F.col("part")), 256).alias("digest"))
    return found.join(known, "digest").select("doc_id", "line", "licence_id", "digest")
