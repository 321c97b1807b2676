"""Find known licence texts by the digest of their canonical form.

A text is reduced to the words that carry its meaning: lower case, no punctuation,
no copyright lines, one spelling for equivalent words.  Its digest is then joined with
the digests of known licences, so a licence is found whatever its layout, holder or year.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words after "copyright" or "(c)" where a line of running text happens to begin with it.
RUNNING = (r"(?:and|also|are|disclaimers?|doctrines|holders?|if|including|interest|laws?|licen[cs]es?|like|line|more|notices?|of|on|or|"
           r"owners?|ownership|patent|permission|resulting|rights?|statements?|the (?:software|library)|then|those|treaty)\b")
#: A line that only names the holder of the rights.
COPYRIGHT_LINE = (rf"^\W*(copyright(?!\W+{RUNNING})|\(c\)(?!\W+(?:the|you|under|representations)\b)|©|"
                  r"all rights reserved|alle rechte vorbehalten|tous droits réservés)(\W.*)?$")
#: Spellings that licence guidelines treat as equal: (pattern, replacement), on lower-case words.
EQUIVALENT = (
    (r"\blicen[cs]e(d|s|e|es|r|rs)?\b", "license$1"),
    (r"\bsub licen", "sublicen"),
    (r"\bnon ?commercial\b", "noncommercial"),
    (r"\b(merchantability|merchantibility|merchantable)\b", "merchantability"),
    (r"\bfulfilment\b", "fulfillment"),
    (r"\borganisation\b", "organization"),
    (r"\bauthorised\b", "authorized"),
    (r"\bfavour\b", "favor"),
    (r"\b(version|ver|v) ?(?=\d)", "version "),
    (r"\bcreative commons\b", "cc"),
    (r"\bgnu gpl\b", "gnu general public license"),
)
#: Those of several words, which a line break can part.
PARTED = [x for x in EQUIVALENT if " " in x[0]]
#: A line break inside a paragraph.
SOFT_BREAK = r"(?<=\S)[ \t]*\r?\n[ \t]*(?=\S)"


def canonical_line(line: Column) -> Column:
    """The words of a line in canonical form, joined by single blanks; '' for a copyright line."""
    text = F.lower(line)
    words = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for pattern, replacement in EQUIVALENT:
        words = F.regexp_replace(words, pattern, replacement)
    return F.when(text.rlike(COPYRIGHT_LINE), F.lit("")).otherwise(words)


def canonical_lines(text: Column) -> Column:
    """Canonical form of each line.  Only lines that can belong to a licence pay for the rewriting."""
    return F.transform(F.split(text, r"\r\n|\n|\r"), canonical_line)


def whole_text(lines: Column) -> Column:
    """The canonical lines as one text, the same wherever the lines break."""
    text = F.array_join(F.filter(lines, lambda x: x != ""), " ")
    for pattern, replacement in PARTED:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def _known_digests(known: DataFrame) -> DataFrame:
    """license_id, digest: of each text as it stands, and with every paragraph on one line.

    A paragraph that begins with the holder's name then counts as a copyright line.  Where that
    leaves out more than a small part of the text, the second form is not used.
    """
    plain = whole_text(canonical_lines(F.col("text")))
    filled = whole_text(canonical_lines(F.regexp_replace("text", SOFT_BREAK, " ")))
    forms = known.select("license_id", plain.alias("plain"), filled.alias("filled"))
    form = F.explode(F.array("plain", F.when(F.length("filled") > 0.9 * F.length("plain"), F.col("filled"))))
    return forms.select("license_id", form.alias("form")).where("form is not null") \
        .select("license_id", F.sha2("form", 256).alias("digest")).distinct()


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licence texts that come with the package: license_id, text."""
    folder = os.path.join(os.path.dirname(__file__), "license_texts")
    rows = []
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            # one file per licence; its full text and its short notices are divided by lines of dashes
            rows += [(name.removesuffix(".txt"), part) for part in f.read().split("\n-----\n")]
    return spark.createDataFrame(rows, "license_id string, text string")


def license_matches(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Documents that are, or hold as a line of their own, a known licence text.

    Input: doc_id, text; other columns are ignored.  ``known`` has license_id and text.
    Output, one row per document and licence: doc_id, license_id, whole_text (the
    document is the licence and nothing else), first_line (number of the first matching
    line, from 0; null if only the whole text matches) and n_lines.  Null and empty texts
    match nothing, repeated rows count together, an empty table gives an empty result.
    """
    known = known if known is not None else known_licenses(docs.sparkSession)
    digests = _known_digests(known)
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    digest = F.transform("lines", lambda x: F.when(x != "", F.sha2(x, 256)))
    # place -1 stands for the whole text
    parts = lines.select("doc_id", F.posexplode(F.concat(
        F.array(F.sha2(whole_text(F.col("lines")), 256)), digest)).alias("place", "digest"))
    found = parts.where(F.col("digest").isNotNull()).join(digests, "digest")
    return found.groupBy("doc_id", "license_id").agg(
        (F.min("place") == 0).alias("whole_text"),
        F.min(F.when(F.col("place") > 0, F.col("place") - 1)).cast("long").alias("first_line"),
        F.count_if(F.col("place") > 0).alias("n_lines"))
