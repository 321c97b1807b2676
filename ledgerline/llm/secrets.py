"""Find credentials in texts, and link the parts of those that come in several pieces.

Some strings are credentials by their form alone.  Others mean little alone: a random
looking string, a user name, a server address.  These weak candidates are reported only
where the parts that complete them stand near: an access identifier, a secret and an
endpoint make a working credential.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.storage import stored

#: Credentials by form.  Kind: (pattern, least characters of the match).
ASSIGNMENT = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
LEAST_ASSIGNED = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

#: Weak candidates: kind, role, pattern, and what a match must also contain.
WEAK = (
    ("random", "secret", r"[A-Za-z0-9+/]{32,}={0,2}", r"(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])"),
    ("user", "identifier", r"\b(?i:user(?:name)?|login|client_?id|account)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9_.@-]{3,}", ""),
    ("address", "endpoint", r"\b(?:\d{1,3}\.){3}\d{1,3}\b(?::\d+)?|\b[a-z][a-z0-9+]*://[A-Za-z0-9][^\s\"'<>]*", ""),
)
ROLE = {"assign": "secret", "hex": "secret", "access": "identifier"} | {w[0]: w[1] for w in WEAK}
#: Order of kinds at the same start.
KINDS = ("assign", "access", "hex", *[w[0] for w in WEAK])
#: Parts belong together if they start at most this many characters apart.
SCOPE = 1000

SPAN = "array<struct<start:int,kind:int,end:int>>"


def spans(text: Column, kind: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end, match), in code points.

    The matches and the pieces between them come from the same scan rule, so running
    sums of their lengths are the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    number = F.lit(KINDS.index(kind))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,kind:int,end:int,match:string>>").alias("out"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["match"])
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(F.struct(
            begin.alias("start"), number.alias("kind"), end.alias("end"), piece["match"].alias("match")))).alias("out"))

    pieces = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
                        lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    # most texts have no match and stop at the first test
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, add, lambda s: s["out"])) \
        .otherwise(start["out"])


def certain_spans(text: Column) -> Column:
    """Credentials by form: (start, kind, end)."""
    assigned = F.filter(spans(text, "assign", ASSIGNMENT), lambda s: F.length(
        F.regexp_extract(s["match"], f"^{ASSIGNMENT}$", 2)) >= LEAST_ASSIGNED)
    return _bare(F.concat(assigned, spans(text, "access", ACCESS), spans(text, "hex", HEX)))


def weak_spans(text: Column) -> Column:
    def holding(found: Column, also: str) -> Column:
        return F.filter(found, lambda s: s["match"].rlike(also))

    return _bare(F.concat(*[holding(spans(text, kind, pattern), also) for kind, _, pattern, also in WEAK]))


def _bare(found: Column) -> Column:
    return F.array_sort(F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))


def _with_role(found: Column, role: str) -> Column:
    kinds = [i for i, k in enumerate(KINDS) if ROLE[k] == role]
    return F.exists(found, lambda s: s["kind"].isin(kinds))


def linked_spans(found: DataFrame) -> DataFrame:
    """Weak candidates of ``found`` (row, certain, weak) that other parts complete: row, linked.

    Each part looks for the nearest parts of every role before and after it, so a text full of
    candidates costs rows in proportion, never pairs, and only real distances count.  A weak secret
    needs an identifier or an endpoint, a weak identifier a secret, and an endpoint both of the
    others or a certain credential.
    """
    everything = F.concat("certain", "weak")
    roles = [_with_role(everything, r).cast("int") for r in ("secret", "identifier", "endpoint")]
    some = found.where((F.size("weak") > 0) & (reduce(lambda a, b: a + b, roles) > 1))
    parts = some.select("row", F.explode(everything).alias("part"))
    kind, start = F.col("part.kind"), F.col("part.start")
    of = {r: kind.isin([i for i, k in enumerate(KINDS) if ROLE[k] == r]) for r in ("secret", "identifier", "endpoint")}
    order = Window.partitionBy("row").orderBy("part")  # the parts of one text
    until, since = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(0, Window.unboundedFollowing)

    def near(condition: Column) -> Column:
        at = F.when(condition, start)
        return F.coalesce(start - F.last(at, ignorenulls=True).over(until) <= SCOPE, F.lit(False)) \
            | F.coalesce(F.first(at, ignorenulls=True).over(since) - start <= SCOPE, F.lit(False))

    around = parts.select("row", "part", *[near(c).alias(r) for r, c in of.items()], near(kind < 3).alias("certain"))
    complete = F.when(of["secret"], F.col("identifier") | F.col("endpoint")) \
        .when(of["identifier"], F.col("secret")) \
        .otherwise((F.col("secret") & F.col("identifier")) | F.col("certain"))
    return around.where(complete & (kind >= 3)).groupBy("row").agg(F.array_sort(F.collect_set("part")).alias("linked"))


def _scanned(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a key for the join, and their spans."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"row": F.struct(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"),
                                             F.xxhash64(text).alias("hash")),
                             "certain": certain_spans(text), "weak": weak_spans(text)})


def _written(found: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(docs: DataFrame) -> DataFrame:
    """Credentials of every document.

    Input: doc_id, text; other columns are ignored.  Output, one row per input row: doc_id,
    n_assign, n_access, n_hex, base_sha256 (digest of the certain spans as kind:start:end,
    joined by commas) and spans (all spans, linked ones included, written the same way).
    Positions are code points, the end exclusive.  Null and empty texts have no spans.
    """
    found = stored(_scanned(docs.select("doc_id", "text")).drop("text"), "secret-spans")
    linked = linked_spans(found)

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    every = F.array_sort(F.concat("certain", F.coalesce("linked", F.array().cast(SPAN))))
    return found.join(linked, "row", "left").select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_written(F.col("certain")), 256).alias("base_sha256"), _written(every).alias("spans"))


def redacted(text: Column, found: Column, mark: str = "<secret>") -> Column:
    """The text with every span replaced by ``mark``; spans that overlap are replaced once."""
    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        kept = F.when(fresh, F.concat(state["out"], F.substring(
            text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), kept.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(found, start, step, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def without_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every credential replaced by a mark; all rows and columns stay.

    Where there is an n_chars column, it follows the new text.  Null texts stay null.
    """
    columns = docs.columns
    row = docs.select(F.struct(*[docs[c] for c in columns]).alias("_doc"), "doc_id", "text")
    linked = linked_spans(stored(_scanned(docs.select("doc_id", "text")).select("row", "certain", "weak")
                                 .where(F.size("weak") > 0), "weak-spans"))
    every = F.array_sort(F.concat("certain", F.coalesce("linked", F.array().cast(SPAN))))
    joined = _scanned(row).drop("weak").join(linked, "row", "left").withColumn("_all", every)
    text = F.when(F.size("_all") > 0, redacted(F.col("text"), F.col("_all"))).otherwise(F.col("text"))
    out = joined.select("_doc", text.alias("_text"))
    return out.select(*[
        F.col("_text").alias(c) if c == "text" else
        F.coalesce(F.length("_text"), F.col("_doc.n_chars")).cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
        else F.col("_doc")[c].alias(c) for c in columns])
