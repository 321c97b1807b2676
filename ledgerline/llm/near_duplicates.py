"""Near-duplicate classes by ProbMinHash, banding and verification.

A document is the weighted set of its five-word shingles.  Each shingle sends arrivals of
a Poisson process, whose rate is its weight, to random registers; a register keeps the
shingle that arrives first.  Two documents agree in a register with the probability
Jaccard similarity of their shingles.  Documents that agree in a whole band of registers
are compared exactly, and links at or above the threshold join them into classes.

All shingles of a document weigh the same, however often they repeat, so the similarity that
finds candidates is the one that the comparison measures.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.storage import stored
from .hashing import mixed
from .words import WORD

SHINGLE = 5
BANDS, ROWS = 24, 5
#: Texts and shingles of a block, about; larger groups are cut into several.
BLOCK, BLOCK_SHINGLES = 2000, 2_000_000
#: Words that a task hashes at once.
CHUNK_WORDS = 1_000_000


def shingles(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of several documents: document, 32-bit shingle hash, count.

    ``words`` holds the word hashes of all documents, which end at ``ends``.  A document of
    fewer than SHINGLE words is one shingle.
    """
    n = np.diff(ends, prepend=0)
    number = np.maximum(n - SHINGLE + 1, np.minimum(n, 1))
    doc = np.repeat(np.arange(len(n)), number)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number) + (ends - n)[doc]
    value = np.zeros(len(doc), dtype=np.uint64)
    for j in range(SHINGLE):
        inside = at + j < ends[doc]
        value = mixed(value * np.uint64(31) + np.where(inside, words[np.minimum(at + j, len(words) - 1)], 0) + np.uint64(1))
    key, count = np.unique((doc.astype(np.uint64) << np.uint64(32)) | (value >> np.uint64(32)), return_counts=True)
    return (key >> np.uint64(32)).astype(np.int64), (key & np.uint64(0xFFFFFFFF)).astype(np.uint32), count


def signatures(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, docs: int, registers: int) -> np.ndarray:
    """First shingle to arrive in each register, one row per document.

    All shingles send their first arrival, then their second, and so on; a shingle stops
    once its time exceeds every register of its document, as it can win no more.
    """
    first = np.full(docs * registers, np.inf)
    winner = np.zeros(docs * registers, dtype=np.uint32)
    time = np.zeros(len(doc))
    step = 0
    while len(doc):
        step += 1
        random = mixed(shingle.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(step))
        time = time - np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53) / weight
        register = doc * registers + (mixed(random) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = first[register] == time
        winner[register[won]] = shingle[won]
        last = first.reshape(docs, registers).max(axis=1)
        going = time < last[doc]
        doc, shingle, weight, time = doc[going], shingle[going], weight[going], time[going]
    return winner.reshape(docs, registers)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of ROWS registers."""
    rows = signature.reshape(len(signature), -1, ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(rows.shape[1], dtype=np.uint64), rows.shape[:2])
    for r in range(ROWS):
        key = mixed(key * np.uint64(31) + rows[:, :, r] + np.uint64(1))
    return key.view(np.int64)


def _per_text(docs: DataFrame, build: Callable[..., list[pa.Array]], schema: str) -> DataFrame:
    """Rows that ``build`` makes of the shingles of every document.

    ``build`` gets the number of documents, then document, shingle and count of each
    shingle; its arrays follow doc_id in the result.
    """
    words = F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    rows = docs.select("doc_id", F.coalesce(words, F.array().cast("array<long>")).alias("words"),
                       F.md5("text").alias("digest"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "digest", *[part.split()[0] for part in schema.split(", ")]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            ends = np.cumsum(whole.column(1).value_lengths().to_numpy(zero_copy_only=False))
            start = 0
            while start < whole.num_rows:
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_WORDS, "right")))
                batch, start = whole.slice(start, stop - start), stop
                hashes = batch.column(1).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                made = build(batch.num_rows, *shingles(hashes, ends[stop - batch.num_rows:stop] - before))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *made], names=names)

    return rows.mapInArrow(run, f"doc_id {kind}, digest string, {schema}")


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, digest of the text, number of shingles and band keys of every document."""
    def build(n: int, doc: np.ndarray, shingle: np.ndarray, count: np.ndarray) -> list[pa.Array]:
        keys = band_keys(signatures(doc, shingle, np.ones(len(doc)), n, BANDS * ROWS))
        sizes = np.bincount(doc, minlength=n)
        ends = np.cumsum([0, *np.where(sizes > 0, BANDS, 0)], dtype=np.int32)
        return [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, keys[sizes > 0].ravel())]

    return _per_text(docs, build, "size long, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc and distinct shingles of every document with words."""
    def build(n: int, doc: np.ndarray, shingle: np.ndarray, count: np.ndarray) -> list[pa.Array]:
        ends = np.cumsum([0, *np.bincount(doc, minlength=n)], dtype=np.int32)
        return [pa.ListArray.from_arrays(ends, shingle.view(np.int32))]

    return _per_text(docs, build, "shingles array<int>").select(F.col("doc_id").alias("doc"), "shingles") \
        .where(F.size("shingles") > 0)


def leader_links(groups: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of a leader and a text of its group whose exact similarity reaches the threshold."""
    leaders = sets.join(groups.select(F.col("leader").alias("doc")).distinct(), "doc", "left_semi")
    common = F.size(F.array_intersect("x", "y"))
    return groups.join(sets.select("doc", F.col("shingles").alias("y")), "doc") \
        .join(leaders.select(F.col("doc").alias("leader"), F.col("shingles").alias("x")), "leader") \
        .where(common / (F.size("x") + F.size("y") - common) >= threshold) \
        .select(F.col("leader").alias("a"), F.col("doc").alias("b"))


def joining_links(docs: np.ndarray, classes: np.ndarray, query: np.ndarray, sets: list[np.ndarray],
                  threshold: float) -> list[tuple]:
    """Links that join the classes of some texts: each text marked ``query`` against all of other classes.

    Similarities are exact.  Classes merge as links are found, and of several links between
    the same two classes only one is returned.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    known, code = np.unique(np.concatenate(sets), return_inverse=True)
    classes = np.unique(classes, return_inverse=True)[1]
    mine = np.zeros(len(known), dtype=bool)
    links = []
    for i in np.flatnonzero(query):
        fits = (classes != classes[i]) & (np.minimum(sizes, sizes[i]) >= threshold * np.maximum(sizes, sizes[i]) - 0.5)
        if not fits.any():
            continue
        own = code[starts[i]:starts[i] + sizes[i]]
        mine[own] = True
        common = np.add.reduceat(mine[code], starts, dtype=np.int64)
        mine[own] = False
        near = np.flatnonzero(fits & (common / (sizes + sizes[i] - common) >= threshold))
        joined, first = np.unique(classes[near], return_index=True)
        links += [(docs[i], docs[j]) for j in near[first]]
        classes[np.isin(classes, joined)] = classes[i]
    return links


def remaining_links(groups: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between texts of different classes that share a group.

    ``groups`` has leader, doc, size, class and other (not of the leader's class).  Each text
    of another class is held against all texts of the group.  Groups are cut into blocks of
    bounded rows and shingles, so that none is gathered in one task.
    """
    def blocks(rows: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(rows) / BLOCK), F.ceil(F.sum(F.when(rows, F.col("size"))) / BLOCK_SHINGLES))

    cut = groups.groupBy("leader").agg(blocks(F.col("other")).alias("queries"), blocks(F.lit(True)).alias("members"),
                                       F.count(F.lit(1)).alias("n")).where("queries > 0 and n > 1").drop("n")
    number = F.xxhash64("doc")
    query, member = F.pmod(number, "queries"), F.pmod(number, "members")

    def cells(count: str, cell: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), F.col(count) - 1), cell)

    asked = cells("members", lambda m: F.struct(query.alias("q"), m.alias("m")))
    held = cells("queries", lambda q: F.struct(q.alias("q"), member.alias("m")))
    dealt = stored(groups.join(cut, "leader"), "open-groups").join(sets, "doc").select(
        "leader", "doc", "class", "shingles", "other", query.alias("own"),
        F.explode(F.when(F.col("other"), F.array_union(asked, held)).otherwise(held)).alias("cell")) \
        .select("leader", "cell.*", "doc", "class", "shingles", (F.col("other") & (F.col("own") == F.col("cell.q"))).alias("query"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        classes = pd.factorize(rows["class"].astype(str))[0]  # ids may be structs, which have no order here
        links = joining_links(rows["doc"].to_numpy(), classes, rows["query"].to_numpy(),
                              list(rows["shingles"]), threshold)
        return pd.DataFrame(links, columns=["a", "b"])

    kind = groups.schema["doc"].dataType.simpleString()
    return dealt.groupBy("leader", "q", "m").applyInPandas(compare, f"a {kind}, b {kind}")


def linked_classes(texts: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Classes (node, component) of the different texts, each named by its smallest doc_id.

    ``texts`` has doc, size and bands of every different text of ``docs``.  In every bucket,
    all texts are compared with one leader, the text that meets most others in its buckets, as
    an original does among its copies.  That ties most buckets into one class.  In the others,
    only links between different classes can add something.
    """
    keyed = texts.select("doc", "size", F.explode("bands").alias("bucket"))
    sizes = stored(keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "bucket-sizes")
    buckets = stored(keyed.join(sizes, "bucket"), "buckets")
    candidates = stored(buckets.select(F.col("doc").alias("doc_id")).distinct(), "candidates")
    sets = stored(shingle_sets(docs.join(candidates, "doc_id", "left_semi")), "shingle-sets")
    met = buckets.groupBy("doc").agg(F.sum("n").alias("met"))
    leaders = buckets.join(met, "doc").groupBy("bucket").agg(
        F.max_by("doc", F.struct("met", F.xxhash64("doc"))).alias("leader"))
    groups = stored(buckets.join(leaders, "bucket").where("doc != leader").select("leader", "doc", "size").distinct(), "groups")
    links = stored(leader_links(groups, sets, threshold), "links")
    classes = stored(connected_components(links, "a", "b"), "classes")

    own = F.coalesce("class", "doc")
    groups = groups.join(classes.select(F.col("node").alias("doc"), F.col("component").alias("class")), "doc", "left") \
        .join(classes.select(F.col("node").alias("leader"), F.col("component").alias("first")), "leader", "left") \
        .select("leader", "doc", "size", own.alias("class"), (own != F.coalesce("first", "leader")).alias("other"))
    more = stored(remaining_links(stored(groups, "group-classes"), sets, threshold), "more-links")
    return classes if more.isEmpty() else connected_components(links.unionByName(more), "a", "b")


def duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Class of every document: those linked, directly or through others, share one.

    Input: doc_id, text; other columns are ignored.  Output: doc_id and class_id, the
    smallest doc_id of the class.  Equal texts are always in one class.  A null text is alone
    in its class, a text without words is with its equals only.  Rows that share an id count
    as one document.
    """
    docs = docs.select("doc_id", "text")
    sketched = stored(sketches(docs), "sketches")
    texts = stored(sketched.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc"), F.first("size").alias("size"), F.first("bands").alias("bands")), "texts")
    classes = linked_classes(texts, docs, threshold).select(F.col("node").alias("doc"), "component")
    named = texts.select("digest", "doc").join(classes, "doc", "left")
    return sketched.select("doc_id", "digest").join(named, "digest", "left").select(
        "doc_id", F.coalesce("component", "doc", "doc_id").alias("class_id"))


def without_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents with one of each class, the one with the smallest doc_id; columns stay.

    Ids need not be unique: rows are told apart by id and text.  Of rows that share both, one is kept,
    but for rows without a text, which all stay.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    keyed = docs.select(key.alias("doc_id"), "text")
    extra = stored(duplicate_classes(keyed, threshold).where("class_id != doc_id").select(F.col("doc_id").alias("_key")).distinct(), "duplicates")
    left = docs.withColumn("_key", key).join(extra, "_key", "left_anti")
    repeated = stored(keyed.where("text is not null").groupBy(F.col("doc_id").alias("_key")).agg(F.count(F.lit(1)).alias("n"))
                      .where("n > 1").select("_key"), "repeated")
    if not repeated.isEmpty():
        left = left.join(repeated, "_key", "left_anti").unionByName(
            left.join(repeated, "_key", "left_semi").dropDuplicates(["_key"]))
    return left.select(*docs.columns)
