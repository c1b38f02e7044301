"""Document fingerprints from chains of content words after common words.

A spot signature is a common word (the anchor) with the next content words
behind it.  Running text yields many; menus, lists and adverts few.  Where no
common word stands near, each word anchors its own chain, so that any text has
signatures.  A fingerprint is the set of a text's signatures; likeness is the
Jaccard similarity of two sets, with set lengths ruling pairs out first.

To find near copies among all documents, the sets are partitioned by length, so that a set
only meets those of its own partition and the next.  There it meets the ones that share a
rare signature with it, and the likeness of these pairs is worked out.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.components import connected_components
from fareline.llm.text_arrays import NOT_WORD, mix, slices, word_hash, words
from fareline.session import work_root

# Common words that anchor signatures: English, German, French, Spanish.
ANCHORS = (
    "the a an and are as at be by for from in is it of on or that this to was with "
    "der die das und ist in den von zu mit sich auf für nicht ein eine als auch dem im "
    "le la les de des du et est un une que qui dans pour par sur pas au avec en "
    "el los las del que y en un una por con para se su al lo como es no"
).split()
# A word with none of the anchors among this many words before it is an anchor itself.
GAP = 3
# How common signatures are is counted in this many hash buckets (as bits).
COUNT_BITS = 18
# Signatures that one task compares at most before a group is split into pairs of parts.
GROUP_SIGNATURES = 600_000


def signature_sets(texts: pa.Array, chain: int = 2) -> list[np.ndarray]:
    """The sorted 32-bit signatures of each text, repeats numbered."""
    found = words(texts, NOT_WORD)
    hashes, owner = found.hashes, found.owner
    common = np.isin(hashes, np.array([word_hash(w) for w in set(ANCHORS)], np.uint64))
    near = common.copy()
    for back in range(1, GAP + 1):
        near[back:] |= common[:-back] & (owner[back:] == owner[:-back])
    anchors = np.flatnonzero(common | ~near)
    content = np.append(hashes[~common], np.zeros(chain, np.uint64))
    content_owner = np.append(owner[~common], np.full(chain, -1))
    following = np.cumsum(~common)[anchors]
    signatures = hashes[anchors]
    for step in range(chain):
        inside = content_owner[following + step] == owner[anchors]
        signatures = mix(signatures ^ np.where(inside, content[following + step], 0), step + 1)
    signatures = (signatures >> np.uint64(32)).astype(np.uint32)
    bounds = np.searchsorted(owner[anchors], np.arange(len(texts) + 1))
    return [_numbered(signatures[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _numbered(signatures: np.ndarray) -> np.ndarray:
    """Tell repeats apart by their count, so that text repeated often weighs as much as it fills."""
    ordered = np.sort(signatures)
    places = np.arange(len(ordered))
    first = np.concatenate(([True], ordered[1:] != ordered[:-1]))[:len(ordered)]
    repeat = (places - np.maximum.accumulate(np.where(first, places, 0))).astype(np.uint32)
    return np.unique(ordered + repeat * np.uint32(0x9E3779B1))


def to_text(signatures: np.ndarray) -> str:
    """A signature set as printable text; equal sets give equal text."""
    return base64.b64encode(signatures.astype("<u4").tobytes()).decode()


def from_text(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), "<u4")


def likeness(left: np.ndarray, right: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; two empty sets are alike.

    When the lengths alone keep the similarity below ``least``, the result is 0
    and the sets are not compared.
    """
    shorter, longer = sorted((len(left), len(right)))
    if not longer:
        return 1.0
    if shorter < least * longer:
        return 0.0
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return shared / (shorter + longer - shared)


class _Fingerprinter:
    def __init__(self, keys: list[str], texts: list[str], pairs: list[tuple[str, str]]):
        self.keys, self.texts, self.pairs = keys, texts, pairs

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, *self.texts):
            sets = {name: signature_sets(batch.column(name)) for name in self.texts}
            columns = {name: batch.column(name) for name in self.keys}
            for name in self.texts:
                columns[f"{name}_fingerprint"] = pa.array(map(to_text, sets[name]), pa.string())
            for left, right in self.pairs:
                columns[f"{left}_{right}_likeness"] = pa.array(
                    map(likeness, sets[left], sets[right]), pa.float64())
            yield pa.RecordBatch.from_pydict(columns)


def with_fingerprints(docs: DataFrame, keys: list[str], texts: list[str],
                      pairs: list[tuple[str, str]] = ()) -> DataFrame:
    """Fingerprint the text columns of a table and compare pairs of them.

    Returns the ``keys`` columns, ``<text>_fingerprint`` for each text column, and
    ``<left>_<right>_likeness`` for each pair.  A null text counts as empty and has
    an empty fingerprint.  Columns not named are ignored.  Each row is handled on
    its own, without a shuffle.
    """
    kinds = {name: docs.schema[name].dataType.simpleString() for name in keys}
    schema = [f"`{name}` {kind}" for name, kind in kinds.items()]
    schema += [f"`{name}_fingerprint` string" for name in texts]
    schema += [f"`{left}_{right}_likeness` double" for left, right in pairs]
    work = _Fingerprinter(list(keys), list(texts), list(pairs))
    return docs.select(*keys, *texts).mapInArrow(work, ", ".join(schema))


# ------------------------------------------------------------ near copies among all documents

def length_partitions(percent: int) -> np.ndarray:
    """First length of each partition; sets that are alike lie in one or in neighbouring ones."""
    firsts = [1]
    while firsts[-1] < 1 << 31:
        firsts.append(firsts[-1] * 100 // percent + 1)
    return np.array(firsts)


def _count_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        for fingerprint in batch.column("fingerprint").to_pylist():
            np.add.at(counts, from_text(fingerprint) >> np.uint32(32 - COUNT_BITS), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


class _RareSignatures:
    """Length, length partition and rarest signatures of each set.

    Sets that are alike differ in so few signatures that they share one of these.
    """

    def __init__(self, counts: np.ndarray, percent: int):
        self.counts, self.percent, self.firsts = counts, percent, length_partitions(percent)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [from_text(fingerprint) for fingerprint in batch.column("fingerprint").to_pylist()]
            sizes = np.array([len(signatures) for signatures in sets], np.int64)
            rare = [signatures[np.lexsort((signatures, self.counts[signatures >> np.uint32(32 - COUNT_BITS)]))]
                    [:len(signatures) + self.percent * len(signatures) // -100 + 1].astype(np.int64)
                    for signatures in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(sizes),
                 pa.array(np.searchsorted(self.firsts, sizes, "right").astype(np.int32)),
                 pa.array(rare, pa.list_(pa.int64()))], ["node", "size", "band", "rare"])


def link_alike(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A label per set, equal for sets linked by a likeness of at least ``percent`` per cent.

    The sets come by rising length.  Each is compared with the longer ones whose length allows
    the likeness, unless all of them are linked to it already.
    """
    sizes = np.array([len(signatures) for signatures in sets])
    starts = np.append(0, np.cumsum(sizes))
    vocabulary, places = np.unique(np.concatenate(sets), return_inverse=True)
    held, labels = np.zeros(len(vocabulary), bool), np.arange(len(sets))
    for i, size in enumerate(sizes):
        last = np.searchsorted(sizes, size * 100 // percent, "right")
        others = slice(i + 1, last)
        if (labels[others] == labels[i]).all():
            continue
        own = places[starts[i]:starts[i + 1]]
        held[own] = True
        shared = np.add.reduceat(held[places[starts[i + 1]:starts[last]]], starts[others] - starts[i + 1],
                                 dtype=np.int64)
        held[own] = False
        alike = 100 * shared >= percent * (size + sizes[others] - shared)
        together = np.unique(np.append(labels[others][alike], labels[i]))
        if len(together) > 1:
            labels[np.isin(labels, together)] = together[0]
    return labels


def near_copies(docs: DataFrame, percent: int = 80, group_signatures: int = GROUP_SIGNATURES) -> DataFrame:
    """Group documents whose fingerprints are at least ``percent`` per cent alike.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id`` and
    ``component_id``, the smallest id reachable through such pairs, per input row.  No pair is
    missed.  Null texts and texts without a word are nobody's copies; rows without an id keep a
    null component; rows that share an id are one document.

    Equal fingerprints are compared once.  Groups that share a rare signature and hold more than
    ``group_signatures`` signatures are split into pairs of parts.
    """
    if not 0 < percent < 100:
        raise ValueError(f"the likeness must lie between 0 and 100 per cent, not at {percent}")
    work_root(docs.sparkSession)
    prints = (with_fingerprints(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ["doc_id"], ["text"])
              .select("doc_id", F.col("text_fingerprint").alias("fingerprint"),
                      F.unhex(F.md5("text_fingerprint")).alias("print_key")).checkpoint())
    distinct = (prints.where("doc_id is not null and fingerprint <> ''").groupBy("print_key")
                .agg(F.min("doc_id").alias("node"), F.first("fingerprint").alias("fingerprint")).checkpoint())
    found = (distinct.select("fingerprint").mapInArrow(_count_signatures, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    sets = distinct.select("node", "fingerprint").mapInArrow(
        _RareSignatures(counts, percent), "node long, size long, band int, rare array<long>")

    def link(group: pa.Table) -> pa.Table:
        members = [from_text(fingerprint) for fingerprint in group.column("fingerprint").to_pylist()]
        order = np.argsort([len(signatures) for signatures in members], kind="stable")
        nodes = group.column("node").to_numpy()[order]
        labels = link_alike([members[i] for i in order], percent)
        moved = labels != np.arange(len(labels))
        return pa.table({"node": nodes[moved], "linked": nodes[labels[moved]]})

    placed = _meeting_places(sets, group_signatures).join(distinct.select("print_key", "node", "fingerprint"), "node")
    links = (placed.select("meeting", "place", "low", "high", "node", "fingerprint")
             .groupBy("meeting", "place", "low", "high").applyInArrow(link, "node long, linked long"))
    named = prints.join(distinct.select("print_key", "node"), "print_key", "left").select("doc_id", "node").checkpoint()
    # An id with several texts ties the groups of these texts together.
    several = named.groupBy("doc_id").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    ties = named.where("node is not null").join(several, "doc_id", "left_semi").select("node", F.col("doc_id").alias("linked"))
    groups = connected_components(links.unionByName(ties), "node", "linked")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id"))
    return named.join(groups, "node", "left").select("doc_id", component.alias("component_id"))


def _meeting_places(sets: DataFrame, group_signatures: int) -> DataFrame:
    """Where each set is compared: ``meeting``, ``place`` and the pair of parts ``low`` and ``high``.

    A meeting is named after the smallest node that holds a rare signature, so the many
    signatures that near copies share lead to few meetings.  Its places are length partitions:
    a set is at home in its own and a guest in the next.
    """
    rare = sets.select("node", "size", "band", F.explode("rare").alias("signature"))
    names = (rare.groupBy("signature").agg(F.min("node").alias("meeting"), F.max("node").alias("other"))
             .where("meeting <> other").drop("other"))
    at_home = F.col("place") == F.col("band")
    guests = (rare.join(names, "signature").select("meeting", "node", "size", "band").distinct()
              .withColumn("place", F.explode(F.array("band", F.col("band") + 1))).checkpoint())
    parts = (guests.groupBy("meeting", "place")
             .agg(F.ceil(F.sum("size") / group_signatures).alias("parts"),
                  F.count("*").alias("members"), F.count_if(at_home).alias("home"))
             .where("members > 1 and home > 0").drop("members", "home"))
    return (guests.join(parts, ["meeting", "place"])
            .withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")))
            .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .where("parts = 1 or own <> with")
            .select("meeting", "place", "node", F.least("own", "with").alias("low"),
                    F.greatest("own", "with").alias("high")))
