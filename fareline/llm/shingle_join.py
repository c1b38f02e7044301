"""Similarity join of documents on word n-grams, with a prefix tree.

A document is the set of its distinct word n-grams, held as 64-bit tokens whose
numeric order is the global order: rare n-grams first.  Two sets that are
similar enough share a token among their first few, so documents meet in blocks
named after such shared tokens.  Short parity sketches of the sets come first: they show
for certain that most members of a block have no similar set there, so only the others
travel as a whole.  Inside a block the sets form a prefix tree; one
walk over it carries the overlaps with all members, shares them between sets with
equal beginnings, and leaves subtrees whose remaining length cannot suffice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.components import connected_components
from fareline.llm.text_arrays import Words, mix, slices, words
from fareline.session import table_path, work_root

# Counts behind the global order are kept in this many buckets of n-gram hashes.
ORDER_BITS = 18
# Tokens that one block holds at most before it is split into pairs of parts.
BLOCK_TOKENS = 600_000
# One more shared token is asked for with each so many tokens of a set.
SHARED_EVERY = 20
# Bits of a sketch per token of its set, before rounding up to a power of two.
SKETCH_BITS = 4
# Bytes of one overlap table between block tokens and members.
_TABLE_BYTES = 48 << 20
# Sketches compared with all others of a block at once.
_ROWS = 1024

DESCRIPTION = ("doc_id long, n_shingles long, set_key long, set_check long, "
               "first_tokens array<long>, sketch binary")


def shingle_hashes(found: Words, size: int) -> list[np.ndarray]:
    """The distinct n-gram hashes of each text; a shorter text is one n-gram, an empty one none."""
    hashes, counts = found.hashes, found.counts
    left = np.repeat(found.bounds[1:], counts) - np.arange(len(hashes))
    joined = hashes.copy()
    for step in range(1, size):
        ahead = np.zeros_like(hashes)
        ahead[:-step or None] = hashes[step:]
        # The words so far are scrambled once more, as the order of two words and a word that
        # stands twice must tell.
        joined = mix(mix(joined, step) ^ np.where(left > step, ahead, 0), step)
    ends = found.bounds[:-1] + np.where(counts, np.maximum(counts - size + 1, 1), 0)
    return [np.unique(joined[a:b]) for a, b in zip(found.bounds[:-1], ends)]


class _OrderCounts:
    """Counts n-grams per hash bucket, each once per document."""

    def __init__(self, size: int):
        self.size = size

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << ORDER_BITS, np.int64)
        for batch in slices(batches, "text"):
            found = np.concatenate(shingle_hashes(words(batch.column("text")), self.size))
            counts += np.bincount((found >> np.uint64(64 - ORDER_BITS)).astype(np.int64),
                                  minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


class TokenSets:
    """Turns texts into sets of tokens in the global order.

    A token's top byte says how frequent its hash bucket is, the rest is its hash.
    """

    def __init__(self, size: int, levels: np.ndarray):
        self.size, self.levels = size, levels

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        sets = []
        for hashes in shingle_hashes(words(texts), self.size):
            level = self.levels[(hashes >> np.uint64(64 - ORDER_BITS)).astype(np.int64)]
            sets.append(np.sort(level.astype(np.uint64) << np.uint64(56) | hashes >> np.uint64(8)))
        return sets


def learn_order(docs: DataFrame, size: int) -> TokenSets:
    """Rank n-grams by how many documents hold them, from all documents.

    The order only steers how much work the join does, never its result.
    """
    rows = (docs.select("text").mapInArrow(_OrderCounts(size), "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(1 << ORDER_BITS)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return TokenSets(size, np.minimum(255, 8 * np.log2(counts + 1)).astype(np.uint8))


def shared_tokens(size: int) -> int:
    """How many of its first tokens a set of this size surely shares with a similar one."""
    return 1 + size // SHARED_EVERY


class _Describer:
    """Size, identity and first tokens of each document's set."""

    def __init__(self, token_sets: TokenSets, percent: int):
        self.token_sets, self.percent = token_sets, percent

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = self.token_sets(batch.column("text"))
            # A similar set holds at least ``percent`` per cent of the tokens.  It misses so few
            # that several of the first tokens are shared.
            first = [tokens[:len(tokens) + self.percent * len(tokens) // -100
                            + shared_tokens(len(tokens))] for tokens in sets]
            keys = [set_keys(tokens) for tokens in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()),
                 pa.array([len(tokens) for tokens in sets], pa.int64()),
                 pa.array([key for key, _ in keys], pa.int64()),
                 pa.array([check for _, check in keys], pa.int64()),
                 pa.array([tokens.view(np.int64) for tokens in first], pa.list_(pa.int64())),
                 pa.array([parity_sketch(tokens) for tokens in sets], pa.binary())],
                ["doc_id", "n_shingles", "set_key", "set_check", "first_tokens", "sketch"])


def set_keys(tokens: np.ndarray) -> tuple[int, int]:
    """Two 64-bit keys that are equal for equal sets."""
    sums = np.array([mix(tokens, 1).sum(dtype=np.uint64), mix(tokens, 2).sum(dtype=np.uint64)])
    return tuple(sums.view(np.int64).tolist())


def parity_sketch(tokens: np.ndarray) -> bytes:
    """One bit per bucket of tokens: whether an odd number of them falls there.

    Tokens that two sets share cancel out, so two sketches never differ in more bits than the
    sets differ in tokens.  A sketch folds to half its size by joining its halves.
    """
    bits = 1 << max(6, int(SKETCH_BITS * len(tokens) - 1).bit_length())
    places = (mix(tokens, 3) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(bool), bitorder="little").tobytes()


def with_possible_partner(sketches: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may have another one that is at least ``percent`` per cent alike.

    Sets that do have one are always among them.  Similar sets have sketches of equal size, or
    one is twice as large and is folded.
    """
    found = np.zeros(len(sizes), bool)
    lengths = np.array([len(sketch) for sketch in sketches])
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        larger = np.flatnonzero(lengths == 2 * length)
        bits = np.frombuffer(b"".join(sketches[i] for i in own), np.uint8).reshape(len(own), length)
        if len(larger):
            halves = np.frombuffer(b"".join(sketches[i] for i in larger), np.uint8).reshape(len(larger), 2, length)
            bits = np.concatenate((bits, halves[:, 0] ^ halves[:, 1]))
        others = np.concatenate((own, larger))
        # Products of signs count equal bits less different ones.
        signs = 1 - 2 * np.unpackbits(bits, axis=1).astype(np.float32)
        for begin in range(0, len(own), _ROWS):
            mine = np.arange(begin, min(begin + _ROWS, len(own)))
            differ = (8 * length - signs[mine] @ signs.T) / 2
            both = sizes[own[mine], None] + sizes[others]
            close = (100 + percent) * differ <= (100 - percent) * both
            close[np.arange(len(mine)), mine] = False
            found[own[mine]] |= close.any(axis=1)
            found[others] |= close.any(axis=0)
    return found


class _SetReader:
    """Token sets of wanted documents, with the blocks they go to."""

    def __init__(self, token_sets: TokenSets):
        self.token_sets = token_sets

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = self.token_sets(batch.column("text"))
            same = np.array([set_keys(tokens)[0] for tokens in sets]) == np.array(
                batch.column("set_key"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("blocks"),
                 pa.array([tokens.tobytes() for tokens in sets], pa.binary())],
                ["doc_id", "blocks", "tokens"]).filter(pa.array(same))


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group sets linked by a Jaccard similarity of at least ``percent`` per cent.

    Returns a label per set; linked sets get equal labels.  The sets are walked in
    the order of their prefix tree: overlaps reached at a branching point are kept
    for the sets that share it.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    labels = np.arange(len(sets))
    vocabulary, ranks = np.unique(np.concatenate(sets), return_inverse=True)
    ranks = np.split(ranks, np.cumsum(sizes)[:-1])
    order = sorted(range(len(sets)), key=lambda i: ranks[i].astype(">u4").tobytes())
    shared = [0] + [_common_prefix(ranks[a], ranks[b]) for a, b in zip(order, order[1:])] + [0]
    step = max(8, _TABLE_BYTES // max(1, len(vocabulary)))
    for begin in range(0, len(sets), step):
        probes = np.arange(begin, min(begin + step, len(sets)))
        _walk(ranks, sizes, order, shared, probes, len(vocabulary), percent, labels)
    return labels


def _common_prefix(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    differ = left[:size] != right[:size]
    return int(differ.argmax()) if differ.any() else size


def _walk(ranks: list[np.ndarray], sizes: np.ndarray, order: list[int], shared: list[int],
          probes: np.ndarray, n_tokens: int, percent: int, labels: np.ndarray) -> None:
    """Compare the probes with every set of the tree and merge the labels of linked sets."""
    holds = np.zeros((n_tokens, len(probes)), np.uint8)
    for column, probe in enumerate(probes):
        holds[ranks[probe], column] = 1
    size = sizes[probes]
    longest = np.minimum(size * 100 // percent, sizes.max())

    def hopeless(overlap: np.ndarray, depth: int) -> bool:
        """Whether no probe can still link with a set that continues from this depth."""
        reach = (100 + percent) * (overlap - depth) + 100 * longest
        return not (reach >= percent * size).any()

    branches = [(0, np.zeros(len(probes), np.int64))]
    dead = None  # depth of a subtree that was left
    for place, member in enumerate(order):
        if dead is not None and shared[place] >= dead:
            continue
        dead = None
        while branches[-1][0] > shared[place]:
            branches.pop()
        depth, overlap = branches[-1]
        tokens = ranks[member]
        branch = shared[place + 1]
        while depth < len(tokens):
            end = min(len(tokens), 2 * depth + 32)
            if depth < branch:
                end = min(end, branch)
            overlap = overlap + holds[tokens[depth:end]].sum(axis=0, dtype=np.int64)
            depth = end
            if hopeless(overlap, depth):
                dead = depth
                break
            if depth == branch:
                branches.append((depth, overlap))
        if dead is None:
            linked = 100 * overlap >= percent * (size + len(tokens) - overlap)
            together = np.unique(labels[np.append(probes[linked], member)])
            if len(together) > 1:
                labels[np.isin(labels, together)] = together[0]


class _BlockLinker:
    def __init__(self, percent: int):
        self.percent = percent

    def link(self, block: pa.Table) -> pa.Table:
        ids = block.column("doc_id").to_numpy()
        sets = [np.frombuffer(tokens, np.uint64) for tokens in block.column("tokens").to_pylist()]
        order = np.argsort(ids, kind="stable")
        ids, sets = ids[order], [sets[i] for i in order]
        labels = link_sets(sets, self.percent)
        moved = labels != np.arange(len(ids))
        return pa.table({"doc_id": ids[moved], "linked": ids[labels[moved]]})


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Find groups of documents linked by similar word n-gram sets.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Words are runs of
    non-white-space with A-Z lower-cased; ``size`` words make an n-gram.  Two
    documents link when their sets' Jaccard similarity is at least ``percent`` per
    cent, which must be 50 or more; no pair is missed.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id`` (smallest id reachable by links) per input row.  Null or empty
    texts have no n-grams and link with nothing; rows without an id keep a null
    component.

    Documents with equal sets are one class and only its smallest id is compared.
    Classes meet in blocks; each task returns at most one link per member.  Blocks
    above ``BLOCK_TOKENS`` are split into pairs of parts.
    """
    if percent < 50:
        raise ValueError(f"documents must be at least 50 per cent alike, not {percent}")
    work_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    token_sets = learn_order(docs, size)
    members = docs.mapInArrow(_Describer(token_sets, percent), DESCRIPTION).checkpoint()
    classes = (members.where("n_shingles > 0 and doc_id is not null")
               .groupBy("set_key", "set_check")
               .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"),
                    F.count("*").alias("copies")))
    links = _linked_classes(docs, members, classes, token_sets, percent)
    groups = connected_components(links, "doc_id", "linked")
    named = (classes.join(groups, F.col("first_id") == F.col("node"), "left")
             .select("set_key", "set_check",
                     F.coalesce("component", "first_id").alias("component_id")))
    return (members.drop("first_tokens").join(named, ["set_key", "set_check"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def _linked_classes(docs: DataFrame, members: DataFrame, classes: DataFrame,
                    token_sets: TokenSets, percent: int) -> DataFrame:
    tokens = (members.where("doc_id is not null")
              .select("set_key", F.explode("first_tokens").alias("token")))
    # A block is named after the smallest set key that holds a shared token, so the many tokens
    # that near copies share lead to few blocks.
    shared = (tokens.groupBy("token")
              .agg(F.min("set_key").alias("block"), F.max("set_key").alias("other"))
              .where("block <> other").drop("other"))
    # A set whose first tokens are hardly found elsewhere has no similar one.  The smallest
    # partner counts, and each copy of a set adds its tokens once more.
    least = 1 + F.floor(F.ceil(F.col("size") * percent / 100) / SHARED_EVERY)
    similar = (tokens.join(shared, "token").groupBy("set_key")
               .agg(F.count("*").alias("found"), F.collect_set("block").alias("blocks"))
               .join(classes, "set_key").where(F.col("found") >= F.col("copies") * least)
               .select("set_key", "first_id", "size", "blocks").checkpoint())
    # Blocks that share members are families of near copies.  A family that fits into one block
    # becomes one, so that its sets travel once.
    families = connected_components(
        similar.select("set_key", F.explode("blocks").alias("block")), "set_key", "block")
    related = (similar.join(families, F.col("set_key") == F.col("node"), "left")
               .withColumn("family", F.coalesce("component", "set_key")))
    small = (related.groupBy("family").agg(F.sum("size").alias("tokens"))
             .where(F.col("tokens") <= BLOCK_TOKENS).drop("tokens").withColumn("fits", F.lit(True)))
    block = F.explode(F.when(F.col("fits"), F.array("family")).otherwise(F.col("blocks")))
    block_members = (related.join(small, "family", "left")
                     .select("set_key", "first_id", "size", block.alias("block")))
    # Linked sets are of similar size, so a block falls apart wherever sizes leave a gap.
    by_size = Window.partitionBy("block").orderBy("size", "first_id")
    gap = F.coalesce(100 * F.lag("size").over(by_size) < percent * F.col("size"), F.lit(False))
    block_members = (block_members.withColumn("gap", gap.cast("int"))
                     .withColumn("band", F.sum("gap").over(by_size).cast("int")).drop("gap")
                     .checkpoint())
    sketches = members.select(F.col("doc_id").alias("first_id"), "set_key", "sketch").dropDuplicates(["first_id", "set_key"])

    def find_partners(block: pa.Table) -> pa.Table:
        possible = with_possible_partner(block.column("sketch").to_pylist(), block.column("size").to_numpy(), percent)
        return block.select(["block", "band", "first_id", "set_key", "size"]).filter(pa.array(possible))

    possible = (_deal(block_members.join(sketches, ["first_id", "set_key"]))
                .groupBy("block", "band", "low", "high")
                .applyInArrow(find_partners, "block long, band int, first_id long, set_key long, size long")
                .distinct().checkpoint())
    wanted = (_with_parts(possible).groupBy("first_id", "set_key")
              .agg(F.collect_list(F.struct("block", "band", "parts")).alias("blocks")))
    # What is wanted grows with the corpus, so it is not broadcast at any size.
    sets = (docs.join(wanted.hint("merge"), F.col("doc_id") == F.col("first_id"))
            .select("doc_id", "text", "set_key", "blocks")
            .mapInArrow(_SetReader(token_sets),
                        "doc_id long, blocks array<struct<block:long,band:int,parts:int>>, "
                        "tokens binary"))
    placed = _pair_parts(sets.select("doc_id", "tokens", F.explode("blocks").alias("at"))
                         .select("doc_id", "tokens", "at.*"), "doc_id")
    linker = _BlockLinker(percent)

    def link(block: pa.Table) -> pa.Table:
        return linker.link(block)

    return placed.groupBy("block", "band", "low", "high").applyInArrow(link, "doc_id long, linked long")


def _with_parts(block_members: DataFrame) -> DataFrame:
    """Add into how many parts each block is split; blocks of one member go."""
    parts = (block_members.groupBy("block", "band")
             .agg(F.ceil(F.sum("size") / BLOCK_TOKENS).cast("int").alias("parts"), F.count("*").alias("members"))
             .where("members > 1").drop("members"))
    return block_members.join(parts, ["block", "band"])


def _pair_parts(rows: DataFrame, member: str) -> DataFrame:
    """Send each member to all pairs of parts that hold its own, ``low`` and ``high``."""
    return (rows.withColumn("own", F.pmod(F.xxhash64(member), F.col("parts")))
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .where("parts = 1 or own <> with")
            .withColumn("low", F.least("own", "with")).withColumn("high", F.greatest("own", "with"))
            .drop("own", "with", "parts"))


def _deal(block_members: DataFrame) -> DataFrame:
    return _pair_parts(_with_parts(block_members), "first_id")


def run_shingle_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word sets are at least 85 per cent alike."""
    return link_documents(spark.read.parquet(table_path(data_dir, "documents")), 4, 85)
