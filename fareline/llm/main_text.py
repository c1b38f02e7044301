"""Main text of web pages, with boilerplate told by what a host repeats.

A page is cut into blocks of text.  Markup tells what some blocks should be: inside
an article or main element they should be content; in menus, footers, forms and the
like they are not.  The host decides on all but the latter: the token streams of its
pages form one string, whose suffix array brings repeated passages together.  Blocks
covered by passages that several different pages share are boilerplate; what is
unique stays.  The markup counts as a first opinion: content elements lose only blocks
that stand nearly whole on a large share of the host's pages, and none where most of a
page does, as that is an edited copy; beside such elements short unique blocks stay only
next to a long one.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.text_arrays import Words, mix, words
from fareline.operators.joins import broadcast_bounded
from fareline.session import table_path

CONTENT, UNKNOWN, BOILERPLATE = 2, 1, 0

# Elements whose text is never shown, or is not part of a page's text.
HIDDEN = "script style noscript template title textarea svg iframe object select button".split()
# Of these, what hides the rest of the page when it is never closed; comments do so too.
RUNS_ON = {"script", "style", "title", "textarea", "!--"}
BOILERPLATE_TAGS = set("nav footer aside form menu dialog head".split())
CONTENT_TAGS = {"article", "main"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCK_TAGS = set(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table "
    "tbody tfoot thead tr ul".split())
SPACE_TAGS = {"br", "td", "th"}
# Words in a class, id or role that mark an element as no part of the text.
HINTS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disqus footer menu modal nav navbar navigation "
    "newsletter notice popup promo related replies search share sharing sidebar social sponsor "
    "sponsored subscribe".split())

_HIDDEN = re.compile(rf"<(?:(!--)|({'|'.join(HIDDEN)})(?![\w:-])([^>]*)>)", re.IGNORECASE)
_HIDDEN_END = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in HIDDEN} | {
    "!--": re.compile("-->")}
# A slash at the end of a tag closes it, unless it belongs to a value without quotes.
_CLOSED = re.compile(r"(?:^|[\s\"']|(?:^|[\s\"'])[^\s=\"']+)/$")
_TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[!?/][^>]*>")
_MARKS = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
_HIDDEN_MARK = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*\"?true", re.IGNORECASE)

# Passages of this many tokens on this many different pages of a host are boilerplate.
PASSAGE_BITS = 3
PASSAGE = 1 << PASSAGE_BITS
PAGES = 3
# In content elements, they must stand on this share of the host's different pages.
COMMON = 0.5
# Beside content elements, a unique block of this many words is text of its own.
LONG = 20
# A host is searched in sections of about this many pages.
SECTION = 2000

BLOCKS = "page_id long, url string, host string, witness long, kinds array<int>, blocks array<string>"


def _kind(tag: str, marks: str, around: int) -> int:
    """What the text directly inside an element is, given what surrounds it."""
    if around == BOILERPLATE or tag in BOILERPLATE_TAGS:
        return BOILERPLATE
    if tag == "header" and around != CONTENT:
        return BOILERPLATE
    if marks and tag not in ("html", "body") and tag not in CONTENT_TAGS | {"header"}:
        names = " ".join(_MARKS.findall(marks)).lower()
        if HINTS.intersection(re.split(r"[^a-z]+", names)) or _HIDDEN_MARK.search(marks):
            return BOILERPLATE
    elif tag in CONTENT_TAGS and "comment" in marks.lower():
        return BOILERPLATE
    return CONTENT if tag in CONTENT_TAGS else around


def _without_hidden(page: str) -> str:
    """The page without comments and hidden elements.

    A self-closing element is empty.  Of elements that are never closed, only those
    in ``RUNS_ON`` reach to the end of the page; of others just the tag goes.
    """
    shown: list[str] = []
    unclosed: set[str] = set()
    place = 0
    while start := _HIDDEN.search(page, place):
        shown.append(page[place:start.start()])
        place = start.end()
        tag = (start[1] or start[2]).lower()
        if tag in unclosed or _CLOSED.search(start[3] or ""):
            continue
        if end := _HIDDEN_END[tag].search(page, place):
            place = end.end()
        elif tag in RUNS_ON:
            return "".join(shown)
        else:
            unclosed.add(tag)
    return "".join(shown) + page[place:]


def page_blocks(page: str) -> tuple[list[int], list[str]]:
    """Blocks of text in page order, and what the markup says they are."""
    page = _without_hidden(page)
    kinds: list[int] = []
    blocks: list[str] = []
    parts: list[str] = []
    open_tags: list[tuple[str, int]] = []
    kind, place = UNKNOWN, 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            kinds.append(kind)
            blocks.append(text)

    for match in _TAG.finditer(page):
        parts.append(page[place:match.start()])
        place = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if tag in BLOCK_TAGS:
            close_block()
        elif tag in SPACE_TAGS:
            parts.append(" ")
        if match[1]:
            for at in range(len(open_tags) - 1, -1, -1):
                if open_tags[at][0] == tag:
                    if open_tags[at][1] != kind:
                        close_block()
                    kind = open_tags[at][1]
                    del open_tags[at:]
                    break
        elif tag not in VOID:
            inner = _kind(tag, match[3], kind)
            open_tags.append((tag, kind))
            if inner != kind:
                close_block()
                kind = inner
    parts.append(page[place:])
    close_block()
    return kinds, blocks


def _possible_blocks(page: str) -> tuple[list[int], list[str]]:
    """The blocks that the markup doesn't rule out; only they go to the page's host."""
    cut = [pair for pair in zip(*page_blocks(page)) if pair[0] != BOILERPLATE]
    return [kind for kind, _ in cut], [block for _, block in cut]


def _witness(blocks: list[str]) -> int:
    """A number for all text of a page; copies have the same and count as one page of the host."""
    return int.from_bytes(hashlib.blake2b("\n".join(blocks).encode(), digest_size=8).digest(), signed=True)


def _cut_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cut = [_possible_blocks(page.as_py() or "") for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), batch.column("host"),
             pa.array([_witness(blocks) for _, blocks in cut], pa.int64()),
             pa.array([kinds for kinds, _ in cut], pa.list_(pa.int32())),
             pa.array([blocks for _, blocks in cut], pa.list_(pa.string()))],
            ["page_id", "url", "host", "witness", "kinds", "blocks"])


def shared_passages(stream: np.ndarray, page: np.ndarray, length_bits: int = PASSAGE_BITS
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All passages of ``2 ** length_bits`` tokens, equal ones side by side.

    ``stream`` is the concatenation of all pages' tokens and ``page`` the page of
    each.  Suffixes are ranked by their first token, then by twice as many tokens in
    each round; in that order equal beginnings are neighbours.  Returns, per passage
    in this order, where it begins, its hash, how many pages share it, and which of
    them its page is: 1, 2 and so on at the first place in each page, else 0.
    """
    size = 1 << length_bits
    if len(stream) < size:
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none, none
    ranks, hashes = np.unique(stream, return_inverse=True)[1].astype(np.int64), stream
    for step in (1 << i for i in range(length_bits)):
        behind = np.append(ranks[step:], np.full(step, -1)) + 1
        ranks = np.unique(ranks * (len(stream) + 1) + behind, return_inverse=True)[1]
        hashes = mix(mix(hashes, 1) ^ np.append(hashes[step:], np.zeros(step, np.uint64)), 2)
    whole = np.zeros(len(stream), bool)
    whole[:len(stream) - size + 1] = page[size - 1:] == page[:len(stream) - size + 1]
    suffixes = np.flatnonzero(whole)
    suffixes = suffixes[np.lexsort((page[suffixes], ranks[suffixes]))]
    rank, owner = ranks[suffixes], page[suffixes]
    first = np.append(True, rank[1:] != rank[:-1])[:len(rank)]
    new = first | np.append(True, owner[1:] != owner[:-1])[:len(rank)]
    shared = np.bincount(rank, new, len(stream) + 1).astype(np.int64)[rank]
    seen = np.cumsum(new)
    before = np.maximum.accumulate(np.where(first, seen - 1, 0))
    return suffixes, hashes[suffixes], shared, np.where(new, seen - before, 0)


def covered_tokens(size: int, begins: np.ndarray) -> np.ndarray:
    """Which of ``size`` tokens lie in a passage that begins at one of the given places."""
    cover = np.zeros(size + 1, np.int64)
    np.add.at(cover, begins, 1)
    np.add.at(cover, begins + PASSAGE, -1)
    return np.cumsum(cover)[:-1] > 0


def anchor_places(begins: np.ndarray, hashes: np.ndarray, found: Words) -> np.ndarray:
    """Places of the passages that stand for a page when a host's sections are compared.

    They are the first and last passage of each block, and of any eight passages in a row the
    one with the smallest hash.  Equal text has equal anchors, and those cover it without gaps.
    """
    size = len(found.hashes)
    none = np.uint64(2 ** 64 - 1)
    at = np.full(size + 2 * PASSAGE, none)
    at[begins + PASSAGE] = hashes
    least = at
    for step in (1 << i for i in range(PASSAGE_BITS)):
        least = np.minimum(least, np.append(least[step:], np.full(step, none)))
    most = least
    for step in (1 << i for i in range(PASSAGE_BITS)):
        most = np.maximum(most, np.append(np.zeros(step, np.uint64), most[:-step]))
    chosen = (most == at)[PASSAGE:PASSAGE + size]
    long = found.counts >= PASSAGE
    chosen[found.bounds[:-1][found.counts > 0]] = chosen[found.bounds[1:][long] - PASSAGE] = True
    return chosen


def _page_words(pages: pa.Table) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of all blocks of a table of pages, the number of blocks per page, each word's witness."""
    blocks = pages.column("blocks").combine_chunks()
    counts = pc.list_value_length(blocks).to_numpy(zero_copy_only=False)
    found = words(pc.list_flatten(blocks))
    return found, counts, np.repeat(pages.column("witness").to_numpy(), counts)[found.owner]


def _list_passages(pages: pa.Table) -> pa.Table:
    """Anchor passages of one section of a large host, dealt by their hash to as many shards.

    Each passage comes with witnesses it has here, of which ``PAGES`` are enough, and with the
    number of pages that share it.
    """
    sections = pages.column("sections")[0].as_py()
    columns = {"host": [], "shard": [], "section": [], "pages": [], "passages": [], "witnesses": [], "counts": []}
    if sections > 1:
        found, _, witness = _page_words(pages)
        begins, hashes, shared, place = shared_passages(found.hashes, witness)
        heard = (place > 0) & (place <= PAGES) & anchor_places(begins, hashes, found)[begins]
        counts = np.where(place == 1, shared, 0)[heard]
        hashes, witness = hashes[heard], witness[begins[heard]]
        shard = (hashes % np.uint64(sections)).astype(np.int64)
        # Ordered by witness, the long runs of equal numbers take little room.
        order = np.lexsort((witness, shard))
        shard, hashes, witness = shard[order], hashes[order].view(np.int64), witness[order]
        cuts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])[:len(shard)])
        bounds = pa.array(np.append(cuts, len(shard)), pa.int32())
        columns = {"host": [pages.column("host")[0].as_py()] * len(cuts), "shard": shard[cuts],
                   "section": np.full(len(cuts), pages.column("section")[0].as_py()),
                   "pages": np.full(len(cuts), len(pc.unique(pages.column("witness")))),
                   "passages": pa.ListArray.from_arrays(bounds, hashes),
                   "witnesses": pa.ListArray.from_arrays(bounds, witness),
                   "counts": pa.ListArray.from_arrays(bounds, counts[order].astype(np.int32))}
    return pa.table(columns, pa.schema([
        ("host", pa.string()), ("shard", pa.int64()), ("section", pa.int64()), ("pages", pa.int64()),
        ("passages", pa.list_(pa.int64())), ("witnesses", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32()))]))


def _find_repeated(shard: pa.Table) -> pa.Table:
    """The passages that enough pages of the host share, for each section that has them.

    ``common`` tells which of them stand on a large share of its pages.
    """
    def flat(name: str) -> np.ndarray:
        return pc.list_flatten(shard.column(name).combine_chunks()).to_numpy()

    lengths = pc.list_value_length(shard.column("passages").combine_chunks()).to_numpy()
    section = np.repeat(shard.column("section").to_numpy(), lengths)
    passages, witness, counts = flat("passages"), flat("witnesses"), flat("counts")
    order = np.lexsort((witness, passages))
    passages, witness, section, counts = passages[order], witness[order], section[order], counts[order]
    first = np.append(True, passages[1:] != passages[:-1])[:len(passages)]
    new = first | np.append(True, witness[1:] != witness[:-1])[:len(passages)]
    group = np.cumsum(first) - 1
    repeated = np.bincount(group, new)[group] >= PAGES
    common = np.bincount(group, counts)[group] >= COMMON * pc.sum(shard.column("pages")).as_py()
    order = np.lexsort((passages[repeated], section[repeated]))
    passages, section, common = (values[repeated][order] for values in (passages, section, common))
    met, cuts = np.unique(section, return_index=True)
    bounds = pa.array(np.append(cuts, len(section)), pa.int32())
    return pa.table({
        "host": pa.array([shard.column("host")[0].as_py()] * len(met), pa.string()),
        "section": pa.array(met, pa.int64()),
        "repeated": pa.ListArray.from_arrays(bounds, pa.array(passages, pa.int64())),
        "common": pa.ListArray.from_arrays(bounds, pa.array(common, pa.bool_()))})


def _judge_blocks(kind: np.ndarray, share: np.ndarray, sizes: np.ndarray, page: np.ndarray
                  ) -> np.ndarray:
    """Which blocks are main text, by markup, repeated share, number of words and page."""
    if not len(kind):
        return np.zeros(0, bool)
    content = kind == CONTENT
    unique = share < np.where(content, 0.9, 0.5)
    own = np.bincount(page, sizes * unique)
    copied = np.bincount(page, sizes * (content & ~unique)) >= own
    beside = (kind == UNKNOWN) & unique
    run = np.cumsum(np.append(True, (beside[1:] != beside[:-1]) | (page[1:] != page[:-1])))
    has_long = np.bincount(run, beside & (sizes >= LONG)) > 0
    marked = np.bincount(page, content) > 0
    return (content & (unique | copied[page])) | (beside & (has_long[run] | ~marked[page]))


def _keep_unique(pages: pa.Table, elsewhere: pa.Table) -> pa.Table:
    """Join what is left of each page once the host's boilerplate is gone.

    ``elsewhere`` lists passages that repeat over several sections of the host.
    """
    found, counts, witness = _page_words(pages)
    blocks, sizes = pages.column("blocks").to_pylist(), found.counts
    firsts = np.cumsum(counts) - counts
    known = pc.list_flatten(elsewhere.column("repeated").combine_chunks()).to_numpy().view(np.uint64)
    common = pc.list_flatten(elsewhere.column("common").combine_chunks()).to_numpy(zero_copy_only=False)
    begins, hashes, shared, _ = shared_passages(found.hashes, witness)
    repeated, widespread = (shared >= PAGES) | np.isin(hashes, known), np.isin(hashes, known[common.astype(bool)])
    if pages.column("sections")[0].as_py() == 1:
        widespread = shared >= max(PAGES, COMMON * len(pc.unique(pages.column("witness"))))
    kind = pc.list_flatten(pages.column("kinds").combine_chunks()).to_numpy()
    covered = [np.bincount(found.owner, covered_tokens(len(witness), begins[those]), len(sizes))
               for those in (repeated, widespread)]
    share = np.where(kind == CONTENT, covered[1], covered[0]) / np.maximum(sizes, 1)
    keep = _judge_blocks(kind, share, sizes, np.repeat(np.arange(len(counts)), counts))
    texts = ["\n".join(block for block, stays in zip(page, keep[a:a + n]) if stays)
             for page, a, n in zip(blocks, firsts, counts)]
    return pa.table({"page_id": pages.column("page_id"), "url": pages.column("url"),
                     "text": pa.array(texts, pa.string()),
                     "n_chars": pa.array([len(text) for text in texts], pa.int64())})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: its blocks joined by line ends.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored.  Returns
    ``page_id``, ``url``, ``text`` and ``n_chars`` per input row.  A null or empty page,
    or one without text, gives an empty text.  Pages without a readable host form one
    group.  Hosts with more than ``SECTION`` pages are searched in sections, dealt by a
    hash of the page, so that no host has to fit into one task.  Their passages are
    then counted over all sections, so the result doesn't depend on the host's size.
    """
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))),
                            r"^[a-z]+://(?:[^/@]*@)?([^/:?#]+)", 1)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                         host.alias("host"))
    large = (pages.groupBy("host").agg(F.ceil(F.count("*") / SECTION).alias("sections"))
             .where("sections > 1"))
    dealt = (pages.mapInArrow(_cut_pages, BLOCKS).join(broadcast_bounded(large), "host", "left")
             .withColumn("sections", F.coalesce("sections", F.lit(1)))
             .withColumn("section", F.pmod(F.xxhash64("page_id", "url"), "sections")))

    def list_passages(section: pa.Table) -> pa.Table:
        return _list_passages(section)

    def find_repeated(shard: pa.Table) -> pa.Table:
        return _find_repeated(shard)

    def keep_unique(section: pa.Table, elsewhere: pa.Table) -> pa.Table:
        return _keep_unique(section, elsewhere)

    repeated = (dealt.groupBy("host", "section")
                .applyInArrow(list_passages, "host string, shard long, section long, pages long, "
                              "passages array<long>, witnesses array<long>, counts array<int>")
                .groupBy("host", "shard")
                .applyInArrow(find_repeated, "host string, section long, repeated array<long>, "
                                             "common array<boolean>"))
    return (dealt.groupBy("host", "section").cogroup(repeated.groupBy("host", "section"))
            .applyInArrow(keep_unique, "page_id long, url string, text string, n_chars long"))


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_main_text(spark.read.parquet(table_path(data_dir, "pages")))
