"""Text operators on small made-up rows, odd ones included."""

import math
import os
import zlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.llm.language_mixture import identify_languages, learn_languages
from fareline.llm.language_model import score_documents
from fareline.llm import main_text
from fareline.llm.main_text import extract_main_text, page_blocks
from fareline.llm.packing import Tokenizer, pack_documents, plan_slots
from fareline.llm.quality import judge_quality
from fareline.llm.source_mixing import mix_sources, rake, sample_mixture
from fareline.llm.spot_signatures import likeness, with_fingerprints
from fareline.llm.stored import StepStore
from fareline.llm.surrogates import assign_surrogates, replace_entities

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"
ENGLISH = "the cat and the dog went to the old house by the river and they were glad of it "
GERMAN = "der hund und die katze gingen zu dem alten haus an dem fluss und waren sehr froh "


def docs(spark, texts, lang="en", source="web"):
    return spark.createDataFrame(
        [(i, text, lang, source, len(text or ""), "clash") for i, text in enumerate(texts)], DOCS)


def test_language_of_single_and_mixed_texts(spark):
    training = docs(spark, [ENGLISH * 3]).union(docs(spark, [GERMAN * 3], "de")).union(docs(spark, [None], "fr"))
    profiles = learn_languages(training)
    texts = [ENGLISH, GERMAN, ENGLISH * 6 + GERMAN * 3, None, "", "123 — 4!", "der", ENGLISH * 4000]
    rows = {r.doc_id: r for r in identify_languages(docs(spark, texts), profiles).collect()}
    assert [rows[i].lang_pred for i in range(8)] == ["en", "de", "en", "und", "und", "und", "de", "en"]
    assert rows[2].languages == ["en", "de"] and 0.55 < rows[2].score < 0.8
    assert rows[3].score == 0 and all(0 <= r.score <= 1 for r in rows.values())
    assert identify_languages(docs(spark, texts), learn_languages(docs(spark, []))).first().lang_pred == "und"


def test_packing_plan_places_every_piece_once():
    rng = np.random.default_rng(2)
    for _ in range(30):
        histogram = {int(k): int(rng.integers(1, 40)) for k in rng.integers(1, 65, 12)}
        used = Counter()
        for length, first, end, each, sequence, at in plan_slots(histogram, 64):
            for turn in range(end - first):
                place = at + turn % each * length
                used.update((sequence + turn // each, place + i) for i in range(length))
        assert max(used.values()) == 1 and len(used) == sum(k * n for k, n in histogram.items())
        filled = Counter(sequence for sequence, _ in used)
        assert all({p for s, p in used if s == q} == set(range(n)) and n <= 64 for q, n in filled.items())


def test_packed_ids_match_the_reference_tokenizer(spark):
    from tokenizers import Tokenizer as Reference

    folder = os.environ["TOKENIZER_DIR"]
    texts = [ENGLISH, None, "", "naïve — façade\n\n  x's 12345 日本語 <|endoftext|> more<|endoftext|>", "word " * 5000,
             ENGLISH, ENGLISH, " " * 1_000_000 + "x", "a" + "\n" * 1_000_000, "\t b" * 100_000]
    rows = pack_documents(docs(spark, texts), Tokenizer(folder)).collect()
    reference = Reference.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = {(row.doc_id, row.piece): row for row in rows}
    assert len(pieces) == len(rows)
    total = 0
    for i, text in enumerate(texts):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        mine = sorted((row for row in rows if row.doc_id == i), key=lambda row: row.piece)
        assert [row.start for row in mine] == [0, *np.cumsum([row.length for row in mine])[:-1]]
        assert all(row.length == 2048 for row in mine[1:]) and sum(row.length for row in mine) == len(ids)
        assert [row.ids_crc32 for row in mine] == [
            zlib.crc32(ids[row.start:row.start + row.length].tobytes()) for row in mine]
        total += len(ids)
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 2048 and len(ends) == math.ceil(total / 2048)
    assert pack_documents(docs(spark, []), Tokenizer(folder)).count() == 0


def test_fingerprints_tell_edits_from_other_texts(spark):
    # Invented words around common ones, so that the texts share nothing but the common words.
    rng = np.random.default_rng(3)
    def text(prefix):
        return " ".join(w for i in range(200) for w in ("the", f"{prefix}{chr(97 + i % 26)}{chr(97 + i // 26)}"))
    first, other = text("red"), text("blue")
    edited = first[:len(first) * 3 // 4] + other[:len(first) // 4]
    table = spark.createDataFrame([(1, first, edited), (2, first, other), (3, None, ""), (4, "x", "x")],
                                  "doc_id long, a string, b string")
    rows = {r.doc_id: r for r in with_fingerprints(table, ["doc_id"], ["a", "b"], [("a", "b")]).collect()}
    assert 0.4 < rows[1].a_b_likeness < 0.8 and rows[2].a_b_likeness == 0
    assert rows[1].a_fingerprint == rows[2].a_fingerprint
    assert rows[3].a_b_likeness == rows[4].a_b_likeness == 1
    few, many = np.arange(5), np.arange(10)
    assert (likeness(few, many), likeness(few, many, least=0.9)) == (0.5, 0)


def test_language_model_beats_word_frequencies_and_states_them_exactly(spark):
    rng = np.random.default_rng(4)
    def text():
        # Invented text in which each colour calls for its own noun.
        pairs = rng.choice([["red", "apple"], ["blue", "sky"], ["green", "leaf"], ["White", "snow"]], 60)
        return " ".join(w for pair in pairs for w in pair)
    training = [text() for _ in range(60)]
    texts = [text(), "unseen words here", None, "", "red apple " * 3000]
    rows = {r.doc_id: r for r in score_documents(docs(spark, texts), docs(spark, training)).collect()}
    counts = Counter(w for t in training for w in [*t.lower().split(), None])
    total = sum(counts.values())
    for i, t in enumerate(texts):
        tokens = [*(t or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert rows[i].base_score == pytest.approx(base) and rows[i].n_tokens == len(tokens)
        assert rows[i].n_known == sum(w in counts for w in tokens) and rows[i].train_tokens == total
    assert rows[0].score > 0.7 * rows[0].base_score
    untrained = score_documents(docs(spark, texts), docs(spark, [])).collect()
    assert {r.n_known for r in untrained} == {0} and all(math.isfinite(r.score) for r in untrained)


def test_quality_keeps_clean_text_and_drops_junk(spark):
    rng = np.random.default_rng(6)
    words = [f"{a}{b}" for a in "ba ke li mo nu".split() for b in "der ling fast rode mint".split()]
    clean = [" ".join(rng.choice(words + ["the", "and", "of"], 60)) + "." for _ in range(150)]
    # Made-up junk: shouting, repeated words, cells of a table, and insults.
    junk = [f"{w}!! ".upper() * 40 for w in words[:12]] + [f"{w} " * 40 for w in words[:12]]
    junk += [" | ".join(rng.choice(words, 40)) for _ in range(12)] + [clean[i] + " idiot moron" for i in range(9)]
    texts = [*clean, *junk, None, "", "Hi."]
    rows = {r.doc_id: r for r in judge_quality(docs(spark, texts), ("doc_id", "text", "n_chars")).collect()}
    assert all(rows[i].accepted for i in [*range(150), len(texts) - 3, len(texts) - 2, len(texts) - 1])
    assert sum(rows[150 + i].accepted for i in range(len(junk))) <= 2
    assert judge_quality(docs(spark, [])).count() == 0


def test_quality_learns_from_texts_where_most_are_null(spark):
    # Made-up texts: half are plain, half are cells of a table.
    rng = np.random.default_rng(7)
    words = [f"{a}{b}" for a in "ba ke li mo nu".split() for b in "der ling fast rode mint".split()]
    texts = [joint.join(rng.choice(words, 40)) for joint in (" ", " | ") for _ in range(200)]
    rows = judge_quality(docs(spark, [None] * 20000 + texts)).where("doc_id >= 20000").collect()
    scores = [r.score for r in sorted(rows, key=lambda r: r.doc_id)]
    assert min(scores[:200]) > 0.5 > max(scores[200:])


def test_mixing_moves_shares_towards_their_targets(spark):
    large = docs(spark, [ENGLISH + str(i) for i in range(900)])
    small = docs(spark, [GERMAN + str(i) for i in range(100)], "de", None)
    table = large.union(small).union(docs(spark, [None, ""], None, None))
    rows = mix_sources(table, share=0.5, powers={"source": 0.5, "lang": 0.5, "topic": 1.0}).collect()
    chance = {r.lang: r.probability for r in rows if r.n_tokens}
    assert len(rows) == 1002 and chance["de"] == pytest.approx(1.0) and chance["en"] < 0.5
    assert sample_mixture(table, 0.5).columns == table.columns
    again = sample_mixture(table, 0.5).count()
    assert again == sample_mixture(table, 0.5).count() and 300 < again < 800
    assert mix_sources(docs(spark, [])).count() == 0


def test_raking_goes_on_until_the_targets_are_met(spark):
    # Sources and languages that hardly mix need many sweeps.
    store = StepStore(spark, "raking")
    cells = spark.createDataFrame([("a", "x", 1000.0, 100.0, 91.8, 112.2), ("a", "y", 20.0, 2.0, 91.8, 91.8),
                                   ("b", "x", 20.0, 2.0, 112.2, 112.2), ("b", "y", 1000.0, 100.0, 112.2, 91.8)],
                                  "source string, lang string, tokens double, weight double, "
                                  "source_target double, lang_target double")
    raked = rake(cells, store, ("source", "lang")).groupBy("source").sum("weight").collect()
    assert dict(raked) == pytest.approx({"a": 91.8, "b": 112.2}, rel=0.01)


# Made-up personal data.
PERSONAL = ("Mrs Clara Webb (ann.lee7@shop.example.com) from 10.20.30.40 called +1 (212) 555-0142 with card "
            "4111 1111 1111 1111 and key 0123456789abcdef0123456789abcdef01234567.")


def test_surrogates_keep_kind_format_and_coreference(spark):
    texts = [PERSONAL, "Again ann.lee7@shop.example.com!", "nothing here", None, "", "г-жа", "Г-жа Ирина Попова", PERSONAL]
    table = docs(spark, texts)
    rows = {r.doc_id: r for r in replace_entities(table, "key").collect()}
    pattern = (r"Mrs [A-Z][a-z]+ [A-Z][a-z]+ \(([a-z]{3}\.[a-z]{3}\d@\S+)\) from \d+\.\d+\.\d+\.\d+ called \+1 \(\d{3}\) "
               r"\d{3}-\d{4} with card \d{4} \d{4} \d{4} \d{4} and key [0-9a-f]{40}\.")
    found = re.fullmatch(pattern, rows[0].text)
    assert found and rows[1].text == f"Again {found[1]}!" and rows[7].text == rows[0].text
    for secret in ("Webb", "ann.lee7", "10.20.30.40", "555-0142", "4111", "0123456789abcdef"):
        assert secret not in rows[0].text
    assert [rows[i].text for i in (2, 3, 4, 5)] == texts[2:6]
    assert re.fullmatch(r"Г-жа [А-Я][а-я]+ [А-Я][а-я]+", rows[6].text) and "Попова" not in rows[6].text
    assert rows[0].n_replaced == 6 and rows[0].n_chars == len(rows[0].text)
    assert replace_entities(docs(spark, []), "key").count() == 0


def test_forms_of_one_name_number_or_address_stay_together(spark):
    # All people and numbers are made up.
    text = ("Mrs Clara Webb met Mrs Webb and Mr Webb's son; Mr Tom Webb and Mrs Clara Hale left. Ann.Lee@shop.example.com or "
            "ann.lee@shop.example.com, +1 (212) 555-0142 or 212-555-0142, 4111 1111 1111 1111 or 4111-1111-1111-1111.")
    new = replace_entities(docs(spark, [text]), "key").first().text
    found = re.fullmatch(
        r"Mrs (\w+) (\w+) met Mrs (\w+) and Mr (\w+)'s son; Mr (\w+) (\w+) and Mrs (\w+) (\w+) left\. (\S+) or "
        r"(\S+), \+1 \((\d{3})\) (\d{3}-\d{4}) or (\S+), (\d{4} \d{4} \d{4} \d{4}) or (\S+)\.", new)
    clara, webb, second, third, tom, fourth, again, hale, mail, same_mail, area, number, phone, card, same_card = found.groups()
    assert webb == second == third == fourth != hale and clara == again != tom and mail == same_mail
    assert f"{area}-{number}" == phone != "212-555-0142" and card.replace(" ", "-") == same_card
    assert not re.search("Webb|Clara|Hale|Tom|Lee|555-0142|1111", new)


def test_surrogates_are_distinct_where_draws_collide(spark):
    # 600 two-part names fall on family names of few syllables, so some first draws collide.
    names = [f"Mr {chr(65 + i % 26)}{chr(97 + i // 26)}x" for i in range(600)]
    table = assign_surrogates(spark.createDataFrame([(n,) for n in names], "entity string"), "key").collect()
    surrogates = [row.surrogate for row in table]
    assert len(table) == len(set(surrogates)) == 600 and not set(surrogates) & set(names)


def test_surrogates_do_not_run_out_of_family_names(spark):
    # More invented names under one title than family names of four syllables.
    names = spark.range(70000).select(F.concat(F.lit("Mr X"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij"))
                                      .alias("entity"))
    table = assign_surrogates(names, "key")
    assert table.count() == table.select("surrogate").distinct().count() == 70000


def test_page_blocks_follow_the_markup():
    page = ("<head><title>T</title></head><header>Top</header><nav><a>Menu</a></nav><main class='wide'><h1>A&amp;B</h1>"
            "<p>One<br>two  <b>th</b>ree<script>var a='</p>'</script><div class='ad box'>Buy<p>now</div><p>End"
            "<section id=comments><p>First!</section></main><footer>&copy;</footer>")
    kinds, blocks = page_blocks(page)
    assert [b for k, b in zip(kinds, blocks) if k == 2] == ["A&B", "One two three", "End"]


@pytest.mark.parametrize("hidden, shown", [
    ('<svg class="i"/>', True), ("<svg/>", True), ("<svg hidden />", True), ("<button>", True), ("<select name=a>", True),
    ("<svg-box>", True), ("<svg class=a/>x</svg>", True), ("<script>", False), ("<!-- ", False), ("<textarea>", False)])
def test_hidden_elements_end_where_they_are_closed(hidden, shown):
    blocks = page_blocks(f"<article><h1>Title</h1>{hidden}<p>Body one</p><p>Body two</p></article>")[1]
    assert blocks == ["Title", "Body one", "Body two"][:3 if shown else 1]


def test_main_text_without_article_drops_what_the_host_repeats(spark):
    # Invented pages: the same long notice stands on each, the rest differs.
    notice = "We value your visit and ask all our readers to tell their friends about this site today"
    own = [" ".join(f"p{i}word{j}" for j in range(30)) for i in range(5)]
    pages = [(i, "http://a.example/x", f"<div>{notice}</div><div>{text}</div>", 1) for i, text in enumerate(own)]
    pages += [(9, None, None, 1), (10, "no url", "", 1), (11, "http://a.example/y", "plain &lt; text", 1)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, text long")
    rows = {r.page_id: r for r in extract_main_text(table).collect()}
    assert [rows[i].text for i in range(5)] == own
    assert (rows[9].text, rows[10].text, rows[11].text, rows[11].n_chars) == ("", "", "plain < text", 12)
    assert extract_main_text(table.limit(0)).count() == 0


def test_main_text_drops_a_notice_longer_than_the_articles(spark):
    # Invented pages: short texts under one long notice, and copies of a page, which count once.
    notice = " ".join(f"term{i}" for i in range(60))
    own = [" ".join(f"p{i}word{j}" for j in range(12)) for i in range(4)]
    pages = [(i, "http://a.example/x", f"<div>{notice}</div><div>{text}</div>") for i, text in enumerate(own)]
    pages += [(10 + i, "http://b.example/x", f"<div>{own[0]}</div><footer>Seen {i} times</footer>") for i in range(4)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r.text for r in extract_main_text(table).collect()}
    assert rows == dict(enumerate(own)) | {10 + i: own[0] for i in range(4)}


def test_main_text_of_a_large_host_is_that_of_a_small_one(spark, monkeypatch):
    # Invented pages: one notice stands on four of 120 pages, another on two.
    notices = [" ".join(f"{name}{i}" for i in range(20)) for name in ("term", "rule")]
    own = [" ".join(f"p{i}word{j}" for j in range(12)) for i in range(120)]
    above = {i: notices[i % 3 > 1] for i in (3, 30, 60, 90, 5, 50)}
    pages = [(i, f"http://a.example/{i}", f"<div>{above.get(i, '')}</div><div>{text}</div>") for i, text in enumerate(own)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    whole = {r.page_id: r.text for r in extract_main_text(table).collect()}
    assert whole == dict(enumerate(own)) | {i: f"{notices[1]}\n{own[i]}" for i in (5, 50)}
    monkeypatch.setattr(main_text, "SECTION", 4)
    assert {r.page_id: r.text for r in extract_main_text(table).collect()} == whole


def test_main_text_weighs_markup_against_what_the_host_repeats(spark):
    # Invented pages: stories in plain elements beside cards in articles, and a notice inside articles.
    card, notice = (" ".join(f"{name}{i}" for i in range(12)) for name in ("card", "term"))
    own = [" ".join(f"p{i}word{j}" for j in range(40)) for i in range(4)]
    pages = [(i, "http://a.example/x", f"<div><h1>Story {i}</h1><p>{text}</div><article>{card}</article>")
             for i, text in enumerate(own)]
    pages += [(10 + i, "http://b.example/x", f"<div>Page {i}</div><article><p>{text}<p>{notice}</article>")
              for i, text in enumerate(own)]
    # Edited copies of one article keep their text.
    pages += [(20 + i, "http://c.example/x", f"<article><p>{own[0]}<p>Edit {i}</article>") for i in range(4)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r.text for r in extract_main_text(table).collect()}
    assert [rows[i] for i in range(4)] == [f"Story {i}\n{own[i]}" for i in range(4)]
    assert [rows[10 + i] for i in range(4)] == own
    assert [rows[20 + i] for i in range(4)] == [f"{own[0]}\nEdit {i}" for i in range(4)]


@pytest.mark.parametrize("section", [main_text.SECTION, 10])
def test_articles_keep_what_few_pages_share_and_lose_what_most_do(spark, monkeypatch, section):
    # Invented pages: a sentence stands in three of 100 articles, a notice in nearly all.
    monkeypatch.setattr(main_text, "SECTION", section)
    sentence, notice = (" ".join(f"{name}{i}" for i in range(15)) for name in ("said", "term"))
    own = [" ".join(f"p{i}word{j}" for j in range(40)) for i in range(100)]
    parts = {i: [text, *[sentence] * (i in (7, 40, 80)), *[notice] * (i % 10 > 0)] for i, text in enumerate(own)}
    pages = [(i, f"http://a.example/{i}", "<article>" + "".join(f"<p>{part}</p>" for part in found) + "</article>")
             for i, found in parts.items()]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(table).collect()} == {
        i: "\n".join(part for part in found if part != notice) for i, found in parts.items()}
