"""Text operators against brute-force versions on small texts made up for the tests."""

import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellscope.llm import decontaminate, line_dedup, packing, pseudo_likelihood, quality_classifier, quality_rules, repeats, simhash, toxicity
from cellscope.operators.components import connected_components
from cellscope.llm.html_text import extract_pages, main_text
from cellscope.llm.textscan import fold

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, n):
    return " ".join(rng.choice(["alpha", "beta", "gamma", "Delta", "épsilon", "zeta", "eta", "theta"]) + str(rng.randrange(90)) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    lines = [sentence(rng, 14) for _ in range(60)]
    out = {i: "\n".join(rng.sample(lines, 5)) for i in range(1, 25)}
    out[30] = out[3]
    edited = lines[7].split(" ")
    edited[4] = "other"
    out[31] = " ".join(edited) + "\n\n" + sentence(rng, 9)
    out |= {32: None, 33: "", 34: " \n ", 35: "aaaa" * 200, 36: sentence(rng, 3000), 37: "one", 38: "a <|endoftext|> b"}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, "s", len(t or ""), "own") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_packing_is_a_round_trip(docs, no_docs, texts):
    tokenizer = Tokenizer.from_file(packing.default_ranks().replace(".tiktoken", ".json"))
    rows = sorted(packing.pack_documents(docs.coalesce(2)).collect(), key=lambda r: (r.doc_id, r.start))
    for i, text in texts.items():
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows if r.doc_id == i])
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.WINDOW
    assert packing.pack_documents(no_docs).count() == 0


def test_cuts_cost_no_more_than_any_other(spark):
    rng = random.Random(2)
    for _ in range(40):
        places = np.cumsum([0] + [rng.randint(1, 6) for _ in range(12)])
        costs = np.array([0] + [rng.choice([0, 2, 9]) for _ in range(11)] + [0])
        best = [0.0]
        for j in range(1, len(places)):
            best.append(min(best[i] + 10 - (places[j] - places[i]) + costs[j] for i in range(j) if places[j] - places[i] <= 10))
        cuts = packing.choose_cuts(places, costs, 10, last=True)
        spent = sum(10 - (b - a) for a, b in zip([0, *cuts], cuts)) + sum(costs[places.tolist().index(c)] for c in cuts)
        assert spent == best[-1]


def test_quality_measures(docs, no_docs, texts):
    for r in quality_rules.quality_verdicts(docs).collect():
        lines = [x for x in (texts[r.doc_id] or "").split("\n") if WORD.search(x)]
        assert (r.n_symbols, r.n_dup_lines) == (sum(map((texts[r.doc_id] or "").count, "#*$%&|<>")), len(lines) - len(set(lines)))
        words = WORD.findall(texts[r.doc_id] or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        inside = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert r.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality_rules.keep_good_documents(docs).columns == docs.columns
    assert quality_rules.quality_verdicts(no_docs).count() == 0


def test_limits_follow_the_texts_of_a_group(spark):
    """Code uses symbols that are junk in prose; both kinds have their own noise, made up for the test."""
    rng = random.Random(17)
    rows = []
    for i in range(1200):
        kind, noisy = ("prose", "code")[i % 2], i % 25 < 2
        share, marks = (rng.uniform(0.3, 0.5), "#$" * (4 if noisy else 1)) if kind == "code" else (0.3 * noisy, "#$")
        words = [w + marks * (rng.random() < share) for w in sentence(rng, 60).split()]
        rows.append((i, " ".join(words), kind, "s", noisy))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, noisy boolean")
    kept = {r.doc_id for r in quality_rules.keep_good_documents(docs).collect()}
    assert sum((i in kept) != noisy for i, *_, noisy in rows) > 1180
    measured = docs.withColumn("m", quality_rules.measures(F.col("text")))
    limits = {r.lang: r.symbol_rate_high for r in quality_rules.group_limits(measured, "m").collect()}
    assert limits["code"] > limits["prose"] + 0.05


def test_line_dedup(docs, no_docs, texts):
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    seen, near = set(), []
    for i, text in texts.items():
        kept = []
        for line in (text or "").split("\n"):
            words = line.split()
            close = len(words) >= line_dedup.MIN_WORDS and any(line_dedup._one_edit_apart(line, x) for x in near)
            if not words or (line not in seen and not close):
                kept.append(line)
            if words and line not in seen:
                seen.add(line)
                near += [line] * (len(words) >= line_dedup.MIN_WORDS)
        assert got[i] == (None if text is None else "\n".join(kept)), i
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_one_edit():
    assert line_dedup._one_edit_apart("a b c", "a x c") and line_dedup._one_edit_apart("a b c", "a c")
    assert line_dedup._one_edit_apart("a b", "a b") and not line_dedup._one_edit_apart("a b c", "b c a")


@pytest.mark.parametrize("paired_block", [0, 32])
def test_close_fingerprints_are_linked(spark, paired_block):
    rng = random.Random(9)
    prints = [rng.getrandbits(64) for _ in range(30)]
    prints += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints for _ in range(3)]
    prints = list(dict.fromkeys(prints))
    parent = list(range(len(prints)))
    for i, p in enumerate(prints):
        for j in range(i):
            if (p ^ prints[j]).bit_count() <= 2:
                a, b = parent[i], parent[j]
                parent = [min(a, b) if x in (a, b) else x for x in parent]
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = simhash.close_fingerprints(spark.createDataFrame(signed, "node long, print long"), paired_block)
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert [got.get(i, i) for i in range(len(prints))] == parent


def test_simhash_groups(docs, no_docs):
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert got[30].component_id == 3
    assert {got[i].fingerprint for i in (32, 33, 34)} == {0} and got[34].component_id == 32
    kept = {r.doc_id for r in simhash.keep_one_per_group(docs).collect()}
    assert 3 in kept and 30 not in kept
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (5, 5), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert all(got[i] == 0 for i in range(1, 101)) and got[201] == 200


@pytest.mark.parametrize("partitions, together", [("1", 10_000), ("13", 3), ("5", 1)])
def test_repeated_strings(spark, docs, no_docs, texts, partitions, together):
    """Many small buckets make equal entries meet across borders; a low ``together`` has strings counted over all tasks."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    got = {r.doc_id: r for r in repeats.without_repeats(docs, length=40, token=20, together=together).collect()}
    for k, v in before.items():
        spark.conf.set(k, v)
    data = {i: (t or "").encode() for i, t in texts.items()}
    often = Counter(t[i : i + 40] for t in data.values() for i in range(len(t) - 39))
    for i, t in data.items():
        gone = {k for j in range(len(t) - 39) if often[t[j : j + 40]] > 1 for k in range(j, j + 40)}
        assert (bytes(b for k, b in enumerate(t) if k not in gone), len(gone)) == (got[i].kept, got[i].n_removed)
    assert repeats.without_repeats(no_docs).count() == 0


def test_edited_benchmark_items_are_found(spark, docs, no_docs):
    rng = random.Random(4)
    items = [(i, sentence(rng, 30)) for i in range(5)] + [(7, None), (8, "too short")]
    words = items[2][1].split(" ")
    words[9], words[20] = "changed", "also changed"
    rows = [(100, "Before it " + " ".join(words).upper() + " after it.", "en", "s", 1, ""), (101, sentence(rng, 60), "en", "s", 1, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    mixed = docs.union(spark.createDataFrame(rows, DOCS))
    assert [(r.doc_id, r.item_id) for r in decontaminate.leaked_items(mixed, benchmark).collect()] == [(100, 2)]
    assert decontaminate.drop_leaking_documents(mixed, benchmark).count() == mixed.count() - 1
    assert decontaminate.leaked_items(no_docs, benchmark).count() == 0
    assert decontaminate.leaked_items(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("every", [5, 6])
def test_items_edited_throughout_are_found(spark, every):
    """The second copy has a word replaced every few words; the first, untouched, makes the stretches it lost the rarer ones."""
    rng = random.Random(6)
    item = sentence(rng, 36)
    edited = " ".join(f"new{k}" if k % every == every - 1 else w for k, w in enumerate(item.split(" ")))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    for texts in ([edited], [edited, item]):
        docs = spark.createDataFrame([(k, f"{sentence(rng, 20)} {t} {sentence(rng, 20)}") for k, t in enumerate(texts)], "doc_id long, text string")
        assert sorted(r.doc_id for r in decontaminate.leaked_items(docs, benchmark).collect()) == list(range(len(texts)))


def test_short_and_unspaced_items_are_found(spark):
    items = [(1, "Who wrote Faust?"), (2, "who wrote faust"), (3, "法国的首都是哪座城市？"), (4, "Why"), (5, "水是什么"), (6, "Who wrote Hamlet?")]
    texts = ["They ask: who wrote FAUST, and when", "Who else wrote Faust?", "问题：法国的首都是哪一座城市？巴黎。", "水 是什么", "whyever", "why", "Who wrote", "Faust? Hamlet"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = decontaminate.leaked_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (0, 2), (2, 3), (3, 5), (5, 4)]


def test_items_in_capitals_are_found(spark):
    item = "été à la plage où naît l'œuvre, façon ÉCOLE Привет мир Ωμέγα и ещё раз"
    docs = spark.createDataFrame([(1, "x " + item.upper().replace(" ", "!! ")), (2, "été")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")
    assert [(r.doc_id, r.score) for r in decontaminate.leaked_items(docs, benchmark).collect()] == [(1, 1.0)]


def test_folding_keeps_places():
    text = "ÀÉÎ×÷ß İıŸ ДЁ ΑΩ €😀 Az!"
    assert bytes(fold(np.frombuffer(text.encode(), np.uint8))).decode() == "àéî×÷ß İıÿ дё αω €😀 az "


def test_page_text(spark):
    page = """<html><head><title>T</title><script>if (a < b) document.write("<p>no</p>")</script></head><body><nav><a href=x>Menu</a></nav>
    <article><h1>Head</h1><p>One <b>b</b>old&amp;co<p>Two<div class="ad">Buy</div><aside>Side</aside>&lt;3</article>
    <section class="comments"><p>Nice!</p></section><footer>&copy; me</footer>"""
    assert main_text(page) == "Head One bold&co Two <3"
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    assert {r.page_id: r.n_chars for r in extract_pages(rows).collect()} == {1: 23, 2: 0, 3: 0}


def test_page_text_without_article_marks():
    rng = random.Random(7)
    body = [sentence(rng, 50) for _ in range(8)]
    items = [f"item {k}" for k in range(6)]
    around = "<div>Shop</div><div>Log in</div><div>Help</div>"

    def page(lines, before="", after=""):
        return f"<body>{around}{before}<div>" + "".join(f"<p>{x}</p>" for x in lines) + f"</div>{after}{around}</body>"

    with_list = [*body[:4], *items, *body[4:]]
    assert main_text(page(with_list)) == " ".join(with_list)
    with_long_block = [*body[:4], sentence(rng, 1500), *body[4:], "The end."]
    assert main_text(page(with_long_block)) == " ".join(with_long_block)
    cards = "".join(f"<article><h3>Card {k}</h3><p>Read this next.</p><a href=x>More</a></article>" for k in range(5))
    assert main_text(page(body, cards, cards)) == " ".join(body)
    assert main_text(page(body, f"<aside>{cards}</aside>")) == " ".join(body)
    assert main_text(f"<form>{around}<article><p>{body[0]}</article></form><p>Imprint") == body[0]


@pytest.mark.parametrize("wrapper", ["div class=has-sidebar", 'div class="post has-comments"', "div id=search-result-page", "section class=theme-header-fixed", "form method=post", "aside", "ul class=x-menu"])
def test_wrappers_that_look_like_boilerplate(wrapper):
    rng = random.Random(8)
    body = [sentence(rng, 40) for _ in range(6)]
    name = wrapper.split()[0]
    inner = "".join(f"<p>{x}</p>" for x in body)
    comments = "<div class=comment-list>" + "".join(f"<p>{sentence(rng, 60)}</p>" for _ in range(9)) + "</div>"
    side = f"<{name} class='left-sidebar'><p>{sentence(rng, 30)}</p></{name}>"
    assert main_text(f"<body><div>Shop</div><{wrapper}>{side}<div>{inner}</div>{comments}</{name}><div>Imprint</div></body>") == " ".join(body)


def test_many_open_containers():
    assert main_text("<div>" * 20_000 + "text" + "</section></div>" * 20_000) == "text"


def test_classifiers_on_held_out_documents(spark, no_docs):
    """Insults and symbol noise are made up for the test."""
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        text, toxic, good = sentence(rng, 40), int(i % 4 == 0), int(i % 5 != 0)
        if toxic:
            text = text.replace(" ", " blockhead ", 1) + " you nitwit"
        rows.append((i, text if good else text.replace(" ", " $$ ## "), "en", f"s{i % 3}", len(text), ""))
        labels.append((i, good, toxic))
    docs = spark.createDataFrame(rows, DOCS)
    known = spark.createDataFrame([x for x in labels if x[0] % 2], "doc_id long, quality int, toxic int")
    known_toxic = spark.createDataFrame([x for x in labels if x[0] < 300], "doc_id long, quality int, toxic int")
    quality = {r.doc_id: r.kept for r in quality_classifier.score_quality(docs, known).collect()}
    assert sum(quality[i] == bool(good) for i, good, _ in labels) > 590
    severity = {r.doc_id: r.toxic for r in toxicity.score_severity(docs, known_toxic).collect()}
    assert sum(severity[i] == bool(toxic) for i, _, toxic in labels) > 590
    assert quality_classifier.score_quality(no_docs, known).count() == toxicity.score_severity(no_docs, known).count() == 0


def test_word_order_is_likelier_than_shuffled(spark, no_docs):
    rng = random.Random(3)
    ordered = ["the cat sat on a mat and the dog ran to a tree"] * 50
    shuffled = [" ".join(rng.sample(t.split(), 13)) for t in ordered[:5]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*ordered, *shuffled, None, ""])], "doc_id long, text string")
    got = {r.doc_id: r for r in pseudo_likelihood.score_likelihood(docs).collect()}
    assert all(got[0].log_likelihood > got[i].log_likelihood for i in range(50, 55))
    assert got[55].log_likelihood == got[56].log_likelihood == 0
    assert pseudo_likelihood.score_likelihood(no_docs).count() == 0


@pytest.mark.parametrize("most_common", [pseudo_likelihood.COMMON_WORDS, 600, 0])
def test_every_word_has_its_own_probability(spark, most_common):
    """Words of one class differ by their counts, whether those are sent to the tasks or joined."""
    rng = random.Random(12)
    often = [f"often{k}" for k in range(pseudo_likelihood.FREQUENT_WORDS)]
    rare = [f"rare{k}" for k in range(400)]
    texts = [" ".join(often)] * 9 + [" ".join(rng.choices(rare, [1 + k % 7 for k in range(400)], k=25)) for _ in range(50)]
    counts = Counter(w for t in texts[9:] for w in t.split())
    run = next(pseudo_likelihood.folded_runs(pa.array([" ".join(counts)])))
    kind = dict(zip(counts, (run.hashes(*run.words()[:2]) % np.uint64(pseudo_likelihood.RARE_CLASSES)).tolist()))
    counts = {w: n for w, n in counts.items() if n < 8}
    a, b = next((a, b) for a in counts for b in counts if kind[a] == kind[b] and counts[a] > 2 * counts[b])
    # Both stand alone in a text, which counts once more.
    docs = spark.createDataFrame(list(enumerate([*texts, a, b])), "doc_id long, text string")
    got = {r.doc_id: r.log_likelihood for r in pseudo_likelihood.score_likelihood(docs, most_common).collect()}
    assert got[59] - got[60] == pytest.approx(np.log((counts[a] + 1) / (counts[b] + 1)))


def test_long_white_space_is_packed(spark):
    text = "a" + " " * 1_500_000 + "b\n\n" + "\n" * 300_000
    rows = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in sorted(rows, key=lambda r: r.start)])
    tokenizer = Tokenizer.from_file(packing.default_ranks().replace(".tiktoken", ".json"))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [packing.END_ID]


def test_one_row_of_repeated_documents_stays(spark):
    text, other = "the same words in every row of this group", "something else altogether under an id in use"
    docs = spark.createDataFrame([(1, text, i) for i in range(3)] + [(2, text, 3), (1, other, 4), (5, other, 5)], "doc_id long, text string, n long")
    assert sorted((r.doc_id, r.text) for r in simhash.keep_one_per_group(docs).collect()) == sorted([(1, text), (1, other)])


def smith_waterman(item, text):
    best, before = 0, [0] * (len(text) + 1)
    for x in item:
        row = [0]
        for j, y in enumerate(text):
            step = decontaminate.MATCH if x == y else decontaminate.MISMATCH
            row.append(max(0, before[j] + step, before[j + 1] + decontaminate.GAP, row[j] + decontaminate.GAP))
        best, before = max(best, *row), row
    return best


def test_alignment_equals_a_plain_one():
    rng = np.random.default_rng(6)
    pairs = [(rng.integers(2, 7, rng.integers(8, 30)).astype(np.uint64), rng.integers(2, 7, rng.integers(1, 50)).astype(np.uint64)) for _ in range(60)]
    got = decontaminate.align([a for a, _ in pairs], [b for _, b in pairs])
    assert got.tolist() == [smith_waterman(a.tolist(), b.tolist()) for a, b in pairs]


def test_words_that_meet_by_chance_delete_nothing(spark):
    rng = random.Random(14)
    rows = [(i, f"No one knows the {rng.choice(['way', 'name', '42', 'end'])} of it. " + sentence(rng, 40)) for i in range(200)]
    rows.append((200, sentence(rng, 20) + " Which river crosses Vienna? " + sentence(rng, 20)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "No"), (2, "The"), (3, "42"), (4, "no one knows"), (5, "Which river crosses Vienna?")], "item_id long, text string")
    kept = {r.doc_id for r in decontaminate.drop_leaking_documents(docs, benchmark).collect()}
    assert kept == set(range(200))
    assert {r.item_id for r in decontaminate.leaked_items(docs, benchmark).collect()} == {1, 2, 3, 4, 5}


def test_a_phrase_of_many_items_costs_little(spark):
    """Each item is found by its own words, the shared phrase alone finds none."""
    rng = random.Random(15)
    phrase = "choose the best answer to the following question about"
    items = [(i, f"{phrase} {' '.join(f'q{rng.randrange(10**6)}' for _ in range(12))}") for i in range(30_000)]
    text = f"{phrase} nothing. " * 500 + items[77][1]
    docs = spark.createDataFrame([(1, text), (2, phrase)], "doc_id long, text string")
    start = time.monotonic()
    found = decontaminate.leaked_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.score) for r in found] == [(1, 77, 1.0)]
    assert time.monotonic() - start < 60
