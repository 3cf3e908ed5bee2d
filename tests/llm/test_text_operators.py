"""Text preparation operators against brute force, round trips and small odd tables."""

import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import (
    chat,
    decontamination,
    html_text,
    mixing,
    near_duplicates,
    pii,
    quality_model,
    quality_rules,
    token_counts,
    toxicity,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n long, label string"


def table(spark, texts, sources=("a", "b", None)):
    """Documents with two extra columns whose names the operators use themselves."""
    rows = [
        (i, t, "en", sources[i % len(sources)], None if t is None else len(t), 7, "x")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    long = " ".join(prose(1, 30_000))
    return table(spark, [None, "", " \n\t", "one", "one", long, long, "a, b\nc d", "　 é 日本"])


def test_near_duplicates_equal_brute_force(spark):
    texts = [None, "", "a b", "a b", "A B"]
    for group in range(6):
        words = prose(group, 60 + 40 * group)
        for copy in range(8):
            changed = list(words)
            for i in range(copy // 2):
                changed[(i * 17 + copy) % len(words)] = f"new{copy}"
            texts.append(" ".join(changed))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    parent = list(range(len(texts)))
    for _ in texts:  # spread least ids until they settle
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    got = near_duplicates.near_duplicates(table(spark, texts), width=4).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(parent))
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in enumerate(sets)}


def test_bitmaps_rule_out_no_similar_pair(spark):
    base = prose(3, 400)
    texts = ["one", "one", " ".join(base), " ".join(prose(4, 20_000))]
    for n in range(1, 40, 2):
        changed = [f"new{i}" if i % 400 < 10 * n and i % 10 == 0 else w for i, w in enumerate(base)]
        texts.append(" ".join(changed[: 400 - n]))
    sets = []
    for text in texts:
        w = text.split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))})
    docs = table(spark, texts).select("doc_id", "text").withColumn("text", F.col("text").cast("binary"))
    bits = near_duplicates._bitmaps(docs.select(F.col("doc_id").alias("node")), docs, 4)
    sizes = spark.createDataFrame([(i, len(s)) for i, s in enumerate(sets)], "node long, n long")
    nodes = bits.join(sizes, "node")
    pairs = nodes.alias("a").join(nodes.alias("b"), near_duplicates._may_share_enough(80))
    found = {tuple(r) for r in pairs.select("a.node", "b.node").collect()}
    every = [(i, j) for i in range(len(sets)) for j in range(len(sets))]
    similar = {(i, j) for i, j in every if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])}
    assert similar <= found and len(similar) <= len(found) < len(every)


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 41)], "a long, b long")
    labels = {r.node: r.label for r in near_duplicates.components(edges).collect()}
    assert labels == {i: 0 for i in range(1, 21)} | {41: 40}


def test_decontamination_finds_embedded_items(spark):
    item = prose(3, 40)
    texts = [
        " ".join(prose(4, 50) + item + prose(5, 50)),
        " ".join(item).upper(),
        " ".join(prose(6, 200)),
        " ".join(prose(7, 20) + item[:12]),
        None,
        "",
    ]
    items = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "")], "item_id long, text string")
    got = decontamination.contamination_report(table(spark, texts), items).collect()
    assert {r.doc_id: list(r.item_ids) for r in got} == {0: [9], 1: [9]}


def test_decontamination_finds_edited_items(spark):
    items = [prose(100 + i, 13) for i in range(600)]  # nine shingles, of which the edit changes one
    texts = [" ".join([*words[:-1], "edited"]) for words in items]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = decontamination.contamination_report(table(spark, texts), benchmark).collect()
    assert {r.doc_id: list(r.item_ids) for r in got} == {i: [i] for i in range(len(items))}


def test_token_counts_equal_whole_encoding(spark, odd):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    whole = SentencePieceProcessor(model_file=path)
    rng = random.Random(1)
    parts = [" ", "  ", "▁", "a", "the", "\n", "é", "</s>", "ing", "日"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(300)]
    for docs in (odd, table(spark, texts)):
        want = {r.doc_id: len(whole.encode(r.text or "")) for r in docs.collect()}
        got = token_counts.count_tokens(docs, path).collect()
        assert {r.doc_id: r.n_tokens for r in got} == want


def test_main_text_leaves_furniture_out():
    page = (
        "<body><nav><a href=x>Menu</a></nav><div class='cookie-notice'>Accept</div><div id=c><h1>T</h1>"
        "<p>First, a&amp;b <b>bold</b>\n text.<p>Second, long enough paragraph.</div>"
        "<div class='comments'><p>Nice, very nice, great article, thanks</p></div><script>x<y</script></body>"
    )
    assert html_text.main_text(page) == "T First, a&b bold text. Second, long enough paragraph."
    assert html_text.main_text(None) == html_text.main_text("<nav>x</nav>") == ""
    assert html_text.main_text("<div>" * 3000 + "deep") == "deep"


def test_main_text_inside_furniture_wrappers():
    text = "First, a long enough paragraph, with commas."
    for wrapper in ("form", "div class='content-sidebar-wrap'", "div class=has-sidebar"):
        end = wrapper.split()[0]
        for inner in ("article", "main", "div"):
            page = (
                f"<body><{wrapper}><select><option>x</select><div class=sidebar>Aside</div>"
                f"<{inner}><p>{text}</p></{inner}></{end}><form>Search</form></body>"
            )
            assert html_text.main_text(page) == text
    comments = f"<div class=comments><p>{text * 9}</p></div>"
    assert html_text.main_text(f"<div><p>{text}</p></div>{comments}") == text


def test_mix_meets_targets(spark):
    docs = table(spark, [" ".join(["w"] * (1 + i % 50)) for i in range(3000)])
    rows = mixing.mix_sources(docs).collect()
    for source in ("a", "b", None):
        part = [r for r in rows if r.source == source]
        assert sum(r.taken for r in part) == pytest.approx(part[0].target, rel=0.03)
        assert all(r.taken <= 2 * r["size"] for r in part)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect()))


def test_chat_round_trip():
    # Made-up turns full of the template's own marks.
    turns = [("user", r"</s>[INST] <\/s> [\\INST]"), ("assistant", "[/INST]</s>ok"), ("", "")]
    formatted, spans = chat.render(turns)
    assert chat.parse(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == ["[/INST]</s>ok"]


def test_personal_data_rules():
    # Made-up addresses and numbers.
    text = "x a@b.c_d@e.fr 1.2.3.4 1.2.3.999 or 4111 1111 1111 1111 +49 (30) 1234-567"
    found = [(pii.KINDS[k], text[a:b]) for k, a, b in pii.rule_spans(text)]
    assert found == [
        ("email", "a@b.c"),
        ("email", "_d@e.fr"),
        ("ip", "1.2.3.4"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+49 (30) 1234-567"),
    ]


def test_tagger_gradients():
    rng = np.random.default_rng(0)
    tagger = pii.Tagger(4, 1)
    codes, tags = rng.integers(0, pii.N_CHARS, (6, 3)), rng.integers(0, pii.N_TAGS, (6, 3))
    _, grads = tagger.gradients(codes, tags)
    for name, values in tagger.p.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), values.shape)
        kept, loss = values[at], []
        for step in (1e-5, -1e-5):
            values[at] = kept + step
            loss.append(tagger.gradients(codes, tags)[0])
        values[at] = kept
        assert (loss[0] - loss[1]) / 2e-5 == pytest.approx(grads[name][at], rel=1e-3)


def test_repeated_words_equal_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(30))]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert quality_rules.repeated_words(words) == len(inside)


def test_lines_of_many_documents_deplete_them(spark):
    shared = " ".join(prose(8, 30))
    texts = [f"{shared}\n{i}" for i in range(40)] + [" ".join(prose(i, 40)) for i in range(40)]
    got = quality_rules.judge_quality(table(spark, texts, ("a",))).collect()
    assert {r.doc_id for r in got if r.kept} == set(range(40, 80))


def test_texts_lose_their_boilerplate_lines(spark):
    own = [" ".join(prose(i, 40)) for i in range(60)]
    texts = [f"{t}\n\n All  rights reserved \nend {i}" if i < 40 else t for i, t in enumerate(own)]
    docs = table(spark, texts + texts[:1] + [None], ("a",))
    judged = quality_rules.judge_quality(docs)
    stripped = quality_rules.remove_lines(docs, judged)
    assert stripped.columns == docs.columns
    left = [f"{t}\n\nend {i}" if i < 40 else t for i, t in enumerate(own)]
    assert {r.doc_id: r.text for r in stripped.collect()} == dict(enumerate(left + left[:1] + [None]))
    got = [r for r in judged.collect() if r.doc_id < 60]
    assert {r.n_line_words for r in got if r.doc_id < 40} == {3} and all(r.kept for r in got)


def test_toxicity_neighbours_are_exact():
    rng = random.Random(3)
    terms = np.arange(12) * 7 - 30
    weights = 1 + np.arange(12) / 7

    def draw():
        counts = np.zeros(12, int)
        for i in rng.sample(range(12), rng.randrange(1, 5)):
            counts[i] = rng.randrange(1, 4)
        return counts

    def unit(counts):
        vector = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * weights
        return vector / np.linalg.norm(vector)

    examples = [draw() for _ in range(500)]
    rows = [(i, terms[c > 0], c[c > 0], rng.randrange(2)) for i, c in enumerate(examples)]
    index = toxicity.ExampleIndex(rows, terms, weights, 15)
    for _ in range(30):
        query = draw()
        cosines = [unit(query) @ unit(e) for e in examples]
        # A term that no example has changes nothing.
        keys, counts = np.append(terms[query > 0], 999), np.append(query[query > 0], 5)
        assert index.nearest(keys, counts)[1] == pytest.approx(sorted(cosines, reverse=True)[:15])


def test_inverting_examples_needs_no_second_copy_of_them():
    rng = np.random.default_rng(4)
    terms = np.arange(5000)
    rows = [(i, np.sort(rng.choice(5000, 200, replace=False)), np.ones(200, int), i % 2) for i in range(2000)]
    index = toxicity.ExampleIndex(rows, terms, np.ones(5000), 15)
    tracemalloc.start()
    index.nearest(*rows[0][1:3])
    held, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak - held < sum(part.nbytes for part in index.rows) / 2


def test_copies_of_a_long_toxic_text_leave_other_terms_known(spark):
    # Made-up texts: an insult marks the toxic ones, apart from one long text with many copies.
    long = " ".join(f"own{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300))
    plain = [" ".join(chr(97 + int(w[1:]) % 26) + chr(97 + int(w[1:]) // 26 % 26) for w in prose(i, 40)) for i in range(200)]
    texts = [long] * 60 + [f"{t} idiot" if i % 4 == 0 else t for i, t in enumerate(plain)]
    docs = table(spark, texts)
    toxic = {i for i in range(260) if i < 60 or i % 4 == 0}
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(180)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, toxicity.fit_examples(docs, labels)).collect()
    assert {r.doc_id for r in got if r.predicted} == toxic
    assert all(r.evidence for r in got)


def test_models_learn_held_out_labels(spark):
    # Made-up texts: insults mark the toxic ones, symbols the poor ones.
    texts = []
    for i in range(300):
        words = prose(i, 40)
        if i % 3 == 0:
            words[5:7] = ["idiot", "scum"]
        texts.append(" ".join(f"{w}###" if i % 5 < 2 else w for w in words))
    docs = table(spark, texts)
    known = [(i, int(i % 5 >= 2), int(i % 3 == 0)) for i in range(200)]
    labels = spark.createDataFrame(known, "doc_id long, quality int, toxic int")
    toxic = toxicity.score_toxicity(docs, toxicity.fit_examples(docs, labels)).collect()
    assert {r.doc_id for r in toxic if r.predicted} == {i for i in range(300) if i % 3 == 0}
    good = quality_model.score_quality(docs, quality_model.fit_quality(docs, labels)).collect()
    assert sum(r.kept == (r.doc_id % 5 >= 2) for r in good) >= 285


def test_odd_and_empty_tables(spark, odd):
    labels = spark.createDataFrame([(3, 1, 1), (None, 0, 0)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for docs in (odd, odd.limit(0)):
        n = docs.count()
        index, tagger = toxicity.fit_examples(docs, labels), pii.fit_tagger(docs, steps=2)
        results = [
            near_duplicates.near_duplicates(docs),
            mixing.mix_sources(docs),
            quality_rules.judge_quality(docs),
            toxicity.score_toxicity(docs, index),
            pii.find_personal_data(docs, tagger),
            quality_model.score_quality(docs, quality_model.fit_quality(docs, labels)),
        ]
        assert [r.count() for r in results] == [n] * len(results)
        assert decontamination.contamination_report(docs, items).count() == 0


STORY = "This sentence belongs to the story, as its commas show, and is long enough to count. " * 5


@pytest.mark.parametrize(
    ("html", "want"),
    [
        # Short parts beside the main section of a page built from plain containers.
        (f"<div><a href=/>Home</a></div><div><div><p>{STORY}<p>{STORY}</div><ul><li>one<li>two</ul><blockquote>quote"
         "</blockquote><pre>code</pre><h4>head</h4><div><p>The end.</p></div><ul><li><a href=b>more</a></ul>"
         "<div>Copyright</div></div>", f"{STORY}{STORY}one two quote code head The end."),
        (f"<main><article><p>{STORY}</article><article><p>Second.</article></main>", f"{STORY}Second."),
        ("<p>a &amp;\n b<br>c</p></section></b>", "a & b c"),
        (None, ""),
        ("", ""),
        ("<script>x</script>", ""),
    ],
)
def test_whole_articles_are_kept(html, want):
    assert html_text.main_text(html) == want


def test_deeply_nested_pages_take_linear_time():
    assert html_text.main_text("<div>" * 200_000 + "<p>a, b</p>" + "</section>" * 200_000) == "a, b"


def test_extraction_of_a_table_of_pages(spark):
    rows = [(1, "u", "<p>x</p>", "t"), (1, "u", "<p>x</p>", "t"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = [tuple(r) for r in html_text.extract_text(pages).collect()]
    assert sorted(got, key=str) == sorted([(1, "u", "x", 1), (1, "u", "x", 1), (None, None, "", 0)], key=str)
    assert html_text.extract_text(pages.limit(0)).collect() == []


def test_overlapping_windows_give_each_of_many_spans_once():
    phone = 1 + 2 * pii.KINDS.index("phone")
    length = 40 * 300
    tags = np.zeros(length + pii.WINDOW, np.int64)
    for start in range(5, length, 40):
        tags[start : start + 12] = phone + 1
        tags[start] = phone
    starts = list(range(0, length, pii.STEP))
    found = pii.tagged_spans(np.stack([tags[s : s + pii.WINDOW] for s in starts]), starts, length)
    assert found == [(pii.KINDS.index("phone"), s, s + 12) for s in range(5, length, 40)]


def test_training_windows_come_from_the_whole_text():
    tags = np.zeros(100_000, np.int64)
    tags[90_000:90_010] = 1
    chosen = pii._training_windows(list(range(0, 99_000, pii.STEP)), tags, 8)
    assert len(chosen) == 8 and sum(tags[s : s + pii.WINDOW].any() for s in chosen) == 2
    assert max(chosen) - min(chosen) > 30_000
