"""Near copies against all pairs, classifiers on held-out texts, and main text of pages."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from stallwatch.llm.html_text import extract_main_text, parse_page
from stallwatch.llm.near_copies import near_copies
from stallwatch.llm.quality import fit_quality, score_documents
from stallwatch.llm.toxicity import fit_toxicity, score_documents as toxicity_scores


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_groups_equal_those_of_all_pairs(spark):
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(5))
    texts: list[str | None] = [None, "", " \n", "One two", "one  TWO", "Ä b", "ä b"]
    for _ in range(12):
        base = [word() for _ in range(r.randrange(20, 80))]
        for _ in range(r.randrange(1, 12)):
            base = list(base)
            for _ in range(r.randrange(3)):
                base[r.randrange(len(base))] = word()
            texts.append(" ".join(base))
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(3, "One two", 0), (None, "one two", 0)]
    got = near_copies(spark.createDataFrame(rows, "doc_id bigint, text string, n_shingles int").repartition(3)).collect()
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 75 * len(x | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if v == high else v for v in label]
    assert len(got) == len(rows)
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.component_id, row.n_shingles) == (label[row.doc_id], len(sets[row.doc_id]))
            assert row.kept == (row.component_id == row.doc_id)


def test_large_groups_with_members_apart(spark):
    # Made-up copies of one text: most differ in a few words, some in many, and some of those are copied again.
    r = random.Random(8)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(6))
    base, texts = [word() for _ in range(60)], []
    for _ in range(150):
        copy = list(base)
        for _ in range(r.choice([0, 1, 1, 2, 3, 4, 6])):
            copy[r.randrange(len(copy))] = word()
        texts.append(copy)
        if r.random() < 0.2:
            again = list(copy)
            again[r.choice([0, -1])] = word()
            texts.append(again)
    texts += [base[:50] + [word() for _ in range(n)] for n in (2, 12, 20)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(7, "another text under the same id"), (900, "Another text under the same id")]
    got = near_copies(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)).collect()
    sets, label = [shingles(" ".join(t)) for t in texts], list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if 100 * len(x & sets[j]) >= 75 * len(x | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if v == high else v for v in label]
    assert len(set(label)) > 5
    assert sorted((r.doc_id, r.component_id) for r in got) == sorted([*enumerate(label), (7, 7), (900, 7)])


def test_no_documents_have_no_copies(spark):
    assert near_copies(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: poor ones shout and repeat themselves, toxic ones have an insult."""
    r = random.Random(6)
    word = lambda: "".join(r.choice("aeioulnrst") for _ in range(r.randrange(2, 8)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(r.randrange(5, 60))]
        poor, toxic = i % 4 == 0, i % 5 == 0
        if toxic:
            words.insert(r.randrange(len(words)), r.choice(["idiot", "scum", "moron", "trash"]))
        rows.append((i, " ".join(w.upper() + "!!" for w in words * 2) if poor else " ".join(words), int(not poor), int(toxic)))
    df = spark.createDataFrame([*rows, (1000, None, None, None), (1001, "", None, 0)],
                               "doc_id bigint, text string, quality int, toxic int")
    return df.withColumn("score", F.lit(0))


def test_classifiers_on_held_out_texts(labelled):
    docs, labels = labelled.select("doc_id", "text", "score"), labelled.select("doc_id", "quality", "toxic")
    seen = labels.filter("doc_id % 3 <> 0")
    quality = score_documents(docs, fit_quality(docs, seen)).join(labels, "doc_id").collect()
    toxic = toxicity_scores(docs, fit_toxicity(docs, seen)).withColumnRenamed("toxic", "p").join(labels, "doc_id").collect()
    assert len(quality) == len(toxic) == 602 and all(0 <= r.score <= 1 for r in quality)
    held = lambda rows: [r for r in rows if r.doc_id % 3 == 0 and r.doc_id < 1000]
    assert sum(r.predicted != r.quality for r in held(quality)) <= 2
    assert sum(r.is_toxic != bool(r.toxic) for r in held(toxic)) <= 2


def test_without_labels_everything_gets_a_score(labelled):
    none = labelled.select("doc_id", "quality", "toxic").filter(F.lit(False))
    docs = labelled.select("doc_id", "text")
    assert {r.score for r in score_documents(docs, fit_quality(docs, none)).collect()} == {0.5}
    assert toxicity_scores(docs, fit_toxicity(docs, none)).filter("toxic is null").count() == 0


def test_main_text_of_pages(spark):
    # Made-up pages with the parts that real ones have around their text.
    train = [f"<body><{nav}><a href='#'>{'x ' * n}</a></{nav}><div class='ad'>{'buy ' * n}</div><article data-main='1'>"
             f"<h1>t</h1><p>{'word ' * 9 * n}</p><div class='ad' data-main='0'>buy</div></article><footer>c</footer></body>"
             for nav in ("nav", "aside") for n in range(1, 12)]
    page = ("<html><script>var a='<p>no</p>';</script><nav><a href=/x>Home</a></nav><article><h1>A &amp; B</h1><p>one<b>two</b>"
            "\n three<br>four<p>five &lt;six&gt;</article><div class='ad'>buy</div><footer>&copy; us</footer>")
    rows = [(1, "u", page, 0), (2, "u", None, 0), (3, "u", "", 0), (4, None, page + "<a hre", 0), (4, None, page, 0)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string, text int"),
                              spark.createDataFrame([(t,) for t in train], "html string")).collect()
    want = "A & B\n\nonetwo three four\n\nfive <six>"
    assert sorted((r.page_id, r.text) for r in found) == [(1, want), (2, ""), (3, ""), (4, want), (4, want)]


def test_text_after_inline_drawings_is_kept():
    page = ('<p>one <svg class="i"/> two</p><svg a="/>" b=\'>\' /><p>three<SVG/> <svg width="1"><path d="M0"/><text>no</text>'
            '</svg>four</p><svg><svg/>no</svg><p>five</p><svg a="/">no')
    assert [text for _, text in parse_page(page).blocks] == ["one two", "three four", "five"]
