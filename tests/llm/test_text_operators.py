"""Token alignment, spelling variants and page texts on small made-up rows, against plain versions."""

import hashlib
import random
from collections import Counter
from itertools import accumulate

import pytest

from fleetlens.llm import alignment, layouts, pages, queries, spelling

WORDS = [f"{a}{b}" for a in "bcdfgklmnprst" for b in ("arno", "el,", "io.", "un's", "é", "12")]


def prose(seed, n=60):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(n))


# Made up for the test: odd white space, names of special tokens, and characters that a vocabulary lacks.
TEXTS = [None, "", " ", "x ", "  ", " a", "a\n b  c\t d  e　 f", "\n", "<s> a</s>", "▁x y", "<|endoftext|> x",
         "é̂ ñ ﬁ １ 😀 中文字", "a\0b \0", prose(1), prose(1), prose(2, 3000), "a" * 500, "word\n"]


def plain_alignment(aligner, text):
    """Numbers of tokens, the groups as text, and the linked ids."""
    ids = aligner.a.encode(" " + (text or ""), add_special_tokens=False).ids, aligner.b.encode(text or "")
    pieces = [[known[i] for i in side] for known, side in zip((aligner.bytes_a, aligner.bytes_b), ids)]
    if not text or any(b"".join(p) != b" " + text.encode() for p in pieces):
        return 0, 0, "", []
    ends = [{end: k + 1 for k, end in enumerate(accumulate(map(len, p)))} for p in pieces]
    groups, links, at = [], [], (0, 0)
    for end in sorted(ends[0].keys() & ends[1].keys()):
        to = ends[0][end], ends[1][end]
        groups.append("|".join(",".join(map(str, side[a:b])) for side, a, b in zip(ids, at, to)))
        links.append((ids[0][to[0] - 1], ids[1][to[1] - 1]))
        at = to
    return len(ids[0]), len(ids[1]), hashlib.sha256(";".join(groups).encode()).hexdigest(), links


def test_an_aligner_encodes_few_texts_at_a_time_and_is_dropped_for_counting(monkeypatch):
    files = queries.tokenizer_path("byte_bpe_50k.json"), queries.tokenizer_path("piece_bpe_32k.model")
    learn, sizes = alignment.Aligner._learn_texts, []
    monkeypatch.setattr(alignment.Aligner, "_learn_texts", lambda self, texts: (sizes.append(len(texts)), learn(self, texts))[1])
    list(alignment._aligner(*files).align([" ".join(f"w{i}" for i in range(20_000))]))
    assert max(sizes) <= 128 and len(sizes) > 2
    list(alignment._count(iter([])))
    assert not alignment._aligner.cache_info().currsize


def test_alignment_equals_a_plain_version(spark):
    files = queries.tokenizer_path("byte_bpe_50k.json"), queries.tokenizer_path("piece_bpe_32k.model")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'x' AS links", "1 AS n_a")
    got = {r["doc_id"]: r for r in alignment.align(docs, *files, ["doc_id"]).collect()}
    expected = [plain_alignment(alignment.Aligner(*files), t) for t in TEXTS]
    counts = Counter(link for *_, links in expected for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for i, (n_a, n_b, digest, links) in enumerate(expected):
        r = got[i]
        assert (r["n_a"], r["n_b"], r["groups_sha256"]) == (n_a, n_b, digest), TEXTS[i]
        assert r["n_groups"] == r["n_links"] == len(links)
        assert r["n_best"] == sum(counts[x] == best[x[1]] for x in links)
        assert r["count_sum"] == sum(counts[x] for x in links)
    assert alignment.align(docs.limit(0), *files, ["doc_id"]).count() == 0


def one_edit_apart(a, b):
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[same + 1:] == b[same + 1:] or a[same:] == b[same + 1:] or a[same + 1:] == b[same:])


def test_spelling_variants_equal_a_plain_version(spark):
    chance = random.Random(3)
    words = {"".join(chance.choices("abcé", k=chance.randint(7, 9))) for _ in range(250)}
    words |= {"".join(chance.choices("abc", k=n)) for n in (39, 40, 41, 60)}
    for w in sorted(words):
        i = chance.randrange(len(w))
        words.add(chance.choice([w[:i] + w[i + 1:], w[:i] + "b" + w[i:], w[:i] + "c" + w[i + 1:]]))
    rows = {w: chance.choice([2, 3, 30, 400, 5000]) for w in sorted(words) if len(w) >= 7}
    near = {w: [v for v in rows if one_edit_apart(w, v)] for w in rows}
    form = {w: min(found, key=lambda v: (-rows[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in form.items() if rows[v] >= 10 * rows[w]}
    got = spelling.group_variants(spark.createDataFrame(list(rows.items()), "word string, n long")).collect()
    assert len(got) == len(rows) and form
    for r in got:
        root = r["word"]
        while root in form:
            root = form[root]
        assert (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) == (
            form.get(r["word"]), root, rows[r["word"]], len(near[r["word"]]), rows.get(form.get(r["word"])))


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Überall überall ÜBERALL-x1 Letters9letters"), (2, None), (3, ""), (None, "letters")],
                                 "doc_id long, text string")
    got = {r["word"]: r["n"] for r in spelling.count_words(docs, drop_one_in=1 << 32).collect()}
    assert got == {"letters": 3, "Überall": 2}  # capitals other than A-Z stay
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).count() == 0


@pytest.fixture(scope="module")
def model():
    return pages.train()


def test_page_texts_of_unseen_layouts(model):
    made = [layouts.labelled_page(seed) for seed in range(10**6, 10**6 + 150)]
    read = [pages.Blocks(html) for html, _ in made]
    hit = found = wanted = 0
    for page, (_, labels), text in zip(read, made, model.main_texts(read)):
        labels = [False, *labels]
        right = Counter("".join(t for block, t in page.pieces if labels[block]).split())
        got = Counter(text.split())
        hit, found, wanted = hit + (right & got).total(), found + got.total(), wanted + right.total()
    assert hit / found > 0.98 and hit / wanted > 0.98


def test_page_text_leaves_out_what_surrounds_the_article(spark, model):
    text = "Some words of the story, which goes on for a while. " * 4
    # A made-up page with unclosed elements, a script that holds markup, and an advert inside the article.
    page = (f"<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/a'>Home</a><li><a>News</a></ul></nav>"
            f"<div class=cookie>We use cookies.</div><article><h1>A &amp; B&quot;</h1><p><b>{text}<br>last<p>{text}"
            f"<aside class='ad'><p>Buy it now, only today.</p></aside><p>Short.</article><div class=comments><p>{text}</p></div><footer>&copy; us</footer>")
    rows = [(1, "u", page), (1, "u", page), (2, None, None), (3, "v", ""), (None, "w", "<p"), (4, "x", "</div>" * 50 + "<div>" * 3000)]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS text")
    got = [(r["page_id"], r["text"], r["n_chars"]) for r in pages.extract(docs, ["page_id"], model).collect()]
    expected = " ".join(f'A & B" {text} last {text} Short.'.split())
    assert got[:2] == [(1, expected, len(expected))] * 2
    assert got[2:4] == [(2, "", 0), (3, "", 0)] and len(got) == 6


def test_main_text_may_start_and_end_once_on_a_path():
    #        page, wrapper, article, paragraph, advert, text in the advert
    parents, odds = [0, 0, 1, 2, 2, 4], [-5.0, -4.0, 5.0, -0.5, -6.0, 2.5]
    assert pages.choose(parents, odds) == [False, False, True, True, False, False]


def test_labelled_texts_are_distinct_and_bounded(spark):
    texts = [(i, prose(i % 40)) for i in range(120)] + [(120, None), (121, ""), (None, "x"), (5, prose(5))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(122)] + [(5, 1, 0), (None, 1, 0), (7, None, 0)],
                                   "doc_id long, quality int, toxic int")
    learned = {i for i, in docs.where(~queries.held_out(3, 1)).select("doc_id").collect() if i is not None}
    given = {text or "" for i, text in texts if i in learned}
    got = queries.quality_labels(docs, labels).collect()
    assert {r["text"] for r in got} == given
    assert all(r["label"] in {i % 2 for i, t in texts if i in learned and (t or "") == r["text"]} | {1} for r in got)
    few = {r["text"] for r in queries.quality_labels(docs, labels, most=10).collect()}
    assert len(few) == 10 and few < given
