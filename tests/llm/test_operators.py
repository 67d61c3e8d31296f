"""Corpus operators on small made-up texts, against plain versions of what they compute."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetlens import session
from fleetlens.llm import (components, decontamination, language, license_scan, line_dedup, packing, quality, queries,
                           resharding, shingle_index, shingle_join, token_files, tokens, vector_dedup)

WORDS = [f"{a}{b}" for a in "bcdfgklmnprst" for b in ("ar", "el", "io", "un", "é")]
SCHEMA = "doc_id long, text string, score double, label string, hash long, gone string"


def prose(seed, n=60):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(n))


def documents(spark, rows):
    """Documents with extra columns named like columns that the operators use themselves."""
    return spark.createDataFrame([(i, t, 0.5, "x", 1, "y") for i, t in rows], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n "), (None, prose(1)), (4, prose(2)), (4, prose(2)), (5, prose(3, 5000)), (6, "a")]


def plain_ids(name, text, end):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(name))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("rows", [ODD, []])
def test_token_files_give_back_every_document(spark, rows):
    folder = session.new_work_dir(spark, "test-files")
    token_files.write_token_files(documents(spark, rows), folder, queries.tokenizer_path("word_bpe_49k.json"), 2, length=64, rows=3)
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [r["doc_id"] for r in got] == [i for i, _ in expected]
    start = 0
    for r, (_, text) in zip(got, expected):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert (ids, r["start"], r["n_tokens"]) == (plain_ids("word_bpe_49k.json", text, 2), start, len(ids))
        start += len(ids)


@pytest.mark.parametrize("rows", [ODD, []])
def test_packing_places_each_id_once(spark, rows):
    pieces = packing.pack(documents(spark, rows), queries.tokenizer_path("byte_bpe_50k.json"), 0, capacity=128).collect()
    sequences, texts = {}, {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        texts.setdefault(p["doc_id"], []).append((p["start"], np.frombuffer(p["ids"], "<u4").tolist()))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128
    for doc_id, text in dict(rows).items():
        if doc_id != 4:  # this document stands there twice
            assert [x for _, ids in sorted(texts[doc_id]) for x in ids] == plain_ids("byte_bpe_50k.json", text, 0)
    assert sum(p["length"] for p in pieces) == sum(len(plain_ids("byte_bpe_50k.json", t, 0)) for _, t in rows)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_names_of_added_tokens_get_their_ids(name):
    # Made up for the test: texts that hold the names, whole, in part and over the border of two texts.
    texts = ["one<|endoftext|>two", "<|endoftext|>", "a  <|endoftext|>  b <|startoftext|><|endoftext|>'s 12", "<|endof", "text|> x",
             "<|ENDOFTEXT|>", None, "plain words, no name", "<<|endoftext|>>é<|startoftext|>"]
    encoder = tokens.WordEncoder(queries.tokenizer_path(name))
    got = [ids.tolist() for ids in encoder.encode(pa.array(texts), 7)]
    assert got == [plain_ids(name, t, 7) for t in texts]
    assert encoder.size - 1 in got[0]


def test_differencing_evens_out_and_respects_the_capacity():
    sizes = [random.Random(3).randint(1, 100) for _ in range(300)]
    sums = [sum(sizes[i] for i in s) for s in packing.differencing(sizes, 20)]
    assert len(sums) == 20 and max(sums) - min(sums) <= 5
    assert [sorted(s) for s in packing.deal([60, 60, 60], 100)] and len(packing.deal([60, 60, 60], 100)) == 3


def shingles(text, n):
    found = (text or "").split()
    return {tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


@pytest.mark.parametrize("percent, size", [(80, 5), (90, 3)])
def test_similar_documents_share_a_component(spark, percent, size):
    base, chosen = [prose(s, n) for s, n in ((10, 30), (11, 90), (12, 300), (13, 1200))], random.Random(5)
    rows = list(ODD)
    for text in base * 12:
        changed = text.split()
        for _ in range(chosen.randint(0, max(1, len(changed) // 60))):
            changed[chosen.randrange(len(changed))] = chosen.choice(WORDS)
        rows.append((100 + len(rows), " ".join(changed)))
    rows += [(500 + i, prose(50, 12) + " " + prose(600 + i, 40)) for i in range(50)]  # one common line
    got = {r["doc_id"]: r for r in shingle_join.join_similar(documents(spark, rows), size, percent).collect()}
    sets = {i: shingles(t, size) for i, t in rows if i is not None}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert {i: (got[i]["n_shingles"], got[i]["component_id"]) for i in sets} == {i: (len(sets[i]), group[i]) for i in sets}
    assert got[None]["component_id"] is None


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in got} == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 130)}


def test_repeated_and_slightly_changed_lines_go(spark):
    line = "this page was last changed on monday by the editor"
    rows = [(1, f"{line}\nshort line\n\nnew text"), (2, f" {line} \nshort lime\nother"), (3, line.replace("monday", "friday")),
            (4, line.replace("the ", "")), (5, line.replace("monday", "no day")), (6, line.replace("monday by", "friday of")),
            (7, None), (8, ""), (9, "other\nother")]
    # The fifth row has two words for one, which are two edits.
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(documents(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "other", 3: "", 4: "", 5: rows[4][1], 6: "", 7: None, 8: "", 9: ""}
    assert line_dedup.drop_repeated_lines(documents(spark, [])).count() == 0


def test_numbers_and_blank_lines_stay(spark):
    order = "please send us {} units of the usual kind before monday"
    rows = [(1, order.format(100)), (2, order.format(900)), (3, order.format("some")), (4, order.format("many")),
            (5, "one\r\n\r\n\t\r\ntwo\r"), (6, "three\r\n\r\ntwo\r\n")]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(documents(spark, rows)).collect()}
    assert got == {**dict(rows), 4: "", 6: "three\r\n\r\n"}


def test_short_lines_that_differ_by_one_character_go(spark):
    path = "x" * 70 + "/" + "y" * 80
    rows = [(1, "Share this page\nPage 1\nA\nabcd\n" + path), (2, "Share this page!"), (3, "SHARE THIS PAGE"), (4, "Share his page"),
            (5, "Page 2"), (6, "Page 12"), (7, "B"), (8, "Share that page"), (9, "bacd"), (10, path.replace("/", "-")), (11, path + "y"),
            (12, path[1:]), (13, path[2:] + "z"), (14, "pages 1"), (15, "Page. 1")]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(documents(spark, rows)).collect()}
    assert {i for i, t in rows if got[i] != t} == {2, 3, 4, 10, 11, 12, 14, 15}


def test_license_phrases_and_notices(spark):
    bsd = next(t for t, label in license_scan.NOTICES if label == "bsd")
    rows = [(1, "Licensed under the MIT License. Also CC BY-NC 4.0, under the MIT license"), (2, "the mit license"),
            (3, f"x {bsd.replace('source and', 'source or even')} y"), (4, None), (5, ""), (5, "")]
    got = {r["doc_id"]: r for r in license_scan.scan(documents(spark, rows)).collect()}
    assert [got[1][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")] == [15, 3, 1, 11, "cc-by-nc,mit"]
    assert (got[2]["labels"], got[3]["labels"], got[3]["n_base"], got[4]["n_words"]) == ("", "bsd", 0, 0)
    assert license_scan.scan(documents(spark, rows)).count() == 6


def test_vectors_link_as_by_brute_force(spark):
    chosen = np.random.default_rng(1)
    centres = chosen.normal(size=(30, 24))
    vectors = np.repeat(centres, 6, axis=0) + chosen.normal(size=(180, 24)) * 0.11
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, vectors[0].tolist(), None), (904, [], 0)]
    got = {r["vec_id"]: r for r in vector_dedup.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(180)[:, None] % 2 == np.arange(180) % 2) & ~np.eye(180, dtype=bool)
    assert near.sum() > 20 and [got[i]["n_links"] for i in range(180)] == near.sum(axis=1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 905))


def test_benchmark_items_are_found_but_not_in_clean_text(spark):
    items = [(i, prose(700 + i, 20 + 3 * i)) for i in range(12)] + [(50, None), (51, "too short")]
    rows = [(i, f"{prose(800 + i)} {t.upper().replace(' ', ', ')} {prose(900 + i)}") for i, t in items[:12]]
    near = items[11][1].split()
    near[-1] = "other"
    rows += [(40, " ".join(near)), *[(100 + i, prose(1000 + i, 300)) for i in range(20)], *ODD[:4]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, rows), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["first_word"]) for r in found) == sorted([(i, i, 60) for i in range(12)] + [(40, 11, 0)])


def similar_items(text, items):
    """Items with a window of ``text`` of at least 80 of 100 weighted shingles in common, by comparing every window."""
    grams = lambda found: {tuple(found[i:i + 5]) for i in range(len(found) - 4)}
    sets = {i: grams(t.split()) for i, t in items}
    weight = {g: 1 / sum(g in s for s in sets.values()) for s in sets.values() for g in s}
    found, result = text.split(), set()
    for i, item in items:
        for k in range(len(found) - 4):
            window = grams(found[k:k + len(item.split())])
            common = sum(weight[g] for g in window & sets[i])
            if common / (sum(weight[g] for g in sets[i]) + len(window - sets[i])) >= 0.8 - 1e-9:
                result.add(i)
                break
    return result


def edited(text, first, n, seed):
    found = text.split()
    found[first:first + n] = [f"new{seed}x{k}" for k in range(n)]
    return " ".join(found)


def leaks(spark, texts, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {i: set() for i in range(len(texts))}
    for r in decontamination.find_leaks(documents(spark, list(enumerate(texts))), benchmark).collect():
        found[r["doc_id"]].add(r["item_id"])
    return found


def test_edited_benchmark_items_are_found_as_by_brute_force(spark):
    items = [(i, prose(1200 + i, n)) for i, n in enumerate((5, 9, 15, 15, 40, 100, 100))]
    items += [(10 + i, f"{prose(1300, 30)} {prose(1301 + i, 30)}") for i in range(3)]  # these share their first half
    texts = []
    for i, item in items:
        size = len(item.split())
        for k, (first, n) in enumerate([(0, 1), (0, size // 8), (size // 2, 1), (size // 2, size // 16), (size // 3, 8), (size - 2, 2)]):
            copy = edited(item, first, n, k)
            texts += [copy, f"{prose(k, 20)} {copy} {prose(k + 50, 20)}"]
    expected = {i: similar_items(t, items) for i, t in enumerate(texts)}
    assert 40 < sum(map(len, expected.values())) < len(texts)
    assert leaks(spark, texts, items) == expected


def test_long_benchmark_items_are_found_wherever_they_were_edited(spark):
    items = [(i, prose(1400 + i, 400)) for i in range(4)]
    texts = [f"{prose(i, 30)} {edited(item, first, 30, i)} {prose(i + 50, 30)}" for i, item in items for first in (0, 20, 90, 150, 250, 370)]
    assert leaks(spark, texts, items) == {k: {k // 6} for k in range(len(texts))}


def test_leaking_documents_without_an_id_go(spark, monkeypatch):
    benchmark = spark.createDataFrame([(1, prose(1500))], "item_id long, text string")
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: benchmark)
    rows = [(None, prose(1500)), (None, prose(1501)), (1, prose(1500)), (2, prose(1502)), (3, None)]
    kept = corpus_pipeline.drop_leaks(spark, documents(spark, rows), "").collect()
    assert {(r["doc_id"], r["text"]) for r in kept} == {rows[1], rows[3], rows[4]}


def test_languages_and_quality_on_held_out_texts(spark):
    kinds = {"aa": "bcdfg", "bb": "klmnp"}
    make = lambda kind, s: " ".join(random.Random(s).choice(kinds[kind]) + random.Random(s * 99 + j).choice("aeiou") for j in range(40))
    texts = [(k, make(k, s)) for s in range(120) for k in kinds]
    model = language.train(spark.createDataFrame(texts[:160], "lang string, text string"))
    rows = [(i, t) for i, (_, t) in enumerate(texts[160:])] + [(900, None), (901, "12 !")]
    got = {r["doc_id"]: r for r in language.predict(documents(spark, rows), model, ["doc_id"]).collect()}
    assert all(got[i]["lang_pred"] == k for i, (k, _) in enumerate(texts[160:]))
    assert (got[900]["lang_pred"], got[901]["lang_pred"], got[900]["score"]) == ("und", "und", 0.0)
    symbols = ["\u2014", "\u2026", "100 \u20ac", "\U0001f600 \U0001f680", "\u0663\u0664", "\u00e9t\u00e9", "\u4f60\u597d"]
    got = {r["doc_id"]: r for r in language.predict(documents(spark, list(enumerate(symbols))), model, ["doc_id"]).collect()}
    assert [got[i]["lang_pred"] == "und" for i in range(7)] == [True] * 5 + [False] * 2 and got[0]["score"] == 0
    labelled = spark.createDataFrame([(t if s % 2 else f"{t} $$$ !!", s % 2) for s, (_, t) in enumerate(texts)], "text string, label int")
    judge = quality.train(labelled)
    rows = [(1, prose(1)), (2, prose(2) + " $$$ !!"), (3, None), (4, "")]
    got = {r["doc_id"]: r["score"] for r in quality.predict(documents(spark, rows), judge, ["doc_id"]).collect()}
    assert got[1] > 0.5 > got[2] and 0 <= got[3] == got[4] <= 1
    assert language.train(spark.createDataFrame([], "lang string, text string")).languages == []


def test_transfers_move_as_few_bytes_as_possible():
    flow = resharding.transfers([50, 10, 0], [20, 20, 20])
    assert flow == [[20, 10, 20], [0, 10, 0], [0, 0, 0]]


def test_only_a_hot_text_is_spread_over_shards(spark):
    from pyspark.sql import functions as F
    rows = [(i, prose(1)) for i in range(300)] + [(1000 + i, prose(2 + i % 40, 20)) for i in range(120)]
    docs = documents(spark, rows).withColumns({"part": F.lit("p"), "row": F.lit("r"), "from_block": F.lit("b")})
    moved = resharding.reshard(docs, F.lit(0), 1, 4, session.new_work_dir(spark, "test-hot"), blocks=2).collect()
    shards = {}
    for r in moved:
        shards.setdefault(r["text"], set()).add(r["shard"])
        assert (r["part"], r["row"], r["from_block"]) == ("p", "r", "b")
    assert len(moved) == len(rows)
    assert {len(s) for t, s in shards.items() if t != prose(1)} == {1} and len(shards[prose(1)]) > 1


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = [*ODD, *[(100 + i, prose(i % 150, 30)) for i in range(300)]]
    from pyspark.sql import functions as F
    moved = resharding.reshard(documents(spark, rows), F.pmod(F.xxhash64("text"), F.lit(3)), 3, 4,
                               session.new_work_dir(spark, "test-shards")).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in moved) == sorted((i or 0, t or "") for i, t in rows)
    for shard in range(4):
        assert sorted(r["slot"] for r in moved if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in moved)))


@pytest.mark.parametrize("percent", [85, 90, 97])
def test_similar_sets_share_one_of_few_keys(percent):
    chosen = np.random.default_rng(percent)
    for common in (9, 12, 20, 35, 60, 130, 400, 2000) * 5:
        differ = common * (100 - percent) // percent
        found = chosen.integers(0, 2 ** 64 - 1, common + differ, dtype=np.uint64)
        one, other = np.sort(found[:common + differ // 3]), np.sort(np.append(found[:common], found[common + differ // 3:]))
        keys = shingle_index.part_keys(one, percent)
        assert not differ or np.isin(keys, shingle_index.part_keys(other, percent)).any()
        assert common < 60 or len(keys) < len(one)  # whatever other documents there are
