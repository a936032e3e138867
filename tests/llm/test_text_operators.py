"""Text operators against plain versions, on small rows made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from eventide.llm import (bpe, contamination, language_mixture, line_quality, near_duplicates, page_text,
                          repeated_spans, sharding, url_reputation)
from eventide.session import checkpoint_root

ODD = [None, "", " \n ", "one", "one", "Ärger über 漢字 \x00", "to " * 300]


def rows(spark, texts, **more):
    table = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(table, ", ".join(["doc_id long", "text string", *(f"{k} string" for k in more)]))


def prose(rng, words, vocabulary=4000):
    return " ".join("".join(chr(97 + int(d)) for d in str(rng.randrange(vocabulary))) for _ in range(words))


def test_bpe_equals_the_tokenizers_library(spark):
    path = bpe.word_tokenizer_path()
    library, rng = Tokenizer.from_file(path), random.Random(1)
    letters = "aZé ΣςİßＡ²½٣\x1c\x85​\n'sLL<|endoftext|>字😀._"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(300)] + ["Ab1" * 2000]
    for row in bpe.encode_and_decode(rows(spark, texts), path).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_repeated_spans_equal_a_plain_count_of_all_strings(spark):
    rng, size = random.Random(2), repeated_spans.REPEAT_BYTES
    base = "".join(rng.choices("abcdefgh é", k=2500))
    texts = ODD + [base, base[:900], base[500:500 + size], "ab" * 700, "a" * (size + 1), "x" + "a" * (size - 1)]
    texts += ["".join(rng.choices("xyz", k=rng.randint(0, 200))) + base[(i := rng.randint(0, 2000)):i + rng.randint(380, 500)]
              + "".join(rng.choices("xyz", k=rng.randint(0, 200))) for _ in range(25)]
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + size] for r in raws for i in range(len(r) - size + 1))
    found = {r["doc_id"]: bytes(r["kept"]) for r in repeated_spans.remove_repeated_spans(rows(spark, texts)).collect()}
    for i, raw in enumerate(raws):
        hit = {k for a in range(len(raw) - size + 1) if seen[raw[a:a + size]] > 1 for k in range(a, a + size)}
        assert found[i] == bytes(c for k, c in enumerate(raw) if k not in hit)


def test_document_repeats_return_texts_without_passages_of_over_50_words(spark, tmp_path):
    rng, size = random.Random(9), repeated_spans.REPEAT_BYTES
    own = lambda n: [f"{rng.randrange(10 ** 4):x}" for _ in range(n)]
    base, long_words = own(400), ["".join(rng.choices("abcdef", k=30)) for _ in range(20)]
    texts = [own(40) + base[a:a + n] + own(30) for a, n in ((0, 51), (0, 51), (60, 50), (60, 50), (120, 90), (140, 150), (160, 130))]
    texts += [own(9) + long_words + own(60) for _ in range(2)] + [own(3), own(60), [], base[350:], base[349:]]
    # Made up for the test: texts that share only their last 399 bytes, one short of a string that counts.
    tail = "".join(rng.choices("uvwxyz", k=size - 1))
    texts += [[f"{i}" * 9 + tail] for i in range(30)]
    raws = [" ".join(t).encode() for t in texts]
    assert max(len(" ".join(t[40:91])) for t in texts[:2]) < size
    rows(spark, [r.decode() for r in raws]).write.parquet(f"{tmp_path}/documents.parquet")
    strings = Counter(r[i:i + size] for r in raws for i in range(len(r) - size + 1))
    runs = Counter(tuple(t[i:i + 51]) for t in texts for i in range(len(t) - 50))
    found = {r["doc_id"]: r for r in repeated_spans.document_repeats(spark, str(tmp_path)).collect()}
    for i, (words, raw) in enumerate(zip(texts, raws)):
        hit = {k for a in range(len(raw) - size + 1) if strings[raw[a:a + size]] > 1 for k in range(a, a + size)}
        kept = bytes(c for k, c in enumerate(raw) if k not in hit)
        assert (found[i]["n_removed"], found[i]["kept_sha256"]) == (len(hit), hashlib.sha256(kept).hexdigest())
        begins = np.cumsum([0] + [len(w) + 1 for w in words])
        for a in range(len(words) - 50):
            if runs[tuple(words[a:a + 51])] > 1:
                hit |= set(range(begins[a], begins[a + 51] - 1))
        assert found[i]["text"] == bytes(c for k, c in enumerate(raw) if k not in hit).decode()


def test_the_pipeline_drops_repeated_passages_of_over_50_words(spark):
    rng = random.Random(8)
    own = lambda n: [f"{rng.randrange(10 ** 6):x}" for _ in range(n)]
    base, long_words = own(300), ["".join(rng.choices("abcdef", k=30)) for _ in range(20)]
    texts = [own(40) + base[a:a + n] + own(30) for a, n in ((0, 51), (0, 51), (60, 50), (60, 50), (120, 90), (140, 100))]
    texts += [own(9) + long_words + own(60) for _ in range(2)] + [own(3), [], base[250:], base[249:]]
    runs = Counter(tuple(t[i:i + 51]) for t in texts for i in range(len(t) - 50))
    docs = rows(spark, [" ".join(t) for t in texts])
    found = {r["doc_id"]: r["text"].split() for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    for i, words in enumerate(texts):
        hit = {k for a in range(len(words) - 50) if runs[tuple(words[a:a + 51])] > 1 for k in range(a, a + 51)}
        if words[9:29] == long_words:  # few words, but over 400 bytes: cut by the byte
            assert found[i][:8] == words[:8] and found[i][-59:] == words[-59:] and len(found[i]) <= 69
        else:
            assert found[i] == [w for k, w in enumerate(words) if k not in hit]


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = ODD + [prose(rng, 100) for _ in range(10)]
    for _ in range(40):
        words = texts[rng.randrange(len(ODD), len(ODD) + 10)].split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    sets = [set(near_duplicates.shingles(t).tolist()) for t in texts]
    near = [[j for j, t in enumerate(sets) if i != j and s and t and len(s & t) >= 0.8 * len(s | t)] for i, s in enumerate(sets)]
    least = list(range(len(texts)))
    for _ in texts:
        least = [min([least[i], *(least[j] for j in near[i])]) for i in range(len(texts))]
    found = near_duplicates.group_near_duplicates(rows(spark, texts)).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found} == {
        i: (least[i], len(near[i])) for i in range(len(texts))}


def test_near_duplicates_keep_every_row_of_a_repeated_id(spark):
    text = prose(random.Random(10), 100)
    table = [(1, text), (1, text), (2, text + " more"), (2, None), (3, "other words"), (None, text), (3, text)]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, 1, 3), (1, 1, 3), (2, 1, 3), (2, 2, 0), (3, 3, 0), (None, None, 0), (3, 1, 3)], key=str)
    assert near_duplicates.group_near_duplicates(rows(spark, [])).count() == 0


def test_contamination_equals_a_search_of_every_window(spark):
    rng = random.Random(4)
    items = [prose(rng, 30), prose(rng, 13), "Short One", None, "..."]
    texts = ODD + [prose(rng, 40) + " " + items[0][20:120] + ", " + prose(rng, 9), items[1].replace(" ", " - "), "a SHORT, one b"]
    bench = spark.createDataFrame([(f"i{i}", t) for i, t in enumerate(items)], "item_id string, text string")
    for row in contamination.contamination_report(rows(spark, texts), bench).collect():
        words, hit, names = contamination.normalised(row["text"]).split(), set(), set()
        for i, item in enumerate(items):
            own = contamination.normalised(item).split()
            for a in range(max(1, len(own) - 12) if own else 0):
                window = own[a:a + 13]
                for b in range(len(words) - len(window) + 1):
                    if words[b:b + len(window)] == window:
                        hit.update(range(b, b + len(window)))
                        names.add(f"i{i}")
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(names))
        for span in row["found"][0]["spans"] if "found" in row else ():
            assert row["text"][span["start"]:span["end"]]


def test_line_quality_rejects_documents_of_boilerplate_and_keeps_one_copy(spark):
    rng = random.Random(5)
    common = [prose(rng, 12) for _ in range(6)]
    copy = "\n".join(prose(rng, 12) for _ in range(6))
    mixed = ["\n".join(line for c in common for line in (prose(rng, 3), c)) for _ in range(60)]
    clean = ["\n".join([common[0], *(prose(rng, 12) for _ in range(6))]) for _ in range(60)]
    texts = ODD + mixed + clean + [copy] * 60
    out = {r["doc_id"]: r for r in line_quality.judge_quality(rows(spark, texts, source=["h"] * len(texts))).collect()}
    first = len(ODD)
    assert all(out[i]["base_failed"] and not out[i]["kept"] for i in range(first))
    assert not any(out[i]["kept"] for i in range(first, first + 60))
    assert all(out[i]["kept"] and common[0] not in out[i]["clean_text"] for i in range(first + 60, first + 120))
    assert [i for i in range(first + 120, len(texts)) if out[i]["kept"]] == [first + 120]
    assert out[first + 120]["clean_text"] == copy


def test_line_quality_finds_boilerplate_that_always_stands_together(spark):
    rng = random.Random(7)
    block, story = [prose(rng, 12) for _ in range(8)], [prose(rng, 12) for _ in range(12)]
    depleted = ["\n".join([prose(rng, 5), prose(rng, 5), *block]) for _ in range(60)]
    ending = ["\n".join([*(prose(rng, 12) for _ in range(12)), *block[:4]]) for _ in range(30)]
    near_copies = ["\n".join([*story[:i % 12], prose(rng, 12), *story[i % 12 + 1:]]) for i in range(120)]
    texts = depleted + ending + near_copies
    out = {r["doc_id"]: r for r in line_quality.judge_quality(rows(spark, texts, source=["h"] * len(texts))).collect()}
    assert not any(out[i]["kept"] for i in range(60))
    assert all(out[i]["kept"] and out[i]["clean_text"] == "\n".join(texts[i].split("\n")[:12]) for i in range(60, 90))
    assert any(out[i]["kept"] and out[i]["clean_text"] == texts[i] for i in range(90, len(texts)))


def test_line_quality_judges_pages_of_one_notice_and_lines_beside_many_copies(spark):
    rng = random.Random(11)
    shared, notice = [prose(rng, 8) for _ in range(20)], "\n".join(prose(rng, 12) for _ in range(6))
    pages = ["\n".join([*shared, prose(rng, 8)]) for _ in range(200)]
    banner, story = prose(rng, 9), "\n".join(prose(rng, 15) for _ in range(5))
    articles = ["\n".join([banner, *(prose(rng, 12) for _ in range(6))]) for _ in range(60)]
    texts = pages + [notice] * 300 + articles + [story] * 4000
    hosts = ["pages"] * 200 + ["notices"] * 300 + ["news"] * 4060
    out = {r["doc_id"]: r for r in line_quality.judge_quality(rows(spark, texts, source=hosts)).collect()}
    kept = [i for i in range(len(texts)) if out[i]["kept"]]
    assert 1 <= sum(i < 200 for i in kept) <= 10
    assert [i for i in kept if i >= 200] == [200, *range(500, 560), 560]
    assert all(banner not in out[i]["clean_text"] for i in range(500, 560))


def test_repeated_words_are_counted_by_window():
    assert line_quality.measure("a b c a b c d") == (7, 7, 0, 0, 6)
    assert line_quality.measure("x\nx\n\n# y")[2:4] == (1, 1)


def test_languages_are_told_apart_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = language_mixture.document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    kept = found.where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL").toPandas()
    assert (kept["lang"] == kept["lang_pred"]).mean() > 0.97


def test_a_mixed_text_has_both_languages():
    table = np.full((language_mixture.TRIGRAM_BUCKETS, 2), 1e-6, np.float32)
    one, two = language_mixture.trigrams("abcabc " * 50), language_mixture.trigrams("xyzxyz " * 50)
    table[one, 0] = table[two, 1] = 0.1
    assert set(language_mixture.infer_mixture(np.concatenate([one, two]), table)) == {0, 1}
    assert set(language_mixture.infer_mixture(one, table)) == {0}


@pytest.mark.parametrize("texts", [[], ODD + [f"text {i % 90} " * (i % 37) for i in range(400)]])
def test_shards_are_even_and_keep_equal_texts_together(spark, texts):
    docs = rows(spark, texts).selectExpr("*", "coalesce(octet_length(text), 0) + 1 AS size", "'x' AS shard")
    out = sharding.number_within_shards(sharding.assign_shards(docs, docs["text"], docs["size"], 4)).toPandas()
    assert len(out) == len(texts)
    if texts:
        assert out.groupby("text", dropna=False)["shard"].nunique().max() == 1
        loads = out.groupby("shard")["size"].sum()
        assert loads.max() - loads.min() <= out.groupby("text")["size"].sum().max()
        assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in out.groupby("shard"))


def test_url_rules_and_reputation(spark):
    urls = [None, "no url", "http://A.com", "http://A.com/x?q", "https://www.example.com/en/1", "https://m.example.com/en/1",
            "http://b.net/es/1", "http://bad.org/1", "http://good.org/1"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.org", 1)] * 60 + [("good.org", 0)] * 200 + [("new.org", None)], "host string, bad int")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_reputation.judge_urls(pages, outcomes).collect()}
    assert found == {
        0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("a.com", "", None, "allow"),
        3: ("a.com", "/x", "com/", "allow"), 4: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        5: ("m.example.com", "/en/1", "example.com/en/", "block"), 6: ("b.net", "/es/1", "net/es/", "block"),
        7: ("bad.org", "/1", None, "block"), 8: ("good.org", "/1", None, "allow")}


def test_pages_take_the_outcome_of_their_own_text_in_any_script(spark):
    texts = ["Плохой текст", "Хороший текст", "悪い文章", "良い文章", "bad words", None]
    labels = spark.createDataFrame([(i, int(i % 2 == 1), 0) for i in range(5)], "doc_id long, quality int, toxic int")
    html = [(i, f"http://h{i}.org/", f"<h1>T</h1><p>{t} &amp;</p></article>") for i, t in enumerate(texts)]
    found = url_reputation.page_outcomes(spark.createDataFrame(html, "page_id long, url string, html string"), rows(spark, texts), labels)
    assert dict(map(tuple, found.collect())) == {"h0.org": 1, "h1.org": 0, "h2.org": 1, "h3.org": 0, "h4.org": 1, "h5.org": None}


def test_page_text_leaves_out_all_other_parts(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    labeller = page_text.train_labeller(pages)
    story = "<h1>A  title</h1><p>First <b>bold</b>ly &amp; long paragraph of the story.<p>Second one with more words in it."
    html = [None, "", f"<nav><ul><li>Home</li></ul></nav><article>{story}<div class='comments'><p>Nice story!</p></div></article>"
            "<footer>Imprint</footer><script>var a='<p>'</script>"]
    made = spark.createDataFrame([(i, h) for i, h in enumerate(html)], "page_id long, html string")
    found = [r["text"] for r in page_text.extract_text(made, labeller).orderBy("page_id").collect()]
    assert found == ["", "", "A title First boldly & long paragraph of the story. Second one with more words in it."]


def test_page_text_reads_pages_that_leave_out_the_end_of_the_head():
    html = "<head><title>T</title><meta charset=utf-8><body><article><p>The story"
    assert page_text.read_blocks(html) == [(("body", "article", "p"), "The story")]


def test_page_text_trains_on_whole_articles():
    article = [(("html", "article", "p"), f"paragraph {i}") for i in range(300)]
    _, labels = next(page_text.other_layouts([article], np.random.default_rng(3)))
    assert labels.sum() == len(article)


def test_digests_of_a_whole_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    found = {r["doc_id"]: r for r in repeated_spans.document_repeats(spark, folder).collect()}
    whole = spark.read.parquet(f"{folder}/documents.parquet").collect()
    assert len(found) == len(whole)
    for row in whole:
        if found[row["doc_id"]]["n_removed"] == 0:
            assert found[row["doc_id"]]["kept_sha256"] == hashlib.sha256((row["text"] or "").encode()).hexdigest()


def test_line_quality_counts_the_lines_of_a_repeated_row_once(spark):
    rng = random.Random(6)
    common = prose(rng, 20)
    texts = ["\n".join([prose(rng, 40), common, prose(rng, 3)]) for _ in range(30)]
    docs = rows(spark, texts, source=["h"] * 30, kept=["x"] * 30)
    out = line_quality.judge_quality(docs.union(docs.where("doc_id = 3")).union(docs.where("doc_id = 3"))).collect()
    assert len(out) == 32 and all(r["kept"] is True and common not in r["clean_text"] for r in out)
    assert line_quality.judge_quality(docs.limit(0)).count() == 0


def test_repeated_spans_leave_one_small_table_on_disk(spark):
    text = " ".join(f"word{i}" for i in range(200))  # made up for the test
    texts = rows(spark, [f"{i} {text} {i}" for i in range(4)])
    folder = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    found = repeated_spans.remove_repeated_spans(texts)
    made = set(os.listdir(folder)) - before
    assert len(made) == 1 and made.pop().startswith("rows-")
    assert found.where("size(spans) = 1").count() == 4
