"""The corpus operators against brute-force versions, round trips and planted cases.

All texts, insults, addresses and card numbers here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from parcelspark.llm import (decontaminate, jaccard, language, packing, quality, queries, sanitize, shards, tokenfiles, toxicity,
                             vptree)
from parcelspark.llm.graphs import components
from parcelspark.session import scratch_path

SCHEMA = "doc_id long, text string, n long, length long, _bucket string, component_id string"
WORDS = "alder birch cedar dogwood elm fir gum hazel iris juniper kapok larch maple nutmeg oak pine".split()


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def table(spark, texts):
    """Documents numbered from 0, with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, 7, 7, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def sentences(n: int, length: int, seed: int) -> list[str]:
    r = random.Random(seed)
    return [" ".join(r.choice(WORDS) + r.choice(["", "a", "s"]) for _ in range(length)) for _ in range(n)]


ODD = [None, "", " ", "one", "one", "Ünï cödé", "你好 1234", "a" * 5000]


def test_shards_balance_and_number_without_gaps(spark):
    texts = ODD + sentences(300, 20, 1) + ["same text"] * 5
    rows = shards.pack_shards(table(spark, texts), shards=4).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    by = {}
    for r in rows:
        own = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(own) + 1, zlib.crc32(own))
        by.setdefault(r["shard"], []).append(r)
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in by.values())
    sizes = [sum(r["size"] for r in own) for own in by.values()]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes)
    assert len({r["shard"] for r in rows if texts[r["doc_id"]] == "same text"}) == 1
    assert shards.pack_shards(table(spark, [])).count() == 0


@pytest.mark.parametrize("shard_rows", [10_000, 300])
def test_vantage_points_find_the_exact_neighbours(spark, shard_rows):
    r = np.random.default_rng(2)
    vectors = r.normal(size=(900, 8)).astype(np.float32).tolist()
    vectors[10:60] = [vectors[0]] * 50  # ties
    vectors[100:104] = [None, [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = {}
    for row in vptree.nearest(df, every=100, k=10, shard_rows=shard_rows).orderBy("query_id", "rank").collect():
        got.setdefault(row["query_id"], []).append(row["vec_id"])
    fine = [i for i in range(900) if not 100 <= i < 104]
    x = np.array([vectors[i] for i in fine], dtype=float)
    for q in range(0, 900, 100):
        if q in fine:
            d = np.sqrt(((x - np.array(vectors[q])) ** 2).sum(axis=1))
            assert got[q] == [i for _, i in sorted(zip(d, fine)) if i != q][:10]
    assert 100 not in got


def exact_components(texts, width, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i: i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts)):
            for j in range(i):
                if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
    return {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, label))}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_shingle_join_links_exactly(spark, width, percent):
    r, texts = random.Random(3), list(ODD[:-1]) + ["one two", "One two", "one two three four five six"]
    for base in sentences(4, 80, 4):
        texts.append(base)
        for k in range(9):  # edits from very few to many
            w = base.split()
            for _ in range(k):
                w[r.randrange(len(w))] = r.choice(WORDS)
            texts.append(" ".join(w))
    rows = jaccard.link_documents(table(spark, texts), width, percent).collect()
    assert {x["doc_id"]: (x["n_shingles"], x["component_id"]) for x in rows} == exact_components(texts, width, percent)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(1, k) for k in range(50, 90)] + [(60, 5), (7, 7)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {got[i] for i in range(10, 41)} == {10}
    assert {got[i] for i in [1, 5, *range(50, 90)]} == {1}


def test_toxicity_tolerates_gaps_and_inserted_letters():
    r = random.Random(5)
    plain = sentences(400, 12, 6)
    texts = [t + " you " + r.choice(["blockhead", "numbskull"]) if i % 4 == 0 else t + " you" for i, t in enumerate(plain)]
    model = toxicity.fit_svm(texts, np.array([float(i % 4 == 0) for i in range(400)]))
    bad = model.scores(["what a blockhead", "b.l.o.c.k.h.e.a.d", "n u m b s k u l l", "blockxhead there", "Numbskull!"])
    good = model.scores(["maple and oak", "", None, "a block of heads"])
    assert (bad >= 0.5).all() and (good < 0.5).all()
    alone = toxicity.fit_svm([], np.array([]))
    assert 0 <= alone.scores(["text"])[0] <= 1


def test_toxicity_tolerates_inserted_letters_in_short_insults():
    plain = sentences(400, 12, 22)
    texts = [t + " you " + ["scum", "loser", "idiot"][i % 3] if i % 4 == 0 else t + " you" for i, t in enumerate(plain)]
    model = toxicity.fit_svm(texts, np.array([float(i % 4 == 0) for i in range(400)]))
    bad = ["scuxm", "sxcum", "sxcuxm", "loxser", "lxoxser", "idixot", "ixdixot", "youidiot"]
    good = ["document", "focus", "scuba", "observe", "period", "audio", "idiom"]
    assert (model.scores([f"maple {w} oak" for w in bad]) >= 0.5).all()
    assert (model.scores([f"maple {w} oak" for w in good]) < 0.5).all()


def test_quality_model_separates_symbols_from_prose(spark):
    texts = sentences(120, 15, 7)
    texts = [t.replace(" ", "%% ") if i % 2 else t for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)], "doc_id long, quality int")
    docs = table(spark, texts + ODD)
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.train_quality(docs, labels)).collect()}
    assert len(scores) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(80, 120))
    blank = quality.train_quality(docs.limit(0), labels)
    assert {r["score"] for r in quality.score_quality(docs, blank).collect()} == {0.5}


def test_training_reads_the_documents_in_many_tasks(spark):
    def read(frames):  # the texts tell which task read them
        insult = TaskContext.get().partitionId() < 2
        for f in frames:
            yield f.assign(text="you numbskull" if insult else "alder birch").rename(columns={"id": "doc_id"})

    docs = spark.range(0, 80, numPartitions=4).mapInPandas(read, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 40), int(i < 40)) for i in range(80)], "doc_id long, quality int, toxic int")
    new = table(spark, ["you numbskull", "alder birch"])
    for scored in (quality.score_quality(new, quality.train_quality(docs, labels)),
                   toxicity.score_toxicity(new, toxicity.train_toxicity(docs, labels))):
        insult, plain = [r["score"] for r in scored.orderBy("doc_id").collect()]
        assert insult > 0.5 > plain


def test_language_models_learn_letters(spark):
    r = random.Random(8)
    make = lambda parts: " ".join("".join(r.choice(parts) for _ in range(3)) for _ in range(30))
    rows = [(i, make(["ka", "ro", "mi"]) if i % 2 else make(["sch", "ung", "ä"]), ["de", "ja"][i % 2]) for i in range(60)]
    docs = spark.createDataFrame(rows + [(90, None, "de"), (91, "12 ...", "ja"), (92, "", None)], "doc_id long, text string, lang string")
    models = language.train_languages(docs.filter("doc_id < 40 or doc_id >= 90"))
    got = {x["doc_id"]: x for x in language.identify_language(docs, models).collect()}
    assert all(got[i]["lang_pred"] == rows[i][2] and got[i]["score"] > 0.5 for i in range(60))
    assert all(got[i]["lang_pred"] == "und" for i in (90, 91, 92))
    far = language.identify_language(spark.createDataFrame([(1, "xqz wvj qqx")], "doc_id long, text string"), models,
                                     reject_cost=language.rejection_cost(docs, models))
    assert far.first()["lang_pred"] == "und"


def kneser_ney_cost(text, query):
    """Nats a letter of a query in the model of one text, from counts of all its n-grams."""
    grams = lambda t: ["".join(g) for g in zip("   " + t, "  " + t + " ", " " + t + " ", t + " ")]
    levels = {4: Counter(grams(text))}
    for order in (3, 2, 1):
        levels[order] = Counter(g[1:] for g in levels[order + 1])
    total, kinds = Counter(), Counter()
    for order, level in levels.items():
        for g, n in level.items():
            total[order, g[:-1]] += n
            kinds[order, g[:-1]] += 1

    def share(g):
        if not g:
            return 1 / 3000
        all_ = total[len(g), g[:-1]]
        return (max(levels[len(g)][g] - 0.75, 0) + 0.75 * kinds[len(g), g[:-1]] * share(g[1:])) / all_ if all_ else share(g[1:])

    return -sum(math.log(share(g)) for g in grams(query)) / (len(query) + 1)


@pytest.mark.parametrize("parts", [1, 7])
def test_language_models_hold_every_n_gram(spark, parts):
    r = random.Random(20)
    text = "".join(chr(0x4E00 + r.randrange(3000)) if r.random() < 0.9 else " " for _ in range(400_000))
    text = re.sub(" +", " ", text).strip()
    docs = spark.createDataFrame([(1, text, "zh"), (2, "maple and oak", "en")], "doc_id long, text string, lang string")
    models = language.train_languages(docs, **({"part_values": 120_000} if parts > 1 else {}))
    assert len(models.parts) >= parts
    for query in (text[200_000:200_300].strip(), text[5:90].strip() + text[300:350].strip()):
        got = language.identify_language(spark.createDataFrame([(1, query)], "doc_id long, text string"), models).first()
        assert got["lang_pred"] == "zh" and got["cost"] == pytest.approx(kneser_ney_cost(text, query), rel=1e-4)


def test_texts_outside_the_learned_languages_are_marked(spark):
    r = random.Random(21)
    make = lambda parts: " ".join("".join(r.choice(parts) for _ in range(3)) for _ in range(30))
    rows = [(i, make(["ka", "ro", "mi"]) if i % 2 else make(["sch", "ung", "ä"]), ["de", "ja"][i % 2]) for i in range(80)]
    rows += [(i, make(["xq", "wv", "jz"]), None) for i in range(80, 90)]
    base = scratch_path(spark, "test-languages")
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{base}/documents.parquet")
    got = {x["doc_id"]: x for x in queries.document_languages(spark, base).collect()}
    assert all(got[i]["rejected"] and got[i]["lang_pred"] in ("de", "ja") for i in range(80, 90))
    assert sum(got[i]["rejected"] for i in range(80)) <= 8


def brute_overlap(texts, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = {}
    for d, t in enumerate(texts):
        w, hit, found = words(t), set(), set()
        for i, item in items:
            own = words(item)
            for a in range(max(1, len(own) - 9)) if own else []:
                part = own[a: a + 10]
                for b in range(len(w) - len(part) + 1):
                    if w[b: b + len(part)] == part:
                        hit.update(range(b, b + len(part)))
                        found.add(str(i))
        out[d] = (len(w), len(hit), sorted(found))
    return out


def test_benchmark_passages_are_found_word_by_word(spark):
    long = sentences(6, 25, 9)
    items = [(i, t) for i, t in enumerate(long)] + [(10, "Sole phrase"), (11, None), (12, "..."), (13, long[0])]
    texts = ODD + sentences(20, 40, 10)
    for k, t in enumerate(long):
        w = t.split()
        texts += ["intro " + t.upper() + " outro", " ".join(w[k: k + 10]), " ".join(w[k: k + 9]) + " x", "a sole, phrase here. " + t + " " + t]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontaminate.overlap_report(table(spark, texts), benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in rows} == brute_overlap(texts, items)
    none = decontaminate.overlap_report(table(spark, texts), benchmark.limit(0)).agg({"n_hit": "sum"}).first()[0]
    assert none == 0


def test_personal_data_is_found_and_hidden(spark):
    texts = [None, "", "write to a.b@mail.test, now", "host 10.0.0.256 and 10.0.0.25", "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
             "call +1 (017) 555-7713.", "\U0001F600 x@y.zz_p@q.rr", "1" * 400]
    docs = table(spark, texts)
    got = {r["doc_id"]: [(s["start"], sanitize.KINDS[s["kind"]], s["stop"]) for s in r["spans"]]
           for r in sanitize.find_personal_data(docs).collect()}
    assert got == {0: [], 1: [], 2: [(9, "email", 22)], 3: [(20, "ip", 29)], 4: [(5, "card", 24)], 5: [(5, "phone", 22)],
                   6: [(2, "email", 8), (8, "email", 15)], 7: []}
    clean = sanitize.sanitize(docs)
    assert clean.columns == docs.columns
    assert [r["text"] for r in clean.orderBy("doc_id").collect()][2:7] == [
        "write to [EMAIL], now", "host 10.0.0.256 and [IP]", "card [CARD] or 4111 1111 1111 1112", "call [PHONE].", "\U0001F600 [EMAIL][EMAIL]"]


def test_words_that_disclose_a_value_are_hidden(spark):
    texts = [f"{a} Quibbleton {b} q@mail.test {c}" for a, b, c in zip(*(sentences(12, 3, s) for s in (11, 12, 13)))]
    docs = table(spark, texts + sentences(400, 12, 14))
    spans = {r["doc_id"]: r["spans"] for r in sanitize.find_personal_data(docs).collect()}
    assert all("Quibbleton" in [s["value"] for s in spans[i]] for i in range(12))
    assert all(not spans[i] for i in range(12, 412))


def test_names_far_from_a_value_and_in_a_repeated_footer_are_hidden(spark):
    footer = "Sincerely yours Quibbleton of the old oak and pine office by the elm and fir lane, or write to q@mail.test any day"
    texts = [f"{t} {footer}" for t in sentences(12, 20, 23)]                                     # one footer, different texts
    texts += [f"王伟 {t} w@mail.test" for t in sentences(12, 60, 24)]                            # a short name far away
    texts += ["Snodgrass maple s@mail.test"] * 12                                                # copies of one text
    spans = {r["doc_id"]: {s["value"] for s in r["spans"]} for r in sanitize.find_personal_data(table(spark, texts + sentences(400, 12, 25))).collect()}
    assert all("Quibbleton" in spans[i] for i in range(12))
    assert all(spans[i] == {"王伟", "w@mail.test"} for i in range(12, 24))
    assert all(spans[i] == {"s@mail.test"} for i in range(24, 36))
    assert all(not spans[i] for i in range(36, 436))


def test_word_table_gives_the_tokenizers_ids(tokenizer):
    from parcelspark.llm.bpe import TextEncoder

    r = random.Random(15)
    texts = ["".join(r.choice("aAbé'sS tT\n.,!1²ß€İı́ \x85\x1c好ö<|>\t") for _ in range(60)) for _ in range(200)]
    texts += sentences(20, 50, 16) + ["it's 12 o'clock", "x<|endoftext|>y", "", "naïve café"]
    whole = Tokenizer.from_file(tokenizer)
    assert [np.frombuffer(x, "<u4").tolist() for x in TextEncoder(tokenizer).encode(texts)] == [
        whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_places_every_token_once(spark, tokenizer):
    texts = ODD + sentences(60, 30, 17) + [" ".join(sentences(1, 400, 18))]
    rows = packing.pack(table(spark, texts), tokenizer, capacity=128, keep_ids=True).collect()
    whole, docs, bins = Tokenizer.from_file(tokenizer), {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(docs.setdefault(r["doc_id"], [])) and r["length"] == len(r["ids"])
        docs[r["doc_id"]] += r["ids"]
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert docs == {i: whole.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    for own in bins.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 128
    plain = []  # first fit, longest first
    for n in sorted((r["length"] for r in rows), reverse=True):
        k = next((k for k, used in enumerate(plain) if used + n <= 128), None)
        if k is None:
            plain.append(n)
        else:
            plain[k] += n
    assert len(bins) <= len(plain)
    assert packing.pack(table(spark, []), tokenizer).count() == 0


def test_two_smaller_pieces_replace_the_smallest_one():
    # Greedy: 60 + 30 leaves 10; 25 + 15 fill the gap of 40 left without the 30.
    runs = packing.best_two_fit({60: 1, 30: 1, 25: 1, 15: 1}, 100)
    assert {r[0] for r in runs if r[3] == 0} == {60, 25, 15}


def test_token_files_round_trip_in_order(spark, tokenizer):
    texts = ODD + sentences(50, 20, 19)
    path = scratch_path(spark, "test-tokens")
    tokenfiles.write_tokens(table(spark, texts).repartition(5), path, tokenizer, files=3)
    whole, start = Tokenizer.from_file(tokenizer), 0
    ids = {r["doc_id"]: r["ids"] for r in tokenfiles.read_tokens(spark, path).collect()}
    index = {r["doc_id"]: r for r in tokenfiles.token_index(spark, path).collect()}
    for i, t in enumerate(texts):
        own = whole.encode(t or "", add_special_tokens=False).ids + [2]
        assert ids[i] == own
        assert (index[i]["start"], index[i]["n_tokens"]) == (start, len(own))
        assert index[i]["ids_crc32"] == zlib.crc32(np.array(own, dtype="<u4").tobytes())
        start += len(own)
