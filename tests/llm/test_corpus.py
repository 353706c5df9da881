"""Corpus operators against plain versions, on small rows made up for the tests."""

import collections
import hashlib
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from plinth.llm import decontaminate, extract, gru, language, language_model, neardup, personal, pieces, quality, repeats
from plinth.llm import toxicity

SPACED = re.compile("[^\x20\x09-\x0D]+")
VOCABULARY = "the river runs past old stone walls while grey birds turn over cold fields and nobody sees them go".split()


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY) + draw.choice(["", "", "s", ","]) for _ in range(words))


def table(spark, texts, extra=""):
    """Documents with ids from 0; the column ``key`` is there to clash with names that operators use."""
    rows = [(i, t, "x", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, words string")


ODD = [None, "", " ", "a", "\n\n", "a\x00b é 漢字 😀", "x" * 3000, "the " * 400]


def test_pieces_equal_the_sentencepiece_library(spark):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choice("ab theringon  ▁éÀ漢😀\n\t.,#") for _ in range(40)) for _ in range(300)]
    got = {r.doc_id: r for r in pieces.encode(table(spark, texts), pieces.PieceVocabulary(path)).collect()}
    for i, text in enumerate(texts):
        ids = model.encode(text or "")
        assert list(got[i].ids) == ids and got[i].n_tokens == len(ids)
        assert got[i].decoded_sha256 == hashlib.sha256(model.decode(ids).encode()).hexdigest()


def test_near_duplicates_follow_weighted_similarity(spark):
    base = prose(1, 300).split()
    near = base[:150] + ["changed"] + base[151:]
    far = base[:100] + prose(2, 200).split()
    texts = [*ODD, " ".join(base), " ".join(near), " ".join(base), " ".join(far), prose(3, 100)]
    got = {r.doc_id: r for r in neardup.near_duplicates(table(spark, texts)).collect()}
    n = len(ODD)
    assert [got[n + i].group_id for i in range(5)] == [n, n, n, n + 3, n + 4]
    assert [got[n + i].kept for i in range(5)] == [True, False, False, True, True]
    assert got[0].group_id == got[1].group_id == got[2].group_id == 0
    assert neardup.near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_no_near_duplicate_is_missed_in_a_family_of_variants(spark):
    # Made-up variants of one text, many of them just below and above the similarity that counts.
    draw = random.Random(11)
    base, texts = [f"w{i}" for i in range(250)], []
    for i in range(300):
        words = list(base)
        for at in draw.sample(range(250), draw.choice([2, 4, 5, 6])):
            words[at] = f"v{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    bags = [set(zip(*(t.split()[k:] for k in range(5)))) for t in texts]
    group = list(range(len(texts)))
    for i, one in enumerate(bags):
        for j, two in enumerate(bags[:i]):
            if len(one & two) >= 0.8 * len(one | two) and group[i] != group[j]:
                low, high = sorted([group[i], group[j]])
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r.group_id for r in neardup.near_duplicates(table(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == group


def test_signatures_estimate_weighted_similarity():
    rows = np.arange(400, dtype=np.uint64)
    one, two = np.where(rows < 200, 3, 1), np.where(rows < 200, 1, 1)
    found = neardup.signatures(np.repeat([0, 1], 400), np.tile(neardup.mix(rows), 2), np.concatenate([one, two]), 2)
    assert abs((found[0] == found[1]).mean() - 400 / 800) < 0.2


def test_removed_passages_equal_a_plain_search(spark):
    draw = random.Random(5)
    base = ["".join(draw.choice("abcdefgh é\n") for _ in range(700)) for _ in range(4)]
    texts = [*ODD, "a" * 199, "ab" * 250]
    for _ in range(40):
        texts.append("".join(b[i:i + draw.randrange(100, 400)] + "xyz"[:draw.randrange(4)] for b, i in
                             ((draw.choice(base), draw.randrange(400)) for _ in range(3))))
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(b[i:i + 200] for b in data for i in range(len(b) - 199))
    got = {r.doc_id: r for r in repeats.remove_repeats(table(spark, texts)).collect()}
    for i, b in enumerate(data):
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone])
        assert (got[i].n_removed, got[i].kept_sha256) == (gone.sum(), hashlib.sha256(kept).hexdigest())


def test_removal_in_some_slices_only(spark):
    # One made-up text fills a slice of its own and repeats nothing; the two short ones are equal.
    draw = random.Random(6)
    long = " ".join(str(draw.random()) for _ in range(125_000))
    texts = [long, prose(8, 60), prose(8, 60)]
    got = {r.doc_id: r for r in repeats.remove_repeats(table(spark, texts).coalesce(1)).collect()}
    assert len(long) > 2 << 20 and [(got[i].n_removed, got[i].removed) for i in range(3)] == [
        (0, []), (len(texts[1]), [0, len(texts[1])]), (len(texts[1]), [0, len(texts[1])])]


def test_benchmark_passages(spark):
    item = prose(7, 25)
    words = item.split()
    texts = [*ODD, "before " + " ".join(words[3:15]).upper() + " after", " ".join(words[3:11]), "so Short Item here"]
    benchmark = spark.createDataFrame([(1, item), (2, "short item"), (3, None), (4, "!")], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.contamination(table(spark, texts), benchmark).collect()}
    n = len(ODD)
    assert [(got[n + i].n_hit, got[n + i].n_items) for i in range(3)] == [(12, 1), (0, 0), (2, 1)]
    assert not any(got[i].contaminated for i in range(n))
    assert decontaminate.contamination(table(spark, texts), benchmark.limit(0)).where("contaminated").count() == 0


def test_quality_counts(spark):
    texts = [*ODD, "a b c a b c\na b c a b c\n#$ x", prose(4, 80)]
    got = {r.doc_id: r for r in quality.features(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = SPACED.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        many = collections.Counter(windows)
        inside = {k + d for k, w in enumerate(windows) if many[w] > 1 for d in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(inside))


def test_cutoffs_keep_their_risk(spark):
    rows = [("en", int(i % 5 > 0), 100, 500, 200 if i % 5 == 0 else i % 3, 0, 0, 1) for i in range(6000)]
    labelled = spark.createDataFrame(rows, "lang string, quality int, n_words long, word_chars long, n_symbols long, "
                                           "n_repeat_words long, n_dup_lines long, n_lines long")
    cutoffs = quality.select_cutoffs(labelled, "lang").collect()
    assert [(c.rule, c.good_rejected, c.bad_rejected) for c in cutoffs] == [("symbols", 0, 1200)]
    assert quality.select_cutoffs(labelled.limit(50), "lang").count() == 0
    tail = spark.range(1).select(quality.binomial_tail("2L", "10L", 0.3)).first()[0]
    assert tail == pytest.approx(0.3827828, abs=1e-6)


def test_small_strata_get_cutoffs(spark):
    rows = [(lang, int(i % 6 > 0), 100, 500, 200 if i % 6 == 0 else 0, 0, 0, 1)
            for lang, n in [("de", 360), ("en", 360), ("es", 360), ("fr", 60)] for i in range(n)]
    labelled = spark.createDataFrame(rows, "lang string, quality int, n_words long, word_chars long, n_symbols long, "
                                           "n_repeat_words long, n_dup_lines long, n_lines long")
    cutoffs = quality.select_cutoffs(labelled, "lang")
    assert sorted((c.stratum, c.rule, c.good_rejected, c.bad_rejected) for c in cutoffs.collect()) == [
        (lang, "symbols", 0, 60) for lang in ("de", "en", "es")]
    assert [tuple(r) for r in quality.without_cutoffs(labelled, cutoffs, "lang").collect()] == [("fr", 50)]


def test_personal_data_patterns_and_masks():
    # Invented addresses and numbers.
    text = "to a.b@mail.example.com or 10.0.0.256 10.0.0.25, +1 (555) 555-0100; 4111 1111 1111 1111"
    found = personal.pattern_spans(text)
    assert [text[a:b] for _, a, b in found] == ["a.b@mail.example.com", "10.0.0.25", "4111 1111 1111 1111", "+1 (555) 555-0100"]
    assert personal.mask(text, found).endswith("[IP], [PHONE]; [CARD]")
    zeros = "0" * 5000
    assert personal.pattern_spans(f"{zeros}.0.0.{zeros}7 0.0.0.{zeros}256") == [(1, 0, 10006)]


def test_repeated_mentions_share_a_label():
    model = personal.fit(["call +1 (555) 555-0100 or +1 (555) 555-0199 now", "version 2.0"] * 50)
    base, more = personal.find_spans(["call +1 (555) 555-0100, again (555) 555-0100 in version 2.0", ""], model)
    text = "call +1 (555) 555-0100, again (555) 555-0100 in version 2.0"
    assert [text[a:b] for _, a, b in more[0]] == ["(555) 555-0100"] and len(base[0]) == 1 and not more[1]


def test_main_text_of_a_page():
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a>Menu</a></nav>
        <div class="ad">Buy it now.</div><article><h1>A &amp; B</h1><p>First <b>bold</b> line.<br>Next,
        one.<p>Second.</article><div id="comments"><p>Nice, very nice article indeed.</p></div><footer>Foot</footer>"""
    assert extract.main_text(page) == "A & B\n\nFirst bold line. Next, one.\n\nSecond."
    article = "<article><h1>On rivers</h1><p>The river runs past old stone walls, while grey birds turn.</p></article>"
    want = "On rivers\n\nThe river runs past old stone walls, while grey birds turn."
    for wrapper in ("div class='page with-sidebar'", "div class='has-cookie-notice'", "div class='ad-free'", "form id=f",
                    "form><div><form", "p it's"):
        assert extract.main_text(f"<body><div class='sidebar-left'>Aside.</div><{wrapper}>{article}</{wrapper.split()[0]}>") == want
    section = "<section class='related-work'><p>Others wrote about rivers too.</p></section></article>"
    assert extract.main_text(article.replace("</article>", section)) == want + "\n\nOthers wrote about rivers too."
    assert extract.main_text(article + "<form><label>Name</label></form><div class='comments-list'>Nice.</div>") == want
    began = time.monotonic()
    for part in ("<a ", "<!", "<a '", "<a =\"", "<b>", "<b><div>", "<!--", "<script "):
        extract.main_text(part * (300_000 // len(part)))
    assert time.monotonic() - began < 20
    assert extract.main_text("") == "" and extract.main_text("<nav>x</nav>") == ""


def test_languages_and_toxicity_learn_from_few_documents(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    known = spark.read.parquet(f"{small}/documents.parquet")
    held = language.document_languages(spark, small).where("held_out").join(known.select("doc_id", "lang"), "doc_id")
    assert held.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    labels = spark.read.parquet(f"{small}/labels.parquet")
    judged = toxicity.toxicity_scores(spark, small).where("held_out").join(labels, "doc_id")
    assert judged.select(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_length_alone_makes_no_document_toxic(spark):
    # Made-up texts; "grobble" stands for an offensive word.
    plain = [". ".join(prose(100 * i + k, 8) for k in range(300)) for i in range(40)]
    texts = [t + ". you grobble" if i % 2 else t for i, t in enumerate(plain)] + ["the river runs past. " * 60_000]
    documents = table(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.score(documents, toxicity.train(documents, labels)).collect()}
    assert [got[i] for i in range(41)] == [i % 2 for i in range(40)] + [0]
    model = toxicity.fit([(part, np.array([0, 1] * 10)) for part in toxicity.slices(iter(
        documents.where("doc_id < 20").select("text").toArrow().combine_chunks().to_batches()), "text")])
    assert toxicity.score(documents.where("doc_id = 40"), model).first().score < 0.01


def test_toxicity_learns_in_tasks_what_it_learns_from_texts_at_hand(spark):
    # Made-up texts; "grobble" stands for an offensive word.
    texts = [f"{prose(i, 200)}. " * 20 + "you grobble" * (i % 2) for i in range(200)]
    documents = table(spark, [*texts, None, ""])
    documents = documents.union(documents.where("doc_id < 4")).repartition(5).localCheckpoint()
    labels = spark.createDataFrame([(i, i % 2) for i in range(202)], "doc_id long, toxic int")
    tracemalloc.start()
    model = toxicity.train(documents, labels)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < sum(map(len, texts)) / 2  # neither the texts nor their words are gathered
    rows = documents.select("doc_id", "text").toArrow().combine_chunks().to_batches()
    near = toxicity.fit([(part, part.batch.column("doc_id").to_numpy() % 2) for part in toxicity.slices(iter(rows), "text")])
    assert len(model.features) and (model.features == near.features).all()
    assert model.weights == pytest.approx(near.weights) and model.bias == pytest.approx(near.bias)
    assert not len(toxicity.train(documents, labels.limit(0)).features)


def test_gated_model_gradient_and_scores():
    model = gru.GatedModel(np.arange(11))
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    draw = np.random.default_rng(0)
    tokens, targets = draw.integers(0, 11, (5, 3)), draw.integers(0, 11, (5, 3))
    state = draw.normal(size=(3, gru.HIDDEN)).astype(np.float32)
    grad = model.gradient(tokens, targets, state)[0]
    for name, at in {"u": (2, 3), "c": (1, 1), "w": (1, 1, 2), "b": (4,)}.items():
        value, loss = model.p[name][at], []
        for step in (1e-3, -1e-3):
            model.p[name][at] = value + step
            loss.append(model.gradient(tokens, targets, state)[1])
        model.p[name][at] = value
        assert grad[name][at] == pytest.approx((loss[0] - loss[1]) / 2e-3, rel=1e-2, abs=1e-5)
    one = np.exp(model.score(np.arange(1, 11), np.arange(11)))  # ten texts of one word
    assert (one > 0).all() and one.sum() < 1


def test_scores_of_odd_texts(spark):
    documents = table(spark, [*ODD, *(prose(i, 60) for i in range(40))]).select("doc_id", "text")
    counts = language_model.count_words(documents).checkpoint()
    model = language_model.train(documents, counts)
    got = {r.doc_id: r for r in language_model.score(documents, counts, model, documents.count()).collect()}
    assert got[0].n_tokens == got[1].n_tokens == 1 and got[0].base_score == got[1].base_score
    assert all(r.score < 0 and r.n_known == r.n_tokens for r in got.values())


def test_every_text_trains_the_model_and_base_scores_equal_plain_counts(spark):
    order = {w: VOCABULARY[(i * 7 + 3) % len(VOCABULARY)] for i, w in enumerate(VOCABULARY)}

    def chain(seed, words):
        """Text in which each word mostly decides the next, so that context pays."""
        draw, word, out = random.Random(seed), VOCABULARY[seed % len(VOCABULARY)], []
        for _ in range(words):
            out.append(word)
            word = order[word] if draw.random() < 0.9 else draw.choice(VOCABULARY)
        return " ".join(out)

    learned = table(spark, [*ODD, *(chain(i, 400) for i in range(299)), chain(299, 60_000)]).repartition(3)
    unseen = [None, "", "The unheard river river", *(chain(i, 300) for i in range(300, 320))]
    counts = language_model.count_words(learned).checkpoint()
    model = language_model.train(learned, counts)
    got = {r.doc_id: r for r in language_model.score(table(spark, unseen), counts, model, learned.count()).collect()}

    def words(text):
        return SPACED.findall("".join(c.lower() if c.isascii() else c for c in text or ""))

    plain = collections.Counter(w for r in learned.collect() for w in words(r.text))
    plain["\n"] = learned.count()  # the end of each text
    total = sum(plain.values())
    for i, text in enumerate(unseen):
        tokens = [*words(text), "\n"]
        base = sum(np.log10((plain[w] + 0.1) / (total + 0.1 * (len(plain) + 1))) for w in tokens)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(plain[w] > 0 for w in tokens))
    assert sum(got[i].score for i in range(3, 23)) > 0.9 * sum(got[i].base_score for i in range(3, 23))


def test_language_model_of_an_empty_table(spark):
    documents = table(spark, ["a"]).limit(0)
    counts = language_model.count_words(documents).checkpoint()
    model = language_model.train(documents, counts)
    assert language_model.score(documents, counts, model, 0).count() == 0
    assert language_model.score(table(spark, ["a b", None]), counts, model, 0).where("score < 0").count() == 2
