"""The audit of sources against a plain version, on small rows made up for the tests."""

import collections
import random
import re

from plinth.llm import divergence

WORD = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows, least, ranks):
    count, seen = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in rows:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        count[lang or "", source or ""].update(words)
        seen[lang or ""].update(set(words))
    out = set()
    for lang in seen:
        kept = [w for w, n in seen[lang].items() if n >= least]
        groups = {s: {w: c[w] for w in kept} for (g, s), c in count.items() if g == lang}
        whole = {w: sum(g[w] for g in groups.values()) for w in kept}

        def shares(own):
            total = sum(own.values()) + 5 * len(kept)
            return {w: 1 + 10**9 * (own[w] + 5) // total for w in kept}

        p, q = {s: shares(g) for s, g in groups.items()}, shares(whole)
        for s in groups:
            pairs = [(-sum(abs(p[s][w] - p[t][w]) for w in kept), t.encode()) for t in groups if t != s]
            terms = [(q[w] - p[s][w], w.encode()) for w in kept if groups[s][w] and p[s][w] > q[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:ranks])):
                out |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)}
    return out


def test_audit_equals_a_plain_version(spark):
    draw = random.Random(4)
    vocabulary = ["the", "The", "née", "漢字", "É", "zu-zu", "r2d2", *(f"w{'abcdefgh'[i % 8]}{'xyz' * (i // 8)}" for i in range(40))]
    rows = [(None, "en", "s1"), ("", "en", None), ("the", None, ""), ("rare words only", "fr", "s1"), ("", "fr", "s2"),
            ("", "it", "s0"), ("the " * 50_000, "en", "s2")]
    for i in range(400):
        words = draw.choices(vocabulary, weights=[1 + (i + k) % 5 for k in range(len(vocabulary))], k=draw.randrange(30))
        rows.append((" ".join(words), draw.choice(["en", "en", "de", None]), draw.choice(["s1", "s1", "s2", "s9", "s10", None, "É"])))
    documents = spark.createDataFrame([(*r, "clash", 1) for r in rows + rows[:20]],
                                      "text string, lang string, source string, term string, n int").repartition(3)
    for least, ranks in ((3, 7), (30, 50)):
        got = [tuple(r) for r in divergence.audit_sources(documents, least, ranks).collect()]
        want = plain_audit(rows + rows[:20], least, ranks)
        assert len(got) == len(want) and set(got) == want
    assert divergence.audit_sources(documents.limit(0)).count() == 0


def test_shares_of_very_large_counts(spark):
    one = spark.sql("select 4000000000000 as n, 900000000000000 as total, 3000000 as terms")
    assert one.select(divergence.share("n", "total", "terms")).first()[0] == (
        1 + 10**9 * (4 * 10**12 + 5) // (9 * 10**14 + 15 * 10**6))
