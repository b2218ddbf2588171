"""Ranked search, the conversation trie and toxicity against plain versions, on rows made up here."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from forgelake.llm import prefix_trie, ranked_search, toxicity

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_ranking(docs, queries, top):
    """Score every document for every query."""
    known = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs if i is not None]
    known = [(i, found) for i, found in known if found]
    n, total = len(known), sum(sum(found.values()) for _, found in known)
    spread = Counter(term for _, found in known for term in found)
    wanted = defaultdict(set)
    for item, text in queries:
        wanted[item].update(TERM.findall((text or "").translate(LOWER)))
    ranking = []
    for item, terms in wanted.items():
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * spread[t] + 1))) for t in terms if t in spread}
        scores = []
        for i, found in known:
            size = 50 + 50 * sum(found.values()) * n // total
            scores.append((-sum(w * (10**9 * found[t] // (1000 * found[t] + 20 * size)) for t, w in weights.items() if t in found), i))
        ranking += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:top], 1)]
    return sorted(ranking)


def test_search_finds_what_scoring_every_document_finds(spark, monkeypatch):
    # Several blocks, read in one or several tasks.
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", 60)
    rng = random.Random(1)
    words = [f"w{i}" for i in range(60)] + ["Ünï", "漢字", "ABC", "abc"]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randint(0, 30))) for _ in range(400)]
    # Ties, repeated ids, NULLs, white space, and a very long text.
    docs = [*enumerate(texts), *((1000 + i, texts[7]) for i in range(80)), (3, texts[3]), (None, "w1"), (-5, None), (-6, " .,!\n"), (2000, "w1 w2 " * 50_000)]
    queries = [(i, rng.choice(texts)) for i in range(25)] + [(90, None), (91, ""), (92, "unheard"), (93, "w1"), (93, "abc-ÜNÏ"), (94, texts[7])]
    table = spark.createDataFrame([(*row, 0, "x") for row in docs], "doc_id long, text string, score long, rank string").repartition(3)
    asked = spark.createDataFrame([*queries, (None, "w1")], "item_id long, text string")
    got = ranked_search.search_documents(table, asked, top=10)
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, queries, 10)
    assert ranked_search.search_documents(table.limit(0), asked).count() == 0
    assert ranked_search.search_documents(table, asked.limit(0)).count() == 0


def test_highest_impact_of_ranges_with_empty_ones_and_ties():
    numbers = ranked_search._Numbers()
    texts = [np.array([numbers[t] for t in ranked_search.terms_of(text)]) for text in ("a", "a a a", "a a a", "a", "a a b")]
    row = next(ranked_search._block([5, 6, 7, 8, 9], texts, numbers).itertuples())
    block = ranked_search.Postings(row, {"a": 1000, "b": 2000}, 5, 11)
    low, high = np.array([[0, 0, 3], [2, 5, 4]]), np.array([[5, 0, 5], [3, 6, 4]])
    spans = [[block.impact[a:b] for a, b in zip(*pair, strict=True)] for pair in zip(low, high, strict=True)]
    expected = [[a + int(s.argmax()) if len(s) else -1 for a, s in zip(at, some, strict=True)] for at, some in zip(low, spans, strict=True)]
    assert block.highest(low, high).tolist() == expected


def plain_trie(conversations):
    """The trie as a dictionary from each opening to its conversations."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = defaultdict(list)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    totals, rows = {}, []
    for opening in sorted(members, key=len, reverse=True):
        own = members[opening]
        leaves = sum(totals[c][0] for c in children[opening]) or 1
        saved = sum(totals[c][1] for c in children[opening]) + (len(own) - 1) * (len(opening[-1][1]) if opening else 0)
        totals[opening] = leaves, saved
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(opening))
        parent = members[opening[:-1]][0] if opening else None
        rows.append((own[0], len(opening), parent, len(own), len(children[opening]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return Counter(rows)


def test_trie_equals_a_plain_one_at_every_shard_size(spark):
    rng = random.Random(2)
    turns = {c: tuple((rng.choice(["user", "assistant"]), rng.choice(["", "a", "bé", "a" * 5000])) for _ in range(rng.randint(1, 6))) for c in range(120)}
    turns |= {c: (("user", "a"),) * 3 for c in range(200, 260)} | {300: (("user", "deep"),) * 300}
    rows = [(c, None if t == 0 else t, role if role != "user" else None, text or None, 1) for c, said in turns.items() for t, (role, text) in enumerate(said)]
    expected = plain_trie({c: tuple((role if role != "user" else "", text) for role, text in said) for c, said in turns.items()} | {-7: (), 999: ()})
    table = spark.createDataFrame([*rows, (None, 1, "user", "nobody", 1)], "conv_id long, turn long, role string, text string, depth int").repartition(3)
    every = table.select("conv_id").union(spark.createDataFrame([(-7,), (999,)], "conv_id long"))
    for shard in (3, 50, 5000):
        assert Counter(map(tuple, prefix_trie.conversation_trie(table, every, shard).collect())) == expected
    assert prefix_trie.conversation_trie(table.limit(0), every.limit(0)).count() == 0


def test_totals_come_back_from_disk_in_order():
    rng = random.Random(3)
    sent = [((-rng.randint(1, 9), rng.choice(b"abc")), (i, 0)) for i in range(500)]
    queue = prefix_trie.TotalsQueue(most=20)
    for place, totals in sent:
        queue.push(place, totals)
    assert queue.runs
    for place in sorted({place for place, _ in sent}):
        assert sorted(queue.take(place)) == sorted(totals for at, totals in sent if at == place)
    assert not queue.heap and not queue.runs


def test_toxicity_tells_held_out_texts_apart(spark):
    rng = random.Random(4)
    plain, rude = [f"word{i}" for i in range(300)], ["grumbly", "grumblier", "scoundrel"]

    def text(toxic):
        words = rng.choices(plain, k=80) + ["the"] * 3
        words[rng.randrange(80)] = rng.choice(rude) if toxic else "kindly"
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), "x") for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(3, None), (0, 1)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(table, labels)
    scored = table.where("doc_id >= 600").select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r.s >= toxicity.TOXIC) == (r.doc_id % 4 == 0) for r in scored]) > 0.97
    # One rude word counts anywhere in a very long text, also where it is cut for scoring.
    calm = "word1 " * toxicity.STRETCH
    odd = spark.createDataFrame([(t,) for t in (None, "", " \n", "漢字", calm, calm + "scoundrel " + calm)], "text string")
    scores = [r[0] for r in odd.select(toxicity.toxicity_score(F.col("text"), model)).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2] and scores[4] < toxicity.TOXIC <= scores[5]
    untrained = toxicity.train_toxicity(table.limit(0), labels.limit(0))
    assert len({r[0] for r in odd.select(toxicity.toxicity_score(F.col("text"), untrained)).collect()}) == 1


def test_text_filters_slope_as_differences_say():
    rng = np.random.default_rng(5)
    texts = [rng.integers(0, 1 << 32, size, dtype=np.uint32) for size in (0, 1, 5, 30)]
    labels = np.array([0.0, 1.0, 0.0, 1.0])
    model = toxicity.fit_filters(texts, labels, size=3, count=2, epochs=0)
    model.filters = [f + rng.normal(0, 0.5, f.shape) for f in model.filters]
    model.weight = rng.normal(0, 1, len(model.weight))

    def loss():
        model.__dict__.pop("responses", None)
        chance = 1 / (1 + np.exp(-np.array([model.logit(text) for text in texts])))
        return -np.mean(labels * np.log(chance) + (1 - labels) * np.log(1 - chance))

    slopes = toxicity._slopes(model, texts, labels)
    for parameter, slope in zip([*model.filters, *model.floor, model.weight], slopes[1:-1], strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = parameter[at]
        parameter[at] = before + 1e-3
        above = loss()
        parameter[at] = before - 1e-3
        assert math.isclose((above - loss()) / 2e-3, slope[at], rel_tol=0.05, abs_tol=1e-3)
        parameter[at] = before
