"""Operators on documents against brute force on small, odd tables."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from billforge.llm import decontamination, private_data, quality, repeats, sharding, similar_sets, top_k, toxicity

SCHEMA = "doc_id long, text string, source string, _key long"


def made_up_documents():
    """Random words with shared passages, near copies, nulls and repeated rows."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    passage = [rng.choice(words) for _ in range(45)]
    rows = []
    for i in range(60):
        text = [rng.choice(words) for _ in range(rng.randint(1, 160))]
        if i % 4 == 0:
            text[len(text) // 2:len(text) // 2] = passage[:rng.randint(15, 45)]
        if i % 5 == 0 and rows:
            text = rows[-1][1].split()
            text[rng.randrange(len(text))] = "new"
        rows.append((i, " ".join(text), f"s{i % 3}", i))
    return rows + [(60, None, None, 1), (61, "", "s0", 1), (62, " \n", "s0", 1), (63, "two words", "s1", 1), (64, "Two WORDS", "s1", 1), (65, "a " * 9000, "s1", 1)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3)


def test_repeated_passages_leave_their_first_place(documents):
    seen, expected = set(), {}
    for key, text, *_ in made_up_documents():
        words = (text or "").split()
        covered = set()
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                covered.update(range(start, start + 20))
            seen.add(window)
        expected[key] = (len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered))
    found = repeats.without_repeats(documents).collect()
    assert {row.doc_id: (row.n_words, row.n_removed, row.kept) for row in found} == expected


@pytest.mark.parametrize("width,percent,tile", [(3, 90, 2_000), (5, 80, 2_000), (5, 80, 3)])
def test_linked_documents_equal_all_pairs(documents, monkeypatch, width, percent, tile):
    monkeypatch.setattr(similar_sets, "TILE", tile)
    monkeypatch.setattr(similar_sets, "SKETCH_TILE", tile)
    sets, component = {}, {}
    for key, text, *_ in made_up_documents():
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()
        component[key] = key
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {k: low if c == high else c for k, c in component.items()}
    found = similar_sets.linked_documents(documents, width=width, percent=percent).collect()
    assert {r.doc_id: (r.size, r.component) for r in found} == {k: (len(sets[k]), component[k]) for k in sets}


@pytest.mark.parametrize("percent,small,large", [(80, 4, 5), (80, 8, 10), (80, 12, 15), (90, 9, 10)])
def test_short_linked_sets_share_a_key(percent, small, large):
    rng = np.random.default_rng(11)
    for _ in range(3000):
        grams = rng.integers(0, 2 ** 64, large, dtype=np.uint64)
        keys = [similar_sets.part_keys(np.sort(part), percent) for part in (grams, grams[:small])]
        assert np.isin(*keys).any()


def test_sketches_part_no_linked_sets():
    rng = np.random.default_rng(12)
    sets = []
    for size in rng.integers(1, 700, 60):
        base = rng.integers(0, 2 ** 64, size, dtype=np.uint64)
        sets += [base, np.append(base[size // 9:], rng.integers(0, 2 ** 64, size // 10, dtype=np.uint64))]
    sets = sorted((np.unique(x) for x in sets if len(x)), key=len)
    first = similar_sets.possible_links(np.array([len(x) for x in sets]), [similar_sets.parity_sketch(x) for x in sets], 80)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(np.intersect1d(a, b))
            if 100 * common >= 80 * (len(a) + len(b) - common):
                assert first[i] == first[j]
    assert len(np.unique(first)) > 30


def test_too_low_similarity_is_refused(documents):
    with pytest.raises(ValueError):
        similar_sets.linked_documents(documents, percent=50)


def test_copies_in_many_partitions_are_sent_once(spark):
    rows = spark.range(0, 60, 1, 6).select(F.concat(F.lit("one of three texts "), F.col("id") % 3).alias("text"))
    nodes = [(similar_sets.number_of(grams),) for grams in similar_sets.gram_sets([f"one of three texts {i}" for i in range(3)], 3)]
    found = similar_sets.sets_of(rows, spark.createDataFrame(nodes, "node long"), 3).collect()
    assert sorted(row.node for row in found) == sorted(node for node, in nodes)


def test_new_shard_only_takes_rows(documents):
    placed = documents.select("*", sharding.shard_of(F.col("doc_id"), [1, 1, 2]).alias("shard"),
                              sharding.shard_of(F.col("doc_id"), [1, 1, 2, 1]).alias("grown"))
    assert placed.where("shard != grown and grown != 3").count() == 0
    for _, rows in sharding.number_in_shards(placed, "shard", ["doc_id"], 4).toPandas().groupby("shard"):
        assert sorted(rows.slot) == list(range(len(rows)))


def test_top_k_equals_full_scores(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v) for i, v in enumerate(rng.integers(-3, 4, (300, 6)).astype(float).tolist())]
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (302, [float("nan")] * 6), (303, []), rows[5]]
    vectors = top_k.whole_vectors(spark.createDataFrame(rows + odd, "id long, v array<double>"), "id", "v", 2)
    found = top_k.top_k(vectors, vectors.where("id % 50 = 0"), 4).orderBy("query_id", "rank").collect()
    whole = np.array([v for _, v in rows]) * 2
    expected = [(q, rank + 1, i, -score) for q in range(0, 300, 50) for rank, (score, i) in enumerate(
        sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:4])]
    assert [tuple(row) for row in found] == expected


def test_changed_numbers_and_names_are_still_found(spark):
    items = spark.createDataFrame([(1, "Anna buys 12 red apples and gives 5 apples to Boris , how many of the 12 apples are left for Anna ?")], "item_id long, text string")
    texts = ["so : Maria buys 40 red apples and gives 9 apples to Peter , how many of the 40 apples are left for Maria ? yes",
             "so : Maria buys 40 red apples and gives 9 apples to Peter , how many of the 77 apples are left for Olga ? yes",
             "Anna buys 12 red pears", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.agreement for row in decontamination.contaminated(docs, items).collect()}
    assert found[0] == 1.0 and found.get(1, 0) < 1.0 and set(found) <= {0, 1}


def test_one_replaced_word_hides_no_item(spark):
    # Made-up items of 3 to 30 words, each in a text with its middle word replaced from 5 words on.
    lengths = [3, 4, 5, 8, 9, 14, 15, 20, 28, 30]
    item = {n: [f"i{chr(97 + n % 26)}{chr(97 + k)}{'x' * (n // 26)}" for k in range(n)] for n in lengths}
    texts = {n: " ".join(["some", "other", "words"] * 5 + [w if n < 5 or k != n // 2 else "new" for k, w in enumerate(item[n])] + ["and", "more"] * 5)
             for n in lengths} | {100: "some other words " * 9, 101: " ".join(item[4][:3]), 102: " ".join(item[8][:4])}
    items = spark.createDataFrame([(n, " ".join(words)) for n, words in item.items()], "item_id long, text string")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = decontamination.contaminated(docs, items).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(n, n) for n in lengths]


def test_private_data_is_found_and_masked(spark):
    # Invented addresses, numbers and a password.
    texts = ["mail a.b@c.example.org, or +1 (555) 010-9999!", "card 4111 1111 1111 1111 and 4111 1111 1111 1112 é 10.0.0.255 300.1.1.1",
             "@@ +1 +", None, "", "password=0a1b2c3d4e5f60718293"] + ["token = \"%040x\"" % (i * 7919 ** 9) for i in range(1, 9)]
    found = private_data.find(spark.createDataFrame(list(enumerate(texts)), "id int, text string"))
    rows = found.withColumn("masked", private_data.masked(F.col("text"), F.col("spans"))).orderBy("id").collect()
    assert rows[0].masked == "mail [EMAIL], or [PHONE]!"
    assert rows[1].masked == "card [CARD] and 4111 1111 1111 1112 é [IP] 300.1.1.1"
    assert [row.masked for row in rows[2:5]] == texts[2:5]


def ruled_by_hand(text):
    """Spans of the four kinds with a rule, one regular expression and its rule at a time."""
    def luhn(number):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    digits = lambda match: re.sub("[^0-9]", "", match)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return sorted((m.start(), kind, m.end()) for kind, (form, fits) in rules.items() for m in re.finditer(form, text) if fits(m[0]))


def test_ruled_spans_equal_plain_search(spark):
    # Texts put together at random from made-up pieces of addresses and numbers.
    chosen = random.Random(5)
    pieces = ["a.b", "@", "x-y.org", ".", " ", "é", "1.2.3.4", "300", "+44 ", "20 7946 0958", "4111 1111 1111 1111", "-", "7", "(0)", "\n"]
    texts = ["".join(chosen.choices(pieces, k=chosen.randrange(25))) for _ in range(1500)]
    texts.append("".join(f"{i} 10.0.0.{i % 300} é user{i}@mail.example\n" for i in range(4000)))
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", private_data.ruled_spans(F.col("text")).alias("spans")).collect()
    for row in rows:
        assert sorted((s.start, s.kind, s.end) for s in row.spans) == ruled_by_hand(texts[row.id])


def test_disguised_words_count_and_exceptions_do_not(spark):
    # "zurk" is an invented insult, harmless in "zurk bird".
    texts = [("nice zurk day", 1)] * 20 + [("a zurk bird sings", 0)] * 4 + [("nice day", 0), (None, 0), ("", 0)] * 20
    lexicon = toxicity.learn(spark.createDataFrame(texts, "text string, label int"))
    asked = spark.createDataFrame([("oh zurк",), ("the zurk bird",), (None,), ("fine",)], "text string")
    scores = [row[0] for row in asked.select(lexicon.score(F.col("text"))).collect()]
    assert scores[0] > 0.5 > max(scores[1:])


def test_small_sites_stay_near_the_level_above(documents):
    judged = quality.judge(documents, np.zeros(12), ["source"]).collect()
    assert len(judged) == 66 and all(abs(row.site_quality - 0.5) < 1e-9 and row.keep for row in judged)
    assert quality.judge(documents.limit(0), np.zeros(12), ["source"]).count() == 0
