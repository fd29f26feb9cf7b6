"""Small hand-made tables, odd rows included, against brute force and round trips."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from tessera.llm import bpe, buckets, embeddings, mixing, passages, pivots, pseudonyms, quality, sharding, simhash, toxicity
from tessera.llm.labelled import held_out
from tessera.operators.components import connected_components

SCHEMA = "doc_id long, text string, source string, id string, size int, component string"


def sentence(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(3)
    found = {i: sentence(rng, rng.randint(60, 200)) for i in range(60)}
    shared = sentence(rng, 55)
    for i in (5, 9, 14):  # one passage in the middle of other texts
        found[i] = f"{found[i]} {shared} {sentence(rng, 30)}"
    for i in range(60, 75):
        found[i] = found[0]
    found[75] = found[1] + " end"
    return found | {80: None, 81: "", 82: " \n", 83: "word", 84: sentence(rng, 70_000)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with columns whose names the operators use themselves, and one repeated row."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", 1, "y") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}


def test_simhash_groups_equal_brute_force(docs, empty, texts):
    found = {r.id: (r.fingerprint, r.component) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.fingerprint(t) for i, t in texts.items()}
    assert {i: f for i, (f, _) in found.items()} == prints
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(root[b] for b in prints if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 4)
            changed, root[a] = changed or low < root[a], min(low, root[a])
    assert {i: c for i, (_, c) in found.items()} == root
    assert simhash.near_duplicates(empty).count() == 0


def test_masks_cover_every_pair_within_the_distance():
    rng = np.random.default_rng(1)
    masks = simhash.plan_masks(10_000, np.full((64, 64), 2500.0) + np.eye(64) * 2500, 4)
    for _ in range(500):
        flipped = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(flipped & m == 0 for m in masks)


def test_bpe_joins_like_one_encoding_and_decodes(docs, empty):
    ranks = bpe.read_ranks()
    small, whole = bpe.Codec(ranks, leaf=16), bpe.Codec(ranks)
    rng = random.Random(2)
    pieces = ["a", "the", " ", "  ", "\n", "\r\n", "'re", "'", "12", "é", "中文", "。", "\x1c", "\x85", "x" * 40, "🙂"]
    for _ in range(300):
        text = "".join(rng.choices(pieces, k=60))
        assert small.encode(text) == whole.encoding.encode_ordinary(text)
        assert small.decode(small.encode(text)) == text.encode()
    coded = bpe.encode_documents(docs, ranks)
    assert coded.filter("decodes").count() == docs.count()
    assert bpe.encode_documents(empty, ranks).count() == 0


def test_mix_meets_targets_and_reruns_agree(docs, empty, spark):
    mixed = mixing.mix(docs).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix(docs).collect()))
    assert len(mixed) == docs.count() and all(0 <= r.times <= 2 for r in mixed)
    longest = max(r.size for r in mixed if r.size < 70_000)
    for source in {r.source for r in mixed}:
        rows = [r for r in mixed if r.source == source]
        if max(r.size for r in rows) < 70_000:
            assert abs(sum(r.size * r.times for r in rows) - rows[0].target) <= 2 * longest
        assert rows[0].target <= 2 * rows[0].source_size
    assert mixing.mix(empty).count() == 0


def test_shards_are_even_and_numbered(docs, empty, spark):
    even = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a "), F.col("id").cast("int") % 50).alias("text"))
    placed = sharding.shard(even.withColumn("text", F.concat("text", F.col("doc_id") % 1000)), 4).toPandas()
    sums = placed.groupby("shard")["size"].sum()
    assert len(sums) == 4 and sums.max() < 1.01 * sums.min()
    for table, count in ((docs, docs.count()), (empty, 0)):
        rows = sharding.shard(table, 3).collect()
        assert len(rows) == count
        for shard in range(3):
            slots = sorted(r.slot for r in rows if r.shard == shard)
            assert slots == list(range(len(slots)))


def test_passages_are_found_inside_other_texts(docs, empty):
    found = {r.id: r for r in passages.repeated_passages(docs).collect()}
    assert set(found) == {0, 1, 5, 9, 14, *range(60, 76)}
    assert found[5].removals == 0 and found[9].removals == found[9].repeats > 0
    assert passages.repeated_passages(empty).count() == 0


def test_shards_stay_even_over_many_bins(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BIN_GROUPS", 128)
    single = spark.range(40_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    copies = spark.range(5500).select((F.col("id") + 50_000).alias("doc_id"), F.concat(F.lit("copy "), F.col("id") % 100).alias("text"))
    long = spark.range(40).select((F.col("id") + 60_000).alias("doc_id"), F.concat(F.repeat(F.lit("long "), F.lit(150)), "id").alias("text"))
    placed = sharding.shard(single.union(copies).union(long), 4).toPandas()
    sums = placed.groupby("shard")["size"].agg(["sum", "count"])
    assert len(placed) == 45_540 and len(sums) == 4
    assert (sums.max() < 1.01 * sums.min()).all(), sums
    copied = placed[placed["id"].between(50_000, 55_499)]
    assert (copied.groupby(copied["id"] % 100)["shard"].nunique() == 1).all()


def test_edited_copies_share_passages(spark):
    # invented texts; each odd id is an edited copy of the text before it
    rng, rows, alone = random.Random(8), [], 0
    while len(rows) < 600:
        words = sentence(rng, rng.randint(12, 240)).split()
        copy = list(words)
        for _ in range(1 + len(words) // 60):
            copy[rng.randrange(len(copy))] = "edited"
        a, b = ({tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (words, copy))
        if 0.8 <= len(a & b) / len(a | b) <= 0.9:
            inside = len(words) >= 60 and len(rows) % 4 == 0
            alone += not inside
            around = [sentence(rng, 90) if inside else "" for _ in range(4)]
            rows += [(len(rows), f"{around[0]} {' '.join(words)} {around[1]}"), (len(rows) + 1, f"{around[2]} {' '.join(copy)} {around[3]}")]
    assert 50 < alone < 250
    exact = [(1000, "Two words"), (1001, "two  words"), (1002, "two other")]
    found = {r.id: r for r in passages.repeated_passages(spark.createDataFrame(rows + exact, "doc_id long, text string")).collect()}
    assert set(found) == {*range(600), 1000, 1001}
    assert all(found[i].removals == (found[i].repeats if i % 2 else 0) for i in found)


def test_edited_passages_inside_long_texts_are_found(spark):
    # invented texts; each odd id holds a passage of 40 words of the text before it with one word changed
    rng, rows = random.Random(11), []
    for i in range(0, 400, 2):
        passage = sentence(rng, 40).split()
        copy = list(passage)
        copy[20 if i % 4 else rng.randrange(40)] = "edited"
        rows += [(i + j, f"{sentence(rng, 90)} {' '.join(p)} {sentence(rng, 90)}") for j, p in enumerate((passage, copy))]
    alone = [(1000 + i, sentence(rng, 200)) for i in range(50)]
    found = {r.id: r for r in passages.repeated_passages(spark.createDataFrame(rows + alone, "doc_id long, text string")).collect()}
    assert max(found) < 400 and len(found) >= 0.9 * 400
    assert {i for i in range(2, 400, 4)} <= set(found)  # changed in the middle
    assert all(found[i].removals == (found[i].repeats if i % 2 else 0) for i in found)
    assert all(69 < p.first_word < 131 for r in found.values() for p in r.passages)


def test_pseudonyms_keep_formats_and_link_equal_values():
    # invented values in the formats that the operator knows
    hide = pseudonyms.Pseudonymiser("key").replace
    text = "card 4111 1111 1111 1111, phone (212) 555-0147, mail jo.doe7@example.com, 10.1.2.3, 1984-02-29, 123-45-6789"
    new, count = hide(text)
    assert count == 6 and len(new.split()) == len(text.split())
    assert not any(value in new for value in ("4111 1111 1111", "555-0147", "jo.doe7", "10.1.2.3", "1984", "123-45"))
    assert pseudonyms._luhn("".join(c for c in new.split(",")[0] if c.isdigit())) == 0
    assert hide("4111111111111111")[0] == "".join(c for c in new.split(",")[0] if c.isdigit())
    clean = "version 1.2.3, in 1999, order 1234567890123456, 999.1.1.1, 2023-02-30"
    assert hide(clean) == (clean, 0)
    days = pseudonyms.Pseudonymiser("other")
    assert sorted(days.permute("x", i, 365) for i in range(365)) == list(range(365))


def test_accounts_before_words_and_dates_before_times_are_replaced(spark):
    # an account number from public examples, and invented dates
    hide = pseudonyms.Pseudonymiser("key").replace
    for text, kept in (("BE68 5390 0754 7034 EUR", " EUR"), ("pay BE68 5390 0754 7034 AT ONCE", " AT ONCE"), ("1984-02-29T10:00", "T10:00")):
        new, count = hide(text)
        assert count == 1 and new.endswith(kept) and len(new) == len(text) and new != text
    assert hide("1984-02-29Tea and BE68 5390") == ("1984-02-29Tea and BE68 5390", 0)
    assert pseudonyms.secret_key(spark) != pseudonyms.secret_key(spark)
    spark.conf.set(pseudonyms.KEY_SETTING, "made up")
    assert pseudonyms.secret_key(spark) == "made up"
    spark.conf.unset(pseudonyms.KEY_SETTING)


def test_pseudonyms_can_be_traced_back():
    """Each permutation hits every value once, so the one that maps to a pseudonym is the original."""
    names = pseudonyms.Pseudonymiser("key")
    for size in (1, 2, 10, 97, 1000):
        back = {names.permute("x", value, size): value for value in range(size)}
        assert sorted(back) == list(range(size))


def test_phone_numbers_with_any_area_code_are_replaced():
    # invented numbers
    names = pseudonyms.Pseudonymiser("key")
    for text in ("+1 (017) 555-7713", "(117) 555-7713", "+1 017-555-7713", "+10175557713", "+1 (212) 155-0147", "+1 212 555 0147"):
        new, count = names.replace(f"call {text}.")
        assert count == 1 and text[-8:] not in new
        assert [c.isdigit() for c in new] == [c.isdigit() for c in f"call {text}."]
    assert names.phone("+1 (017) 555-7713")[4:7] == names.phone("(017) 555-7713")[1:4]
    numbers = [f"({area:03}) 555-77{line:02}" for area in range(0, 1000, 7) for line in range(20)]
    new = [names.phone(n) for n in numbers]
    assert len(set(new)) == len(numbers)
    assert all((a[1] > "1") == (b[1] > "1" and b[6] > "1") for a, b in zip(numbers, new))


def test_pseudonyms_of_a_column(docs, empty):
    new = docs.select("text", pseudonyms.pseudonymised(F.col("text"), "k").alias("new")).select("text", "new.replaced", F.col("new.text").alias("after"))
    assert new.filter("not (text <=> after) or replaced != 0").count() == 0
    assert empty.select(pseudonyms.pseudonymised(F.col("text"), "k")).count() == 0


def test_classifiers_learn_held_out_labels(spark, empty):
    rng = random.Random(5)
    rows = []
    for i in range(1500):
        bad, loud = i % 4 == 0, i % 5 == 1
        text = sentence(rng, 40) + (" awful" if bad else "") + " " + sentence(rng, 20)
        rows.append((i, text.upper().replace(" ", "!! ") if loud else text, int(bad), int(not loud)))
    table = spark.createDataFrame([*rows, (5000, None, None, None)], "doc_id long, text string, toxic int, quality int")
    labels = table.drop("text")
    table = table.selectExpr("*", "1 _id", "2 id", "3 label", "4 value", "5 place")
    fitted = toxicity.fit(table, labels), quality.fit(table, labels)
    scores = toxicity.toxicity_score(F.col("text"), fitted[0]), quality.quality_score(F.col("text"), fitted[1])
    scored = table.filter(held_out(F.col("doc_id"))).select("toxic", "quality", scores[0].alias("t"), scores[1].alias("q")).toPandas()
    assert ((scored.t >= 0.5) == (scored.toxic == 1)).mean() > 0.95
    assert ((scored.q >= 0.3) == (scored.quality == 1)).mean() > 0.95
    assert table.filter("text is null").select(*scores).first()[0] is not None
    none = toxicity.fit(table, labels.limit(0)), quality.fit(table, labels.limit(0))
    assert none[0].score("awful", none[0].table()) < 0.01
    assert none[1].score(np.array([quality.measures("a b")]))[0] > 0.99


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(base)]
    rows += [(100 + i, (base[i % 5] + rng.normal(size=16) * 0.05).tolist()) for i in range(40)]
    rows += [(200, rows[0][1]), (201, None), (202, [0.0] * 16), (203, [float("nan")] * 16), (204, [None] * 16), (205, [1.0, 2.0]), (220, [])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").checkpoint()


def test_embedding_links_equal_brute_force(vectors):
    rows = {r.vec_id: r.embedding for r in vectors.collect()}
    sound = {i: np.array(v) / np.linalg.norm(v) for i, v in rows.items() if v and None not in v and np.isfinite(v).all() and any(v)}
    want = {i: sum(len(sound[i]) == len(w) and sound[i] @ w >= 0.95 for j, w in sound.items() if j != i) if i in sound else 0 for i in rows}
    found = embeddings.near_duplicates(vectors).collect()
    assert {r.vec_id: r.n_links for r in found} == want
    assert {r.vec_id: r.component for r in found}[200] == 0
    assert embeddings.near_duplicates(vectors.limit(0)).count() == 0


def test_a_large_group_of_near_copies_keeps_exact_counts(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BIN_ROWS", 5000)
    rng = np.random.default_rng(6)
    near = rng.normal(size=32) + rng.normal(size=(900, 32)) * 0.03
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(near)], "vec_id long, embedding array<double>")
    found = embeddings.near_duplicates(table).groupBy("n_links", "component").count().collect()
    assert [tuple(r) for r in found] == [(899, 0, 900)]
    prints = spark.range(900).selectExpr("shiftleft(1L, int(id % 60)) ^ shiftleft(1L, int(id div 60)) fingerprint").distinct()
    links = connected_components(simhash.near_fingerprints(prints.checkpoint()))
    assert links.count() == prints.count() - 1
    forest = buckets.Forest(10)
    for _ in range(50):
        forest.add(np.arange(9), np.arange(1, 10))
        assert len(forest.left) <= 29
    assert len(forest.links(np.arange(10))[0]) == 9


def test_search_equals_brute_force(vectors):
    whole = vectors.withColumn("vector", F.transform("embedding", lambda x: F.floor(64 * x)))
    found = pivots.top_inner_products(whole, F.col("vec_id") % 20 == 0, 7).collect()
    rows = {r.vec_id: np.array(r.embedding) for r in vectors.collect() if r.vec_id <= 200}
    rows = {i: np.floor(64 * v).astype(int) for i, v in rows.items()}
    want = []
    for q in (i for i in rows if i % 20 == 0):
        best = sorted((-int(rows[q] @ v), i) for i, v in rows.items() if i != q)[:7]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(want)
    assert pivots.top_inner_products(whole.limit(0), F.col("vec_id") % 20 == 0, 7).count() == 0


def test_round_trip_digests_equal_plain_ones(spark, docs):
    ranks = bpe.read_ranks()
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = docs.filter("text is null or length(text) < 100000").select("text", bpe.round_trip(spark, F.col("text"), ranks).alias("d"))
    for r in rows.select("text", "d.*").collect():
        text = r.text or ""
        ids = plain.encode_ordinary(text)
        digests = [hashlib.sha256(b).hexdigest() for b in (",".join(map(str, ids)).encode(), text.encode())]
        assert [r.n_tokens, r.ids_sha256, r.decoded_sha256] == [len(ids), *digests]


def test_fingerprints_equal_a_plain_count_of_bits(texts):
    for text in (texts[i] for i in (0, 5, 75, 80, 81, 83)):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        found = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in found]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % 2**64 == want


def test_mix_targets_equal_a_plain_calculation(spark):
    sizes = {"a": 10, "b": 900, "c": 40, None: 50, "Z": 300}
    rows = [(i, "w " * n, s) for i, (s, n) in enumerate(sizes.items())]
    found = {r.source: r.target for r in mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    order = ["Z", "a", "b", "c", None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, open_sources = {}, 1.5 * sum(sizes.values()), set(order)
    while open_sources:
        rate = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if rate * weight[s] > 2 * sizes[s]}
        for s in full or open_sources:
            target[s] = 2 * sizes[s] if full else rate * weight[s]
            left -= target[s] if full else 0
        open_sources = open_sources - full if full else set()
    assert found == pytest.approx(target)
