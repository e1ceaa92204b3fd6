"""Document operators against brute force, on small made-up rows that include odd ones."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from rosterline.llm import decontamination, mixing, near_duplicates, private_data, quality, sharding, toxicity
from rosterline.llm.components import connected_components
from rosterline.llm.textscan import chunks, shingle_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, node int, size string"


def prose(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, repetition, empty and very long ones."""
    draw = random.Random(3)
    base, passage = prose(draw, 120), prose(draw, 60)
    found: list[str | None] = [None, "", " \t\n", "Word", "one two", "ONE Two", "ü ß é", "a\nb\n\na\nb c d e f g h i j k l\n", prose(draw, 30_000)]
    found += [base] * 5
    for _ in range(50):
        words = base.split()
        for _ in range(draw.randint(1, 8)):
            words[draw.randrange(len(words))] = prose(draw, 1)
        found.append(" ".join(words))
    found += [f"{passage} {prose(draw, draw.randint(10, 80))}" for _ in range(45)]
    found += [prose(draw, 8) + ". " + "again and again " * 9, "###  $$ " + prose(draw, 12).upper() + "!!"]
    return found + [prose(draw, draw.randint(1, 60)) + ".\n" + prose(draw, 20) + "." for _ in range(60)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns have names that the operators use themselves."""
    rows = [(i, t, [None, "en", "de"][i % 3], f"s{i % 4}", i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text: str | None) -> set:
    words = [re.sub("[A-Z]", lambda m: m.group().lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i: i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_groups(texts) -> list[int]:
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_equal_brute_force(docs, texts):
    rows = near_duplicates.near_duplicate_groups(docs).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == brute_groups(texts)
    assert [r.n_shingles for r in rows] == [len(shingles(t)) for t in texts]
    assert [r.kept for r in rows] == [r.doc_id == r.component_id for r in rows]


def test_shorter_copies_of_passages_that_many_documents_hold(spark, monkeypatch):
    # with smaller nodes and fewer trees, hundreds of documents show what happens to many thousands
    monkeypatch.setattr(near_duplicates, "TREES", 4)
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", 6)
    monkeypatch.setattr(near_duplicates, "SMALL_NODE_BELOW", 6)
    draw, rows = random.Random(12), []
    for i in range(24):
        passage = prose(draw, 104)
        rows += [(1000 * i, passage), (1000 * i + 1, " ".join(passage.split()[:80]))]
        rows += [(1000 * i + k, f"{passage} {prose(draw, 130)}") for k in range(2, 90)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(8))
    wanted = {i: i - 1 if i % 1000 == 1 else i for i, _ in rows}
    assert {r.doc_id: r.component_id for r in found.collect()} == wanted


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199), (200, 199)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 199: 199, 200: 199}


def test_texts_are_scanned_alike_whatever_the_batch(texts):
    whole = [s.tolist() for c in chunks(pa.array(texts)) for s in shingle_sets(c, 5)]
    alone = [s.tolist() for t in texts for c in chunks(pa.array([t], type=pa.string())) for s in shingle_sets(c, 5)]
    assert whole == alone


def quality_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i: i + 5]) for i in range(len(words) - 4)]
    times, covered, seen, repeated = Counter(runs), set(), set(), 0
    for i, run in enumerate(runs):
        if times[run] > 1:
            covered |= set(range(i, i + 5))
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_quality_counts_equal_brute_force(docs, texts):
    rows = quality.judge_quality(docs).orderBy("doc_id").collect()
    assert [tuple(r[1:6]) for r in rows] == [quality_counts(t) for t in texts]
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in rows)
    kept = {r.doc_id for r in rows if r.kept}
    assert {r.doc_id for r in quality.drop_low_quality(docs).collect()} == kept
    assert quality.drop_low_quality(docs).columns == docs.columns


def test_viterbi_finds_the_best_labels():
    rng, steps = np.random.RandomState(1), np.array([[0.8, -0.5], [-0.7, 0.9]])
    text, scores = np.repeat([0, 2, 5], [4, 1, 6]), rng.normal(size=11)
    found = quality.viterbi(scores, text, steps)

    def value(labels, own):
        return sum(s for s, label in zip(own, labels, strict=True) if label) + sum(steps[a, b] for a, b in zip(labels[:-1], labels[1:], strict=True))

    for t in (0, 2, 5):
        own = scores[text == t]
        ways = [[n >> k & 1 for k in range(len(own))] for n in range(1 << len(own))]
        assert value(found[text == t].tolist(), own) == pytest.approx(max(value(w, own) for w in ways))


def edit_distance_within(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(last + (a != b), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    draw = random.Random(8)
    for _ in range(300):
        item = "".join(draw.choice("abc") for _ in range(draw.randint(1, 90)))
        text = "".join(draw.choice("abc") for _ in range(draw.randint(0, 120)))
        distance, end = decontamination.best_match(item, text)
        assert distance == edit_distance_within(item, text) == edit_distance_within(item, text[:end])


def test_leaks_are_found_with_edits_and_at_their_place(spark, docs):
    draw = random.Random(4)
    item = prose(draw, 25)
    changed = item[:30] + "X" + item[31:80] + item[81:]
    rows = [(0, "See: " + item.upper() + " end"), (1, prose(draw, 30) + changed), (2, prose(draw, 200)), (3, None), (4, ""), (5, item[:60])]
    items = spark.createDataFrame([(9, item), (10, ""), (11, None), (9, item)], "item_id long, text string")
    found = spark.createDataFrame(rows, "doc_id long, text string")
    hits = {r.doc_id: r for r in decontamination.find_leaks(found, items).collect()}
    assert set(hits) == {0, 1}
    assert (hits[0].start, hits[0].end, hits[0].distance, hits[1].distance) == (5, 5 + len(item), 0, 2)
    assert {r.doc_id for r in decontamination.drop_leaks(found, items).collect()} == {2, 3, 4, 5}
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_adjacent_copies_of_an_item_are_all_found():
    draw = random.Random(9)
    item = prose(draw, 20)
    changed = item[1:40] + item[41:]
    finder = decontamination.ItemFinder([(1, item)])
    for copies in ([item, item, item], [item, changed, item], [changed, changed]):
        text = " ".join(copies)
        found = finder.find(text)
        assert len(found) == len(copies)
        assert all(a[2] <= b[1] for a, b in zip(found[:-1], found[1:], strict=True))


def test_personal_data_plain_and_disguised():
    # addresses and numbers are made up for the test; the card number is a well-known example
    text = "a.b@c-d.org, 10.0.0.255 or 10.0.0.256; 4111 1111 1111 1111. +49 30 1234567; x at mail dot com; y＠mail.com; plus four nine three zero one two three four five"
    plain = private_data.plain_spans(text)
    hidden = private_data.disguised_spans(text, plain)
    assert [(k, text[a:b]) for k, a, b in plain] == [("email", "a.b@c-d.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+49 30 1234567")]
    assert [(k, text[a:b]) for k, a, b in hidden] == [("email", "x at mail dot com"), ("email", "y＠mail.com"), ("phone", "plus four nine three zero one two three four five")]
    assert private_data.redact("to a@b.co!", [("email", 3, 9)]) == "to [email]!"
    for harmless in ("look at the dot on it", "one two three", "sat at noon. Then", ""):
        assert private_data.plain_spans(harmless) == private_data.disguised_spans(harmless, []) == []


def test_disguised_data_that_shows_in_part_is_found_whole():
    # addresses are made up for the test; the first has a Cyrillic letter
    for text in ("j\u043ehn.doe@example.com", "ann@mail.example[dot]com"):
        plain = private_data.plain_spans(text)
        assert plain and ("email", 0, len(text)) in private_data.disguised_spans(text, plain)
        assert private_data.redact(text, plain + private_data.disguised_spans(text, plain)) == "[email]"


@pytest.mark.parametrize(("kind", "text"), [
    # addresses and numbers are made up for the test
    ("ip", "192[.]168[.]1[.]10"), ("ip", "10 dot 0 dot 0 dot 1"), ("ip", "one nine two dot 168 dot one dot 7"),
    ("phone", "+1 four one five 555 0199"), ("card", "4111 one one one one 1111 1111"),
    ("email", "ivan at mail dot ru"), ("email", "ola at poczta dot pl"), ("email", "ana dot paz at correo dot com dot ar"), ("email", "jo[.]li@mail.com")])
def test_disguises_of_every_kind(kind, text):
    around = f"Write: {text}, or not."
    assert (kind, 7, 7 + len(text)) in private_data.disguised_spans(around, private_data.plain_spans(around))


def test_personal_data_of_a_table(docs, texts):
    rows = private_data.find_private_data(docs).collect()
    assert len(rows) == len(texts) and all(r.plain == [] for r in rows if not texts[r.doc_id])


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(6)
    # invented words stand for insults
    rows = [(i, prose(draw, 60) + (" " + " ".join("zuq" + prose(draw, 1) for _ in range(3)) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(900)]
    table = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.select("doc_id", "toxic").where("toxic is not null"))
    scored = toxicity.score_toxicity(table, model).withColumn("held_out", toxicity.held_out(toxicity.F.col("doc_id"))).collect()
    own = [r for r in scored if r.held_out and r.doc_id < 900]
    assert sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in own) > 0.95 * len(own)
    assert all(0 <= r.score < 0.5 for r in scored if r.doc_id >= 1000)
    nothing = toxicity.fit_toxicity(table, table.limit(0).select("doc_id", "toxic"))
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(table, nothing).collect())


def test_mixture_meets_its_targets():
    rng = np.random.RandomState(2)
    table = rng.randint(1, 100, (4, 3, 2)).astype(float)
    table[1, 2] = 0
    targets = [np.array([0.4, 0.3, 0.2, 0.1]), np.array([0.5, 0.25, 0.25]), np.array([0.5, 0.5])]
    codes = [axis.ravel() for axis in np.indices(table.shape)]
    factors = mixing.rake(table.ravel(), codes, targets)
    rate = factors[0][:, None, None] * factors[1][None, :, None] * factors[2][None, None, :]
    fitted = table / table.sum() * rate
    for axis, target in enumerate(targets):
        assert fitted.sum(axis=tuple(a for a in range(3) if a != axis)) == pytest.approx(target, abs=1e-6)
    full = lambda scale: scale * rate >= 1
    scale = mixing.sampling_scale(0.5 * table.sum(), lambda s: (table[full(s)].sum(), (table * rate)[~full(s)].sum()))
    chance = np.minimum(scale * rate, 1)
    assert (chance * table).sum() == pytest.approx(0.5 * table.sum()) and chance.max() <= 1


def test_thousands_of_equal_sources_are_sampled_alike(spark):
    rows = spark.range(20_000).selectExpr("id as doc_id", "concat('host', id % 10000) as source", "'a b c' as text")
    mixed = mixing.mix_to_targets(rows, {"source": F.col("source")}, {"source": 0.5})
    low, high = mixed.agg(F.min("mix.probability"), F.max("mix.probability")).first()
    assert low == pytest.approx(0.5) and high == pytest.approx(0.5)


def test_fit_in_tables_equals_the_fit_in_memory(docs, monkeypatch):
    dimensions, targets = {"source": F.col("source"), "lang": F.col("lang")}, {"source": {"s0": 0.5, "s1": 0.3, "s2": 0.2}, "lang": 0.5}

    def chances() -> list[float]:
        return [r[0] for r in mixing.mix_to_targets(docs, dimensions, targets).orderBy("doc_id").select("mix.probability").collect()]

    in_memory = chances()
    monkeypatch.setattr(mixing, "LOCAL_CELLS", 3)
    assert chances() == pytest.approx(in_memory, abs=1e-3)


def test_mixing_keeps_every_row_and_column(docs):
    mixed = mixing.mix_to_targets(docs, {"source": toxicity.F.col("source"), "lang": toxicity.F.col("lang")}, {"source": {"s0": 0.7, "s1": 0.3}, "lang": 0.5})
    rows = mixed.collect()
    assert mixed.columns == [*docs.columns, "mix"] and len(rows) == docs.count()
    assert not any(r.mix.chosen for r in rows if r.source in ("s2", "s3"))
    assert mixing.mix_to_targets(docs.limit(0), {"source": toxicity.F.col("source")}, {"source": 1.0}).count() == 0


def test_shards_are_even_and_slots_gapless(docs, texts):
    placed = sharding.assign_shards(docs.where("length(text) < 5000 or text is null"), 7)
    rows = placed.collect()
    sizes, slots, largest = Counter(), {}, 0
    for r in rows:
        size = len((r.text or "").encode()) + 16
        sizes[r.shard] += size
        largest = max(largest, size)
        slots.setdefault(r.shard, []).append(r.slot)
    assert placed.columns == [*docs.columns, "shard", "slot"] and len(rows) == len(texts) - 1
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 3 * largest
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in rows if r.text == texts[9] and r.lang == "en"}) == 1


def test_equal_texts_share_a_shard(spark):
    draw = random.Random(5)
    texts = [prose(draw, 40) for _ in range(1_500)]
    rows = [(i, texts[i] if i < 1_500 else texts[i % 60], "en") for i in range(1_800)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 12)
    assert placed.groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    sizes = [r[0] for r in placed.groupBy("shard").agg(F.sum(F.length("text") + 16)).select(F.col("sum((length(text) + 16))")).collect()]
    assert len(sizes) == 12 and max(sizes) < 1.2 * min(sizes)


def test_operators_take_empty_tables(docs):
    empty = docs.limit(0)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert quality.judge_quality(empty).count() == quality.drop_low_quality(empty).count() == 0
    assert private_data.find_private_data(empty).count() == 0
    assert sharding.assign_shards(empty, 4).count() == 0
