"""Near copies, mixing, sharding, archives, search and surrogates against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from otzyv.llm import mixing, near_copies, search, sharding, surrogates, warc

SCHEMA = "doc_id long, text string, source string, shard string, class string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: a group of edited copies, exact copies, short, blank and null ones."""
    draw = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    base = draw.choices(words, k=120)
    rows = [" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(60)]
    for _ in range(40):
        copy = list(base)
        for _ in range(draw.randint(0, 4)):
            copy[draw.randrange(120)] = draw.choice(words)
        rows.append(" ".join(copy))
    return rows + [rows[3]] * 5 + ["a b", "a b", "a  b", "", "", " \n", None, None]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a hot and a null source, a repeated row, a null id and columns named like results."""
    sources = ["hot", "hot", "b", None]
    rows = [(i, t, sources[i % 4], "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0], (None, "no id here at all", "b", "x", "y")], SCHEMA).repartition(5)


def test_near_copies_equal_brute_force(docs, monkeypatch):
    monkeypatch.setattr(near_copies, "PART_N_GRAMS", 900)  # splits the large bucket
    rows = [(r.doc_id, r.text) for r in docs.collect()]

    def grams(text):
        words = (text or "").split()
        n = min(5, len(words))
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()

    sets = [grams(text) for _, text in rows]
    links, root = Counter(), {doc: doc for doc, _ in rows}
    for i, (a, _) in enumerate(rows):
        for j, (b, _) in enumerate(rows[:i]):
            if None not in (a, b) and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    expected = sorted(((doc, root[doc], links[i]) for i, (doc, _) in enumerate(rows)), key=str)
    got = near_copies.similar_documents(docs).collect()
    assert sorted(((r.doc_id, r.class_id, r.n_links) for r in got), key=str) == expected
    grouped = near_copies.near_copy_groups(docs).collect()
    assert sorted(map(tuple, grouped), key=str) == sorted(((doc, root) for doc, root, _ in expected), key=str)
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None} | {c for _, c, _ in expected if c is not None}
    assert near_copies.similar_documents(docs.limit(0)).count() == 0
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_chained_copies_in_split_buckets_form_one_group(spark, monkeypatch):
    """Each made-up text shares words with the next ones only, so groups hang together by links across parts."""
    monkeypatch.setattr(near_copies, "PART_N_GRAMS", 300)
    words = [f"w{i}" for i in range(220)]
    chain = [(i, " ".join(words[4 * i : 4 * i + 100])) for i in range(30)]
    other = [(100 + i, " ".join([*words[:60], *(f"v{i + j}" for j in range(40))])) for i in range(12)]
    docs = spark.createDataFrame(chain + other, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.class_id for r in near_copies.near_copy_groups(docs).collect()}
    assert got == {doc: 0 if doc < 100 else 100 for doc, _ in chain + other}
    assert got == {r.doc_id: r.class_id for r in near_copies.similar_documents(docs).collect()}


def test_groups_of_a_bucket_equal_all_pairs():
    draw = np.random.default_rng(5)
    sets = [np.unique(draw.integers(0, 26, 24)).astype(np.uint64) for _ in range(150)]
    root = list(range(150))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(np.intersect1d(a, b))
            if common >= 0.7 * (len(a) + len(b) - common):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    table = pa.table({"class": range(150), "grams": [s.tobytes() for s in sets]})
    got = near_copies._group_unit(0.7)(table)
    joined = dict(zip(got["class"].to_pylist(), got["root"].to_pylist()))
    assert [joined.get(i, i) for i in range(150)] == root and 1 < len(set(root)) < 150


def test_bands_reach_the_recall():
    for threshold, recall in [(0.8, 0.999), (0.5, 0.9), (1.0, 0.99)]:
        bands, rows = near_copies.choose_bands(threshold, recall)
        assert 1 - (1 - threshold**rows) ** bands >= recall and bands * rows <= near_copies.MAX_HASHES


def test_mix_meets_every_budget(docs):
    sizes = defaultdict(int)
    for r in docs.collect():
        sizes[r.source] += len((r.text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = dict(zip(order, [3, 1, 2]))
    target, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] if above else level * weight[s] for s in above or free}
        left -= sum(2 * sizes[s] for s in above)
        free = free - above if above else set()
    mixed = mixing.mix_sources(docs).collect()
    taken = defaultdict(int)
    for r in mixed:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in order)
    assert sorted(mixed, key=str) == sorted(mixing.mix_sources(docs.repartition(2)).collect(), key=str)
    assert mixing.repeat_documents(docs, mixing.mix_sources(docs)).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_weigh_the_same(spark):
    rows = [(i, f"s{i % 3 * (i % 2)}", i % 17 if i % 5 else None, 1 + i % 7) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, length int, w int")
    for shards in (1, 5, 16):
        placed = sharding.kd_shards(table, {"source": F.col("source"), "length": F.col("length")}, F.col("w"), shards).collect()
        weight, slots = Counter(), defaultdict(list)
        for r in placed:
            weight[r.shard] += r.weight
            slots[r.shard].append(r.slot)
        assert sorted(weight) == list(range(shards))
        assert max(weight.values()) - min(weight.values()) <= 0.02 * sum(weight.values()) / shards + 14
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    few = sharding.kd_shards(table.limit(1), {"source": F.col("source")}, F.col("w"), 16)
    assert few.count() == 1 and sharding.kd_shards(table.limit(0), {"source": F.col("source")}, F.col("w"), 16).count() == 0
    by_size = sharding.kd_shards(table, {"length": F.col("length")}, F.col("w"), target=4000)
    assert by_size.select("shard").distinct().count() == 4


def test_shards_are_cut_at_the_exact_median(spark):
    table = spark.range(99_999).select(F.col("id").alias("doc_id"), F.lit(1).alias("w"))
    placed = sharding.kd_shards(table, {"place": F.col("doc_id")}, F.col("w"), 3)
    assert [r["count"] for r in placed.groupBy("shard").count().collect()] == [33_333] * 3


def test_dictionary_learns_the_ends_of_long_pages(spark):
    draw = random.Random(3)
    end = "".join(draw.choices("abcdefghij", k=2000))
    pages = [("".join(draw.choices("klmnopqrst", k=17_000)) + end,) for _ in range(80)]
    trained = warc.train_dictionary(spark.createDataFrame(pages, "html string"))
    assert any(end[i : i + 40].encode() in trained for i in range(0, 1960))


def test_archives_give_back_every_page(spark):
    page = "<p>" + "täxt " * 40
    rows = [(7, "http://a", page), (-3, None, page), (9, "http://b\r\nX: y", page), (1, "u", "short"), (2, "u", "short"), (4, "u", None)]
    rows += [(9, "http://b", page), (None, "u", page), (5, "u", "x\r\n\r\n" * 90_000), (2**62 + 5, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = warc.read_archives(warc.write_archives(pages)).collect()
    assert Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in got) == Counter(
        (p, len((h or "").encode()), *(("revisit", -3) if h == page and p in (7, 9) else ("response", None))) for p, _, h in rows
    )
    assert len({r.payload_digest for r in got if r.payload_bytes == len(page.encode())}) == 1
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_search_equals_full_scoring(docs, monkeypatch):
    monkeypatch.setattr(search, "QUERY_TERMS", 300)
    table = [(r.doc_id, Counter(re.findall(r"\w+", (r.text or "").lower()))) for r in docs.collect()]
    df = Counter(w for _, c in table for w in c)
    mean = sum(sum(c.values()) for _, c in table) / len(table)

    def score(query, c):
        norm = search.K1 * (1 - search.B + search.B * sum(c.values()) / mean)
        idf = {w: math.log(1 + (len(table) - df[w] + 0.5) / (df[w] + 0.5)) for w in query if w in c}
        return sum(idf[w] * c[w] * (search.K1 + 1) / (c[w] + norm) for w in idf)

    got = defaultdict(list)
    for r in search.search(docs, docs.where("doc_id % 5 = 0 or doc_id is null"), k=6).orderBy("rank").collect():
        got[r.query_id].append((r.doc_id, r.score))
    for query_id, query in table:
        if query_id is not None and query_id % 5 == 0:
            best = sorted((-round(s, 9), d) for d, c in table if d is not None and (s := score(query, c)) > 0)[:6]
            assert [(-round(s, 9), d) for d, s in got[query_id]] == best  # equal scores go to the smaller id
    assert None not in got
    assert search.search(docs.limit(0), docs.limit(0)).count() == 0


def test_pruned_search_of_a_shard_equals_full_scoring(monkeypatch, scratch_dir):
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", 4)
    monkeypatch.setattr(search, "FIRST_BLOCKS", 1)
    draw = random.Random(6)
    texts = [" ".join(f"w{int(draw.paretovariate(0.7)) % 80}" for _ in range(draw.randint(1, 30))) for _ in range(400)] + ["", None]
    found = [search.terms(text) for text in texts]
    index = search.ShardIndex.build(np.arange(402), found, 15.0)
    index = search.ShardIndex.load(index.save(f"file://{scratch_dir}"), 15.0)
    for _ in range(60):
        query = np.unique(np.concatenate([found[draw.randrange(400)][0], search.terms("w1 unseen")[0]]))
        weights = np.array([draw.random() for _ in query])
        weight = dict(zip(query.tolist(), weights))
        scores = {}
        for doc, (words, counts, length) in enumerate(found):
            norm = search.K1 * (1 - search.B + search.B * length / 15.0)
            score = sum(weight[w] * c * (search.K1 + 1) / (c + norm) for w, c in zip(words.tolist(), counts.tolist()) if w in weight)
            scores[doc] = score
        ids, best = index.top(query, weights, 5)
        assert best.tolist() == pytest.approx(sorted(filter(None, scores.values()), reverse=True)[:5])
        assert best.tolist() == pytest.approx([scores[doc] for doc in ids.tolist()])


# Made up for the test: no real people, addresses or numbers.
PERSONAL = [
    (1, "Mail ann.b-1@site.org or ANN@site.org, call +1 (301) 555-0346."),
    (2, "ann.b-1@site.org from 10.0.200.7, card 4539 5787 6362 1486"),
    (3, "Frau Müller met Mr. John Smith and г-жа Иванова."),
    (4, "Order 1234567812345678 of version 1.2.3.4.5 stays."),
    (5, None),
    (6, ""),
    (2, "ann.b-1@site.org from 10.0.200.7, card 4539 5787 6362 1486"),
    (None, "4539578763621486"),
]


def test_surrogates_keep_kind_and_identity(spark, monkeypatch):
    docs = spark.createDataFrame([(*r, "x") for r in PERSONAL], "doc_id long, text string, names string")
    rows = surrogates.replace_personal_data(docs, "k").collect()
    out = {r.doc_id: r.text for r in rows}
    assert len(rows) == len(PERSONAL) and (out[4], out[5], out[6]) == (PERSONAL[3][1], None, "")
    first = re.fullmatch(r"Mail ([a-z]{3}\.[a-z]-\d)(@\w+\.example\.com) or ([A-Z]{3})@\w+\.example\.com, call \+1 \(\d{3}\) \d{3}-\d{4}\.", out[1])
    assert first and out[2].startswith(first[1] + first[2]) and "ann" not in out[1] + out[2]
    assert re.fullmatch(r"\S+ from \d+\.\d+\.\d+\.\d+, card \d{4} \d{4} \d{4} \d{4}", out[2]) and "10.0.200.7" not in out[2]
    assert re.fullmatch(r"Frau [A-Z][a-z]+ met Mr\. [A-Z][a-z]+ [A-Z][a-z]+ and г-жа [А-Я][а-я]+нова\.", out[3])
    assert "Müller" not in out[3] and "Smith" not in out[3] and "Иванова" not in out[3]
    assert surrogates.replace_personal_data(docs.limit(0), "k").count() == 0


def test_spellings_of_an_entity_share_its_surrogate(spark):
    # Made up for the test: no real people, addresses or numbers.
    texts = [
        "Mr. John Smith, Mr. Smith, Mr Smith, Mr. Bob Smith. John Smith's and SMITH",
        "4539 5787 6362 1486|4539578763621486|+1 (301) 555-0346|+1 301-555-0346|(301) 555-0346|Ann@site.org|ann@site.org",
        "г-н Иванов, г-жа Иванова",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "k").collect()}
    names = re.fullmatch(r"Mr\. (\S+) (\w+), Mr\. (\w+), Mr (\w+), Mr\. (\S+) (\w+)\. (\S+) (\w+)'s and (\w+)", rows[0].text).groups()
    assert {names[i] for i in (1, 2, 3, 5, 7)} == {names[1]} and names[8] == names[1].upper() != "SMITH"
    assert names[0] == names[6] != names[4] and rows[0].n_replaced == 6
    card, plain, *phones, mail, lower = rows[1].text.split("|")
    assert card.replace(" ", "") == plain != "4539578763621486" and re.fullmatch(r"\d{4}( \d{4}){3}", card)
    assert len({re.sub(r"^\+1|\D", "", p) for p in phones}) == 1 and re.fullmatch(r"\+1 \d{3}-\d{3}-\d{4}", phones[1])
    assert mail.lower() == lower and mail[0].isupper()
    man, woman = re.fullmatch(r"г-н (\w+), г-жа (\w+)", rows[2].text).groups()
    assert woman == man + "а" != "Иванова"


def test_usual_forms_of_phones_and_names_are_replaced(spark):
    # Made up for the test: no real people or numbers.
    phones = ["+33 6 12 34 56 78", "06 12 34 56 78", "301-555-0346", "1-301-555-0346", "301 555 0346", "+44 (0)20 7946 0958", "+61 2 9876 5432", "+4917112345678"]
    people = "Mr. J. Smith, Mr. John Paul Smith, Frau Dr. Eva von Berg. Later John Smith, J. Smith and Berg; I saw Rome."
    kept = "On 2027-01-09 rows 200 300 4000 500 and 1.2.3.4.5"
    docs = spark.createDataFrame([(1, "|".join(phones)), (2, people), (3, kept)], "doc_id long, text string")
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "k").collect()}
    new = out[1].split("|")
    assert [re.sub(r"\d", "0", p) for p in new] == [re.sub(r"\d", "0", p) for p in phones] and not set(new) & set(phones)
    assert new[0][4:] == new[1][1:] and new[2] == new[3][2:] == new[4].replace(" ", "-")
    assert new[0].startswith("+33 ") and new[5].startswith("+44 (0)") and new[7].startswith("+49")
    assert not re.search("Smith|John|Paul|Eva|Berg", out[2]) and out[2].endswith("; I saw Rome.") and out[3] == kept
    initial, given, family = re.match(r"Mr\. (\w)\. \w+, Mr\. (\S+) \S+ (\w+), Frau Dr\. \S+ von ", out[2]).groups()
    assert given[0] == initial and f"Later {given} {family}, {initial}. {family} and" in out[2]


def test_colliding_surrogates_are_drawn_again(spark, monkeypatch):
    entities = spark.range(9).select(F.col("id").cast("string").alias("entity"))
    # 16 possible surrogates, of which some are entities themselves.
    few = lambda entity, key, attempt: F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(key), entity, attempt), 256), 1, 1), 16, 10)
    wide = lambda entity, key, attempt: few(entity, key, attempt).cast("int") + 3
    monkeypatch.setattr(surrogates, "surrogate", lambda e, k, a: wide(e, k, a).cast("string"))
    rows = surrogates.assign_surrogates(entities, "k").collect()
    assert len({r.surrogate for r in rows}) == 9 and not {r.surrogate for r in rows} & {r.entity for r in rows}


def test_many_entities_of_a_short_form_get_distinct_surrogates(spark):
    # Made up for the test: 2,000 addresses with few possible surrogates of their form.
    letters = "abcdefghijklmnopqrstuvwxyz"
    mails = [(f"mail:{a}@{b}.{end}",) for a in letters for b in letters for end in ("com", "org", "net")][:2000]
    names = [(f"given:m:{a}{b}",) for a in letters for b in letters]
    entities = spark.createDataFrame(mails + names, "entity string")
    rows = surrogates.assign_surrogates(entities, "k").collect()
    assert len({r.surrogate for r in rows}) == len(rows) == 2676
    assert not {r.surrogate for r in rows} & {r.entity for r in rows}


def test_joined_addresses_are_all_replaced(spark):
    # Made up for the test: addresses without a gap, and long runs without any.
    text = "ann@site.org-bob@site.org,eve@site.org " + "x" * 200_000 + " " + "a." * 100_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = surrogates.replace_personal_data(docs, "k").first()
    assert row.n_replaced == 3 and "site" not in row.text and row.text[-400_000:] == text[-400_000:]
