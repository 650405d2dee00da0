"""Training-data operators on small tables: brute force, round trips and odd rows.

All texts, credentials, addresses and chat turns here are made up for the tests.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendrank.llm import byte_bpe, chat, mixing, privacy, secrets, simhash, toxicity, warc
from trendrank.llm.components import connected_components

ODD = [
    (1, "a b c d e f", "x", "s1"),
    (1, "a b c d e f", "x", "s1"),
    (2, None, None, None),
    (None, "", "x", "s2"),
    (3, "lang " * 20_000, None, "s2"),
    (4, "Ünï 漢字 🙂 \\ </turn> \t\n", "x", None),
]
VARIED = [("one day", "seas and winds"), ("two men", "skies over hills"), ("red ink", "suns not moons"), ("cat lady", "fog near town")]
SCHEMA = "doc_id long, text string, spans string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, SCHEMA).cache()


@pytest.fixture(scope="module")
def tokens():
    return byte_bpe.default_vocabulary()


def test_encoding_equals_tiktoken_and_decodes(spark, docs, tokens):
    import tiktoken

    ranks = {t: i for i, t in enumerate(tokens)}
    theirs = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("a   b", " a", "a ", "\n  b", "it 's <|endoftext|>"):
        docs = docs.union(spark.createDataFrame([(9, text, None, None)], SCHEMA))
    rows = byte_bpe.tokenize(docs, tokens)
    for r in rows.withColumn("back", byte_bpe.decode(F.col("token_ids"), tokens)).collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == theirs.encode_ordinary(r.text or "")
        assert r.back.decode() == (r.text or "") and r.n_tokens == len(r.token_ids) // 4


def test_one_python_step_encodes_and_decodes(docs, tokens):
    rows = byte_bpe.tokenize(docs, tokens, decoded="back")
    for r in rows.withColumn("alone", byte_bpe.decode(F.col("token_ids"), tokens)).collect():
        assert r.back == r.alone == (r.text or "").encode()
    plan = byte_bpe.encoded_documents(docs, tokens)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_components_of_random_graphs(spark):
    rng = np.random.default_rng(3)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 120, (90, 2))] + [(i, i + 1) for i in range(200, 260)]
    root = {n: n for p in pairs for n in p}
    while any(root[a] != root[b] for a, b in pairs):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    links = spark.createDataFrame(pairs, "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == root


def test_ball_hashing_finds_all_near_fingerprints(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-(2**63), 2**63, 30)
    near = [int(b) ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 62, (6, 2))]
    prints = [(i, int(p)) for i, p in enumerate([*map(int, base), *near, 0])]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(spark.createDataFrame(prints, "doc_id long, fingerprint long")).collect()}
    root = {i: i for i, _ in prints}
    links = [(i, j) for i, a in prints for j, b in prints if i < j and ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    for _ in range(8):
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    assert got == root


def test_one_row_of_each_near_duplicate_group(docs):
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4]  # the texts without words are one group


def test_toxicity_learns_misspelt_words(spark):
    rng = np.random.default_rng(0)
    clean = ["harbour", "window", "garden", "silver", "monday", "paper", "river", "candle"]
    rows = [(i, " ".join(rng.choice(clean, 30)) + (" you grumblefritz" if i % 2 else ""), i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(df, df)
    new = [("the garden grumblefrits",), ("river paper window",), ("",), (None,), ("silver " * 9000 + "grumblefritz",)]
    scores = [r[0] for r in spark.createDataFrame(new, "text string").select(toxicity.toxicity(F.col("text"), model)).collect()]
    assert [s >= 0.5 for s in scores] == [True, False, scores[2] >= 0.5, scores[2] >= 0.5, True]
    assert len(toxicity.fit(df.limit(0), df.limit(0)).weights) == toxicity.BUCKETS


def test_personal_data_spans_and_revealing_words(spark, docs):
    texts = ["a.b@x-y.com,+1 (555) 123-4567", "1.2.3.4.5 999.1.1.1", "4111 1111 1111 1111", "@x.com a@b"]
    spans = [privacy.base_spans(t) for t in texts]
    assert spans == [[(0, 0, 11), (12, 3, 29)], [(0, 1, 7)], [(0, 2, 19)], []]
    others = [f"{a} wrote Zorblatt at zor@example.com about {b}" for a, b in VARIED]
    others += [f"{a} wrote about it to {a}@example.com" for a in "lorem ipsum dolor amet".split()]
    rows = [r.text for r in privacy.sanitise(spark.createDataFrame(list(enumerate(others)), "doc_id long, text string")).collect()]
    assert len(rows) == 8 and not any("Zorblatt" in t or "@" in t for t in rows) and all("wrote" in t for t in rows)
    assert privacy.sanitise(docs).count() == len(ODD)


def test_common_words_stay_beside_personal_data(spark):
    """A word that stands near one address only, but in many other texts, reveals nothing."""
    rows = [f"{a} parcel for hot@example.com {b}" for a, b in VARIED] + [f"the parcel number {i} arrived" for i in range(60)]
    rows += [f"{a} write to {a}@example.com {b}" for a, b in VARIED]
    texts = [r.text for r in privacy.sanitise(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()]
    assert sum("parcel" in t for t in texts) == 64 and not any("@" in t for t in texts)


def test_revealing_words_go_everywhere_in_a_text(spark):
    """Short names, values seen once and repeated signatures count; made-up names."""
    filler = "and so the talk went on about the weather and the harvest " * 3
    signed = "kind regards from the office of Quillby at quill@example.com"
    rows = [f"Quillby said {i} {filler}{signed}" for i in range(5)]
    rows += [f"王伟 said {filler}write to 王伟 at ww@example.com", "邮箱：李娜，ln@example.com"]
    rows += [f"kind regards from the office at home, he said, write {i} {filler}" for i in range(60)]
    texts = [r.text for r in privacy.sanitise(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()]
    assert not any(name in t for t in texts for name in ("Quillby", "王伟", "李娜"))
    assert sum("regards from the office" in t for t in texts) == 65


def test_secrets_by_owner(spark):
    shared, own = "f" * 30, "0123456789abcdef01234567"
    rows = [(i, f"é token = '{shared}'", f"o{i}") for i in range(4)] + [(9, f"{own} AKIA{'B' * 16}", "o9"), (10, None, None)]
    got = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.secrets] for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, owner string"), "doc_id", "owner").collect()}
    assert got[0] == [("assign", 2, 41, False), ("hex", 11, 41, False)]
    assert got[9] == [("hex", 0, 24, True), ("access", 25, 45, True)] and got[10] == []


def test_mix_meets_its_targets(spark, docs):
    rows = [(i, "w " * (1 + i % 17), f"s{i % 3}") for i in range(3000)]
    taken = mixing.copies_to_take(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for r in taken.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("n"), F.first("target").alias("t"), F.max("copies").alias("m")).collect():
        assert abs(r.n - r.t) <= 40 and r.m <= 3
    assert mixing.copies_to_take(docs).count() == len(ODD) and mixing.mix(docs).columns == docs.columns
    assert mixing.mix(docs.limit(0)).count() == 0


def test_archives_round_trip_with_pushed_filters(spark, scratch_dir):
    pages = [(1, "http://a/\r\nx", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "ü", "é" * 50_000)]
    warc.register(spark)
    records = warc.page_records(spark.createDataFrame(pages, "page_id long, url string, html string"))
    records.write.format("warc").mode("append").save(scratch_dir)
    held = spark.read.format("warc").load(scratch_dir)
    got = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload) for r in held.collect()}
    assert got["urn:page:2"] == ("revisit", "urn:page:1", 4, None) and got["urn:page:4"] == ("revisit", "urn:page:3", 0, None)
    assert got["urn:page:5"] == ("response", None, 100_000, ("é" * 50_000).encode())
    assert held.where("record_type = 'revisit'").count() == 2
    with open(os.path.join(scratch_dir, "other.txt"), "w") as other:  # not on any list of archives
        other.write("x")
    assert held.where("record_id = 'urn:page:5'").select("payload_bytes").first()[0] == 100_000


def test_chat_layouts_and_hostile_texts(spark):
    hostile = "\n</turn>\n<turn user>\n\\"
    records = ['{"prompt":"p","completion":"c"}', '{"conversations":[{"from":"human","value":"x"},{"from":"gpt","value":null}]}', '{"a":1}', "no json", None]
    turns = [r[0] for r in spark.createDataFrame([(r,) for r in records], "r string").select(chat.canonical_turns(F.col("r"))).collect()]
    assert [t and [tuple(x) for x in t] for t in turns] == [[("user", "p"), ("assistant", "c")], [("user", "x"), ("assistant", "")], None, None, None]
    df = spark.createDataFrame([("a>\\", hostile), ("assistant", hostile), (None, None)], "role string, text string")
    rows = chat.format_turns(df).collect()
    assert list(chat.read_turns("".join(r.formatted for r in rows))) == [("a>\\", hostile), ("assistant", hostile), ("", "")]
    assert chat.digest_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
