"""Corpus operators against brute force, exact round trips and awkward rows.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tabml.llm import exact_dedup, fingerprints, lines, mixing, packing, quality, repeats, sharding, simhash, token_files
from tabml.llm.common import shingle_hashes
from tabml.llm.tokens import default_tokenizer, encoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, copy_key string"
LONG = " ".join(f"w{i * i % 977}x{i}" for i in range(400))
TEXTS = [LONG, "a b\tc", " abc ", "abc", None, "", "é " * 90, LONG[:900] + " changed " + LONG[900:], "the\nthe\nend",
         LONG, "To " * 300, "one two three four five six seven", "  x  \n\n y ", "\u3000wide \U0001f600 ok"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", ["a", "b", None][i % 3], 0, 7, "own") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(docs):
    """The same with a null id and a row given twice."""
    one = docs.where("doc_id = 1")
    return docs.unionByName(one).unionByName(one.selectExpr("cast(null as long) as doc_id", *docs.columns[1:]))


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


OPERATORS = [exact_dedup.text_owners, lambda d: sharding.assign_shards(d, sharding.even_tree(8)), mixing.mix_plan,
             fingerprints.neighbour_likeness, repeats.remove_repeats, simhash.near_duplicates, lines.deduplicate_lines]


@pytest.mark.parametrize("operator", OPERATORS)
def test_every_row_comes_back_once_and_empty_tables_stay_empty(operator, odd):
    assert operator(odd).count() == len(TEXTS) + 2
    assert operator(odd.limit(0)).count() == 0


@pytest.mark.parametrize("keep", [exact_dedup.drop_copies, simhash.drop_near_duplicates, mixing.mixed_documents])
def test_filters_keep_the_columns(keep, odd):
    assert keep(odd).columns == odd.columns
    assert keep(odd.limit(0)).count() == 0


def test_longest_of_equal_texts_stays(docs):
    got, plain = by_id(exact_dedup.text_owners(docs)), [re.sub(r"[ \t-\r]", "", t or "") for t in TEXTS]
    for i, text in enumerate(plain):
        same = [j for j, other in enumerate(plain) if other == text]
        assert got[i]["keep_id"] == min(same, key=lambda j: (-len(TEXTS[j] or ""), j))
        assert got[i]["group_size"] == len(same)
    assert exact_dedup.drop_copies(docs).count() == len(set(plain))


def test_trie_merges_equal_keys_only():
    trie, keys = exact_dedup.PatriciaTrie(), [b"", b"ab", b"abc", b"abd", b"b", b"abc", b"a"]
    for i, key in enumerate(keys):
        trie.insert(key, (-1, False, i, 1, "sha"))
    assert {k: (o[2], o[3]) for k, o in trie.drain()} == {k: (keys.index(k), keys.count(k)) for k in keys}


def test_a_new_shard_takes_rows_only_into_itself(spark):
    tree = sharding.even_tree(8)
    ids = spark.range(20_000)
    moved = ids.select(sharding.shard_of(tree, ids.id).alias("old"),
                       sharding.shard_of(sharding.with_new_region(tree), ids.id).alias("new"))
    counts = {r["new"]: r["count"] for r in moved.groupBy("new").count().collect()}
    assert moved.where("old <> new and new <> 8").count() == 0
    assert all(abs(n - 20_000 / 9) < 300 for n in counts.values()) and len(counts) == 9


def test_sources_come_near_their_targets(spark):
    rows = [(i, "w " * (1 + i % 9), "en", "abc"[min(2, i % 7)], 0, 0, "") for i in range(900)]
    plan = mixing.mix_plan(spark.createDataFrame(rows, SCHEMA)).toPandas()
    plan["source"], plan["taken"] = plan["doc_id"].map(lambda i: rows[i][3]), plan["finishes"].map(len) * plan["size"]
    for _, of in plan.groupby("source"):
        assert abs(of["taken"].sum() - of["target"].iloc[0]) <= 9
        assert of["target"].iloc[0] <= 3 * of["size"].sum() + 1e-6
    assert plan["finishes"].map(len).max() <= 3


def test_likeness_is_near_the_shared_shingles():
    a, b = LONG, LONG[:1500] + " other" * 3 + LONG[1500:]
    x, y = set(shingle_hashes(a, 5).tolist()), set(shingle_hashes(b, 5).tolist())
    assert abs(fingerprints.likeness(fingerprints.minhash(a), fingerprints.minhash(b)) - len(x & y) / len(x | y)) < 0.12


def without_repeats(texts):
    """(bytes removed, hash of what stays) of each text, by brute force."""
    seen = set()
    for text in texts:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for s in range(len(raw) - 99):
            if raw[s:s + 100] in seen:
                gone[s:s + 100] = True
            seen.add(raw[s:s + 100])
        yield int(gone.sum()), hashlib.sha256(np.frombuffer(raw, np.uint8)[~gone].tobytes()).hexdigest()


def test_repeated_bytes_equal_brute_force(docs):
    got = by_id(repeats.remove_repeats(docs))
    assert [(got[i]["n_removed"], got[i]["kept_sha256"]) for i in range(len(TEXTS))] == list(without_repeats(TEXTS))


def test_repeats_go_from_rows_with_null_and_repeated_ids(spark):
    other = LONG[1000:1400]
    rows = [(None, "x" + LONG[:700]), (3, LONG), (3, LONG), (5, "y" + other), (None, other + "z"), (None, "short"), (None, "short")]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    in_order = [LONG, LONG, "y" + other, "x" + LONG[:700], other + "z", "short", "short"]
    ids = [3, 3, 5, None, None, None, None]
    want = [(i, *of) for i, of in zip(ids, without_repeats(in_order))]
    assert sorted(((r["doc_id"], r["n_removed"], r["kept_sha256"]) for r in got), key=str) == sorted(want, key=str)


def test_edges_of_one_passage_are_dealt_out_and_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    passage = "".join(rng.choice(list("abcdefgh "), 170))
    texts = ["".join(rng.choice(list("klmnop"), rng.integers(0, 40))) + passage[rng.integers(0, 30):170 - rng.integers(0, 30)]
             + "".join(rng.choice(list("qrstuv"), rng.integers(0, 40))) for _ in range(150)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(repeats.remove_repeats(rows))
    assert [(got[i]["n_removed"], got[i]["kept_sha256"]) for i in range(len(texts))] == list(without_repeats(texts))
    pieces = pd.DataFrame({"row": range(150), "at": 0, "start": 0, "strings": 77, "lead": 76,
                           "piece": [t.encode() + b"-" * 176 for t in texts]})
    assert next(repeats._blocks(iter([pieces]), 100, 8))["opening"].nunique() > 150


def given_fingerprints(batches, words):
    """Reads the fingerprint from the text instead of computing it."""
    for batch in batches:
        yield batch[["doc_id", "body_hash"]].assign(fp=batch["text"].astype("int64"))


def test_anchors_bring_all_links_together():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 31, 200)
    flipped = values ^ (1 << rng.integers(0, 31, 200))
    for a, b in zip(simhash.anchors(values), simhash.anchors(flipped)):
        assert set(a) & set(b)


def test_components_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    fps = rng.integers(-1 << 63, 1 << 63, 80).tolist()
    for i, fp in enumerate(fps[:]):  # one to four flipped bits, in every other pair with bit 63
        bits = rng.choice(63, 1 + i % 4, replace=False).tolist()
        flips = sum(1 << b for b in ([63, *bits[1:]] if i % 8 < 4 else bits))
        fps.append(int(np.uint64(fp % (1 << 64) ^ flips).view(np.int64)))
    monkeypatch.setattr(simhash, "_fingerprints", given_fingerprints)
    rows = spark.createDataFrame([(i, str(fp)) for i, fp in enumerate(fps)], "doc_id long, text string")
    got, least = by_id(simhash.near_duplicates(rows)), list(range(len(fps)))
    for _ in range(8):
        least = [min(least[j] for j, b in enumerate(fps) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3) for a in fps]
    assert [got[i]["component_id"] for i in range(len(fps))] == least


def test_lines_within_two_edits_of_an_earlier_one_go(spark):
    base = "a line that is long enough to be compared by edits"
    text = "\n".join([base, base.replace("long", "lng"), "x" + base[:-1], base[5:], "", "short", "shirt", "short", ""])
    got = lines.deduplicate_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert got["kept_text"].split("\n") == [base, base[5:], "", "short", "shirt", ""]
    assert (got["n_lines"], got["n_removed"]) == (9, 3)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_lines_equal_brute_force(spark):
    rng, made = np.random.default_rng(3), []
    for length in (40, 41, 47, 60):
        base = "".join(rng.choice(list("abcdé z"), length)).replace(" ", "_")
        for n in (0, 1, 1, 2, 2, 2, 2, 3, 3):
            line = list(base)
            for at in rng.integers(0, length - 4, n):
                line[at:at + rng.integers(0, 2)] = rng.choice(list("xyé"), rng.integers(0, 2))
            made.append("".join(line))
    made = [line for line in dict.fromkeys(made) if len(line) >= 40]
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    got = {r["doc_id"] for r in lines.deduplicate_lines(rows).where("n_removed = 1").collect()}
    assert got == {i for i, a in enumerate(made) if any(edits(a, b) <= 2 for b in made[:i])}


def test_short_near_lines_equal_brute_force(spark):
    rng, made = np.random.default_rng(4), []
    for length in (*range(8, 24), 29, 30, 39):
        base = list(rng.choice(list("abcdé_z"), length))
        for n in (0, 1, 1, 2, 2, 3):
            line = base[:]
            for at in rng.integers(0, length - 4, n):
                line[at:at + rng.integers(0, 2)] = rng.choice(list("xyé"), rng.integers(0, 2))
            made.append("".join(line))
    made = list(dict.fromkeys(made))
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    got = {r["doc_id"] for r in lines.deduplicate_lines(rows).where("n_removed = 1").collect()}
    assert got == {i for i, a in enumerate(made) if any(edits(a, b) <= min(2, max(len(a), len(b)) // 10) for b in made[:i])}


def test_packed_ranks_round_trip():
    for ranks in ([], [0], [255, 256, 65535, 65536, (1 << 24) - 1, 1 << 24, (1 << 32) - 1]):
        ranks = np.array(ranks, "<u4")
        assert (token_files.unpack_ranks(*token_files.pack_ranks(ranks), len(ranks)) == ranks).all()


def test_token_files_and_sequences_hold_the_tokenizer_ids(spark, docs, tmp_path):
    whole = Tokenizer.from_file(default_tokenizer())
    ids = [whole.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    assert [a.tolist() for a in encoder(default_tokenizer()).encode([t or "" for t in TEXTS])] == ids
    token_files.write_token_files(docs, str(tmp_path / "files"), default_tokenizer())
    got, start = by_id(token_files.token_index(spark, str(tmp_path / "files"))), 0
    for i, own in enumerate(ids):
        want = np.array([*own, token_files.END_ID], "<u4")
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)
    packed = packing.pack(docs, default_tokenizer(), sequence=256).toPandas().sort_values(["sequence_id", "offset"])
    assert packed.groupby("doc_id")["length"].sum().tolist() == [len(own) + 1 for own in ids]
    assert (packed.groupby("sequence_id")["length"].cumsum() - packed["length"] == packed["offset"]).all()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 256


def test_cutting_plan_covers_the_demand_with_little_waste():
    demand = {w: 50 + 7 * w % 90 for w in range(1, 33)}
    plan = packing.cutting_plan(demand, 32)
    for width, n in demand.items():
        assert sum(p.get(width, 0) * t for p, t in plan) == n
    assert all(sum(w * n for w, n in p.items()) <= 32 for p, _ in plan)
    assert sum(t for _, t in plan) <= 1.03 * sum(w * n for w, n in demand.items()) / 32 + 1
    assert packing.cutting_plan({}, 32) == []


def test_quality_learns_from_the_ends_of_long_texts(spark):
    rng, start = np.random.default_rng(6), "same start " * 400
    good, bad = ([f"{a}{i * i}" for i in range(90)] for a in ("clear", "spam"))
    rows = [(i, start + " ".join(rng.choice(good if i % 2 else bad, 300)), i % 2) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    scored = docs.select("quality", quality.quality_score(model, docs.text).alias("score")).collect()
    assert all((r["score"] >= 0.5) == r["quality"] for r in scored)


def test_quality_on_held_out_documents_and_the_pipeline(spark, small):
    scores = quality.quality_report(spark, small)
    labels = spark.read.parquet(f"{small}/labels.parquet").dropDuplicates(["doc_id"])
    judged = scores.join(labels, "doc_id").where("held_out")
    assert judged.where("predicted = quality").count() > 0.95 * judged.count()
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "quality classifier"
    assert corpus_pipeline.run(spark, small).count() > 500
