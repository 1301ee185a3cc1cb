"""Corpus operators against brute-force versions, libraries and odd rows."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from clicklake.llm.byte_pairs import encode_and_decode
from clicklake.llm.components import connected_components
from clicklake.llm.decontamination import find_contamination, tiles
from clicklake.llm.id_maps import split_by_id
from clicklake.llm.language import fit_language_field, identify_language
from clicklake.llm.neighbours import likely_moves, nearest_neighbours
from clicklake.llm.repeated_passages import remove_repeated_passages
from clicklake.llm.repeated_strings import remove_repeated_strings
from clicklake.llm import repeated_strings, similarity_join
from clicklake.llm.similarity_join import near_duplicates
from clicklake.llm.token_counts import count_tokens
from clicklake.llm.tool_calls import link_tool_calls
from clicklake.llm.toxicity import drop_toxic, fit_grammar, score_toxicity

# All texts here are made up for the tests.
BASE = [f"w{(i * i) % 97}x{i % 13}" for i in range(120)]
PASSAGE = " ".join(f"shared{i}" for i in range(30))
TEXTS = {
    1: " ".join(BASE), 2: " ".join(BASE), 3: " ".join([*BASE[:60], "CHANGED", *BASE[61:]]), 4: " ".join(BASE[::-1]),
    5: None, 6: "", 7: " \n\t ", 8: "one", 9: "One", 10: "aaaaaaaaa " * 40, 11: "  double  spaces \r\n\r\n and é ▁ 你好 🙂 <|endoftext|> x",
    12: f"before it {PASSAGE} after", 13: f"{PASSAGE}", 14: f"other start {PASSAGE}\nother end", 15: "x" * 30_000, 16: "w0x0 w1x1",
}
SCHEMA = "doc_id long, text string, component_id string, n_words string"


@pytest.fixture(scope="module")
def docs(spark):
    """Small documents with columns whose names clash with results."""
    return spark.createDataFrame([(i, t, "extra", "extra") for i, t in TEXTS.items()], SCHEMA).repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for i, t in TEXTS.items():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                    root[a] = root[b] = min(root[a], root[b])
    got = {i: (r.n_shingles, r.component_id) for i, r in by_id(near_duplicates(docs, 4, 85)).items()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert root[3] == 1 and root[9] == 8 and root[7] == 7


def test_rows_without_an_id_found_no_group(spark):
    text = " ".join(BASE)
    rows = [(None, "nobody else has these few words"), (None, text), (3, text), (7, text + " more"), (3, text)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == {(None, None): 1, (None, 3): 1, (3, 3): 2, (7, 3): 1}


def test_an_id_with_two_texts_keeps_the_links_of_both(spark):
    one, other = (" ".join(f"{name}{i}" for i in range(80)) for name in ("one", "other"))
    rows = [(5, one), (5, other), (7, one + " more"), (8, other + " more"), (9, "something else")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), 4, 85).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(5, 5), (5, 5), (7, 5), (8, 5), (9, 9)]


def test_a_common_passage_brings_no_other_texts_together(spark, monkeypatch):
    common = " ".join(f"common{i}" for i in range(60))
    texts = [(i, " ".join([common, *(f"own{i // 2 if i < 20 else i}x{k}" for k in range(100)), f"end{i}"])) for i in range(3000)]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(8)
    met = similarity_join.meetings(similarity_join.describe_sets(table, 5, 80), 80)
    assert met.groupBy("head").count().agg(F.max("count")).first()[0] < 50
    # In blocks, large meetings find the same groups.
    some = table.where("doc_id < 60")
    monkeypatch.setattr(similarity_join, "MEETING", 4)
    assert {i: r.component_id for i, r in by_id(near_duplicates(some)).items()} == {i: i // 2 * 2 if i < 20 else i for i in range(60)}


def test_a_passage_is_common_whichever_texts_hold_it(spark):
    common = " ".join(f"common{i}" for i in range(60))
    texts = [(i, " ".join([common, *(f"own{i}x{k}" for k in range(100))])) for i in range(1500)]
    # Without one text in sixteen, by hash: a count over those alone would miss the passage.
    table = spark.createDataFrame(texts, "doc_id long, text string").where("pmod(xxhash64(text), 16) != 0").repartition(8)
    sets = similarity_join.describe_sets(table, 5, 80)
    passage = similarity_join.shingle_sets(pa.array([common]), 5)[0].view(np.int64).tolist()
    assert sets.select(F.explode("prefix").alias("token")).where(F.col("token").isin(passage)).count() == 0


def test_components_stay_whole_when_links_differ_each_time_they_are_read(spark):
    def stars(batches):
        for batch in batches:
            for group in batch["id"].to_pylist():
                centre = group * 10 + int.from_bytes(os.urandom(4), "big") % 10
                yield pa.record_batch({"a": pa.array([centre] * 10), "b": pa.array(range(group * 10, group * 10 + 10), pa.int64())})

    found = connected_components(spark.range(50).mapInArrow(stars, "a long, b long"))
    assert sorted((r.node, r.root) for r in found.collect()) == [(i, i // 10 * 10) for i in range(500)]


def test_rows_are_split_by_id(spark):
    rows = spark.range(-5000, 5000).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text"))
    rows = rows.union(rows.where("doc_id < 0")).union(spark.createDataFrame([(None, "no id")], "doc_id long, text string"))
    ids = spark.createDataFrame([(i,) for i in [*range(-5000, 5000, 10), 0, 70_000, None]], "doc_id long")
    found, rest = split_by_id(rows, ids)
    assert found.columns == rest.columns == rows.columns
    found, rest = ([r.doc_id for r in part.collect()] for part in (found, rest))
    assert Counter(found + rest) == Counter(r.doc_id for r in rows.collect())
    assert not {i for i in rest if i is not None and i % 10 == 0} and None in rest
    assert 1500 <= len(found) < 1520
    assert [part.count() for part in split_by_id(rows, ids.limit(0))] == [0, 15_001]


def test_only_documents_with_copies_move_when_copies_are_dropped(spark, monkeypatch):
    texts = [(i, " ".join(f"own{i}x{k}" for k in range(40))) for i in range(300)]
    copy, other = texts[7][1], "another text of an id that has two"
    rows = [*texts, (400, copy), (401, copy + " more"), (5, other), (5, other), (None, "a text without an id"), (None, "a text without an id")]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, source string")
    moved = []

    def split(docs, ids):
        parts = split_by_id(docs, ids)
        moved.append(parts[0].count())
        return parts

    for module in (corpus_pipeline, similarity_join):
        monkeypatch.setattr(module, "split_by_id", split)
    kept = corpus_pipeline.without_near_duplicates(spark, table, "")
    assert kept.columns == table.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([*texts, (5, other), *rows[-2:]])
    assert len(moved) == 2 and max(moved) <= 6


def test_vector_search_broadcasts_no_table(spark, tmp_path):
    # Equal vectors make files far smaller than their rows; the far ones meet all others.
    rows = [(i, [float(i % 5), 1.0] if i % 100 else [1000.0 * (i + 1), 1.0]) for i in range(2000)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "vectors"))
    table = spark.read.parquet(str(tmp_path / "vectors"))
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0"))
    assert found.count() == 200
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_repeated_passages_equal_brute_force(docs):
    first = {}
    for i, t in TEXTS.items():
        w = words(t)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    cut = by_id(remove_repeated_passages(docs, 13))
    for i, t in TEXTS.items():
        w = words(t)
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(13)}
        assert (cut[i].n_words, cut[i].n_removed) == (len(w), len(gone))
        assert words(cut[i].text) == [x for k, x in enumerate(w) if k not in gone]
        if not gone:
            assert cut[i].text == t
    assert cut[14].text == "other start other end" and cut[13].text == ""


@pytest.mark.parametrize("length", [60, 400])
def test_repeated_strings_equal_brute_force(docs, length):
    data = {i: (t or "").encode()[:30_000] for i, t in TEXTS.items()}
    seen = Counter(d[k:k + length] for d in data.values() for k in range(len(d) - length + 1))
    for i, r in by_id(remove_repeated_strings(docs, length)).items():
        gone = np.zeros(len(data[i]) + 1, int)
        for k in range(len(data[i]) - length + 1):
            if seen[data[i][k:k + length]] > 1:
                gone[k:k + length] = 1
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data[i]), gone.sum(), (np.diff(gone, prepend=0) == 1).sum())
        assert r.kept == bytes(b for b, g in zip(data[i], gone) if not g)


@pytest.mark.parametrize("shared", [200, 500])
def test_texts_with_a_common_passage_are_not_gathered(spark, monkeypatch, shared):
    monkeypatch.setattr(repeated_strings, "FREQUENT", 50)
    monkeypatch.setattr(repeated_strings, "BUCKET_BYTES", 50_000)
    random = np.random.default_rng(4)
    letters = lambda n: "".join(map(chr, random.integers(97, 123, n)))
    passage, twice = letters(shared), letters(450)
    texts = [letters(500) + passage + letters(500) + (twice if i in (3, 70) else "") for i in range(200)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sent = repeated_strings.comparisons(table.withColumn("bucket", F.col("doc_id") % 5), 400, 5)
    assert sent.where("name is not null").groupBy("name").count().agg(F.max("count")).first()[0] <= 50
    removed = {i: r.n_removed for i, r in by_id(remove_repeated_strings(table, 400)).items()}
    seen = Counter(t[k:k + 400] for t in texts for k in range(len(t) - 399))
    assert removed == {i: len({k + j for k in range(len(t) - 399) if seen[t[k:k + 400]] > 1 for j in range(400)}) for i, t in enumerate(texts)}
    assert removed[3] >= 450 and (removed[5] >= 500) == (shared == 500)


def test_token_ids_and_counts_equal_the_libraries(docs):
    folder = os.environ["TOKENIZER_DIR"]
    bpe, pieces = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    encoded, counted = by_id(encode_and_decode(docs, f"{folder}/byte_bpe_50k.json")), by_id(count_tokens(docs, f"{folder}/piece_bpe_32k.model"))
    for i, t in TEXTS.items():
        ids = bpe.encode(t or "", add_special_tokens=False).ids
        assert encoded[i].ids == ids
        assert encoded[i].decoded == bpe.decode(ids, skip_special_tokens=False)
        assert (counted[i].n_bytes, counted[i].n_tokens) == (len((t or "").encode()), len(pieces.encode(t or "")))


def test_tiles_find_reordered_passages():
    item = np.arange(1, 21, dtype=np.uint64)
    text = np.concatenate([item[10:], np.array([99], np.uint64), item[:10]])
    assert sorted(tiles(item, text, 5)) == [(0, 11, 10), (10, 0, 10)]


def test_contamination_is_found_in_any_order(spark):
    item = [f"q{i}" for i in range(20)]
    rows = [(1, " ".join(["pre", *item[10:], "gap", *item[:10]])), (2, " ".join(item[:8])), (3, None), (4, "tiny item here"), (5, " ".join(item).upper())]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "tiny item"), (9, None), (10, "")], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): (r.covered_words, r.n_tiles) for r in find_contamination(docs, benchmark).collect()}
    assert found == {(1, 7): (20, 2), (4, 8): (2, 1), (5, 7): (20, 1)}
    assert find_contamination(docs, benchmark.limit(0)).count() == 0


def test_toxicity_on_held_out_rows(spark):
    # Insults are made up; clean and toxic texts differ in them only.
    random = np.random.default_rng(3)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(900):
        text = random.choice(plain, 40).tolist()
        if i % 4 == 0:
            text[int(random.integers(40))] = str(random.choice(["zorgface", "blimpo", "you zorgface"]))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = fit_grammar(labelled, labelled.where("doc_id % 5 != 0"))
    result = score_toxicity(labelled, grammar).join(labelled, "doc_id").where("doc_id % 5 = 0")
    assert result.where("predicted != toxic").count() <= 2
    empty = spark.createDataFrame([(1, None), (2, ""), (3, "you blimpo")], "doc_id long, text string")
    assert [r.doc_id for r in drop_toxic(empty, grammar).orderBy("doc_id").collect()] == [1, 2]
    assert score_toxicity(empty, fit_grammar(labelled, labelled.limit(0))).where("score < 0.5").count() == 3


def test_languages_on_held_out_rows(spark):
    table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    field = fit_language_field(table.where("doc_id % 4 != 2"))
    held = identify_language(table, field).join(table.where("doc_id % 4 = 2").select("doc_id", "lang"), "doc_id")
    assert held.where("lang_pred = lang").count() >= 0.95 * held.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in identify_language(odd, field).collect()} == {("und", 0.0)}


def test_neighbours_reach_the_recall(spark):
    random = np.random.default_rng(5)
    points = random.normal(size=(4000, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0")).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        assert np.allclose(group.sort_values("rank").score, distance[group.sort_values("rank").vec_id])
        hits += len(set(np.argsort(distance)[:10]) & set(group.vec_id))
    assert found.vec_id.max() < 4000 and len(found) == 400 and hits >= 360


def test_vectors_of_unusual_length_find_their_neighbours(spark):
    random = np.random.default_rng(6)
    points = random.normal(size=(12_000, 16))
    points /= np.linalg.norm(points, axis=1)[:, None]
    points[:2000:100] *= 20
    points[777] = points[778]  # a tie
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0 or vec_id = 5")).toPandas()
    hits = {}
    for query, group in found.groupby("query_id"):
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        assert sorted(group["rank"]) == list(range(1, 11))
        hits[query] = len(set(np.argsort(distance, kind="stable")[:10]) & set(group.vec_id))
    assert len(hits) == 121 and sum(hits.values()) >= 1089
    assert [hits[q] for q in range(0, 2000, 100)] == [10] * 20


def test_the_likeliest_buckets_come_first():
    inside = np.random.default_rng(2).random((7, 5))
    ways = likely_moves(inside, 40)
    every = np.array(list(product((-1, 0, 1), repeat=5)))
    cost = lambda row, moves: np.where(moves == 1, (1 - row) ** 2, np.where(moves == -1, row**2, 0)).sum(axis=1)
    for row, found in zip(inside, ways, strict=True):
        assert len(np.unique(found, axis=0)) == 40 and np.allclose(cost(row, found), np.sort(cost(row, every))[:40])


def test_tool_calls_are_linked_ordered_and_checked(spark):
    call = lambda i, name, arguments: {"id": i, "name": name, "arguments": arguments}
    rows = [
        (1, 0, "user", 'say "hi"', None, None), (1, 1, "tool", "early", None, "a"),
        (1, 2, "assistant", None, [call("b", "add", '{"y": 2, "x": "$a"}'), call("a", "add", '{"x": "1", "y": "no"}')], None),
        (1, 3, "tool", "two", None, "b"), (1, 4, "tool", "again", None, "b"), (1, 5, "tool", "lost", None, "zz"),
        (1, 6, "assistant", "c", [call("c", "add", '{"x": "$d"}'), call("d", "fly", '{"x": "$c"}'), call("e", "add", "not json")], None),
    ]
    schema = "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
    linked = link_tool_calls(spark.createDataFrame(rows, schema), {"add": {"x": ("string", True), "y": ("integer", False)}}).orderBy("conv_id", "place").collect()
    assert [(r.kind, r.call_id, r.status) for r in linked] == [
        ("message", None, None), ("message", None, None), ("call", "a", "linked"), ("result", "a", "linked"), ("call", "b", "linked"), ("result", "b", "linked"),
        ("result", "b", "repeated"), ("result", "zz", "no call"), ("message", None, None), ("call", "c", "circular"), ("call", "d", "circular"), ("call", "e", "no result")]
    assert linked[0].json == '{"content":"say \\"hi\\"","role":"user"}'
    assert linked[4].json == '{"arguments":{"x":"$a","y":2},"id":"b","name":"add"}'
    assert [r.problems for r in linked if r.kind == "call"] == [["y is not of type integer"], [], [], ["unknown tool"], ["arguments are not valid JSON"]]


def test_empty_tables_give_no_rows(spark, docs):
    folder = os.environ["TOKENIZER_DIR"]
    none = docs.where("doc_id < 0")
    for frame in (near_duplicates(none), remove_repeated_passages(none), remove_repeated_strings(none), count_tokens(none, f"{folder}/piece_bpe_32k.model"),
                  encode_and_decode(none, f"{folder}/byte_bpe_50k.json")):
        assert frame.count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(vectors, vectors).count() == 0
    languages = none.withColumn("lang", F.lit("en"))
    assert identify_language(none, fit_language_field(languages)).count() == 0
