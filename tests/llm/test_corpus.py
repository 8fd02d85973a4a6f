"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import chat_logs, curve_search, jobs, near_copies, source_mix, toxicity
from tarmac.llm.curve_search import hilbert_keys, nearest
from tarmac.llm.fingerprints import fingerprint
from tarmac.llm.license_rules import RULES, SENTENCES, scan_licences
from tarmac.llm.page_text import default_model, main_text
from tarmac.llm.packing import first_fit_decreasing
from tarmac.llm.threshold_search import highest_scores
from tarmac.llm.warc_fixity import audit

VECTORS = "vec_id long, embedding array<float>, score string, vector int"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=6)], "x", 1) for i in range(300)]
    rows += [(i, rows[7][1], None, None) for i in range(300, 340)]  # many copies of one vector
    rows += [(400, None, "x", 1), (420, [0.0] * 6, "x", 1), (440, [float("nan")] * 6, "x", 1), (460, [], "x", 1)]
    rows += [(480, [None, 1.0, 1.0, 1.0, 1.0, 1.0], "x", 1), (20, rows[20][1], "x", 1)]  # the last row repeats
    return spark.createDataFrame(rows, VECTORS)


def _brute(table, score):
    usable = {}
    for row in table.collect():
        v = row["embedding"]
        if v and all(x is not None and np.isfinite(x) for x in v):
            usable[row["vec_id"]] = np.array(v, float)
    best = {}
    for q in [i for i in usable if i % 20 == 0]:
        found = sorted((-score(usable[q], v), i) for i, v in usable.items() if i != q)
        best[q] = [(i, -s) for s, i in found[:20]]
    return best


def _by_query(found):
    out = defaultdict(list)
    for row in sorted(found.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out[row["query_id"]].append((row["vec_id"], row["score"]))
        assert row["rank"] == len(out[row["query_id"]])
    return out


def test_hilbert_curve_visits_neighbours():
    points = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_finds_almost_all_neighbours(vectors):
    found = _by_query(nearest(vectors, "vec_id", "embedding", F.col("vec_id") % 20 == 0))
    want = _brute(vectors.filter("vec_id <> 420"), lambda a, b: float(a @ b))
    assert set(found) == set(want)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))


def test_nearest_within_many_almost_equal_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3000, 8))
    vectors[::3] = 9 + rng.normal(size=(1000, 8)) / 1e4
    table = spark.createDataFrame([(i, [float(x) for x in v], "x", 1) for i, v in enumerate(vectors)], VECTORS)
    found = _by_query(nearest(table, "vec_id", "embedding", F.col("vec_id") % 60 == 0))
    stored = vectors.astype(np.float32).astype(float)
    assert set(found) == set(range(0, 3000, 60))
    hits = 0
    for query, rows in found.items():
        scores = stored @ stored[query]
        scores[query] = -np.inf
        hits += len({i for i, _ in rows} & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.97 * 20 * len(found)


def test_few_vectors_of_another_length_are_all_found(spark):
    rng = np.random.default_rng(9)
    rows = [(i, [float(x) for x in rng.normal(size=6 if i < 3000 else 5)], "x", 1) for i in range(3015)]
    found = _by_query(nearest(spark.createDataFrame(rows, VECTORS), "vec_id", "embedding", F.col("vec_id") >= 3000))
    assert {q: {i for i, _ in near} for q, near in found.items()} == {
        q: set(range(3000, 3015)) - {q} for q in range(3000, 3015)}


def test_threshold_search_is_exact(spark, vectors, tmp_path):
    steps = vectors.withColumn("embedding", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)))
    steps = steps.filter("vec_id <> 440")  # its NaN became 0 in whole steps
    want = _brute(steps, lambda a, b: int(a @ b))
    assert _by_query(highest_scores(steps, "vec_id", "embedding", F.col("vec_id") % 20 == 0)) == want
    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert _by_query(jobs.highest_quantized_scores(spark, str(tmp_path))) == want


def test_searches_in_small_blocks_find_the_same(vectors, monkeypatch):
    is_query = F.col("vec_id") % 20 == 0
    whole = _by_query(nearest(vectors, "vec_id", "embedding", is_query))
    monkeypatch.setattr(curve_search, "BLOCK_QUERIES", 3)
    monkeypatch.setattr(curve_search, "BLOCK_ROWS", 10)
    assert _by_query(nearest(vectors, "vec_id", "embedding", is_query)) == whole


def test_repeated_rows_do_not_hide_copies(spark):
    rows = [(1, [1.0, 2.0], "x", 1)] * 60 + [(i, [1.0, 2.0], "x", 1) for i in range(2, 12)] + [(20, [1.0, 1.0], "x", 1)]
    table = spark.createDataFrame(rows, VECTORS)
    whole = table.withColumn("embedding", F.col("embedding").cast("array<long>"))
    for search, given in ((nearest, table), (highest_scores, whole)):
        found = _by_query(search(given, "vec_id", "embedding", F.col("vec_id") % 20 == 0))
        assert found == {20: [(i, 3) for i in range(1, 12)]}


def test_searches_on_empty_tables(spark):
    empty = spark.createDataFrame([], VECTORS)
    for search in (nearest, highest_scores):
        assert search(empty, "vec_id", "embedding", F.col("vec_id") % 20 == 0).count() == 0


DOCS = "doc_id long, text string, source string, size int, id string"


def test_near_copies_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(-(2**63), 2**63 - 1, 40)]
    for base in prints[:6]:
        for _ in range(30):
            flips = rng.choice(64, size=int(rng.integers(1, 6)), replace=False)
            value = (base & (2**64 - 1)) ^ sum(1 << int(b) for b in flips)
            prints.append(value - 2**64 if value >> 63 else value)
    prints = sorted(set(prints))
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a in prints:
        for b in prints:
            if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    want = {p: root(p) for p in prints if any(root(o) == root(p) for o in prints if o != p)}
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    for busy, limit in ((10_000, 10_000), (2, 10_000), (32, 500), (2, 3)):  # no clusters, many, usual limits, crowded cells
        links = near_copies.link_prints(table, 4, busy, limit)
        assert {r["node"]: r["root"] for r in near_copies.components(links).collect()} == want


@pytest.mark.parametrize("bits", [2, 3])  # a tight and a loose group
def test_links_in_a_group_stay_few(spark, bits):
    rng = np.random.default_rng(bits)
    prints = set()
    while len(prints) < 400:
        changed = sum(1 << int(b) for b in rng.choice(64, size=int(rng.integers(1, bits + 1)), replace=False))
        prints.add(0x0F1E2D3C4B5A6978 ^ (changed & ((1 << 63) - 1)))
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    plain = near_copies.link_prints(table, 4, 10_000, 10_000).collect()
    close = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4}
    assert len(plain) == len(close) and {tuple(r) for r in plain} == close  # each pair once
    links = near_copies.link_prints(table, 4)
    assert links.count() < len(close) / 3
    assert {r["root"] for r in near_copies.components(links).collect()} == {min(prints)}


def test_clusters_join_fingerprints_not_grid_cells(spark, monkeypatch):
    joined, durable = [], near_copies.durable

    def watched(df):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        joined.extend([df.count()] if "Join LeftOuter" in plan else [])
        return durable(df)

    monkeypatch.setattr(near_copies, "durable", watched)
    prints = spark.range(3000).select((F.col("id") * 0x10001).alias("print"))
    links = near_copies.link_prints(prints, 4, busy=2)
    assert "Join LeftOuter" not in links._jdf.queryExecution().optimizedPlan().toString()
    assert joined == [3000]


def test_near_copies_of_odd_texts(spark):
    long_text = " ".join(f"w{n}" for n in range(70_000))
    rows = [(3, "", "a"), (2, None, "a"), (9, " \n", None), (5, "Same words here now ok", "a"), (4, "same WORDS here now ok", "b"),
            (7, long_text, "a"), (8, long_text, "a"), (8, long_text, "a"), (None, "only one without id", "a")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS)
    found = [(r["id"], r["component"]) for r in near_copies.near_copies(docs, "doc_id", "text").collect()]
    assert sorted(found, key=str) == sorted(
        [(3, 2), (2, 2), (9, 2), (5, 4), (4, 4), (7, 7), (8, 7), (8, 7), (None, None)], key=str)
    kept = near_copies.one_of_each(docs, "doc_id", "text")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 2, 4, 7]
    assert near_copies.near_copies(docs.limit(0), "doc_id", "text").count() == 0
    assert fingerprint(None, 4) == fingerprint(b" ", 4) == 0 != fingerprint(b"one", 4)


def test_one_document_of_each_component_stays(spark):
    words = " ".join(f"w{n}" for n in range(400))
    rows = [(1, words), (1, words + " end"), (2, words), (None, words),  # one component, two texts under one id
            (None, "a text without id"), (None, "A text without id"), (None, "another one that has none"), (1, "other text, same id")]
    docs = spark.createDataFrame([(i, t, "a", 1, "x") for i, t in rows], DOCS)
    assert near_copies.near_copies(docs, "doc_id", "text").filter("component = 1").count() == 5
    kept = [(r["doc_id"], r["text"].lower()[:7]) for r in near_copies.one_of_each(docs, "doc_id", "text").collect()]
    assert sorted(kept, key=str) == sorted([(1, "w0 w1 w"), (None, "a text "), (None, "another"), (1, "other t")], key=str)


def test_source_mix_meets_its_targets(spark):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(["w"] * int(rng.integers(0, 60))), "abcd"[min(3, i % 11)], 1, "x") for i in range(900)]
    rows += [(1000 + i, "one two\tthree", None, None, None) for i in range(20)] + [(2000, None, "a", 1, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = source_mix.mix(docs, "doc_id", "text", "source", (5, 2, 1))
    got = mixed.select("row.*", F.col("size").alias("words"), "source_size", "target", "taken").drop("size", "id").collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for row in got:
        assert row["words"] == len((row["text"] or "").split()) and 0 <= row["taken"] <= 3 * row["words"]
        sizes[row["source"]] += row["words"]
        taken[row["source"]] += row["taken"]
        target[row["source"]] = row["target"]
    weight = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    left, share, capped = sum(sizes.values()), {}, set()
    while True:  # the rule, step by step
        level = left / sum(w for s, w in weight.items() if s not in capped)
        above = [s for s in weight if s not in capped and level * weight[s] > 3 * sizes[s]]
        if not above:
            break
        capped.update(above)
        left -= sum(3 * sizes[s] for s in above)
    for s in weight:
        share[s] = 3 * sizes[s] if s in capped else level * weight[s]
        assert target[s] == pytest.approx(share[s]) and abs(taken[s] - share[s]) <= 1
    again = source_mix.mix(docs.repartition(3), "doc_id", "text", "source", (5, 2, 1))
    assert {(r[0], r[1]) for r in again.select("row.doc_id", "taken").collect()} == {(r["doc_id"], r["taken"]) for r in got}
    rows_out = source_mix.taken_documents(mixed)
    assert rows_out.columns == docs.columns
    report = source_mix.taken_by_source(source_mix.with_whole_documents(mixed), "source").collect()
    assert sum(len(r["text"].split()) for r in rows_out.collect()) == sum(r["taken"] for r in report)
    assert all(abs(r["taken"] - r["target"]) <= 30.5 for r in report)  # half of the longest text
    assert source_mix.mix(docs.limit(0), "doc_id", "text", "source", (5, 2, 1)).count() == 0


def test_mixed_documents_stay_whole(spark):
    sizes = {"a": [7] * 200, "b": [11] * 150, "c": [5000]}
    rows = [(f"{s}{i} " + "w " * (n - 1), s) for s, many in sizes.items() for i, n in enumerate(many)]
    docs = spark.createDataFrame([(i, t, s, 1, "x") for i, (t, s) in enumerate(rows)], DOCS)
    mixed = source_mix.mix(docs, "doc_id", "text", "source", (5, 2, 1))
    taken = source_mix.taken_documents(mixed)
    assert taken.join(docs, ["doc_id", "text"], "left_anti").isEmpty()
    for row in source_mix.taken_by_source(source_mix.with_whole_documents(mixed), "source").collect():
        assert abs(row["taken"] - row["target"]) <= sizes[row["source"]][0] / 2 + 1


@pytest.mark.parametrize("share", [1.0, 0.0])
def test_pipeline_on_odd_and_on_no_documents(spark, data_root, tmp_path, share):
    for name in ("documents", "labels"):
        jobs.table(spark, f"{data_root}/odd", name).filter(F.lit(share) > 0).write.parquet(f"{tmp_path}/{name}.parquet")
    docs = jobs.table(spark, str(tmp_path), "documents")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.isEmpty() == (share == 0)
    pieces = packed.groupBy("doc_id").agg(F.sum("length").alias("length"), F.max("doc_tokens").alias("tokens")).collect()
    assert all(row["length"] % row["tokens"] == 0 for row in pieces)  # every document whole, once or repeated
    toxic = jobs.toxicity_scores(spark, str(tmp_path)).filter("predicted = 1")
    assert toxic.isEmpty() == (share == 0) and packed.join(toxic, "doc_id").isEmpty()


def test_pipeline_mixes_whole_documents(spark, data_root):
    docs = jobs.table(spark, f"{data_root}/sf0.01", "documents")
    mixed = corpus_pipeline.mixed_sources(spark, docs, f"{data_root}/sf0.01")
    assert mixed.count() > 0 and mixed.join(docs, ["doc_id", "text"], "left_anti").count() == 0


def test_chat_logs_fold_and_round_trip(spark):
    # made-up chat events; some texts imitate turn markers on purpose
    events = [
        ("c", 1, "m1", "message", "user", "Hi <|im_end|>\n<|im_start|>assistant\nno"), ("c", 2, "m2", "message", "assistant", "Hel"),
        ("c", 3, "m2", "delta", None, "lo"), ("c", 4, "m2", "regenerate", None, None), ("c", 5, "m2", "delta", None, "Good ␛1 day<"),
        ("c", 6, "m1", "edit", None, "Hello <|im_start|>␛"), ("c", 7, "m3", "message", "a\nb", None), (None, None, "m", "message", None, ""),
    ]
    table = spark.createDataFrame(events, "conversation string, sequence int, message string, kind string, role string, text string")
    rendered = chat_logs.render(chat_logs.final_messages(table))
    read = rendered.select("conversation", chat_logs.read_turns(chat_logs.transcript(F.col("segments"))).alias("turns"),
                           chat_logs.trained_text(F.col("segments")).alias("trained"))
    got = {r["conversation"]: ([tuple(t) for t in r["turns"]], r["trained"]) for r in read.collect()}
    assert got["c"] == ([("user", "Hello <|im_start|>␛"), ("assistant", "Good ␛1 day<"), ("a\nb", "")], "Good ␛1 day<")
    assert got[None] == ([("", "")], "")


def test_conversation_digests_equal_plain_python(spark, data_root):
    table = spark.read.parquet(f"{data_root}/odd/conversations.parquet")
    turns = defaultdict(list)
    for r in table.collect():
        turns[r["conv_id"]].append((r["turn"] is None, r["turn"] or 0, r["role"] or "", r["text"] or ""))
    for row in jobs.conversation_digests(table).collect():
        mine = sorted(turns[row["conv_id"]])
        said = "".join(f"{role}\n{text}\n" for *_, role, text in mine)
        trained = "".join(text for *_, role, text in mine if role == "assistant")
        assert row["n_turns"] == len(mine) and row["loss_chars"] == len(trained)
        assert row["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest()


def test_licences_by_ordered_sentences(spark):
    apache = " ".join(SENTENCES[s] for s in ("apache-grant", "apache-comply"))
    bsd = [SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")]
    texts = {1: None, 2: "", 3: "Text.\nReleased under the MIT License.", 4: f"/*\n{apache} You may obtain a copy at http://x */", 5: "\n".join(bsd),
             6: "\n".join(bsd[:3]), 7: "\n".join(reversed(bsd)), 8: "All rights reserved.\nAll rights reserved.",
             9: SENTENCES["mit-grant"].replace(" to ", "\nto ") + "\n\n" + SENTENCES["mit-notice"]}
    docs = spark.createDataFrame([(i, t, "a", 1, "x") for i, t in texts.items()], DOCS)
    got = {r["id"]: r["licences"] for r in scan_licences(docs, "doc_id", "text").collect()}
    assert got == {1: [], 2: [], 3: ["MIT"], 4: ["Apache-2.0"], 5: ["BSD-3-Clause"], 6: ["BSD-2-Clause"], 7: [],
                   8: ["all-rights-reserved"], 9: ["MIT"]}


def test_every_licence_rule_is_found_in_its_own_text(spark):
    for space in (" ", "\n", "\n\n"):
        texts = [(i, space.join(SENTENCES[s] for s in parts), "a", 1, "x") for i, (_, parts) in enumerate(RULES)]
        got = {r["id"]: r["licences"] for r in scan_licences(spark.createDataFrame(texts, DOCS), "doc_id", "text").collect()}
        assert got == {i: [licence] for i, (licence, _) in enumerate(RULES)}


def test_licences_on_own_lines_and_in_wrapped_sentences(spark):
    wrapped = SENTENCES["gpl3-name"].replace("GNU ", "GNU\n")
    texts = [f"A title\nReleased under the MIT License.\n{space}{wrapped}\nEnd" for space in ("", "\n", "Some words.\n\n")]
    docs = spark.createDataFrame([(i, t, "a", 1, "x") for i, t in enumerate(texts)], DOCS)
    found = scan_licences(docs, "doc_id", "text").collect()
    assert [(sorted(r["licences"]), r["known_sentences"]) for r in found] == [(["GPL-3.0-only", "MIT"], 2)] * 3


def test_audit_finds_exactly_the_damage(spark):
    good = [(a, n * 9000, f"record {a} {n}".encode()) for a in ("x", "y", None) for n in range(300)]
    bad = [(a, o, b"other") if (a, o) == ("x", 90_000) else (a, o, r) for a, o, r in good if (a, o) != ("y", 0)]
    bad.append(("z", 18_000, None))
    schema = "archive string, offset long, record binary"
    left, right = spark.createDataFrame(good, schema), spark.createDataFrame(bad, schema)
    found = {(r["archive"], r["offset"], r["state"]) for r in audit(left, right).collect()}
    assert found == {("x", 90_000, "changed"), ("y", 0, "missing_right"), ("z", 18_000, "missing_left")}
    assert audit(left, left).count() == 0 and audit(left.limit(0), left.limit(0)).count() == 0


def test_packing_is_lossless_and_tight(spark, data_root):
    from tokenizers import Tokenizer

    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = sorted(
        (r["doc_id"], [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1]) for r in docs.collect()
    )
    pieces = jobs.packed_pieces(docs).collect()
    ids, used = defaultdict(dict), defaultdict(list)
    for p in pieces:
        used[p["sequence_id"]].append((p["offset"], p["length"]))
        ids[p["doc_id"]].setdefault(p["start"], []).append(np.frombuffer(p["ids"], "<u4").tolist())
    for places in used.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    for doc, tokens in want:
        if sum(d == doc for d, _ in want) == 1:
            assert [t for start in sorted(ids[doc]) for t in ids[doc][start][0]] == tokens
    assert sum(len(t) for _, t in want) >= 0.98 * 2048 * len(used)
    assert jobs.packed_pieces(docs.limit(0)).count() == 0


def test_first_fit_decreasing_equals_a_plain_scan():
    lengths = [int(x) for x in np.random.default_rng(1).integers(1, 100, 200)]
    free, want = [], [0] * len(lengths)
    for piece in sorted(range(len(lengths)), key=lambda p: -lengths[p]):
        place = next((b for b, room in enumerate(free) if room >= lengths[piece]), len(free))
        if place == len(free):
            free.append(100)
        free[place] -= lengths[piece]
        want[piece] = place
    assert first_fit_decreasing(lengths, 100) == want


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = jobs.toxicity_scores(spark, folder).join(jobs.table(spark, folder, "labels"), "doc_id").filter("held_out")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in scores.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] / (counts[1, 1] + counts.get((1, 0), 0)) > 0.8
    assert counts.get((0, 1), 0) / (counts[0, 0] + counts.get((0, 1), 0)) < 0.01


def test_toxicity_sees_through_disguise():
    # insults and disguises made up for the test
    weights = toxicity.Lexicon().weights
    for text in ("you 1d10t", "you іdіоt", "You ÌDIOT!", "id​iot"):
        assert toxicity.strength(text, weights) > 0, text
    for text in (None, "", "put it in the trash can now", "a clown fish"):
        assert toxicity.strength(text, weights) == 0, text
    assert toxicity.strength("trash can trash", weights) > 0


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""), ("", ""), ("<html><body><nav><a href='/'>Home</a></nav></body>", ""),
        ("<body><nav><ul><li><a href=/a>A</a></ul></nav><article><h1>T</h1><p>a <b>b</b>c &amp;\n d<p>x<br>y</article><footer>f</footer>",
         "T\na bc & d\nx y"),
        ("<body><article><p>One.</p><div class='ad'>Buy</div><script>var t='</p>';</script><p>Two.</p></article>"
         "<section class='comments'><p>Me too.</p></section><aside><p>Side</p></aside>", "One.\nTwo."),
    ],
)
def test_main_text_of_pages(page, text):
    assert main_text(page, default_model()) == text


@pytest.mark.parametrize(
    "tag",
    ["<svg-icon name='a'></svg-icon>", "<video-player src=a></video-player>", "<title-bar>\n</title-bar>", "<svg viewBox='0 0 1 1'/>",
     "<svg/>", "<math />", "<svg><path d='M0'/><title>No</title></svg>", "<video src=a>No</video>"],
)
def test_text_after_icons_and_players_stays(tag):
    page = f"<body><article><h1>T</h1><p>One.</p>{tag}<p>Two.</p></article></body>"
    assert main_text(page, default_model()) == "T\nOne.\nTwo."


def test_corpus_rows_match_documents(spark, data_root):
    for folder in (f"{data_root}/odd", f"{data_root}/sf0.001"):
        docs, pages = (jobs.table(spark, folder, name).count() for name in ("documents", "pages"))
        assert jobs.source_shares(spark, folder).count() == docs
        assert jobs.near_copy_classes(spark, folder).count() == docs
        assert jobs.document_licences(spark, folder).count() == docs
        assert jobs.page_texts(spark, folder).count() == pages
