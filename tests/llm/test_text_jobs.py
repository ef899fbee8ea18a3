"""Each corpus job against a plain restatement on small rows, odd rows included.

All texts here are made up for the tests.
"""

import collections
import itertools
import os
import pathlib
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricewright.llm.chat import chain_turns, format_trees, read_turns, unescape
from pricewright.llm.components import connect
from pricewright.llm.embeddings import count_links, group_vectors
from pricewright.llm.host_rules import judge_documents
from pricewright.llm.licences import find_licences
from pricewright.llm.mixing import mix, mixed_documents
from pricewright.llm.near_duplicates import (COUNTERS, build_sets, count_differences, count_shingles, draw_parities,
                                             drop_unmarked, group_documents)
from pricewright.llm.packing import fullest, pack, plan_sequences
from pricewright.llm.quality_network import score_texts, train_network
from pricewright.llm.surrogates import replace_personal_data
from pricewright.llm.urls import judge_urls
from pricewright.session import checkpoint_root

WORDS = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("an", "er", "io", "ul", "ast")]
DOCS = "doc_id long, text string, source string, size int, rate int, key int, part_ int"


def make_text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def make_docs(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, source, 1, 2, 3, 4) for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_fullest_is_the_best_sum():
    draw = np.random.default_rng(0)
    for _ in range(60):
        room = int(draw.integers(1, 30))
        lengths = draw.integers(1, 20, draw.integers(0, 7)).tolist()
        counts = [lengths.count(n) for n in range(31)]
        used = fullest(counts, room)
        sums = {sum(c) for k in range(len(lengths) + 1) for c in itertools.combinations(lengths, k)}
        assert sum(n * k for n, k in used.items()) == max(s for s in sums if s <= room)
        assert all(k <= counts[n] for n, k in used.items())


def test_plan_uses_every_piece_once():
    lengths = {3: 70, 5: 11, 8: 40, 10: 2}
    used = collections.Counter()
    for times, members in plan_sequences(lengths, 10):
        assert sum(members) <= 10
        for n in members:
            used[n] += times
    assert used == lengths


def test_packed_ids_are_the_tokenizers(spark, vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary.replace(".tiktoken", ".json"))
    texts = [(1, None), (2, ""), (3, "a  \n b   <|endoftext|>\n\n it's"), (4, make_text(1, 900)), (4, "same id"), (5, "é ñ 漢字 \x00")]
    rows = pack(make_docs(spark, texts), vocabulary, size=64).collect()
    assert all(r.length == len(r.input_ids) <= 64 for r in rows)
    ids = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        if r.doc_id != 4:
            assert r.start == len(ids[r.doc_id])
            ids[r.doc_id] += r.input_ids
    for i, text in texts:
        if i != 4:
            assert ids[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    places = collections.defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 64
    assert pack(make_docs(spark, []), vocabulary).count() == 0


def test_packed_sequences_can_be_read(spark, vocabulary):
    docs = make_docs(spark, [(1, "one two three"), (2, None)])
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert sorted(r.doc_id for r in rows) == [1, 2]
    assert all(len(r.input_ids) == r.length and r.input_ids[-1] == 2 for r in rows)


def test_conversations_come_back(spark):
    texts = ["</s>[INST] ok [/INST]", "\\[INST] \\\\</s>", "", None, " a\\", "[ROLE x [/ROLE] y", "x\n\n [REPLY]"]
    roles = ["user", "assistant", "tool </s>", None, "system", "user", "assistant"]
    rows = [(c, t, roles[(c + t) % 7], texts[(c * t) % 7], 0) for c in range(7) for t in range(c + 1)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int")
    found = {r.tree_id: r for r in format_trees(chain_turns(table)).collect()}
    for c in range(7):
        turns = [(r or "", t or "") for k, _, r, t, _ in rows if k == c]
        assert read_turns(found[c].formatted) == turns
        loss = [unescape(found[c].formatted[s.start:s.start + s.length]) for s in found[c].loss_spans]
        assert loss == [t for r, t in turns if r == "assistant"]


def test_reply_trees_give_their_best_paths(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 1.0), (1, 3, 1, "assistant", "good", 5.0),
            (1, 4, 3, "user", "more", 4.0), (2, 7, 8, "user", "circle", 0.0), (2, 8, 7, "user", "circle", 0.0)]
    trees = spark.createDataFrame(rows, "tree_id long, node long, parent long, role string, text string, score double")
    every = {r.leaf: [t for _, t in read_turns(r.formatted)] for r in format_trees(trees).collect()}
    assert every == {2: ["q", "bad"], 4: ["q", "good", "more"]}
    assert [r.leaf for r in format_trees(trees, best=1).collect()] == [4]


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("b.com", "/x", "block"), ("a.b.com", "/x", "allow"), ("net", "/x/", "block")],
                                  "host string, path string, verdict string")
    urls = {"http://A.b.com/xy?q": "a.b.com/x", "http://c.b.com/xy": "b.com/x", "http://bb.com/x": "com/", "http://b.com": None,
            "https://u.net/x/#": "net/x/", "u.net/x/": None, None: None, "http://": None, "x://com/://": "com/"}
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert [found[i].rule for i in range(len(urls))] == list(urls.values())
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_mix_meets_its_targets(spark):
    draw = np.random.default_rng(2)
    rows = [(i, make_text(i, int(draw.pareto(1) * 20) % 900), ["a", "b", "c", None][i % 4], 1, 2, 3, 4) for i in range(400)]
    rows += [(1, "one two", "a", 1, 2, 3, 4)] * 3 + [(999, None, "d", 1, 2, 3, 4)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mix(docs).select("document.source", "size", "source_size", "target", "copies").toPandas()
    assert len(found) == len(rows) and found["copies"].between(0, 2).all()
    sums = found.assign(taken=found["size"] * found["copies"]).groupby("source", dropna=False).agg(
        size=("size", "sum"), source_size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (sums["size"] == sums["source_size"]).all()
    assert sums["target"].sum() == pytest.approx(1.5 * sums["size"].sum())
    assert (abs(sums["taken"] - sums["target"]) <= 0.01 * sums["target"] + 20).all()
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == found["copies"].sum()
    assert mix(docs.limit(0)).count() == 0


def brute_groups(texts, n=5):
    sets, root = {}, {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
        root[i] = i
    for i, j in itertools.combinations(sets, 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            a, b = sorted((root[i], root[j]))
            root = {k: a if r == b else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    draw, texts = np.random.default_rng(3), []
    for base in range(40):
        words = make_text(base, int(draw.integers(1, 120))).split()
        for _ in range(int(draw.integers(1, 7))):
            copy = list(words)
            for at in draw.integers(0, len(words), int(draw.integers(0, 5))):
                copy[at] = "Changed"
            texts.append(" \n".join(copy))
    texts += [None, "", " \t", "One", "one", "\u00a0", make_text(7, 3000), make_text(7, 3000) + " end"]
    texts = list(enumerate(texts))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_documents(make_docs(spark, texts)).collect()}
    assert found == brute_groups(texts)
    assert group_documents(make_docs(spark, [])).count() == 0


def test_near_duplicates_leave_only_their_result_on_disk(spark):
    tables = lambda: set(pathlib.Path(checkpoint_root(spark).removeprefix("file:"), "pricewright").glob("*/*"))
    before = tables()
    found = group_documents(make_docs(spark, [(i, make_text(i // 2, 60)) for i in range(20)]))
    [left] = tables() - before
    assert left.parent.name == "document-groups"
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i // 2 * 2 for i in range(20)}


def test_a_comparison_moves_few_sets_that_it_does_not_need(spark):
    sets = spark.range(20_000).select(F.xxhash64("id").alias("set_id"), "id")
    for n in (0, 1, 900):
        left = drop_unmarked(sets, sets.where(F.col("id") < n).select("set_id"), n)
        assert left.where(F.col("id") < n).count() == n and left.count() <= n + 2_000
        # Nothing but the marks is shuffled: the sets stay where they are.
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_counting_shingles_takes_little_memory_outside_of_tasks(spark):
    sets = build_sets(make_docs(spark, [(i, make_text(1, 30) + f" {i}") for i in range(40)]), 5)
    tracemalloc.start()
    counts = count_shingles(sets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * COUNTERS and len(counts) == COUNTERS
    # 26 shingles occur in all 40 texts, one in each alone.
    assert collections.Counter(counts[counts > 0].tolist()) == {8: 40, int(8 * np.log2(41)): 26}


def test_one_document_of_each_group_stays(spark):
    a, b, c, d = (make_text(i, 60) for i in range(4))
    texts = [(1, a), (1, a), (2, a + " end"), (3, b), (3, c), (4, c + " end"), (None, d), (None, d), (5, None), (5, None), (6, " "), (None, "")]
    kept = corpus_pipeline.drop_near_duplicates(spark, make_docs(spark, texts), "")
    assert kept.columns == make_docs(spark, []).columns
    found = collections.Counter(r.text and r.text.removesuffix(" end") for r in kept.collect())
    assert found == {a: 1, b: 1, c: 1, d: 1, None: 2, " ": 1, "": 1}
    plain = make_docs(spark, [(7, a), (8, a), (9, b)])
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, plain, "").collect()) == [7, 9]


def test_parities_never_exceed_the_difference():
    draw = np.random.default_rng(4)
    for _ in range(50):
        a, b = [np.unique(draw.integers(0, 900, int(draw.integers(1, 700))).astype(np.uint64)) for _ in range(2)]
        assert count_differences(draw_parities(a), draw_parities(b)) <= len(np.setxor1d(a, b))


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (40, 50), (60, 60)], "a long, b long")
    found = {r.node: r.component for r in connect(links).collect()}
    assert found == {**dict.fromkeys(range(31), 0), 40: 40, 50: 40}


def test_vectors_match_all_pairs(spark):
    draw, rows = np.random.default_rng(5), []
    for i in range(300):
        near = draw.normal(size=16) if i % 3 == 0 else near + draw.normal(size=16) * 0.08
        rows.append((i, near.tolist(), i // 150))
    rows += [(900, rows[0][1], 0), (901, [2 * v for v in rows[0][1]], 0), (902, rows[0][1], None), (903, None, 0), (904, [0.0] * 16, 0),
             (905, [float("nan")] * 16, 0), (906, [1.0, None], 0), (907, [1.0], 0), (908, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and v and len(v) == 16
            and np.isfinite(v).all() and any(v)}
    label = {i: k for i, _, k in rows}
    links = collections.Counter(i for i in unit for j in unit if i != j and label[i] == label[j] and unit[i] @ unit[j] >= 0.98)
    found = {r.vec_id: r for r in group_vectors(table, window=32).collect()}
    assert len(found) == len(rows)
    assert {i: found[i].n_links for i in found if found[i].n_links} == dict(links)
    assert found[901].component_id == 0 and not found[901].kept and found[903].kept


@pytest.mark.parametrize("kind", ["float", "double"])
def test_links_of_large_groups_and_close_calls(spark, kind):
    # Made-up vectors around few centres, many of them near the limit; slices of 40 rows cut the groups.
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(3, 24))
    vectors = (centres[np.arange(400) % 3] + draw.normal(size=(400, 24)) * 0.14).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], f"vec_id long, embedding array<{kind}>, label int")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    found = {r.vec_id: r for r in group_vectors(table, passes=4, window=64).collect()}
    assert [found[i].n_links for i in range(400)] == want.tolist() and 0 < want.mean() < 130
    one = table.selectExpr("vec_id as id", "embedding as vector", "1L as n", "0L as component")
    assert {r.id: r.linked for r in count_links(one, 0.98, slice_rows=40).collect()} == dict(enumerate(want))


def test_vectors_of_an_empty_table(spark):
    assert group_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_network_learns_and_keeps_columns(spark):
    texts = [(i, make_text(i, 60) + (" !! " + make_text(i, 9).upper() if i % 2 else "")) for i in range(300)]
    docs = make_docs(spark, texts + [(900, None), (901, "")])
    labels = spark.createDataFrame([(i, (i + 1) % 2) for i in range(200)] + [(901, None)], "doc_id long, quality int")
    scored = score_texts(docs, train_network(docs, labels))
    assert scored.columns == [*docs.columns, "score"] and scored.count() == 302
    unseen = scored.where("doc_id between 200 and 299").toPandas()
    assert ((unseen["score"] > 0.5) == (unseen["doc_id"] % 2 == 0)).mean() > 0.95
    # What decides may stand anywhere in a very long text; tables may be empty.
    long = make_docs(spark, [(1, make_text(1, 40_000)), (2, make_text(2, 39_000) + " !! " + make_text(2, 9).upper() + make_text(3, 999))])
    network = train_network(docs, labels)
    assert [r.score > 0.5 for r in score_texts(long, network).orderBy("doc_id").collect()] == [True, False]
    assert score_texts(docs.limit(0), train_network(docs.limit(0), labels.limit(0))).collect() == []


def test_text_measures(spark):
    def measure(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.defaultdict(list)
        for k in range(len(words) - 7):
            windows[tuple(words[k:k + 8])].append(k)
        covered = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))

    line = make_text(1, 12)
    texts = [None, "", " \n ", line, f"{line}\n{line}\n\n{line} x", "a " * 30, "x y " * 9 + line + " é|# " + line, make_text(2, 400)]
    found = {r.doc_id: r for r in judge_documents(make_docs(spark, enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        own = measure(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == own
        assert r.base_failed == (own[0] < 20 or 100 * own[4] > 30 * own[0])
    assert judge_documents(make_docs(spark, [])).count() == 0


def test_bad_source_loses_its_documents(spark):
    good = make_text(1, 50)
    rows = [(i, good if i % 10 == 0 else "short", "bad", 1, 2, 3, 4) for i in range(200)]
    rows += [(1000 + i, good, ["fine", None][i % 2], 1, 2, 3, 4) for i in range(200)] + [(5000, "short", "new", 1, 2, 3, 4), (5001, good, "new", 1, 2, 3, 4)]
    kept = {r.doc_id for r in judge_documents(spark.createDataFrame(rows, DOCS)).where("kept").collect()}
    assert not kept & set(range(200)) and set(range(1000, 1200)) <= kept


def test_symbols_and_repeated_lines_fail(spark):
    good, other = make_text(1, 50), make_text(2, 50)
    bad = [good + " #" * 9, "\n".join(["- a line"] * 3 + [other])]
    rows = [(i, good if i % 10 == 0 else bad[i % 2], "spam", 1, 2, 3, 4) for i in range(200)]
    rows += [(1000 + i, [good, bad[0], bad[1], good + " #\n" + other][i] if i < 4 else good, "fine", 1, 2, 3, 4) for i in range(200)]
    found = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert not any(r.base_failed for r in found.values())
    assert {i for i, r in found.items() if r.kept} == {1000, *range(1003, 1200)}
    assert found[0].source_failure_rate > 0.8 and found[1000].source_failure_rate < 0.1


def test_surrogates_are_consistent_and_distinct(spark):
    clean = "Plain 12 words. Mr is a title, 3.14 a number: fine"
    texts = [(1, "Mr. John Smith, +1 (988) 555-2485, card 4041 8949 7460 8795."), (2, "Mrs Anna Smith 988.555.2485 4041894974608795"),
             (3, clean), (4, None), (5, ""), (6, "10.0.0.1 A@b.co a@b.co password=hunter22"), (6, "10.0.0.1 A@b.co a@b.co password=hunter22")]
    texts += [(100 + i, f"at 10.1.{i}.7") for i in range(200)]
    docs = make_docs(spark, texts)
    found = replace_personal_data(docs, "key")
    assert found.columns == docs.columns and found.count() == len(texts)
    new = {r.doc_id: r.text for r in found.collect()}
    assert (new[3], new[4], new[5]) == (clean, None, "")
    first = re.fullmatch(r"Mr\. ([A-Z]\w+n) ([A-Z]\w+h), \+1 \((\d{3})\) (\d{3})-(\d{4}), card ((?:\d{4} ?){4})\.", new[1])
    assert first and first[2] != "Smith"
    assert new[2].split(" ")[2:] == [first[2], f"{first[3]}.{first[4]}.{first[5]}", first[6].replace(" ", "")]
    digits = [int(c) for c in first[6].replace(" ", "")][::-1]
    assert sum(sum(divmod(d * (1 + k % 2), 10)) for k, d in enumerate(digits)) % 10 == 0
    assert new[6].split(" ")[1] == new[6].split(" ")[2] and "hunter22" not in new[6]
    assert len({new[100 + i] for i in range(200)}) == 200


def test_named_secrets_in_any_spelling(spark):
    # All secrets here are made up for the test.
    forms = ['TOKEN = "{}"', "API_KEY={}", "Password: {}", '{{"password": "{}", "n": 1}}', "{{'secret':'{}'}}", "token={}"]
    secrets = ["9233A8EC77F0", "p@ss.w0rd"]
    texts = [(10 * k + i, "see " + form.format(secret)) for k, secret in enumerate(secrets) for i, form in enumerate(forms)]
    texts.append((99, 'PWD="two words 4 you" ok'))
    new = {r.doc_id: r.text for r in replace_personal_data(make_docs(spark, texts), "key").collect()}
    for k, secret in enumerate(secrets):
        found = {re.fullmatch("see " + re.escape(form.format("@@")).replace("@@", "(.+)"), new[10 * k + i])[1] for i, form in enumerate(forms)}
        assert len(found) == 1 and secret not in found
    assert re.fullmatch(r'PWD="\w{3} \w{5} \d \w{3}" ok', new[99]) and "words" not in new[99]


def test_telephone_forms_and_later_names(spark):
    # All numbers and people here are made up for the test.
    forms = ["+44 20 7946 0958", "+442079460958", "020 7946 0958", "+44 (0)20 7946 0958", "030 1234567", "+49 30 1234567",
             "555 123 4567", "(555) 123-4567", "01 42 68 53 00", "+33 1 42 68 53 00"]
    plain = "On 01-02-2020 or 2021 03 04, 100 200 and 0.5 of 1 000 000"
    texts = [(i, f"call {form}, now") for i, form in enumerate(forms)] + [(50, plain)]
    texts += [(60, "Smith came. Mr John Smith left; Smith's dog, Smithers and John stayed. j.Smith@b.co"), (61, "Smith alone")]
    new = {r.doc_id: r.text for r in replace_personal_data(make_docs(spark, texts), "key").collect()}
    core = []
    for i, form in enumerate(forms):
        assert re.fullmatch("call " + re.sub(r"\d", r"\\d", re.escape(form)) + ", now", new[i]) and form not in new[i]
        core.append(re.sub(r"\D", "", new[i]))
    assert len({c[-9:] for c in core[:4]}) == 1
    assert core[4][-9:] == core[5][-9:] and core[6] == core[7] and core[8][-9:] == core[9][-9:]
    assert new[50] == plain and new[61] == "Smith alone"
    found = re.fullmatch(r"(\w+) came\. Mr (\w+) (\w+) left; (\w+)'s dog, Smithers and (\w+) stayed\. \S+@\S+", new[60])
    assert found[1] == found[3] == found[4] != "Smith" and found[2] == found[5] != "John"


def test_licence_notices_are_found(spark):
    lines = {1: ("apache", "Licensed under the Apache License, Version 2.0."), 2: ("mit", "Released under the MIT License."), 3: ("reserved", "All rights reserved.")}
    texts = [(i, make_text(i, 80)) for i in range(10, 60)] + [(i, f"{make_text(i, 30)}\n{own[1]}\n{make_text(i + 1, 30)}") for i, own in lines.items()]
    found = find_licences(make_docs(spark, texts + [(5, None), (6, "")])).where("confirmed").collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(i, 1, own[0]) for i, own in lines.items()}


def test_wrapped_and_neighbouring_licence_notices(spark):
    wrapped = {1: ("bsd", "Redistribution and use in source and binary forms, with or without\n"
                          "modification, are permitted provided that the following conditions are met:"),
               2: ("gpl", "This program is free software: you can redistribute it and/or modify\n"
                          "it under the terms of the GNU General Public License as published by\nthe Free Software Foundation.")}
    texts = [(i, make_text(i, 80)) for i in range(10, 60)] + [(i, f"{make_text(i, 30)}\n\n{own[1]}\n\n{make_text(i + 1, 30)}") for i, own in wrapped.items()]
    texts += [(3, "Code is released under the MIT License. Text is licensed under CC BY-SA 4.0."),
              (4, "Released under the\n\nMIT License.")]
    found = find_licences(make_docs(spark, texts)).where("confirmed").collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(1, 2, "bsd"), (2, 2, "gpl"), (3, 0, "creative-commons"), (3, 0, "mit")]
    assert all(r.notice == wrapped[r.doc_id][1] for r in found if r.doc_id in wrapped)


def test_licences_of_no_listed_family(spark):
    # Made-up licence names, which no notice in the training set has.
    texts = [(i, make_text(i, 80)) for i in range(10, 60)]
    own = {1: "Released under the Zorblat License.", 2: "Licensed under the Quimby Hollow Public License, version 3.1.", 3: "Released under the MIT License."}
    texts += [(i, f"{make_text(i, 30)}\n\n{notice}\n\n{make_text(i + 1, 3000)}") for i, notice in own.items()]
    found = find_licences(make_docs(spark, texts)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family, r.confirmed) for r in found) == [(1, 2, "unknown", False), (2, 2, "unknown", False), (3, 2, "mit", True)]
    assert find_licences(make_docs(spark, texts).limit(0)).collect() == []


def test_values_without_ascii_letters_are_replaced(spark):
    # Made-up secrets and names; the loop that draws surrogates must end for all of them.
    texts = ["password: ********", "password: пароль", "token = ((((((((", "Herr Müller kam. Müller ging.", "Mr Γιώργος left",
             "Frau 田中太郎 kam", 'secret: "' + "many words " * 40 + '"']
    got = {r.doc_id: r.text for r in replace_personal_data(make_docs(spark, enumerate(texts)), "key").collect()}
    for i, shown in enumerate(["********", "пароль", "= ((((((((", "Müller", "Γιώργος", "many words"]):
        assert shown not in got[i if i < 5 else 6]
    for run in ("üll", "ιώρ", "парол"):
        assert not any(run in text for text in got.values())
    first, second = re.findall(r"(\w+) kam\. (\w+) ging", got[3])[0]
    assert first == second and got[4].startswith("Mr ") and re.search(r"[Ͱ-Ͽ]{5}", got[4])
