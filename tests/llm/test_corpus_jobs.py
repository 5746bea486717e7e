"""Corpus jobs on small made-up documents, odd rows included, against brute force."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest

from platewise.llm import (compact_windows, jaccard_join, language_id, outliers, packing, sharding, storage,
                           suffix_index, templates, toxicity, url_rules)

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "ru", "ta") for b in ("n", "s", "r", "lo", "mi", "de", "")]
SCHEMA = "doc_id long, text string, lang string, source string, size long, shard string, node string"


def made_up_texts() -> list[str | None]:
    """Random prose with copies, near copies, a shared passage, and null, blank, repetitive and long texts."""
    draw = random.Random(5)
    prose = lambda n: " ".join(draw.choices(WORDS, k=n))
    texts = [prose(draw.randint(1, 200)) for _ in range(25)]
    shared, near = prose(70), prose(150).split()
    texts += [f"{prose(20)}\n{shared} {prose(9)}" for _ in range(4)] + [texts[3]] * 3
    for _ in range(4):
        changed = list(near)
        changed[draw.randrange(150)] = "changed"
        texts.append(" ".join(changed))
    return [*texts, None, "", " \n\t", "la " * 300, prose(9000), "é# ü\n\né# ü", "ONE two"]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns named like those the jobs add must not get in their way."""
    rows = [(i, t, "xx", None if i % 3 else "s", 0, "a", "b") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_by_id(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_shards_are_even_and_gapless(docs, nothing):
    rows = sharding.shard(docs, 4, rows_per_range=7).collect()
    texts = texts_by_id(docs)
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 8, zlib.crc32(texts[r.doc_id].encode())) for r in rows)
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes[i] for i in range(4)) <= 2 * max(r.size for r in rows)
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert sharding.shard(nothing, 4).count() == 0


def test_statistics_equal_a_plain_count(docs, nothing):
    texts = texts_by_id(docs)
    rows = outliers.reject_outliers(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in texts[r.doc_id].split("\n") if x.strip(" \t\v\f\r")]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert outliers.reject_outliers(nothing).count() == 0


def test_similar_documents_equal_all_pairs(docs, nothing):
    texts = texts_by_id(docs)
    sets = {}
    for i, text in texts.items():
        words = re.sub("[A-Z]", lambda m: m.group().lower(), text).split()
        sets[i] = {tuple(words[k:k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    for _ in sets:  # the smallest id spreads over links
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_similar(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}
    assert jaccard_join.link_similar(nothing).count() == 0


def test_repeated_bytes_equal_a_set_of_strings(docs, nothing):
    seen, expected = set(), {}
    for i, text in sorted(texts_by_id(docs).items()):
        raw = text.encode()
        gone = bytearray(len(raw))
        own = {raw[s:s + 50] for s in range(len(raw) - 49)}
        for s in range(len(raw) - 49):
            if raw[s:s + 50] in seen:
                gone[s:s + 50] = b"\1" * 50
        seen |= own
        kept = bytes(c for c, x in zip(raw, gone, strict=True) if not x)
        expected[i] = (len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    found = suffix_index.remove_repeats(docs, bytes_per_part=5000).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected
    assert suffix_index.remove_repeats(nothing).count() == 0


def test_small_batches_of_strings_are_sorted_together():
    def batch(key, doc):
        one = np.array([key], np.uint64), np.array([1]), np.array([0]), np.array([key]), np.array([doc]), np.array([-doc])
        return tuple(np.concatenate([c, c]) for c in one[:4]) + one[4:]

    batches = list(suffix_index._large_batches((batch(k, 10 + k) for k in range(5)), strings=4))
    assert [len(keys) for keys, *_ in batches] == [4, 4, 2]
    for keys, _, own, start, ids, versions in batches:
        assert ids[own].tolist() == [10 + k for k in keys.tolist()] == [10 + s for s in start.tolist()]
        assert (versions == -ids).all()


def test_equal_strings_hash_alike_across_blocks():
    raw = np.random.default_rng(1).integers(0, 255, 3 * suffix_index.HASH_BLOCK + 7, np.uint8)
    raw[-90:] = raw[suffix_index.HASH_BLOCK - 40: suffix_index.HASH_BLOCK + 50]
    hashes = suffix_index.rolling_hashes(raw, 50)
    assert len(hashes) == len(raw) - 49 and len(np.unique(hashes)) == len(hashes) - 41
    assert (hashes[-41:] == hashes[suffix_index.HASH_BLOCK - 40: suffix_index.HASH_BLOCK + 1]).all()
    assert len(suffix_index.rolling_hashes(raw[:49], 50)) == 0


def test_a_saved_table_leaves_no_shuffled_rows_on_disk(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().toString()
        return set(re.findall(r"shuffle_\d+_\d+_\d+\.data", files))

    before = shuffled()
    table = storage.saved(spark.range(1000).repartition(4, "id"), "test")
    for _ in range(50):  # files are removed in the background
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    assert table.count() == 1000


def test_repeated_passages_are_found_and_cut(docs, nothing):
    texts = texts_by_id(docs)
    flagged = {r.doc_id for r in compact_windows.repeated_passages(docs).collect()}
    assert {26, 27, 28} <= flagged  # documents after the first with the shared passage
    assert not flagged & set(range(3)) and 25 not in flagged
    cut = compact_windows.without_repeated_passages(docs)
    assert cut.columns == docs.columns
    after = {r.doc_id: r.text for r in cut.collect()}
    assert len(after[26].split()) <= len(texts[26].split()) - 70 and after[0] == texts[0] and len(after) == len(texts)
    assert compact_windows.repeated_passages(nothing).count() == 0


def test_windows_of_a_signature_meet_in_one_shuffle(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string")
    plans, saved = [], compact_windows.saved
    monkeypatch.setattr(compact_windows, "saved", lambda df, label: plans.append(df._jdf.queryExecution().sparkPlan().toString()) or saved(df, label))
    compact_windows.repeated_passages(docs)
    assert len(plans) == 1 and "Join" not in plans[0] and plans[0].count("RepartitionByExpression") + plans[0].count("Exchange") == 1


def test_texts_are_cut_once_the_search_for_passages_is_stored(spark):
    """Else what the search shuffled is still on the disks while whole texts are shuffled."""
    docs = spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string")
    plan = compact_windows.without_repeated_passages(docs)._jdf.queryExecution().sparkPlan().toString()
    assert "Join" in plan and "FlatMapGroupsInPandas" not in plan and "Aggregate" not in plan


def test_passages_are_compared_with_every_earlier_document(spark):
    """The copied passage starts with a phrase that many documents before and between have too."""
    draw = random.Random(8)
    prose = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    phrase, texts = prose(30), []
    for _ in range(30):
        texts.append([*prose(30), *phrase, *prose(60)])
    for i in range(5, 15):
        copy = list(texts[i][10:100])
        copy[70] = "changed"
        texts.append([*prose(30), *copy, *prose(20)])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    covered = {i: set() for i in range(len(texts))}
    for r in compact_windows.repeated_passages(docs).collect():
        covered[r.doc_id] |= set(range(r.first_word, r.last_word + 1))
    for i, own in covered.items():
        assert own >= set(range(30, 120)) if i >= 30 else not own


def test_texts_that_share_an_id_are_cut_on_their_own(spark):
    draw = random.Random(9)
    prose = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    shared, short, clean = prose(80), prose(10), prose(150)
    rows = [(1, shared), (2, f"{prose(40)} {shared}"), (2, short), (2, clean), (3, clean)]
    after = compact_windows.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # Passages that begin up to five words before the shared one are still like it.
    assert sorted((r.doc_id, len(r.text.split())) for r in after) == [(1, 80), (2, 10), (2, 35), (2, 150), (3, 0)]


def test_all_texts_of_an_id_are_linked(spark):
    draw = random.Random(10)
    one, two = ([f"w{draw.randrange(10**6)}" for _ in range(100)] for _ in range(2))
    rows = [(2, one), (2, two), (5, [*one, "more"]), (6, [*two, "more"])]
    found = jaccard_join.link_similar(spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string"))
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(2, 2), (5, 2), (6, 2)}


def test_questions_are_found_with_other_numbers_and_names(spark, nothing):
    question = "A train leaves the station at 9 with Anna on board and 9 bags, how far is it after 3 hours at 80 km per hour?"
    items = spark.createDataFrame([(1, question), (2, None), (3, "")], "item_id long, text string")
    other = question.replace("9", "7").replace("Anna", "Boris").replace("80", "60")
    odd = question.replace("at 9", "at 5")  # the two nines no longer agree
    rows = [(1, f"Some words before. {question} And after."), (2, f"Before.\n{other}"), (3, odd), (4, "A train leaves."), (5, None)]
    found = templates.find_questions(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1)}
    assert templates.find_questions(nothing, items).count() == 0


def test_questions_are_found_wherever_their_capitals_stand(spark):
    items = spark.createDataFrame([(1, "Tom has 5 apples. Tom buys 3 more."), (2, "What is the longest river of Asia?"),
                                   (3, "Calculate the area of a round table")], "item_id long, text string")
    rows = [(1, "Anna has 5 apples. Anna buys 3 more."), (2, "Quiz question What is the longest river of Asia?"), (3, "Now calculate the area of a round table"),
            (4, "Task Calculate the area of a round table"), (5, "Anna has 5 apples. Boris buys 3 more."), (6, "Rome is the longest river of Asia?")]
    found = templates.find_questions(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2), (3, 3), (4, 3)}


def test_each_copy_of_a_question_is_judged_on_its_own(spark):
    question = "A box holds 5 apples and 7 pears, how many fruits are in 5 boxes?"
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    other = question.replace("5", "8")
    rows = [(1, f"{question}\n{other}"), (2, question.replace("5", "6").replace("7", "6")), (3, question.replace("in 5", "in 9"))]
    found = templates.find_questions(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1)}


def test_packing_holds_every_token_once(docs, nothing):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, length = Tokenizer.from_file(file), 256
    rows, total = packing.pack(docs, file, length).collect(), 0
    by_doc = {(r.doc_id, r.piece): r for r in rows}
    for i, text in texts_by_id(docs).items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        total += len(ids)
        for piece, start in enumerate(range(0, len(ids), length)):
            r = by_doc.pop((i, piece))
            assert (r.start, r.length, r.ids_crc32) == (start, len(ids[start:start + length]), zlib.crc32(ids[start:start + length]))
    assert not by_doc
    ends = Counter()
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    room = []  # first fit, longest first
    for r in sorted(rows, key=lambda r: -r.length):
        at = next((i for i, left in enumerate(room) if left >= r.length), len(room))
        room[at:at + 1] = [(room[at] if at < len(room) else length) - r.length]
    assert max(ends.values()) <= length and -(-total // length) <= len(ends) <= len(room)
    assert packing.pack(nothing, file).count() == 0


def test_languages_are_told_apart(spark, nothing):
    draw = random.Random(1)
    word = {"aa": lambda: "".join(draw.choices("abcdef", k=6)), "bb": lambda: "".join(draw.choices("uvwxyz", k=6))}
    text = lambda lang: " ".join(word[lang]() for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    fresh = [(1, text("aa")), (2, text("bb")), (3, None), (4, "12 !?"), (5, "")]
    found = language_id.identify(spark.createDataFrame(fresh, "doc_id long, text string"), model, ["doc_id"])
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und"}
    assert language_id.train(nothing) is None and language_id.identify(nothing, None, ["doc_id"]).count() == 0


def test_insults_are_found_behind_inserted_marks(spark, nothing):
    """The insults are made-up words."""
    draw = random.Random(2)
    prose = lambda: draw.choices([a + b for a in WORDS for b in WORDS], k=40)
    rows = [(i, " ".join([*prose(), *(draw.choices(["grozzle", "fimblewit"], k=draw.randint(1, 3)) if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(400)]
    machine = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    fresh = [(1, " ".join([*prose(), "g-r-o-z-z-l-e"])), (2, " ".join([*prose(), "fimblewit"])), (3, " ".join(prose())), (4, None), (5, "")]
    found = {r.doc_id: r.predicted for r in toxicity.score(spark.createDataFrame(fresh, "doc_id long, text string"), machine, ["doc_id"]).collect()}
    assert found == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0}
    assert toxicity.train(nothing.withColumn("toxic", nothing.size.cast("int"))) is None


def test_insults_are_found_behind_spaces_between_letters(spark):
    """The insults are made-up words."""
    draw = random.Random(3)
    prose = lambda: draw.choices([a + b for a in WORDS for b in WORDS], k=40)
    rows = [(" ".join([*prose(), *(["grozzle", "fuvig"] if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(400)]
    machine = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    hidden = ["f u v i g", "g r o z z l e", "n e r a l o"]
    fresh = spark.createDataFrame([(i, " ".join([*prose(), w, *prose()])) for i, w in enumerate(hidden)], "doc_id long, text string")
    found = {hidden[r.doc_id]: (r.predicted, round(r.score, 3)) for r in toxicity.score(fresh, machine, ["doc_id"]).collect()}
    assert [found[w][0] for w in hidden] == [1, 1, 0], found


def test_longest_listed_rule_wins(spark):
    rules = [url_rules.host_rule("com", "/", "allow"), url_rules.host_rule("example.com", "/en/", "block"), *url_rules.UNWANTED_SITES]
    urls = {"https://A.Example.com/en/1?x": ("example.com/en/", "block"), "http://example.com/de/": ("com/", "allow"),
            "http://badexample.com/en/": ("com/", "allow"), "http://casino-x.org/": (None, "block"), "http://example.com": (None, "allow"),
            "example.com/en/": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge(pages, rules, ["page_id"]).collect()}
    assert found == dict(enumerate(urls.values()))
