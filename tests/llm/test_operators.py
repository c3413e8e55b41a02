"""Corpus operators on small made-up rows: odd input, and results worked out another way."""

import hashlib
import os
import random
import re
import struct
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import benchmark_leaks, bit_tables, bpe, chat, components, line_quality, line_spread, page_text, private_data, secrets, similar_texts, toxicity
from ledgerloom.llm.page_examples import MARK, made_up_page

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, doc string, h1 int"


def documents(spark, texts, sources=None):
    """Rows of the documents table with extra columns whose names the operators use themselves."""
    rows = [(i, t, None, sources[i] if sources else f"s{i}", len(t or ""), "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 9))) for _ in range(words)) + "."


REPORTS = {
    "private data": private_data.private_data_report,
    "secrets": secrets.secret_report,
    "quality": line_quality.judge_documents,
    "line spread": line_spread.remove_boilerplate,
    "similar texts": similar_texts.link_documents,
}


@pytest.mark.parametrize("name", REPORTS)
def test_odd_rows(spark, name):
    odd = documents(spark, [None, "", " \n\t ", "x", "long " * 30_000])
    repeated = odd.unionByName(odd.where("doc_id = 3"))
    ids = sorted(r.doc_id for r in REPORTS[name](repeated).select("doc_id").collect())
    assert ids == [0, 1, 2, 3, 3, 4]
    assert REPORTS[name](odd.limit(0)).count() == 0


def test_private_data_offsets_and_discovery(spark):
    # Made-up contact lines; the member numbers have no format of their own.
    known = [f"my contact is user{i}@mail.example for now" for i in range(6)]
    docs = documents(spark, [*known, "é my contact is 77-1234-AB thanks", "page 1234 of 5678", "card 4111 1111 1111 1111 ip 300.1.1.1 ip 10.0.0.1"])
    got = {r.doc_id: r.spans for r in private_data.private_data_report(docs).collect()}
    assert got[0] == "email:14:32" and got[6] == "id:16:26" and got[7] == "" and got[8] == "card:5:24,ip:41:49"


def test_discovered_ids_vouch_for_new_patterns(spark):
    # Made-up contact lines and badge numbers; no fixed format ever follows "badge no".
    known = [f"Contact: user{i}@mail.example" for i in range(20)]
    numbers = [f"Contact: 7700{i}" for i in range(5)]
    badges = [f"his badge no 7700{i}" for i in range(5)]
    docs = documents(spark, [*known, *numbers, *badges, "her badge no 88123", "some page no 88124"])
    got = {r.doc_id: r.spans for r in private_data.private_data_report(docs).collect()}
    assert [got[i] for i in range(20, 32)] == ["id:9:14"] * 5 + ["id:13:18"] * 6 + [""]


def test_secrets_tell_copied_from_owned(spark):
    # Made-up credentials: one value that every owner copies, one that a single owner holds.
    shared, own = "token = abcdefgh12", "é password: 'zyxwvuts99'"
    provider = "ghp_" + "a1B2" * 6
    docs = documents(spark, [shared, shared, own, provider, "AKIA" + "Q" * 12 + " " + "0f" * 16], sources=["a", "b", "a", "c", "c"])
    got = {r.doc_id: (r.spans, r.n_live, r.n_copied) for r in secrets.secret_report(docs).collect()}
    assert got == {0: ("assign:0:18", 0, 1), 1: ("assign:0:18", 0, 1), 2: ("assign:2:23", 1, 0), 3: ("provider:0:28", 1, 0), 4: ("access:0:16,hex:17:49", 2, 0)}


def test_quality_keeps_prose_and_counts_repeats(spark):
    clean = "\n".join(prose(i, 30) for i in range(4))
    docs = documents(spark, [clean, clean + "\nHome | About | Login", "\n".join(f"{w} | {w} |" for w in prose(9, 80).split()), "a b c x a b c " * 20])
    got = {r.doc_id: r for r in line_quality.judge_documents(docs).collect()}
    assert [got[i].kept for i in range(4)] == [True, True, False, False]
    assert got[1].clean_text == clean and got[3].n_repeat_words == 140
    assert line_quality.clean_documents(docs).columns == docs.columns


def test_quality_keeps_scripts_without_letter_case(spark):
    pick = random.Random(8)
    # Made-up words in Arabic, Hindi and Korean letters, and the same length of text in capitals.
    texts = ["\n".join(" ".join("".join(pick.choices(letters, k=4)) for _ in range(20)) + "." for _ in range(4)) for letters in ("ابتثجحخدذر", "कखगघचछजटडत", "가나다라마바사아자차", "ABCDEFGHIJ")]
    got = {r.doc_id: r for r in line_quality.judge_documents(documents(spark, texts)).collect()}
    assert [got[i].kept for i in range(4)] == [True, True, True, False]
    assert [got[i].clean_text for i in range(4)] == [*texts[:3], ""]


def test_lines_of_many_sites_stay_once(spark):
    # Made-up notice on three sites, and a line that two sites share.
    docs = documents(spark, ["All text here is free.\nalpha", "beta\n All text here is free. ", "All text here is free.", "beta\ngamma"], sources=["a", "b", "c", "c"])
    assert [r.text for r in line_spread.remove_boilerplate(docs).orderBy("doc_id").collect()] == ["All text here is free.\nalpha", "beta", "", "beta\ngamma"]
    assert sorted(r.doc_id for r in line_spread.dedupe_lines(docs).collect()) == [0, 1, 3]


def test_similar_texts_match_brute_force(spark):
    pick, texts = random.Random(3), []
    for group in range(12):
        base = prose(group, pick.choice([4, 12, 60, 200])).split()
        for _ in range(pick.choice([1, 3, 25])):
            words = list(base)
            for _ in range(pick.randint(0, max(len(base) // 30, 1))):
                words[pick.randrange(len(words))] = pick.choice(["new", "word"])
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))})
    lowest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if 100 * len(a & b) >= 80 * len(a | b):
                    lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.link_documents(documents(spark, texts)).collect()}
    assert got == {i: (len(s), lowest[i]) for i, s in enumerate(sets)}


def test_linked_sets_always_share_a_signature():
    pick = np.random.default_rng(5)
    for k in range(600):
        a = np.unique(pick.integers(0, 1 << 63, pick.integers(4, 90)).astype(np.uint64) * np.uint64(2))
        keep = a[pick.permutation(len(a))[: similar_texts.least_shared(len(a))]]
        table = np.full(1 << bit_tables.BITS - 3, 255 * (k % 2), np.uint8)
        assert np.intersect1d(similar_texts.signatures(a, table), similar_texts.signatures(np.sort(keep), table)).size


def test_near_copies_with_many_words_of_their_own_are_no_candidates(spark):
    # Every tenth word is changed, and with it half of the shingles; all other shingles are in most texts.
    base, texts = prose(4, 300).split(), []
    for k in range(60):
        texts.append(" ".join(f"own{k}x{i}" if i % 10 == k % 10 else word for i, word in enumerate(base)))
    rows = similar_texts.signature_rows(documents(spark, texts).selectExpr("doc_id AS doc", "text"))
    assert rows.where("bits IS NULL").groupBy("sig").count().where("count > 1").count() == 0


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(3, 99), (99, 4), (4, 4)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {3: 3, 4: 3, 99: 3}


def test_benchmark_items_are_found_even_when_reworded(spark):
    item, other = prose(1, 30), prose(2, 25)
    changed = item.split()
    changed[4] = changed[11] = changed[17] = "changed"
    docs = documents(spark, [prose(5, 90) + " " + item.upper() + " " + prose(6, 50), prose(7, 200), prose(8, 40) + " " + " ".join(changed), None, ""])
    items = spark.createDataFrame([(1, item), (2, other), (2, other), (3, None)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, items).collect()) == [(0, 1), (2, 1)]
    assert sorted(r.doc_id for r in benchmark_leaks.without_leaks(docs, items).collect()) == [1, 3, 4]
    assert benchmark_leaks.find_leaks(docs, items.limit(0)).count() == 0


def test_exact_copies_are_found_among_thousands_of_items(spark):
    texts = [prose(10_000 + i, 10 + i % 40) for i in range(3000)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    copied = range(0, 3000, 15)
    docs = documents(spark, [prose(i, 30) + " " + texts[i] + " " + prose(i + 1, 20) for i in copied])
    few = replace(benchmark_leaks.LIMITS, groups_per_pass=20)
    for limits in (benchmark_leaks.LIMITS, few):
        assert sorted((r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, items, limits).collect()) == list(enumerate(copied))


def test_long_items_are_found_with_two_fifths_of_the_words_changed(spark):
    texts = [prose(10_000 + i, words) for i, words in enumerate([6, 12, 25, 40, 60, 110, 200] * 6)]
    docs = []
    for i, text in enumerate(texts):
        words = text.split()
        if len(words) >= 25:
            words = [f"changed{i}x{k}" if k % 5 in (1, 3) else word for k, word in enumerate(words)]
        docs.append(" ".join([prose(i, 20 + i), *words, prose(i + 1, 30)]))
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    found = benchmark_leaks.find_leaks(documents(spark, docs), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(len(texts))]


def test_toxic_passage_in_a_long_text(spark):
    # Made-up insult "grulk"; labels say which texts use it.
    texts = [prose(i, 60) + (" you grulk grulkish grulk " if i % 4 == 0 else " you there ") + prose(i + 1000, 60) for i in range(240)]
    docs = documents(spark, [*texts, prose(1, 4000) + " grulk grulkish grulk " + prose(2, 4000), "", None])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)] + [(1, None)], "doc_id long, toxic long")
    got = {r.doc_id: r for r in toxicity.toxicity_report(docs, labels).collect()}
    unseen = [i for i in range(240) if got[i].held_out]
    assert sum(got[i].predicted == (i % 4 == 0) for i in unseen) >= 0.95 * len(unseen)
    assert got[240].predicted == 1 and got[241].predicted == got[242].predicted == 0
    assert toxicity.toxicity_report(docs, labels.limit(0)).where("predicted = 1").count() == 0


def test_chat_round_trip_and_role_order(spark):
    # Made-up turns; some hold control strings and backslashes.
    rows = [(1, 0, "user", "a\\<|im_end|>"), (1, 1, "assistant", "<\\|x<|"), (2, 0, "assistant", None), (2, 1, None, "q"), (3, None, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(turns).withColumn("back", chat.read_back(F.col("formatted")))
    got = {r.conv_id: (r.valid_order, [tuple(t) for t in r.back]) for r in out.collect()}
    assert got == {1: (True, [("user", "a\\<|im_end|>"), ("assistant", "<\\|x<|")]), 2: (False, [("assistant", ""), ("", "q")]), 3: (False, [("user", "")])}
    digest = chat.chat_digests(turns).where("conv_id = 1").first()
    assert digest.loss_chars == 6 and digest.loss_sha256 == hashlib.sha256(b"<\\|x<|").hexdigest()
    assert chat.chat_digests(turns.limit(0)).count() == 0


def test_token_ids_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, pick = Tokenizer.from_file(path), random.Random(1)
    texts = ["", "aaaaaaa", "naïve 日本 🙂  \r\n x", "a<|endoftext|> b"] + ["".join(pick.choices("the ingaeou'sé\n19!", k=80)) for _ in range(60)]
    got = {r.doc_id: r for r in bpe.encode_documents(documents(spark, [*texts, None]), path).collect()}
    for i, text in enumerate([*texts, ""]):
        ids = library.encode(text, add_special_tokens=False).ids
        assert bytes(got[i].token_ids) == struct.pack(f"<{len(ids)}I", *ids) and got[i].decoded == text


def test_page_text_on_unseen_pages(spark):
    field, wrong, blocks = page_text.trained_field(), 0, 0
    for seed in range(5000, 5200):
        page = page_text.page_blocks(made_up_page(seed))
        truth = [int(MARK in text) for text, _ in page]
        wrong += sum(a != b for a, b in zip(truth, field.decode([f for _, f in page])))
        blocks += len(page)
    assert wrong < 0.01 * blocks
    html = "<nav><a href=x>Home</a></nav><article><h1>A &amp; b</h1><p>One\n two<br>three.<p>Four five.</article><div class=comments><p>Nice text!</p></div><footer>&copy; me</footer>"
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "", "")], "page_id long, url string, html string")
    assert [r.text for r in page_text.extract_pages(pages).orderBy("page_id").collect()] == ["A & b\n\nOne two three.\n\nFour five.", "", ""]


def test_self_closed_tags_end_only_in_drawings():
    text = "The first words of a longer article that goes on for a while. And so it does."
    for icon in ("<svg class='i'/>", "<svg><path d='M0'/><g/></svg>", "<math/>"):
        assert [t for t, _ in page_text.page_blocks(f"{icon}<article><p>{text}</p></article>")] == [text]
    hidden = page_text.page_blocks(f"<script/><p>{text}</p></script><p>Seen.</p>")
    assert [t for t, _ in hidden] == ["Seen."]


def test_fixed_formats_match_plain_patterns():
    pick = random.Random(2)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(pick.choices(["a", "b.c", "@", ".", "-", " ", "é", "1"], k=12))
        assert list(private_data.emails(text)) == [m.span() for m in email.finditer(text)]


def test_few_of_many_labels_are_enough(spark):
    # Made-up insults in short and long texts; only one labelled text in twelve may be learnt from.
    pick = random.Random(4)
    common = [prose(seed, 1)[:-1] for seed in range(300)]
    texts = []
    for k in range(1500):
        words = pick.choices(common, k=pick.choice([12, 40, 300]))
        if k % 10 == 0:
            words[len(words) // 2 : len(words) // 2 + 2] = pick.sample(["grubling", "snotface", "drivelhead"], 2)
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    limits = replace(toxicity.LIMITS, max_rows_per_label=120)
    train = toxicity.training_rows(docs, labels, F.lit(True), limits).checkpoint()
    assert {r.toxic: (r["count"], r.weight) for r in train.groupBy("toxic", "weight").count().collect()} == {0: (120, 1350 / 120), 1: (120, 150 / 120)}
    model = toxicity.fit_toxicity(train, limits)
    called = {r.doc_id for r in toxicity.score_texts(docs, model).where("toxicity >= 0.7").collect()}
    toxic = set(range(0, 1500, 10))
    assert len(called & toxic) >= 148 and len(called - toxic) <= 7
