"""The text operators against brute force, exact round trips and held-out texts, on small made-up rows."""

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm import bytetext as B
from pricelens.llm import decontamination, language_id, lm_scoring, near_duplicates, repeated_spans, tokens
from pricelens.llm.bwt import repeated_windows
from pricelens.llm.chat_format import conversation_digests, format_conversations, read_turns, text_parts
from pricelens.llm.components import connected_components
from pricelens.llm.decontamination import common_words, leaked_items
from pricelens.llm.fingerprints import likeness, with_fingerprint
from pricelens.llm.html_text import main_text
from pricelens.llm.near_duplicates import near_duplicate_groups
from pricelens.llm.packing import pack_documents, plan
from pricelens.llm.repeated_spans import without_repeats
from pricelens.llm.tables import FILTER_BITS, KeyFilter, key_filter, passes
from pricelens.llm.token_files import read_token_files, write_token_files
from pricelens.llm.tokens import tokenizer

WORDS = ["river", "stone", "cloud", "Amber", "wheel", "north", "salt", "ember", "quiet", "maple", "ünder", "élan", "7", "x,y"]


def made_up(seed: int, words: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + str(rnd.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made up: copies, near copies, a shared passage, and NULL, empty, blank, short and long texts."""
    base, passage = made_up(1, 120), made_up(2, 60)
    texts = [None, "", " \n\t ", "one two", "one two", "ONE two", base, base, base.replace("river", "lake", 1), made_up(3, 30) + " " + passage,
             passage + " " + made_up(4, 50), made_up(5, 3000), "a" * 700, "12 34 !", made_up(6, 7)]
    return spark.createDataFrame([(10 * k + 3, t, "other") for k, t in enumerate(texts)], "doc_id long, text string, id string")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for r in docs.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or ""))
        sets[r["doc_id"]] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = by_id(near_duplicate_groups(docs))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_duplicates_find_the_original_of_many_edits(spark):
    """Made up: 120 edits of one text, each alike to it at 0.9 but not to the others, and texts that are alike to none of them."""
    base = made_up(8, 400).split(" ")
    rows = [(1000, " ".join(base))]
    for k in range(1, 121):
        changed = set(random.Random(k).sample(range(4, 396, 10), 4))
        rows.append((k, " ".join(f"{w}edit{k}" if j in changed else w for j, w in enumerate(base))))
    rows += [(2000 + k, " ".join(f"{w}far{k}" if j % 40 == k else w for j, w in enumerate(base))) for k in range(12)]
    found = by_id(near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=90))
    assert {i: r["component_id"] for i, r in found.items()} == {i: 1 if i <= 1000 else i for i, _ in rows}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(20)] + [(31, 30), (30, 31), (5, 5)], "a long, b long")
    assert {(r["id"], r["component"]) for r in connected_components(links).collect()} == {(k, 0) for k in range(21)} | {(30, 30), (31, 30)}


@pytest.mark.parametrize("length", [8, 12, 30])
def test_repeated_windows_match_counting(length):
    rnd = random.Random(length)
    for _ in range(25):
        base = [bytes(rnd.choice(b"ab\x00") for _ in range(rnd.randint(1, 60))) for _ in range(4)]
        texts = [b"".join(rnd.choices(base, k=rnd.randint(0, 4))) + bytes([rnd.randrange(256)]) for _ in range(rnd.randint(1, 8))]
        copies = [rnd.choice([1, 1, 2]) for _ in texts]
        seen = Counter()
        for t, n in zip(texts, copies):
            for i in range(len(t) - length + 1):
                seen[t[i : i + length]] += n
        wanted = [i + length <= len(t) and seen[t[i : i + length]] > 1 for t in texts for i in range(len(t))]
        offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        assert repeated_windows(np.frombuffer(b"".join(texts), np.uint8), offsets, np.array(copies), length).tolist() == wanted


def test_repeats_are_removed_everywhere(docs):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    seen = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    found = by_id(without_repeats(docs, keep=("id",)))
    for i, t in texts.items():
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        assert bytes(found[i]["kept"]) == np.frombuffer(t, np.uint8)[~gone].tobytes()
        assert sum(s["end"] - s["start"] for s in found[i]["spans"]) == gone.sum()
    assert without_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_the_library(name):
    odd = ["a  b", " x", "x ", "a\n\nb", "a\n b", "it's, don't. 1.5,3", "é, è. ×,÷.", "\n", "", " ,.", "a.\nB c.\n d", "Ä ̈b", "a  b  c", "<|endoftext|> y"]
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    (part,) = B.slices(pa.array(odd))
    ids, counts = tokenizer(name).encode(part)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [whole.encode(t, add_special_tokens=False).ids for t in odd]


def test_tokens_stay_right_when_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 60)
    small = tokens.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for k in range(30):
        texts = [made_up(k % 7, 40), made_up(k, 9)]
        (part,) = B.slices(pa.array(texts))
        assert small.encode(part)[0].tolist() == [i for t in texts for i in small.model.encode(t, add_special_tokens=False).ids]


def test_words_are_taken_from_arrow_as_bytes():
    words = pa.array(["left out", " élan", "", "x", "字 "], pa.large_string())
    assert tokens._strings(words[1:]) == [" élan".encode(), b"", b"x", "字 ".encode()]
    assert tokens._strings(words[:0]) == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_are_encoded_many_at_a_time(name):
    """Made-up words, some with marks, digits or the sign that stands between words in a string."""
    class Counting:
        def __init__(self, model):
            self.model, self.strings = model, 0

        def encode_batch_fast(self, strings, **options):
            self.strings += len(strings)
            return self.model.encode_batch_fast(strings, **options)

    rnd = random.Random(8)
    new = ["".join(rnd.choice("abcdeghiorstÉüßñжλ字") for _ in range(rnd.randrange(1, 12))) for _ in range(5000)]
    odd = ["a~", "~", "~b", "don't", "isn't!", "x%%%", "what?!", "f(x)=2", "a#b", "c:d;e", "<|endoftext|>", "a<|endoftext|>b", "9$", "Å&Å", "ΟΔΟΣ", "e\u0301t\u00e9"]
    fresh = tokens.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    whole, fresh.model = fresh.model, Counting(fresh.model)
    texts = [" ".join(new), " ".join(odd), " ".join(f"{a} {b}" for a, b in zip(odd, new))]
    (part,) = B.slices(pa.array(texts))
    assert fresh.encode(part)[0].tolist() == [i for t in texts for i in whole.encode(t, add_special_tokens=False).ids]
    assert fresh.model.strings < 1000


def test_packing_uses_every_piece_once(docs):
    rows = pack_documents(docs, "word_bpe_49k.json", end_id=1, capacity=64).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in docs.collect()}
    counts = {5: 7, 40: 3, 24: 2, 19: 1, 64: 2}
    used = Counter()
    for times, found in plan(counts, 64):
        assert sum(found) <= 64
        used.update({x: n * times for x, n in Counter(found).items()})
    assert used == counts


def test_token_files_round_trip(spark, docs, scratch_dir):
    write_token_files(docs, f"{scratch_dir}/tokens", "byte_bpe_50k.json", end_id=2)
    whole, at = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0
    for r, d in zip(read_token_files(spark, f"{scratch_dir}/tokens").orderBy("id").collect(), docs.orderBy("doc_id").collect()):
        assert r["tokens"] == [*whole.encode(d["text"] or "", add_special_tokens=False).ids, 2]
        assert (r["id"], r["start"], r["n_tokens"]) == (d["doc_id"], at, len(r["tokens"]))
        at += r["n_tokens"]


def test_probabilities_of_the_next_byte_add_up(spark, monkeypatch):
    trie, _ = lm_scoring.train_trie(spark.createDataFrame([("abracadabra abra",), ("cad abrac",), ("",), (None,)], "text string"))
    for before in (b"", b"a", b"abra", b"zzz", b" abrx"):
        total = 0.0
        for byte in range(256):
            data = np.array([255] * 5 + [*before, byte], np.uint8)
            monkeypatch.setattr(lm_scoring, "_framed", lambda _, d=data: (d, np.array([len(d) - 1])))
            total += 10 ** lm_scoring.log_probability(trie, B.Texts(0, np.zeros(1, np.uint8), np.array([0, 1])))[0]
        assert total == pytest.approx(1)


def test_word_scores_match_counting(docs, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", 20)
    tokens = {r["doc_id"]: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")), None] for r in docs.collect()}
    seen = Counter(w for i, t in tokens.items() if i % 4 != 3 for w in t)
    whole = seen.total() + 0.5 * (len(seen) + 1)
    for i, r in by_id(lm_scoring.score_documents(docs, docs["doc_id"] % 4 != 3)).items():
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens[i]), sum(seen[w] > 0 for w in tokens[i]), seen.total())
        assert r["base_score"] == pytest.approx(sum(np.log10((seen[w] + 0.5) / whole) for w in tokens[i]))


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null")
    held_out = docs["doc_id"] % 3 == 0
    found = language_id.predict(docs.where(held_out), language_id.train(docs.where(~held_out)), keep=("lang",)).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "ß")], "doc_id long, text string")
    assert [r["lang_pred"] == "und" for r in language_id.predict(odd, language_id.train(docs)).orderBy("doc_id").collect()] == [True, True, True, False]
    assert language_id.train(docs.limit(0)) is None


def test_vectors_are_summed_by_group():
    rnd = np.random.default_rng(3)
    vectors = rnd.integers(-9, 9, (50, 4)).astype(np.float32)
    size = np.array([1, 7, 8, 9, 64, 1, 1000, 15, 16, 2])
    member = rnd.integers(0, 50, size.sum())
    first = np.cumsum(size) - size
    wanted = [vectors[member[a : a + n]].sum(0).tolist() for a, n in zip(first, size)]
    assert decontamination._group_sums(vectors, member, first).tolist() == wanted
    assert len(decontamination._group_sums(vectors, member[:0], first[:0])) == 0


def test_leaks_are_found_reworded(spark, docs):
    item = made_up(2, 60).split()[5:45]
    reworded = " ".join(w if k % 9 else "other" for k, w in enumerate(item))
    items = spark.createDataFrame([(1, " ".join(item)), (2, made_up(77, 30)), (3, None), (4, "")], "item_id long, text string")
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(7, made_up(8, 90) + " " + reworded + " " + made_up(9, 90))], "doc_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in leaked_items(more, items).collect()} == {(7, 1), (93, 1), (103, 1)}
    assert common_words([1, 2, 3, 4, 2], [2, 9, 4, 2, 3]) == 3


def test_conversations_read_back(spark):
    # Made up: turns that imitate marks, a NULL text, and repeated rows.
    rows = [(1, 0, "user", r"\### </turn> &lt; ok"), (1, 1, "assistant", "<turn>a\nb&"), (1, 1, "assistant", "<turn>a\nb&"), (2, 0, None, None)]
    made = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    turns = {r["conv_id"]: [tuple(t) for t in r["t"]] for r in made.select("conv_id", read_turns(made["formatted"]).alias("t")).collect()}
    assert turns == {1: [x[2:] for x in rows[:3]], 2: [("", "")]}
    assert {r["conv_id"]: r["loss_chars"] for r in conversation_digests(made).collect()} == {1: 20, 2: 0}


def test_attachments_keep_their_order(spark):
    parts = "array(struct('text', 'see <', null, null), struct('image', null, 'a.png', 784 * 3), struct('audio', null, 'b.wav', 90))"
    made = format_conversations(spark.sql(f"select 1L conv_id, 0L turn, 'user' role, cast({parts} as array<struct<kind: string, text: string, ref: string, size: bigint>>) parts")).first()
    assert made["formatted"] == "<turn>user\nsee &lt;<image/><audio/></turn>\n"
    assert [tuple(a) for a in made["attachments"]] == [("image", "a.png", 3), ("audio", "b.wav", 3)]


def test_fingerprints_tell_copies_from_others(spark):
    text = made_up(1, 200)
    rows = spark.createDataFrame([(text, text, 1), (text, text[:800] + made_up(9, 60), 2), (text, made_up(5, 200), 3), (None, "", 1), ("abc", "", 3)], "a string, b string, kind int")
    for r in with_fingerprint(with_fingerprint(rows, "a", "x"), "b", "y").select("kind", likeness(F.col("x"), F.col("y")).alias("like")).collect():
        assert {1: r["like"] == 1, 2: 0.3 < r["like"] < 1, 3: r["like"] < 0.1}[r["kind"]]


@pytest.mark.parametrize("first", [0x4E00, 0x0E01, ord("a")])
def test_fingerprints_of_long_texts_without_spaces(spark, first):
    """Made up: random characters of one script."""
    a, b = ("".join(chr(first + random.Random(seed * 10000 + k).randrange(26)) for k in range(1500)) for seed in (1, 2))
    rows = spark.createDataFrame([(a, a[:700] + "7" + a[701:], b)], "a string, b string, c string")
    for c in "abc":
        rows = with_fingerprint(rows, c, f"{c}_print")
    near, far = rows.select(likeness(F.col("a_print"), F.col("b_print")), likeness(F.col("a_print"), F.col("c_print"))).first()
    assert near > 0.8 and far < 0.2


def test_main_text_without_other_parts():
    # Made up pages.
    body = "<p>First   para &amp; more text that is long enough.<br>Next line.<p>Second para of the same article, long too.</p>"
    wanted = "Title\nFirst para & more text that is long enough. Next line.\nSecond para of the same article, long too."
    around = '<nav><a href="/">Home</a></nav>{}<div class="cookie-notice">We use cookies.</div><form>Mail <input></form><section id="comments"><p>Nice!</p></section><footer>(c)</footer>'
    for inner in (f"<article><h1>Title</h1>{body}</article>", f"<main><h1>Title</h1><div>{body}</div></main>", f"<div><h1>Title</h1>{body}</div>"):
        assert main_text("<html><head><title>T</title><script>if (a<b) '<p>'</script></head><body>" + around.format(inner) + "</body></html>") == wanted
    assert [main_text(x) for x in ("", "<", "<p>", "<!-- x", "plain")] == ["", "<", "", "", "plain"]


@pytest.mark.parametrize("name, tag", [*((n, t) for n in ("overflow-hidden", "has-sidebar", "no-comments", "with-footer") for t in ("article", "div")), ("hidden lg:block", "article")])
def test_main_text_inside_a_frame_named_after_other_parts(name, tag):
    story = [made_up(k, 60) for k in range(3)]
    body = "".join(f"<p>{t}</p>" for t in story)
    page = f'<body><div class="{name}"><{tag}>{body}</{tag}><div class="comments"><p>{made_up(9, 20)}</p></div></div><div class="related-posts"><p>{made_up(10, 20)}</p></div></body>'
    assert main_text(page) == "\n".join(story)


@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_keeps_blocks_named_after_their_words(tag):
    # A made up page whose headings and paragraphs have names like those of other parts of a page.
    story = [made_up(k, 50) for k in range(3)]
    body = f'<h2 id="related-work">Related work</h2><p id="notice-period">{story[0]}</p><h2 id="search">Search</h2><p>{story[1]}</p><p class="share">{story[2]}</p>'
    page = f'<body><{tag}>{body}<div class="ad-banner"><p>Buy now</p></div></{tag}><section id="comments"><p>{made_up(9, 12)}</p></section></body>'
    assert main_text(page) == "\n".join(["Related work", story[0], "Search", *story[1:]])


def test_slices_cover_every_row():
    texts = ["ab c", None, "", "déf" * 10, " x"]
    assert zlib.crc32(b"".join(p.data.tobytes() for p in B.slices(pa.array(texts), 5))) == zlib.crc32("".join(t or "" for t in texts).encode())


@pytest.mark.parametrize("step", ["count", "candidates", "places", "signatures", "passages"])
def test_python_workers_hold_little_for_each_batch(step):
    rng = np.random.default_rng(5)  # made-up words
    texts = [" ".join(map(str, rng.integers(0, 5000, 700))) for _ in range(900)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(900)), pa.array(texts)], ["id", "text"])
    none = SimpleNamespace(value=KeyFilter(zlib.compress(np.zeros(1 << (FILTER_BITS - 6), np.uint64))))
    if step == "passages":
        batch = batch.select(["text"])
    run = {
        "count": lambda: repeated_spans._count(200),
        "candidates": lambda: repeated_spans._candidates(200, none, none),
        "places": lambda: repeated_spans._places(200, none, none),
        "signatures": lambda: near_duplicates._signatures(5),
        "passages": lambda: decontamination._products(SimpleNamespace(value=(np.ones(decontamination.FEATURES, np.float32), np.ones((decontamination.FEATURES, decontamination.RANK), np.float32)))),
    }[step]()
    tracemalloc.start()
    try:
        for _ in run([batch]):
            pass
        assert tracemalloc.get_traced_memory()[1] < (80e6 if step == "passages" else 60e6)
    finally:
        tracemalloc.stop()


def test_filters_of_few_keys_are_small_and_lose_none(spark):
    keys = np.random.default_rng(6).integers(-(2**63), 2**63, 3000)
    found = key_filter(spark.createDataFrame([(int(k),) for k in keys[:1000]], "key long"), "key")
    assert found.bits.nbytes <= 1 << 20
    assert passes(found, keys[:1000].view(np.uint64)).all()
    assert passes(found, keys[1000:].view(np.uint64)).sum() < 40
    assert not passes(key_filter(spark.createDataFrame([], "key long"), "key"), keys.view(np.uint64)).any()
