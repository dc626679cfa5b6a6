"""Languages, decontamination, tokens, packing, quality, shards, URLs and personal data on small made-up rows."""

import hashlib
import re
import time
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from conftest import data_dir
from demandlab.llm import contamination, jobs, language, packing, personal_data, quality, sharding, token_store, url_filter
from demandlab.llm.tokens import Encoder, encoder, read_tokenizer
from tests.llm.conftest import PASSAGE, WORDS


def test_words_are_encoded_as_the_library_encodes_the_text():
    plain = Tokenizer.from_str(read_tokenizer())
    plain.encode_special_tokens = True
    texts = ["", " ", "a  b ", "x.\nY z,\n\n q", "it's  12 é ü.", "日本語 。 a", "a\x1c b\0 c", "<|endoftext|> a", "\n a\tb c.\n"]
    for text in texts * 2:
        assert np.frombuffer(encoder(read_tokenizer()).encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_columns_are_encoded_as_the_library_encodes_each_text():
    plain = Tokenizer.from_str(read_tokenizer())
    plain.encode_special_tokens = True
    # Made-up runs of what tokenizers cut by rules of their own: white space beyond ASCII, apostrophes, signs, digits, other scripts.
    parts = [*" \n\t'.,#_5²½aséß日—", "\u00a0", "\u3000", "\u2028", "\x1c", "'ll", "'t", "  ", "word", "<|endoftext|>"]
    rng = np.random.default_rng(5)
    texts = [None, "", *("".join(rng.choice(parts, size)) for size in rng.integers(0, 12, 5000)), "é\u00a0 ", "x", ""]
    found = encoder(read_tokenizer()).encode_all(pa.array(texts), b"\1\0\0\0").to_pylist()
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [plain.encode(x or "", add_special_tokens=False).ids + [1] for x in texts]


def test_a_word_is_encoded_once_whatever_sign_follows(monkeypatch):
    known, asked = Encoder(read_tokenizer()), []
    letters = known._letters
    monkeypatch.setattr(known, "_letters", lambda words: asked.extend(words) or letters(words))
    known.encode_all(pa.array(["a river, a river; (river)\nriver... a river", "river\nriver! a river's"]))
    assert sorted(asked) == [" a", " river", "a", "river"]


def test_tokenizers_with_other_rules_get_whole_texts():
    letters = pre_tokenizers.ByteLevel.alphabet()
    plain = Tokenizer(models.BPE(vocab={x: k for k, x in enumerate([*sorted(letters), "a,"])}, merges=[("a", ",")]))
    plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    assert np.frombuffer(encoder(plain.to_str()).encode("a, a,b"), "<u4").tolist() == plain.encode("a, a,b").ids


def test_runs_of_spaces_that_are_tokens_stay_whole():
    letters = pre_tokenizers.ByteLevel.alphabet()
    model = models.BPE(vocab={x: k for k, x in enumerate([*sorted(letters), "ĠĠ"])}, merges=[("Ġ", "Ġ")])
    plain = Tokenizer(model)
    plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    known = encoder(plain.to_str())
    for text in [" ", "  a", "a b", "a   b", "a    b ", "a   b"]:
        assert np.frombuffer(known.encode(text), "<u4").tolist() == plain.encode(text).ids


def test_held_out_languages_are_told(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, data_dir("sf0.01")).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found) > 100


def test_texts_without_letters_are_undetermined(documents):
    docs = documents(PASSAGE, None, "", "123 — !", "é")
    profiles = language.language_profiles(docs)
    assert [r.lang_pred for r in language.identify_language(docs, profiles).orderBy("doc_id").collect()] == ["en", "und", "und", "und", "en"]
    assert language.drop_undetermined(docs, profiles).count() == 2
    assert {r.lang_pred for r in language.identify_language(docs, profiles.limit(0)).collect()} == {"und"}


def test_several_benchmark_blocks_find_what_one_finds(spark, documents, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 10)
    items = spark.createDataFrame([("a", PASSAGE), ("b", PASSAGE[4:])], "item_id string, text string")
    row = contamination.find_contamination(documents(PASSAGE), items).first()
    assert row.n_hit == len(WORDS) and sorted(x.item_id for x in row.matches) == ["a", "b"]


def test_stored_tokens_and_packed_pieces_round_trip(spark, documents, scratch):
    texts = [PASSAGE * 40, None, "", "a b", "a b", PASSAGE]
    docs = documents(*texts)
    ids = [np.append(np.frombuffer(encoder(read_tokenizer()).encode(x or ""), "<u4"), np.uint32(9)) for x in texts]
    token_store.write_tokens(docs, scratch + "/ids", read_tokenizer(), end_id=9)
    stored = token_store.read_tokens(spark, scratch + "/ids")
    assert [r.ids for r in stored.orderBy("part", "place").collect()] == [x.tolist() for x in ids]
    places = [(r.doc_id, r.start, r.ids_crc32) for r in token_store.token_positions(stored, zlib.crc32).orderBy("doc_id").collect()]
    assert places == [(k, sum(map(len, ids[:k])), zlib.crc32(x.tobytes())) for k, x in enumerate(ids)]
    pieces = packing.pack(docs, read_tokenizer(), end_id=9).orderBy("doc_id", "start").collect()
    for k, x in enumerate(ids):
        assert b"".join(p.ids for p in pieces if p.doc_id == k) == x.tobytes()
    for key in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == key)
        assert [at for at, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 2048
    assert packing.pack(docs.limit(0), read_tokenizer()).count() == 0


def test_related_documents_share_sequences_among_many_shards(documents, monkeypatch):
    # Each topic has 12 words of its own, of which a document holds 8 among 80 words that all topics use.
    monkeypatch.setattr(packing, "SHARD_WORDS", 4000)
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.permutation([*(f"topic{k % 60}word{x}" for x in rng.permutation(12)[:8]), *(f"usual{x}" for x in rng.integers(0, 300, 80))]))
             for k in range(1800)]
    pieces = packing.pack(documents(*texts), read_tokenizer()).select("doc_id", "sequence_id").distinct().collect()
    assert {p.doc_id for p in pieces} == set(range(1800)) and len({p.sequence_id >> 32 for p in pieces}) > 30
    topics = {}
    for p in pieces:
        topics.setdefault(p.sequence_id, []).append(p.doc_id % 60)
    related = [own.count(x) > 1 for own in topics.values() for x in own]
    assert sum(related) > 0.8 * len(related)


def test_neighbours_are_ranked_by_all_shared_words():
    # The first text shares one rare word with each of ten others, and thirty less rare ones with the last.
    many = " ".join(f"less{x}" for x in range(30))
    texts = pa.array([" ".join(f"rare{x}" for x in range(10)) + " " + many, *(f"rare{x} other{x}" for x in range(10)), many + " end", many + " end"])
    _, term, _, words = packing._terms(texts)
    rarity = np.log1p(len(texts) / np.maximum(1, np.bincount(term, minlength=1 << 18)))
    order = packing._related_order(texts, np.full(len(texts), 50), rarity, words.mean())
    assert order[:3] == [0, 11, 12] and sorted(order) == list(range(len(texts)))


def test_quality_learns_words_and_leans_on_sites(spark):
    texts = [("good " if k % 2 else "awful ") + WORDS[k % 20] for k in range(60)] + [None]
    docs = spark.createDataFrame([(k, x, f"h{k % 3}", None) for k, x in enumerate(texts)], "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(k, bool(k % 2)) for k in range(40)] + [(99, None)], "doc_id long, good boolean")
    rows = {r.doc_id: r for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert len(rows) == 61 and all(rows[k].kept == bool(k % 2) for k in range(60))
    assert {r.text_score for r in quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_shards_are_near_equal_though_one_key_has_most_rows(spark):
    rows = [(None if k < 20 else 5 if k < 2000 else k, 1 + k % 50) for k in range(3000)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "key long, size long"), "key", "size", 7).collect()
    size = [sum(r["size"] for r in got if r.shard == s) for s in range(7)]
    assert len(got) == 3000 and max(size) - min(size) <= 100
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got))) for s in range(7))


def test_blocks_reach_aliases_and_allows_come_first(spark):
    pages = spark.createDataFrame([(1, "http://a.test/x", '<link rel="canonical" href="https://b.bad/x">'), (2, "http://c.test/", None),
                                   (3, "http://d.test/?q", '<meta http-equiv="refresh" content="0; url=/ok/1">'), (4, None, None), (5, "nothing", "")],
                                  "page_id long, url string, html string")
    rules = spark.createDataFrame([("bad", "/", "block"), ("d.test", "/ok/", "allow")], "host string, path string, verdict string")
    more = spark.createDataFrame([("http://d.test/?q", "http://e.bad/"), ("http://f.test", "http://c.test/")], "a string, b string")
    links = url_filter.declared_links(pages)
    assert {tuple(r) for r in links.collect()} == {("http://a.test/x", "https://b.bad/x"), ("http://d.test/?q", "http://d.test/ok/1")}
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules, links.unionByName(more)).collect()}
    assert got == {1: ("a.test", None, "block"), 2: ("c.test", None, "allow"), 3: ("d.test", None, "allow"), 4: ("", None, "allow"), 5: ("", None, "allow")}


def test_patterns_reveal_identifiers_without_a_known_form(documents):
    # Addresses and numbers are made up for the test.
    texts = [f"please write to person{k}@mail.example now" for k in range(9)] + ["Please write to person77(at)mail now", "she has 77(b) apples", None]
    got = {r.doc_id: [(x.kind, x.value, x.by_form) for x in r.spans] for r in personal_data.find_personal_data(documents(*texts)).collect()}
    assert got[0] == [("email", "person0@mail.example", True)]
    assert got[9] == [("email", "person77(at)mail", False)] and got[10] == [] and got[11] == []


def test_every_word_behind_a_pattern_is_a_candidate(documents):
    # Addresses are made up for the test. "it is" mostly precedes ordinary words, "write to" only addresses.
    texts = [f"é please  write\nto person{k}@mail.example now" for k in range(9)] + ["Please write to jane.doe(at)mail now"]
    texts += [f"it is who{k}@mail.example" for k in range(9)] + [f"it is {word}" for word in WORDS[:12]] + ["it is room7"]
    got = [(texts[r.doc_id][x.start:x.end], x.by_form) for r in personal_data.find_personal_data(documents(*texts)).collect() for x in r.spans]
    assert [x for x, by_form in got if not by_form] == ["jane.doe(at)mail"] and len(got) == 19


def test_revealed_identifiers_lead_to_further_patterns(documents):
    # Addresses are made up for the test. "reach me" stands before no known form, only before what "write to" reveals.
    texts = [f"please write to person{k}@mail.example now" for k in range(200)]
    texts += [f"please write to user-{word}(at)mail now" for word in WORDS[:9]] + [f"you reach me user-{word}(at)mail here" for word in WORDS[:9]]
    texts += ["you reach me jane(at)mail here", "my friends and me went home"]
    got = {r.doc_id: [(x.value, x.by_form) for x in r.spans] for r in personal_data.find_personal_data(documents(*texts)).collect()}
    assert got[200] == [(f"user-{WORDS[0]}(at)mail", False)] and got[218] == [("jane(at)mail", False)] and got[219] == []


def test_seeds_side_by_side_and_after_long_words(documents):
    # Addresses are made up for the test.
    texts = [f"{'x' * 90} write to a{k}@mail.example b{k}@mail.example" for k in range(9)] + ["y write to jane(at)mail"]
    got = {r.doc_id: [x.value for x in r.spans] for r in personal_data.find_personal_data(documents(*texts)).collect()}
    assert got[9] == ["jane(at)mail"] and got[0] == ["a0@mail.example", "b0@mail.example"]


BASE_FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def base_spans(text):
    """kind:start:end of every match that passes its check, by plain search."""
    def luhn(digits):
        return sum(sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0
    for kind, form in BASE_FORMS.items():
        for match in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if {"email": True, "ip": kind == "ip" and max(map(int, match[0].split("."))) < 256, "card": 16 <= len(digits) <= 19 and luhn(digits),
                    "phone": 8 <= len(digits) <= 15}[kind]:
                yield f"{kind}:{match.start()}:{match.end()}"


def test_known_forms_in_the_given_documents(spark):
    rows = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text").collect()
    want = {r.doc_id: hashlib.sha256(",".join(base_spans(r.text)).encode()).hexdigest() for r in rows}
    got = jobs.personal_data_spans(spark, data_dir("sf0.001")).collect()
    assert {r.doc_id: r.base_sha256 for r in got} == want and sum(r.n_email for r in got) > 0


def test_very_short_items_remove_nothing(spark, documents):
    items = spark.createDataFrame([(1, "yes"), (2, "the river runs past old")], "item_id int, text string")
    left = contamination.drop_contaminated(documents("Yes indeed", PASSAGE, None, ""), items)
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 3]


def test_documents_without_neighbours_take_no_time():
    texts = pa.array([None, "", " "] * 60_000 + [f"word{k}" for k in range(20_000)])
    began = time.monotonic()
    order = packing._related_order(texts, np.ones(len(texts), np.int64), np.ones(1 << 18), 1.0)
    assert sorted(order) == list(range(len(texts))) and time.monotonic() - began < 30


def test_known_forms_are_checked(documents):
    # Numbers are made up for the test; the first card number passes the Luhn test.
    text = "é 1.2.3.400 1.2.3.4, 4111 1111 1111 1111, 4111111111111112, +49 (30) 1234-567 x +1 2"
    spans = personal_data.find_personal_data(documents(text)).first().spans
    assert [(x.kind, text[x.start:x.end]) for x in spans] == [
        ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-567")]
