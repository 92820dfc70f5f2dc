"""Results of the operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nearspark.llm import binary_search, bpe, fingerprint, language_id, line_dedup, mixing, near_dup, pii, quality, secrets

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "no", "ra", "su") for b in ("", "l", "n", "r", "s", "t")]


def _texts(seed, n, length=40):
    pick = random.Random(seed)
    return [" ".join(pick.choices(WORDS, k=length)) for _ in range(n)]


def test_near_duplicates_match_a_full_comparison(spark):
    pick = random.Random(3)
    base = _texts(1, 6, 60)
    texts = []
    for text in base:
        for _ in range(12):  # copies with none to five words changed
            words = text.split()
            for at in pick.sample(range(60), pick.randrange(6)):
                words[at] = pick.choice(WORDS)
            texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_dup.near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == label


def test_groups_in_parts_give_the_same_components(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"{_texts(1, 1)[0]} end{i}") for i in range(40)], "doc_id bigint, text string")
    monkeypatch.setattr(near_dup, "PART_SIGNATURES", 6)
    monkeypatch.setattr(near_dup, "PART_SHINGLES", 200)
    assert {r.component_id for r in near_dup.near_duplicates(docs).collect()} == {0}


@pytest.mark.parametrize("filter_bytes", [1 << 13, 1 << 20])
def test_repeated_lines_go_and_others_stay(spark, filter_bytes):
    # The small filter lets most lines through, which must not change the result.
    texts = [f"own line {i}\n Shared Line \n\nshared line\nrare {i // 2}" for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = line_dedup.drop_repeated_lines(docs, 3, filter_bytes=filter_bytes).select("doc.doc_id", "text", "n_lines", "n_dropped")
    assert sorted(map(tuple, got.collect())) == [(i, f"own line {i}\n\nrare {i // 2}", 5, 2) for i in range(12)]
    first = line_dedup.drop_repeated_lines(docs, 3, keep_first=True).select("doc.doc_id", "n_dropped")
    assert {r.doc_id: r.n_dropped for r in first.collect()} == {0: 1} | {i: 2 for i in range(1, 12)}


@pytest.fixture(scope="module")
def tokenizers():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    return Tokenizer.from_file(path), bpe.read_vocabulary(path)


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.lists(st.sampled_from(["<|endoftext|>", "it's", " ", "\n\n", "été", "12a", "你好"])).map("".join))
def test_tokens_match_the_library_and_decode(tokenizers, text):
    library, own = tokenizers
    ids = bpe.encode_text(own, text)
    assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert bpe.decode_ids(own, ids) == text


def test_mixture_meets_targets_and_repeats_at_most_three_times(spark):
    sizes = {"a": [40] * 30, "b": [10] * 20, "c": [3], None: [25] * 8}
    rows = [(s, " ".join(["w"] * n)) for s, own in sizes.items() for n in own]
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(rows)], "doc_id bigint, text string, source string")
    taken = Counter()
    for r in mixing.mix_sources(docs).collect():
        taken[rows[r.doc_id][0]] += r.taken
        assert r.taken <= 3 * r["size"]
    # 1603 words by 5, 2, 1, 5: c and the null source stop at three times their size, then b; a gets the rest.
    assert taken == {"c": 9, None: 600, "b": round(994 * 2 / 7), "a": round(994 * 5 / 7)}


def test_classifier_on_held_out_documents(spark):
    good = _texts(5, 300)
    bad = [" ".join(w + "$$$" for w in t.split()) if i % 2 else " ".join(t.split()[:2] * 20) for i, t in enumerate(_texts(6, 60))]
    truth = {i: int(i < 300) for i in range(360)}
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id bigint, text string")
    # Only good documents have a label.
    labels = spark.createDataFrame([(i, 1) for i, good in truth.items() if good], "doc_id bigint, quality int")
    scored = [r for r in quality.score_quality(docs, labels).collect() if r.held_out]
    assert len(scored) > 40 and np.mean([r.predicted == truth[r.doc_id] for r in scored]) >= 0.95


def test_prior_comes_from_the_highest_scores():
    # 60 good and 40 bad documents a hundred; only bad ones have the lowest scores.
    good, bad = np.array([0, 10, 200, 390]), np.array([300, 90, 10, 0])
    assert abs(quality.estimate_prior(good, good + bad) - 0.6) < 0.02


def test_sketches_merge_and_estimate():
    a, b = (" ".join(_texts(s, 1, 3000)) for s in (1, 2))
    own, other = fingerprint.sketch(a), fingerprint.sketch(b)
    assert np.array_equal(fingerprint.merge(own, other), fingerprint.merge(other, own))
    assert fingerprint.resemblance(own, own) == 1 and fingerprint.resemblance(own, other) < 0.05
    assert abs(fingerprint.distinct_shingles(own) / 2996 - 1) < 0.25
    assert fingerprint.containment(own, fingerprint.sketch(a + " " + b)) > 0.8


def test_each_document_is_compared_with_the_next(spark, monkeypatch):
    monkeypatch.setattr(fingerprint, "_RANGE_DOCS", 3)
    docs = spark.createDataFrame([(i * 7, f"{i}" * (i + 4)) for i in range(20)], "doc_id bigint, text string")
    texts = {r.doc_id: r.text for r in docs.collect()}
    import hashlib

    for r in fingerprint.fingerprints(docs).collect():
        text, after = texts[r.doc_id], texts[(r.doc_id + 7) % 140]
        cut = len(text) // 4
        assert r.edited_sha256 == hashlib.sha256((text[: len(text) - cut] + after[:cut]).encode()).hexdigest()


def test_nearest_codes_match_a_full_comparison(spark, monkeypatch):
    # Small blocks, so that the index has several parts and each of them several pieces.
    monkeypatch.setattr(binary_search, "BLOCK_CODES", 100)
    monkeypatch.setattr(binary_search, "BLOCK_QUERIES", 2)
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(60, 40)), 5, axis=0) + rng.normal(size=(300, 40)) * 0.4
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    got = binary_search.nearest_codes(vectors, vectors.where("vec_id % 50 = 0"), k=7, bits=40).collect()
    distance = ((points > 0)[:, None] != (points > 0)[None]).sum(2)
    want = set()
    for q in range(0, 300, 50):
        order = [i for i in np.lexsort((np.arange(300), distance[q])) if i != q][:7]
        want |= {(q, rank + 1, i, distance[q, i]) for rank, i in enumerate(order)}
    assert {tuple(r) for r in got} == want


def test_code_width_follows_the_vectors_and_copies_of_a_code_rank_by_id(spark):
    # Vectors 0 to 29 are equal; the others differ from them, and in part from each other, beyond component 64.
    rows = [(i, [1.0] * 70) for i in range(30)] + [(30 + i, [1.0] * (69 - i) + [-1.0] * (i + 1)) for i in range(3)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = binary_search.nearest_codes(vectors, vectors.where("vec_id in (2, 29, 32)"), k=3)
    want = [(2, 1, 0, 0), (2, 2, 1, 0), (2, 3, 3, 0), (29, 1, 0, 0), (29, 2, 1, 0), (29, 3, 2, 0), (32, 1, 31, 1), (32, 2, 30, 2), (32, 3, 0, 3)]
    assert sorted(map(tuple, got.collect())) == want


def test_copied_secrets_are_examples_and_own_ones_live(spark):
    # Made-up credentials: the first is with four owners, the second with one.
    copied, own = 'password = "0123456789abcdef01"', "see https://user:s3cretWord@host/"
    rows = [(i, copied, f"owner{i}") for i in range(4)] + [(4, own, "owner0")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    spans = {r.doc_id: r.spans for r in secrets.scan_secrets(docs, "source", "doc_id").collect()}
    assert [(s.kind, s.n_owners, s.live) for s in spans[0]] == [("assign", 4, False), ("hex", 4, False)]
    assert [(s.kind, s.n_owners, s.live) for s in spans[4]] == [("address", 1, True)]


def test_personal_data_patterns():
    # Made-up personal data.
    text = "mail a.b@c.example.org or @x.y, host 10.20.30.400 1.2.3.4, card 4111 1111 1111 1111, call +1 (212) 555-0100."
    found = [(kind, text[a:b]) for kind, a, b in sorted(pii.strict_spans(text), key=lambda s: s[1])]
    assert found == [("email", "a.b@c.example.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100")]
    assert pii.strict_spans("1" * 200_000 + "a" * 200_000) == []


def test_labelers_that_agree_are_believed():
    votes = np.array([[2, 2, 2], [2, 2, 1], [0, 0, 2], [0, 0, 0]])
    sure = pii.vote_probabilities(votes, np.array([50, 50, 20, 80]))
    assert sure[0] > 0.9 and sure[1] > 0.9 and sure[2] < 0.1 and sure[3] < 0.1


def test_host_decides_about_a_page_without_text(spark):
    english, german = "the cat and the dog were in the house with us", "der hund und die katze waren mit uns in dem haus"
    known = spark.createDataFrame([(english, "en"), (german, "de-AT")], "text string, lang string")
    pages = [(i, "http://a.example.de/", f"<html lang=en><p>{german}</p>") for i in range(9)]
    pages += [(i, "http://b.example.com/", f"<html lang=en><p>{english}</p>") for i in range(10, 19)]
    pages += [(20, "http://a.example.de/x", "<html lang=en>"), (21, "http://b.example.com/x", "")]
    got = language_id.identify_languages(spark.createDataFrame(pages, "page_id bigint, url string, html string"), known)
    assert {r.page_id: r.language for r in got.collect()} == {i: "de" if i < 10 or i == 20 else "en" for i, *_ in pages}


def test_a_page_is_not_its_own_prior(spark):
    english, german = "the cat and the dog were in the house with us", "der hund und die katze waren mit uns in dem haus"
    known = spark.createDataFrame([(english, "en"), (german, "de")], "text string, lang string")
    pages = [(i, f"http://h{i}.example/", f"<p>{(english, german)[i % 2]}</p>") for i in range(8)]
    # The short text of the last page fits both languages; alone on its host and suffix, it learns nothing from itself.
    pages.append((8, "http://alone.test/", "<p>us</p>"))
    got = language_id.identify_languages(spark.createDataFrame(pages, "page_id bigint, url string, html string"), known)
    row = {r.page_id: r for r in got.collect()}
    text = language_id.trigram_buckets("us")
    languages, logs = language_id.train_trigrams(known)
    own = np.exp(logs[:, text].sum(axis=1) * min(1.0, language_id.TEXT_WEIGHT / len(text)))
    assert row[8].language == languages[own.argmax()]
    assert row[8].probability == pytest.approx((own / own.sum()).max(), abs=0.02)


def test_ranges_tell_close_sets():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 3000, dtype=np.uint64) * np.uint64(2)
    # Sets of 1000 that share 900, 850 and 600 values with the first: similarities 0.82, 0.74 and 0.43.
    sets = [np.sort(np.concatenate([base[:n], base[1000 + 300 * i : 2000 - n + 300 * i]])) for i, n in enumerate((1000, 900, 850, 600))]
    minima = np.stack([near_dup.range_minima(s) for s in sets])
    assert near_dup.close_enough(minima, 0, np.array([1, 2, 3])).tolist() == [True, True, False]
    assert near_dup.similar_sets(np.array([s.tobytes() for s in sets], dtype=object))(0, np.array([1, 2, 3])).tolist() == [True, False, False]


def test_collisions_are_counted_in_full_or_given_up():
    rng = np.random.default_rng(6)
    marks = rng.integers(0, 2, (200, near_dup.COORDINATES)).astype(np.uint8)
    others = np.arange(5, 200)
    want = (marks[others] == marks[3]).sum(axis=1) >= near_dup.MATCHES
    assert np.array_equal(near_dup.colliding(np.ascontiguousarray(marks.T), 3, others), want)
