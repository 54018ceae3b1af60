"""Text operators against brute-force versions, on small rows made up for these tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallystar.llm import bpe, exact, lines, packing, ppm, privacy, simhash, toxicity

SCHEMA = "doc_id long, text string, ids string, score string, normal string"
WORDS = [f"w{n}x{n * 7 % 97}" for n in range(400)]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", "", ".", ",", ".\n"]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (1, prose(1, 300)), (2, prose(1, 300)), (3, prose(2, 90) + " end"), (4, None), (5, ""), (6, " \t\n"), (7, "é ü 漢字 <|endoftext|>"),
        (8, prose(3, 4000)), (9, prose(2, 90) + " End"), (None, "no id"), (10, "twice"), (10, "twice"), (11, " " * 120_000 + "x"),
    ]
    return spark.createDataFrame([(n, text, "a", "b", "c") for n, text in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def whole(docs):
    return Counter((row.doc_id, row.text or "") for row in docs.collect())


def test_long_texts_encode_like_short_ones_and_decode_back(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = bpe.encode_texts(docs, path).collect()
    assert Counter((row.doc_id, bytes(row.decoded).decode()) for row in rows) == whole(docs)
    encoder = bpe.rank_encoder(bpe.read_ranks(path))
    text = prose(4, 30_000) + "  \n\n  " + "a" * 5000
    assert len(text) > bpe.SPAN_CHARS and encoder.encode(text) == encoder.by_pattern.encode_ordinary(text)
    assert bpe.encode_texts(empty, path).count() == 0


def test_packing_places_every_token_once(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_documents(docs.where("doc_id is null or doc_id <> 10"), path, capacity=256, open_windows=2).collect()
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    for doc_id in set(texts) - {10}:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(bytes(p.ids), "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist() and own[0].doc_tokens == len(ids)
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 256 and sum(sequences.values()) > 0.9 * 256 * len(sequences)
    assert packing.pack_documents(empty, path).count() == 0


def test_exact_groups(docs, empty):
    normal = lambda text: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
    groups = {}
    for row in docs.collect():
        groups.setdefault(normal(row.text), []).append(row.doc_id)
    rows = exact.group_equal_texts(docs).collect()
    assert len(rows) == docs.count()
    by_digest = {hashlib.sha256(text.encode()).hexdigest(): ids for text, ids in groups.items()}
    for row in rows:
        ids = by_digest[row.text_sha256]
        assert row.doc_id in ids and row.group_size == len(ids) and row.keep_id == min(ids, key=lambda n: n or 0) and row.kept == (row.doc_id == row.keep_id)
    assert exact.group_equal_texts(empty).count() == 0


def test_simhash_finds_all_links_between_fingerprints(spark, docs, empty):
    rng, prints = random.Random(5), []
    for _ in range(60):
        prints.append(rng.getrandbits(64))
        for _ in range(rng.randint(0, 6)):
            prints.append(prints[-1] ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))))
    group = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 4 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {p: new if g == old else g for p, g in group.items()}
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    links = simhash.link_prints(spark.createDataFrame([(signed(p),) for p in set(prints)], "print long"))
    assert all(((row.a ^ row.b) & ((1 << 64) - 1)).bit_count() <= 4 for row in links.collect())
    roots = {row.node: row.root for row in simhash.connected_components(links).collect()}
    found, wanted = {}, {}
    for p in set(prints):
        found.setdefault(roots.get(signed(p), signed(p)), set()).add(p)
        wanted.setdefault(group[p], set()).add(p)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, wanted.values()))

    groups = {row.doc_id: row.component_id for row in simhash.near_duplicates(docs).collect()}
    assert groups[2] == 1 and groups[5] == groups[6] == 4 and groups[8] == 8
    assert simhash.near_duplicates(empty).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(docs, max_bits=5)


def test_later_documents_lose_shared_passages_only(spark, docs, empty):
    passage, own = prose(20, 60).replace("\n", " ") + ".", [prose(n, 50).replace("\n", " ") + "." for n in range(21, 25)]
    rows = [(1, f"{own[0]}\n{passage}\n{own[1]}"), (2, f"{own[2]}\n{passage}"), (3, f"{passage}\n{own[3]}\n{passage}"), (4, "Short line.\nShort line."), (5, "Short line.")]
    cleaned = lines.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {row.doc_id: row.text.strip() for row in cleaned.collect()}
    assert texts == {1: rows[0][1], 2: own[2], 3: own[3], 4: rows[3][1], 5: rows[4][1]}
    odd = lines.drop_repeated_passages(docs)
    assert odd.columns == [*docs.columns, "passages"] and odd.count() == docs.count()
    assert odd.where("doc_id = 2").first().text == "" and odd.where("doc_id = 4").first().text is None
    assert lines.drop_repeated_passages(empty).count() == 0


def shared_runs(texts: dict, words: int) -> set:
    """Documents that hold a run of so many words that an earlier one holds."""
    seen, later = set(), set()
    for doc_id, text in sorted(texts.items()):
        own = text.split()
        runs = {tuple(own[i : i + words]) for i in range(len(own) - words + 1)}
        later |= {doc_id} if runs & seen else set()
        seen |= runs
    return later


def test_no_long_passage_is_left_in_two_documents(spark, monkeypatch):
    monkeypatch.setattr(lines, "LATER_PER_COPY", 3)
    rng = random.Random(11)
    source = [prose(n, 400).split() for n in range(30, 36)]
    texts = {}
    for doc_id in range(60):
        own = prose(100 + doc_id, rng.randint(5, 120)).split()
        for _ in range(rng.randint(0, 3)):  # passages that begin and end inside sentences
            start, at = rng.randrange(300), rng.randint(0, len(own))
            own[at:at] = source[rng.randrange(6)][start : start + rng.randint(50, 90)]
        texts[doc_id] = " ".join(own)
    assert len(shared_runs(texts, 50)) > 20
    cleaned = lines.drop_repeated_passages(spark.createDataFrame([(n, text, "own") for n, text in texts.items()], "doc_id long, text string, passages string"), passages=None)
    left = {row.doc_id: row.text for row in cleaned.collect()}
    assert cleaned.columns == ["doc_id", "text", "passages"] and not shared_runs(left, 50)
    # Nothing but words of the text goes, and nothing that no other document holds.
    for doc_id, text in texts.items():
        gone = Counter(text.split()) - Counter(left[doc_id].split())
        assert not Counter(left[doc_id].split()) - Counter(text.split()) and (not gone or gone.total() >= 40)


def test_passages_without_blanks_are_measured_by_characters(spark):
    rng = random.Random(12)
    signs = lambda n: "".join(rng.choice("的一是不了人我在有他这中大来上国") + ("。" if i % 30 == 29 else "") for i in range(n))
    passage, own = signs(120), [signs(60) for _ in range(3)]
    rows = [(1, own[0] + passage), (2, own[1] + passage + own[2])]
    left = {row.doc_id: row.text for row in lines.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left[1] == rows[0][1] and len(left[2]) <= len(own[1] + own[2]) + 4


def test_personal_data_matches_plain_patterns(spark, docs, empty):
    text = "é a@b.c.d@e.f, 1.2.3.4.5.6.7.8 x 300.1.1.1 card 4111 1111 1111 1111 no 4111111111111112 +1 (555) 010-9999 +12 " + "9" * 20_000 + "a" * 20_000
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    row = privacy.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    found = [(s.kind, s.start, s.end) for s in row.spans]
    possible = [(kind, m.start(), m.end()) for kind, pattern in plain.items() for m in re.finditer(pattern, text[:150])]
    assert set(found) <= set(possible) and [kind for kind, *_ in found] == ["email", "ip", "ip", "card", "phone"]
    assert privacy.personal_data(docs).count() == docs.count() and privacy.sanitise(empty).count() == 0


def test_terms_that_reveal_an_entity_are_removed(spark):
    # Made-up names and addresses.
    rows = [(n, f"{prose(n, 20)} Quenby {WORDS[n]} quen@example.org {WORDS[n + 9]} for all") for n in range(6)] + [(n, prose(n, 30) + " for all") for n in range(6, 60)]
    clean = {row.doc_id: row.text for row in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("Quenby" not in clean[n] and "[EMAIL]" in clean[n] and clean[n].endswith("for all") for n in range(6))
    assert all(clean[n] == text for n, text in rows[6:])


def test_revealing_terms_are_removed_wherever_they_occur(spark):
    # Made-up names and addresses; each address occurs in two texts, its owner's name far from it and once without it.
    names = [f"Quen{a}{b}" for a in "bdfg" for b in "aeiou"]
    far = lambda n: f"{names[n % 20]} {prose(n, 30)} {names[n % 20].lower()}x@example.org {prose(n + 100, 30)} {names[n % 20]} for all"
    rows = [(n, far(n)) for n in range(40)] + [(40, f"{prose(40, 30)} {names[0]} for all")] + [(n, prose(n, 30) + " for all") for n in range(41, 900)]
    clean = {row.doc_id: row.text for row in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(names[n % 20] not in clean[n] and "[EMAIL]" in clean[n] and clean[n].endswith("for all") for n in range(40))
    assert names[0] not in clean[40] and all(clean[n] == text for n, text in rows[41:])


def test_words_of_edited_copies_reveal_nothing(spark):
    # Made-up addresses; the copies differ on both sides of the address.
    copy = lambda n, a: f"Brindle farrow {prose(n, 9)} ostrey {a} {n}@example.org {a} quillam {prose(n, 9)} vantry mellow"
    rows = [(k, copy(0, "ab"[k])) for k in range(2)] + [(n, prose(n, 30)) for n in range(2, 400)]
    terms = privacy.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("size(terms) > 0")
    assert {text[t.start : t.end] for row in terms.collect() for text in [rows[row.doc_id][1]] for t in row.terms} == set()


def test_model_probabilities_add_up_and_words_are_counted(spark, docs, empty):
    grams, _, real = ppm.byte_grams([b"abracadabra", b"banana", b""])
    trie = ppm.Trie(*np.unique(grams[real], return_counts=True))
    for context in (b"dabra", b"zzzzz", b"anana", ppm.END * 5):
        after = (int.from_bytes(context, "big") << 8) + np.arange(256)
        assert np.isclose((10 ** trie.costs(after)).sum(), 1)
    rows = ppm.score_texts(docs, ~ppm.held_out(ppm.F.col("doc_id"))).collect()
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    learned = Counter(t for r in docs.collect() if r.doc_id is None or zlib.crc32(str(r.doc_id).encode()) % 10 for t in tokens(r.text))
    total, divisor = sum(learned.values()), sum(learned.values()) + 0.1 * (len(learned) + 1)
    wanted = sorted((r.doc_id or 0, len(tokens(r.text)), sum(t in learned for t in tokens(r.text)), total, round(sum(np.log10((learned[t] + 0.1) / divisor) for t in tokens(r.text)), 6)) for r in docs.collect())
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == wanted
    assert all(row.score < 0 for row in rows) and ppm.score_texts(empty, ppm.F.lit(True)).count() == 0


def test_model_scores_are_the_same_in_parts_and_without_training_texts(spark, docs, monkeypatch):
    scores = lambda learn_from: sorted((row.doc_id or 0, row.n_tokens, row.n_known, round(row.base_score, 6), round(row.score, 6)) for row in ppm.score_texts(docs, learn_from).collect())
    learn_from = ~ppm.held_out(ppm.F.col("doc_id"))
    whole = scores(learn_from)
    monkeypatch.setattr(ppm, "PART_ENTRIES", 2000)
    assert scores(learn_from) == whole
    # Nothing is known: every byte is one of 256.
    for doc_id, n_tokens, n_known, base, score in scores(ppm.F.lit(False)):
        assert n_known == 0 and base == 0 and score < 0


def test_classifier_tells_held_out_texts_apart(spark, docs, empty):
    # Made-up insults among made-up words.
    text = lambda n: prose(n, 60) + (" you grumblenook " if n % 4 == 0 else " ") + prose(n + 1000, 60)
    rows = spark.createDataFrame([(n, text(n), int(n % 4 == 0)) for n in range(400)], "doc_id long, text string, label int")
    model = toxicity.fit(rows.where("doc_id < 300").select("text", "label"))
    scores = {row.doc_id: row.score for row in toxicity.score_texts(rows.where("doc_id >= 300"), model).collect()}
    assert all((score >= toxicity.THRESHOLD) == (n % 4 == 0) for n, score in scores.items())
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    one_class = toxicity.fit(rows.where("label = 0").select("text", "label"))
    assert toxicity.score_texts(docs, one_class).where("score between 0 and 0.1").count() == docs.count()
    assert toxicity.score_texts(empty, toxicity.fit(empty.selectExpr("text", "0 AS label"))).count() == 0
