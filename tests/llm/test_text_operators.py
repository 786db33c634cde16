"""The text operators on small made-up rows, against plain Python versions of what they promise.

All personal data, credentials and garbled texts here are made up for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from pricelens.llm import (
    decontamination, embedding_dups, line_dups, minhash_dups, personal_data, quality_classifier, repeated_spans,
    secret_scan, sentencepiece_codec, warc,
)
from pricelens.operators.components import connected_components
from pricelens.session import new_work_dir

WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "ran sel tim pod nug vex".split()]
SCHEMA = "doc_id long, text string, lang string, _id string, node string"


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + ("." if r.random() < 0.1 else "") for _ in range(n))


def documents(spark, texts):
    """Documents with columns whose names the operators might use themselves."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "en", "a", "b") for i, t in rows], SCHEMA)


def odd_rows(spark):
    """Null id and text, empty and blank texts, repeated rows and one id with two texts."""
    same = prose(1, 60)
    return documents(spark, [
        (1, same), (1, same), (2, same), (None, same), (3, None), (3, None), (4, ""), (5, " \n\t "), (None, None),
        (6, prose(2, 50)), (6, prose(3, 50)), (7, "one two"), (8, "One\ttwo"), (9, prose(4, 3000)),
    ])


@pytest.mark.parametrize("apply", [
    lambda d: sentencepiece_codec.encode_and_decode(d, sentencepiece_codec.default_model()),
    minhash_dups.near_duplicates, secret_scan.find_secrets, personal_data.find_personal_data,
    line_dups.without_repeated_lines, personal_data.sanitised,
    lambda d: quality_classifier.quality_scores(d, d.selectExpr("doc_id", "1 as quality")),
])
def test_every_row_gets_one_result(spark, apply):
    for docs in (odd_rows(spark), odd_rows(spark).limit(0)):
        assert apply(docs).count() == docs.count()


def test_searches_end_on_odd_and_empty_tables(spark):
    docs, none = odd_rows(spark), odd_rows(spark).limit(0)
    items = spark.createDataFrame([(1, prose(4, 3000)[200:500]), (2, None), (3, ""), (None, "one two")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, items).collect()}
    assert (9, 1) in found and {d for d, i in found if i == 1} == {9}
    assert decontamination.contained_items(none, items).count() == decontamination.contained_items(docs, items.limit(0)).count() == 0
    assert repeated_spans.documents_with_repeats(none).count() == 0
    assert {r.doc_id for r in repeated_spans.documents_with_repeats(docs).collect()} == {2, None}


def test_tokens_equal_the_library(spark):
    import sentencepiece

    texts = {0: None, 1: "  two  spaces\n\nand lines \n", 2: "é ﬁ 𝒳 🎉 \x00 ▁", 3: "a" * 5000, 4: prose(5, 400), 5: "\nx", 6: " "}
    library = sentencepiece.SentencePieceProcessor(model_file=sentencepiece_codec.default_model())
    for r in sentencepiece_codec.encode_and_decode(documents(spark, texts), sentencepiece_codec.default_model()).collect():
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids) and r.decoded == library.decode(ids)


@pytest.mark.parametrize("common_words", [0, 90])
def test_near_duplicates_equal_all_pairs(spark, common_words):
    r = random.Random(3)
    texts, common = {}, prose(99, common_words)
    for i in range(240):
        words = prose(i % 12, 80).split()
        for _ in range(r.choice([0, 1, 2, 4, 9])):
            words[r.randrange(len(words))] = r.choice(WORDS)
        words = [*common.split(), *words]
        texts[i] = " ".join(words).upper() if i % 7 == 0 else " ".join(words)

    def shingles(text):
        w = text.lower().split()
        return {tuple(w[k : k + 5]) for k in range(len(w) - 4)}

    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in range(6):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in minhash_dups.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}
    kept = minhash_dups.one_of_each_group(documents(spark, texts))
    assert sorted(x.doc_id for x in kept.collect()) == sorted(set(group.values()))


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def test_secrets_and_random_tokens(spark):
    r = random.Random(5)
    hexes = ["".join(r.choice("0123456789abcdef") for _ in range(32)) for _ in range(60)]
    texts = {i: f"é {prose(i, 20)} Password: '{h}' tokenizers_configuration_{WORDS[i]}value" for i, h in enumerate(hexes)}
    texts[99] = "see 0f1e2d3c4b5a697-8879a6b5c4d3e2f secret: token: abcdefghijklmnop AKIA" + "Q7" * 9
    found = {x.doc_id: x for x in secret_scan.find_secrets(documents(spark, texts)).collect()}
    kinds = [(s.kind, texts[99][s.start : s.end]) for s in found[99].base]
    assert kinds == [("access", "AKIA" + "Q7" * 9)]
    assert [texts[99][s.start : s.end] for s in found[99].random] == ["0f1e2d3c4b5a697-8879a6b5c4d3e2f"]
    for i, h in enumerate(hexes):
        assert [s.kind for s in found[i].base] == ["assign", "hex"] and texts[i][found[i].base[1].start :][:32] == h
        assert not found[i].random


def test_random_tokens_of_every_alphabet(spark):
    """Made-up tokens in texts whose labelled values are all hexadecimal, in a small and a larger corpus."""
    r = random.Random(8)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    alphabets = ["0123456789abcdef", upper + "234567", upper + "0123456789", upper + upper.lower() + "0123456789",
                 upper + upper.lower() + "0123456789+/"]
    tokens = {i: "".join(r.choice(alphabets[i % 5]) for _ in range(40)) for i in range(50)}
    for n in (1500, 4500):
        words = {i: f"{''.join(prose(i, 4).split()).replace('.', '')} {r.getrandbits(160):040x}" for i in range(1000, 1000 + n)}
        found = secret_scan.find_secrets(documents(spark, {i: f"see {t} here" for i, t in tokens.items()} | words)).collect()
        spans = {x.doc_id: [s.found for s in x.base + x.random] for x in found}
        assert sum(spans[i] == [t] for i, t in tokens.items()) >= 49
        assert not any(x.random for x in found if x.doc_id >= 1000)


def test_personal_data_and_telling_terms(spark):
    texts = {i: f"{prose(i, 40)} ask Quorvex at a.b@c_d@x-y.example.org or 4111 1111 1111 1111" for i in range(5)}
    texts |= {i: prose(i, 40) for i in range(5, 60)}
    texts[60] = "1.2.3.4.5.6.7.256 and 300.1.1.1, +1 (212) 555-0199 é a@b c@d.e"
    found = {x.doc_id: x for x in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert [(s.kind, texts[60][s.start : s.end]) for s in found[60].base] == [
        ("ip", "1.2.3.4"), ("phone", "+1 (212) 555-0199"), ("email", "c@d.e")]
    assert [(s.kind, texts[0][s.start : s.end]) for s in found[0].base] == [
        ("email", "c_d@x-y.example.org"), ("card", "4111 1111 1111 1111")]
    assert "Quorvex" in {s.found for s in found[0].terms} and not any(found[i].terms for i in range(5, 61))
    clean = {x.doc_id: x.text for x in personal_data.sanitised(documents(spark, texts)).collect()}
    assert "Quorvex" not in clean[0] and "[CARD]" in clean[0] and clean[7] == texts[7]


def test_quality_on_held_out_texts(spark):
    r = random.Random(1)
    texts = {i: prose(i, 60) if i % 3 else "".join(r.choice("#$%&*xX 12") for _ in range(300)) for i in range(600)}
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in texts] + [(None, 1), (3, None)], "doc_id long, quality int")
    scores = quality_classifier.quality_scores(documents(spark, texts), labels).where("held_out").collect()
    assert len(scores) > 80 and np.mean([x.predicted == (x.doc_id % 3 > 0) for x in scores]) > 0.97
    assert {x.doc_id for x in quality_classifier.accepted(documents(spark, texts), labels).collect()} >= {1, 2, 4, 5}


def test_isotonic_pools_falling_neighbours():
    at, share = quality_classifier.isotonic(np.arange(4), np.array([1, 0, 2, 4]), np.array([2, 2, 4, 4]))
    assert at.tolist() == [0, 1, 2, 2, 3, 3] and share.tolist() == [0.25, 0.25, 0.5, 0.5, 1, 1]


def test_repeated_blocks_go_wherever_they_are_shifted(spark):
    block = "\n".join(prose(i, 8) for i in range(40))
    texts = {1: block, 2: "new first line\n" + block + "\nlast", 3: prose(77, 9) + "\n" + prose(78, 9), 4: None}
    got = {x.doc_id: x for x in line_dups.without_repeated_lines(documents(spark, texts)).collect()}
    assert got[1].text == block and got[3].text == texts[3] and got[4].text is None
    assert got[2].text.startswith("new first line") and got[2].text.endswith("last") and got[2].removed_lines >= 25


def test_every_repeated_run_of_lines_goes(spark):
    texts = {1: "\n".join(f"{prose(i, 6)}\n{prose(i + 1, 6)}\nonly here {i}" for i in range(0, 80, 2))}
    texts |= {i + 2: f"new {i}\n{prose(i, 6)}\n{prose(i + 1, 6)}\nlast {i}" for i in range(0, 80, 2)}
    texts |= {100: "a\na\na", 101: "b\nb\nb\nb\nb", 102: f"{prose(0, 6)}\nx\n{prose(1, 6)}"}
    got = {x.doc_id: (x.text, x.removed_lines) for x in line_dups.without_repeated_lines(documents(spark, texts)).collect()}
    assert all(got[i] == (texts[i], 0) for i in (1, 100, 102)) and got[101] == ("b\nb", 3)
    assert all(got[i + 2] == (f"new {i}\nlast {i}", 2) for i in range(0, 80, 2))


def test_repeated_passage_goes_from_later_texts(spark):
    passage = "A river ran past the old mill near the town. " * 1 + " ".join(f"Then part {w} came along with all of its people." for w in WORDS[:6])
    texts = {1: f"{prose(1, 30)}. {passage} {prose(2, 30)}.", 2: f"{prose(3, 30)}. {passage} {prose(4, 30)}.", 3: prose(5, 90)}
    got = repeated_spans.documents_with_repeats(documents(spark, texts)).collect()
    assert [(x.doc_id, x.first_doc_ids) for x in got] == [(2, [1])]
    assert "came along" not in got[0].text and got[0].text.startswith(prose(3, 30))


def test_repeated_passage_without_sentence_ends_goes_at_any_offset(spark):
    passage = prose(50, 60).replace(".", "")
    texts = {i: f"{prose(i, 20 + i).replace('.', '')} x{i} {passage} y{i} {prose(100 + i, 45).replace('.', '')}" for i in range(1, 12)}
    texts[20] = "la " * 60
    got = {x.doc_id: x.text for x in repeated_spans.documents_with_repeats(documents(spark, texts)).collect()}
    assert got == {i: texts[i].replace(passage + " ", "") for i in range(2, 12)} | {20: "la " * 25}


def test_benchmark_items_equal_all_pairs(spark):
    items = {i: prose(100 + i, 12 + 5 * i) for i in range(6)}
    texts = {i: f"{prose(i, 500)} {' '.join(items[i % 6].split()[: 6 + 3 * (i % 9)])} {prose(i + 50, 300)}" for i in range(36)}

    def shingles(text):
        w = text.lower().split()
        return {tuple(w[k : k + 5]) for k in range(len(w) - 4)}

    expected = {(d, i) for d, t in texts.items() for i, q in items.items()
                if 4 * len(shingles(q) & shingles(t)) >= 3 * len(shingles(q))}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {(x.doc_id, x.item_id) for x in decontamination.contained_items(documents(spark, texts), table).collect()}
    assert got == expected and expected
    clean = decontamination.without_benchmarks(documents(spark, texts), table)
    assert {x.doc_id for x in clean.collect()} == set(texts) - {d for d, _ in expected}


def test_benchmark_items_without_an_id_are_found(spark):
    items = spark.createDataFrame([(None, prose(70, 20)), (None, prose(71, 30)), (1, prose(72, 20))], "item_id long, text string")
    docs = documents(spark, {1: f"{prose(1, 50)} {prose(70, 20)} {prose(2, 50)}", 2: prose(3, 90)})
    assert [(x.doc_id, x.item_id) for x in decontamination.contained_items(docs, items).collect()] == [(1, None)]
    assert [x.doc_id for x in decontamination.without_benchmarks(docs, items).collect()] == [2]


def test_archive_round_trip(spark):
    long, short = "<p>é</p>" * 300, "<p>x</p>"
    pages = {1: long, 2: short, 3: long, 4: short, 5: None, 6: long + "!", None: long}
    table = spark.createDataFrame([(i, f"http://x/{i} a\r\nb", h) for i, h in pages.items()], "page_id long, url string, html string")
    index = warc.write_archives(table, new_work_dir(spark, "archive"))
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    for i, html in pages.items():
        raw = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 3) if i in (1, None) else ("response", None))
        assert got[i].payload == (None if i in (1, None) else raw)
    assert warc.read_records(index.where("page_id in (2, 6)")).count() == 2


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(9, 24))
    vectors = [centres[i % 9] + rng.normal(size=24) * 0.28 for i in range(150)]
    rows = [(i, v.tolist(), i % 9 % 2) for i, v in enumerate(vectors)] + [(200, vectors[0].tolist(), 0), (201, (2 * vectors[0]).tolist(), 0)]
    odd = [(300, None, 0), (301, [0.0] * 24, 0), (302, [float("nan")] * 24, 0), (303, [None] * 24, 0), (304, vectors[0].tolist(), None), (305, [], 0)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: k for i, _, k in rows}
    links = {i: [j for j in unit if j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.93] for i in unit}
    group = {i: i for i in unit}
    for _ in range(20):
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in group}
    expected = {i: (len(links[i]), group[i], group[i] == i) for i in unit} | {i: (0, i, True) for i, _, _ in odd}
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {x.vec_id: (x.n_links, x.component_id, x.kept) for x in embedding_dups.near_vectors(table).collect()}
    assert got == expected and any(links.values())


def test_pipeline_keeps_the_columns(spark, small):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), small).columns == docs.columns
    tokens = corpus_pipeline.run(spark, small)
    assert 0 < tokens.count() < docs.count() and re.match("n_tokens", tokens.columns[1])
