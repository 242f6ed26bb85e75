"""Sentence pieces, whitened vectors and the interaction of filters."""

import hashlib
import math
import os
import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quayside.llm import filter_audit, sentence_pieces, whitening
from quayside.sources.tables import read_table


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE)


def test_pieces_of_odd_texts_equal_those_of_the_library(model):
    encoder, library = sentence_pieces.PieceEncoder(model), SentencePieceProcessor(model_file=model)
    chance, pieces = random.Random(5), list(encoder.ids)
    texts = ["", " ", "  two  spaces ", "line\nbreak\t", "▁ is a space", "<s> </s> <0x0A> <unk>", "é é",
             "a" * 5000, " " * 999 + "x", "\x00\x01", "\U0001F600\U0001F468‍\U0001F469"]
    for _ in range(3000):  # invented strings
        texts.append("".join(chance.choice("abel in\n▁ 12é,.") for _ in range(chance.randint(0, 40))))
        texts.append("".join(chance.choice(pieces) for _ in range(9)).replace("▁", chance.choice(["", " "])))
        texts.append("".join(chr(chance.choice([chance.randint(0, 0xD7FF), chance.randint(0xE000, 0x10FFFF)]))
                             for _ in range(8)))
    assert [list(encoder.encode(t)) for t in texts] == library.encode(texts)


def test_encoded_documents_match_the_library(spark, odd_dir, model):
    library = SentencePieceProcessor(model_file=model)

    def expected(row):
        ids = library.encode(row.text or "")
        return (row.doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                hashlib.sha256(library.decode(ids).encode()).hexdigest())

    docs = read_table(spark, odd_dir, "documents").collect()
    found = sentence_pieces.encoded_documents(spark, odd_dir)
    assert sorted(map(tuple, found.collect())) == sorted(map(expected, docs))


def test_encoding_an_empty_table_and_clashing_columns(spark, model):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, None, "y")], "doc_id long, text string, ids string")
    assert [len(row.ids) for row in sentence_pieces.encode_documents(docs, model).orderBy(F.size("ids")).collect()
            ] == [0, 2]
    assert sentence_pieces.encode_documents(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("spectrum", ["spread", "equal", "rank-deficient", "graded"])
@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_components_of_a_matrix_with_a_known_spectrum(size, spectrum):
    chance = np.random.default_rng(size)
    values = {"spread": chance.random(size), "equal": np.ones(size), "graded": 10.0 ** -np.arange(size),
              "rank-deficient": np.r_[np.zeros(size // 2), chance.random(size - size // 2)]}[spectrum]
    basis = np.linalg.qr(chance.normal(size=(size, size)))[0]
    matrix = basis @ np.diag(values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, directions = whitening.largest_components(matrix, 5)
    np.testing.assert_allclose(found, np.sort(values)[::-1][:5], atol=1e-12)
    np.testing.assert_allclose(matrix @ directions.T, directions.T * found, atol=1e-12)
    np.testing.assert_allclose(directions @ directions.T, np.eye(len(found)), atol=1e-12)


def test_whitened_embeddings_equal_a_direct_computation(spark, odd_dir):
    kept = {}
    for row in read_table(spark, odd_dir, "embeddings").collect():
        if row.embedding is not None and all(c is not None and math.isfinite(c) for c in row.embedding):
            kept[row.vec_id] = [math.floor(1024 * c) + 100_000 for c in row.embedding]
    x = np.array(list(kept.values()))
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    found = whitening.whitened_embeddings(spark, odd_dir).toPandas()
    assert len(found) == 8 * n and set(found.n) == {n} and found.identity_error.max() < 1e-9
    for component, part in found.groupby("component"):
        part = part.set_index("vec_id").loc[list(kept)]
        expected = centred @ vectors[:, -component] / np.sqrt(values[-component])
        sign = np.sign(expected[0] * part.whitened.iloc[0])
        np.testing.assert_allclose(part.whitened * sign, expected, atol=1e-7)
        np.testing.assert_allclose(part.explained, values[-component] / np.trace(covariance), rtol=1e-9)
        assert part.deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()


@pytest.mark.parametrize("vectors, rows", [
    ([], 0), ([None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 0.0]], 0),
    ([[1.0, 2.0]], 0), ([[1.0, 2.0], [1.0, 2.0]], 0),  # nothing varies
    ([[1.0, 2.0], [2.0, 2.0], [3.0]], 2), ([[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [1.0, 1.0]], 8)])
def test_whitening_few_or_unusable_vectors(spark, tmp_path, vectors, rows):
    spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)],
                          "vec_id long, embedding array<float>, whitened string").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(found) == rows and all(row.identity_error < 1e-9 for row in found)


def audit_by_hand(docs, labels):
    """Apply the filters to every document in every order, one after the other."""
    by_text = {}
    for doc_id, text, _ in docs:
        by_text.setdefault(text or "", []).append(doc_id)

    def failed(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)), "E": min(by_text[text]) < doc_id}

    result = {}
    tested = [(doc_id, lang or "", failed(doc_id, text or "")) for doc_id, text, lang in docs]
    for order in map("".join, permutations("ABCDE")):
        for part in {lang for _, lang, _ in tested}:
            for step in range(1, 6):
                result[part, order, step] = [0] * 6
        for doc_id, part, fails in tested:
            gone = False
            for step, letter in enumerate(order, 1):
                row, leaves = result[part, order, step], fails[letter] and not gone
                quality, toxic = labels.get(doc_id, (0, 0))
                for i, counted in enumerate((not gone and not fails[letter], leaves, fails[letter] and gone,
                                             fails[letter] and sum(fails.values()) == 1,
                                             leaves and quality == 1, leaves and toxic == 1)):
                    row[i] += counted
                gone = gone or fails[letter]
    shapley = {}
    for (part, order, step), row in result.items():
        shapley[part, order[step - 1]] = shapley.get((part, order[step - 1]), 0) + row[1]
    return sorted((*key, *row, shapley[key[0], key[1][key[2] - 1]]) for key, row in result.items())


def test_audit_equals_filtering_in_every_order(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang").collect()
        labels = {row.doc_id: (row.quality, row.toxic) for row in read_table(spark, folder, "labels").collect()}
        found = filter_audit.audited_filters(spark, folder)
        assert sorted(map(tuple, found.collect())) == audit_by_hand(docs, labels)


def test_audit_of_odd_rows(spark):
    # Invented texts: each fails another set of filters.
    plain = " ".join(f"word{i}" for i in range(100))
    docs = [(1, plain, "en"), (2, plain, "en"), (3, None, None), (4, "", "de"), (5, "A$B", "en"),
            (6, plain + " " + plain, ""), (7, plain.upper(), "en"), (8, "   one", "de"), (8, "two", "de")]
    labels = [(1, 1, 0), (2, 1, 1), (2, 1, 1), (5, None, 1), (99, 1, 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("part", F.lit("x"))
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_orders(filter_audit.count_cells(filter_audit.failed_filters(table), marks))
    by_hand = audit_by_hand(docs, {1: (1, 0), 2: (1, 1), 5: (None, 1)})
    assert sorted(map(tuple, found.collect())) == by_hand
    assert filter_audit.audit_orders(filter_audit.count_cells(
        filter_audit.failed_filters(table.limit(0)), marks)).count() == 0
