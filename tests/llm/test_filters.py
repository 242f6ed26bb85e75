"""Classifiers, decontamination and licence notices."""

import hashlib
import re
import textwrap

import numpy as np
from pyspark.sql import functions as F

from quayside.llm import decontaminate, language_id, license_scan, toxicity
from quayside.sources.tables import read_table


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_languages_of_held_out_documents(spark, sf_mid):
    found = language_id.document_languages(spark, sf_mid).filter("held_out")
    right = found.join(read_table(spark, sf_mid, "documents"), "doc_id").select(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_texts_without_letters_are_undetermined(spark):
    docs = spark.createDataFrame(
        [(1, "der die das und nicht", "de"), (2, "the and of with", "en"), (3, None, "en"), (4, "12 ½ ² ① !", None),
         (5, "le la les des une", "fr")], "doc_id long, text string, lang string")
    found = language_id.identify(docs, language_id.fit_model(docs))
    assert rows(found, "doc_id", "lang_pred") == [(1, "de"), (2, "en"), (3, "und"), (4, "und"), (5, "fr")]
    assert rows(language_id.identify(docs, language_id.fit_model(docs.limit(0))), "score") == [(0.0,)] * 5


def test_machine_learns_what_only_a_pair_of_terms_tells():
    # Invented labels: "fool" is harmless alone and so is "group"; together they are not.
    random = np.random.default_rng(1)
    texts, labels = [], []
    for _ in range(4000):
        fool, group = random.random(2) < 0.5
        texts.append(f"w{random.integers(50)} {'fool' if fool else ''} {'group' if group else ''}")
        labels.append(int(fool and group))
    terms = [np.array(toxicity.terms(t), np.uint64) for t in texts]
    model = toxicity.train(np.concatenate(terms), np.cumsum([0, *map(len, terms)]), np.array(labels))
    scores = model.score([toxicity.terms(t) for t in ("fool", "group", "fool group", "")])
    assert (scores >= 0.5).tolist() == [False, False, True, False]


def test_toxic_documents_are_dropped_and_clean_ones_kept(spark):
    # Invented texts; "vilewordN" stands for inflected insults.
    docs = [(i, f"plain text {i} here" + (f" vileword{i % 7}" if i % 4 == 0 else "")) for i in range(600)]
    docs += [(1000, None), (1001, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x"))
    labels = table.select("doc_id", F.coalesce(F.contains("text", F.lit("vile")), F.lit(False))
                          .cast("int").alias("toxic"))
    kept = toxicity.drop_toxic(table, labels)
    assert kept.columns == table.columns
    assert rows(kept, "doc_id") == [(i,) for i, text in docs if "vile" not in (text or "")]
    assert toxicity.drop_toxic(table, labels.limit(0)).count() == len(docs)


def test_rows_without_an_id_of_their_own_go_by_their_text(spark):
    # Invented texts; "vilewordN" stands for inflected insults.
    docs = [(i, f"plain text {i} here" + (f" vileword{i % 7}" if i % 4 == 0 else "")) for i in range(600)]
    labels = spark.createDataFrame([(i, int("vile" in text)) for i, text in docs], "doc_id long, toxic int")
    docs += [(None, "plain text here vileword3"), (None, "plain text here"), (7, "plain text here vileword1")]
    kept = toxicity.drop_toxic(spark.createDataFrame(docs, "doc_id long, text string"), labels)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted((d for d in docs if "vile" not in d[1]), key=str)

    items = spark.createDataFrame([(1, "one secret question")], "item_id long, text string")
    docs = [(1, "clean"), (1, "one secret question"), (None, "One secret question!"), (None, "clean too"), (2, None)]
    kept = decontaminate.drop_contaminated(spark.createDataFrame(docs, "doc_id long, text string"), items)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([docs[0], docs[3], docs[4]], key=str)


def brute_force_overlap(docs, items):
    def words(text):
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())

    result = []
    for doc_id, text in docs:
        document, hit, found = words(text), set(), set()
        for item_id, phrase in items:
            phrase = words(phrase)
            size = min(13, len(phrase))
            windows = {tuple(phrase[i:i + size]) for i in range(len(phrase) - size + 1)} if size else ()
            for i in range(len(document) - size + 1):
                if tuple(document[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        result.append((doc_id, len(document), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(document)))
    return sorted(result)


def test_overlap_equals_brute_force(spark):
    long_item = " ".join(f"q{i % 9}" for i in range(30))  # its words repeat
    items = [(1, long_item), (2, "Short Éa item"), (3, None), (4, "..."), (5, long_item), (6, "unseen words")]
    docs = [(1, f"x {long_item} y"), (2, "a short Éa item, short Éa item"), (3, "short éa item"), (4, None), (5, ""),
            (6, " ".join(long_item.split()[5:18])), (7, " ".join(long_item.split()[5:17])), (8, "z " * 500 + long_item)]
    found = decontaminate.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id long, text string"))
    assert rows(found, "doc_id", "n_words", "n_hit", "item_ids", "contaminated") == brute_force_overlap(docs, items)


def test_overlap_of_the_sample_tables(spark, sf_small):
    docs, items = (read_table(spark, sf_small, name).drop("lang", "source", "n_chars")
                   for name in ("documents", "benchmark"))
    found = decontaminate.contamination(docs, items)
    assert rows(found, "doc_id", "n_words", "n_hit", "item_ids", "contaminated") == brute_force_overlap(
        docs.collect(), items.collect())


def test_words_close_together_in_any_order(spark):
    docs = spark.createDataFrame([(1, "red x blue"), (2, "blue x x x x x red"), (3, "red only")],
                                 "doc_id long, text string")
    phrases = decontaminate.phrase_words(spark.createDataFrame([(9, "blue red")], "item_id long, text string"))
    index = decontaminate.build_index(docs, phrases)
    assert rows(decontaminate.proximity_matches(index, phrases, 3), "doc_id", "item_id") == [(1, "9")]


def test_notices_match_in_any_spelling(spark):
    docs = [(1, "text\nRELEASED under the MIT licence\nmore"), (2, "Copyright (c) 2020 Me\nReleased under the MIT License."),
            (3, "Licensed under Creative Commons BY-NC 4.0\nLicensed under the Apache License, version 2.0"),
            (4, None), (5, "not released under the MIT License"), (6, "All rights reserved.")]
    found = license_scan.find_licenses(spark.createDataFrame(docs, "doc_id long, text string"),
                                       license_scan.known_digests(license_scan.known_texts(spark)))
    assert rows(found, "doc_id", "licenses", "is_license") == [
        (1, ["MIT"], False), (2, ["MIT"], True), (3, ["Apache-2.0", "CC-BY-NC-4.0"], False), (4, [], False),
        (5, [], False), (6, [], False)]


def test_complete_licences_match_however_they_are_wrapped(spark):
    texts = license_scan.full_texts()
    assert {"MIT", "BSD-3-Clause", "Apache-2.0", "GPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= {name for name, _ in texts}
    docs = []
    for name, text in texts:
        paragraphs = re.split(r"\n\s*\n", text)
        docs.append((name, text))
        if name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "CC0-1.0"):
            docs += [(name, "\n\n".join(
                p if p.startswith("Copyright") else textwrap.fill(p, width) for p in paragraphs))
                for width in (50, 77, 9999)]
    bsd = dict(texts)["BSD-3-Clause"].replace("the University", "Example Corp.").replace("THE REGENTS", "EXAMPLE CORP.")
    docs += [("BSD-3-Clause", bsd), ("MIT", "The MIT License (MIT)\n\n" + dict(texts)["MIT"]),
             ("none", dict(texts)["MIT"].replace("without restriction", "with restrictions"))]  # made up for the test
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(docs)], "doc_id long, text string")
    found = license_scan.find_licenses(table, license_scan.known_digests(license_scan.known_texts(spark)))
    assert rows(found, "doc_id", "licenses", "is_license") == [
        (i, [] if name == "none" else [name], name != "none") for i, (name, _) in enumerate(docs)]


def test_benchmarks_and_licences_in_rows_without_an_id_of_their_own(spark):
    text = "a question that only the benchmark asks"
    docs = [(1, text), (1, text), (2, text), (2, "nothing to see"), (None, text), (None, None), (3, "clean")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontaminate.contamination(table, spark.createDataFrame([(7, text)], "item_id long, text string"))
    hits = sorted(((row.doc_id, row.n_words, row.n_hit) for row in found.collect()), key=str)
    assert hits == sorted([(1, 7, 7), (1, 7, 7), (2, 7, 7), (2, 3, 0), (None, 7, 7), (None, 0, 0), (3, 1, 0)], key=str)

    docs = [(1, "Released under the MIT License."), (1, "no licence"), (None, "Licensed under CC0 1.0."), (None, "")]
    found = license_scan.find_licenses(spark.createDataFrame(docs, "doc_id long, text string"),
                                       license_scan.known_digests(license_scan.known_texts(spark)))
    assert sorted(((row.doc_id, row.licenses) for row in found.collect()), key=str) == sorted(
        [(1, ["MIT"]), (1, []), (None, ["CC0-1.0"]), (None, [])], key=str)


def test_item_digests_and_held_out_toxicity(spark, sf_mid):
    docs, items = (read_table(spark, sf_mid, name).select(key, "text").collect()
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    expected = {doc_id: hashlib.sha256(",".join(found).encode()).hexdigest()
                for doc_id, _, _, found, _ in brute_force_overlap(docs[:150], items)}
    found = dict(decontaminate.benchmark_overlap(spark, sf_mid).select("doc_id", "items_sha256").collect())
    assert {doc_id: found[doc_id] for doc_id in expected} == expected

    scored = toxicity.document_toxicity(spark, sf_mid).filter("held_out").join(
        read_table(spark, sf_mid, "labels").filter("toxic IN (0, 1)"), "doc_id")
    toxic, caught, clean, flagged = scored.select(
        F.sum("toxic"), F.sum(F.col("toxic") * F.col("predicted")), F.sum(1 - F.col("toxic")),
        F.sum((1 - F.col("toxic")) * F.col("predicted"))).first()
    assert toxic > 0 and caught >= 0.5 * toxic and flagged <= 0.02 * clean
