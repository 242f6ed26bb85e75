"""Exact, near and passage deduplication on small rows and against brute force."""

import hashlib
import random

from pyspark.sql import functions as F

from quayside.llm import exact_dedup, near_dedup, passage_dedup
from quayside.llm.components import connected_components
from quayside.sources.tables import read_table

SCHEMA = "doc_id long, text string, digest string, kept string"
# Invented rows; the last two columns only clash with names the operators use.
ODD = [(1, "a b", "x", None), (2, "a b", None, "y"), (3, None, None, None), (4, "", None, None),
       (5, "A b", None, None), (6, "word " * 30_000, None, None), (7, "word " * 30_000, None, None)]


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_largest_id_of_equal_texts_stays(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    expected = [(1, 2, 2), (2, 2, 2), (3, 4, 2), (4, 4, 2), (5, 5, 1), (6, 7, 2), (7, 7, 2)]
    assert rows(exact_dedup.find_copies(docs), "doc_id", "keep_id", "group_size") == expected
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and rows(kept, "doc_id") == [(2,), (4,), (5,), (7,)]


def test_rows_that_repeat_an_id_go_by_their_own_text(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (1, "b"), (2, "a"), (None, "b"), (None, "c"), (None, "c"),
                                  (3, None), (3, "")], "doc_id long, text string")
    kept = [(doc_id, text or "") for doc_id, text in exact_dedup.drop_copies(docs).collect()]
    assert sorted(kept, key=str) == [(1, "b"), (2, "a"), (3, ""), (None, "c")]


def test_texts_that_share_a_digest_are_told_apart(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    weak = exact_dedup.find_copies(docs, lambda body: F.octet_length(body).cast("string").cast("binary"))
    strong = exact_dedup.find_copies(docs)
    columns = ("doc_id", "keep_id", "group_size", "kept")
    assert rows(weak, *columns) == rows(strong, *columns)


def test_digest_state_outlives_a_run(spark, tmp_path):
    inbox, checkpoint = str(tmp_path / "inbox"), str(tmp_path / "state")
    for part in (ODD[:1], ODD[1:]):
        exact_dedup.arrivals(spark.createDataFrame(part, SCHEMA)).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema("doc_id long, digest binary, locator string").parquet(inbox)
        exact_dedup.remember(stream, checkpoint)
    assert rows(exact_dedup.known_digests(spark, checkpoint), "keep_id", "group_size") == [
        (2, 2), (4, 2), (5, 1), (7, 2)]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (2, 1)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [(i, 1) for i in range(2, 41)] + [(i, 100) for i in range(101, 160)]
    assert rows(found, "node", "component") == expected


def brute_force_components(docs):
    """Smallest document that each one reaches, from all pairs of word shingles."""
    def shingles(text):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        return ({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5
                else {tuple(words)} if words else set())

    sets = {doc_id: shingles(text) for doc_id, text in docs}
    label = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and label[a] != label[b] and sets[a] and (
                    100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return sorted((doc_id, len(sets[doc_id]), label[doc_id]) for doc_id in sets)


def test_near_duplicates_equal_brute_force(spark, sf_small):
    docs = read_table(spark, sf_small, "documents").select("doc_id", "text")
    found = near_dedup.document_components(spark, sf_small)
    assert rows(found, "doc_id", "n_shingles", "component_id") == brute_force_components(docs.collect())


def test_near_duplicates_of_edited_and_odd_texts(spark):
    choose = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    docs = [(50, " ".join(words)), (1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one  TWO"), (6, "one")]
    for doc_id in range(60, 90):  # copies of document 50 with two words changed
        edited = list(words)
        for at in choose.sample(range(300), 2):
            edited[at] = f"new{doc_id}"
        docs.append((doc_id, " ".join(edited)))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = near_dedup.near_duplicates(table)
    assert rows(found, "doc_id", "n_shingles", "component_id") == brute_force_components(docs)
    assert near_dedup.near_duplicates(table.limit(0)).count() == 0


def test_near_duplicates_without_an_id_of_their_own_go_by_their_text(spark):
    body = " ".join(f"w{i}" for i in range(200))
    docs = [(1, body), (1, "another text that stays as it is"), (2, body + " end"), (None, body + " stop"),
            (None, "a text without an id that stays")]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([docs[0], docs[1], docs[4]], key=str)


def test_later_passages_are_cut_out(spark):
    passage = " ".join(f"shared{i}" for i in range(15)) + ". " + " ".join(f"more{i}" for i in range(15)) + "."
    docs = [(1, f"Own start here. {passage} Own end."), (2, f"Other start. {passage}\nOther end."),
            (3, "Own end."), (4, None), (5, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = passage_dedup.remove_repeated_passages(table, min_words=20)
    start = len("Other start. ")
    assert rows(found.filter("size(removed) > 0"), "doc_id", "removed") == [(2, [(start, start + len(passage) + 1)])]
    assert dict(found.select("doc_id", "text").collect()) == {**dict(docs), 2: "Other start. Other end."}


def test_every_later_copy_of_a_line_or_sentence_goes(spark):
    docs = [(1, "Read more.\nFirst text. Thanks!"), (2, "Second text. Thanks! Bye.\nread more"), (3, "Read more."),
            (4, "Once. Once. Twice.")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    cleaned = passage_dedup.remove_repeated_passages(table)
    assert rows(cleaned, "doc_id", "text") == [
        (1, docs[0][1]), (2, "Second text. Bye.\n"), (3, ""), (4, "Once. Twice.")]


def test_kept_text_and_removed_spans_rebuild_the_document(spark, sf_small):
    docs = dict(read_table(spark, sf_small, "documents").select("doc_id", "text").collect())
    for row in passage_dedup.deduplicated_texts(spark, sf_small).collect():
        text, at, kept = docs[row.doc_id], 0, ""
        for first, last in row.removed:
            kept, at = kept + text[at:first], last
        assert row.text == kept + text[at:]




def cut_by_hand(docs):
    """Texts without the units that were seen before, documents taken in the order of their ids."""
    seen, result = set(), []
    for doc_id, text in sorted(docs):
        kept, at, going_on = "", 0, False
        for start, end, words in passage_dedup.split_units(text or ""):
            repeated = tuple(words) in seen
            if repeated:
                kept, at = kept + ("" if going_on else text[at:start]), end
            going_on = repeated
            seen.add(tuple(words))
        result.append((doc_id, None if text is None else kept + text[at:]))
    return result


def test_cut_texts_equal_a_pass_over_all_documents(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        docs = {row.doc_id: row.text for row in read_table(spark, folder, "documents").collect()}
        table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
        assert rows(passage_dedup.remove_repeated_passages(table), "doc_id", "text") == cut_by_hand(docs.items())


def test_passages_of_rows_without_an_id_of_their_own(spark):
    line = "The same line here."
    docs = [(1, f"One. {line}", "a"), (1, f"Two. {line}", "b"), (None, f"Three. {line}", "c"), (0, "x " * 9000, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, removed string")
    found = passage_dedup.remove_repeated_passages(table)
    assert found.columns == ["doc_id", "text", "removed", "removed_"]
    kept = {row.removed: (row.doc_id, row.text) for row in found.collect()}
    assert sum(line in text for _, text in kept.values()) == 1 and line not in kept["c"][1]
    assert {k: v[0] for k, v in kept.items()} == {"a": 1, "b": 1, "c": None, None: 0}
    assert passage_dedup.remove_repeated_passages(table.limit(0)).count() == 0


def test_exact_copies_equal_a_grouping_by_text(spark, odd_dir):
    texts = {}
    for row in read_table(spark, odd_dir, "documents").collect():
        texts.setdefault(row.text or "", []).append(row.doc_id)
    expected = [(doc_id, max(ids), len(ids), doc_id == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in texts.items() for doc_id in ids]
    found = exact_dedup.text_copies(spark, odd_dir)
    assert rows(found, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == sorted(expected)
