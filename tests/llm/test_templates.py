from supportlens.llm import templates
from supportlens.llm.templates import find_leaks

from .helpers import ODD_TEXTS, docs, random_texts

#: Made-up questions.
QUESTION = "A train leaves the station and Maria walks 12 km to meet Peter while Maria carries 3 kg of apples home."
ITEMS = [(1, QUESTION), (2, QUESTION), (3, "What colour is the second smallest moon?"), (4, None), (5, "12 14"), (None, "x y z a b c d e f")]


def leaks(spark, texts):
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    return {(r["doc_id"], r["item_id"]): r for r in find_leaks(docs(spark, texts), items).collect()}


def test_copies_and_new_parameters_are_found(spark, monkeypatch):
    changed = QUESTION.replace("Maria", "Joan").replace("Peter", "Alice").replace("12 km", "7,5 miles").replace("3 kg", "40 lb")
    mixed = changed.replace("while Joan", "while Robert")
    texts = [
        f"Some words before it {QUESTION} And some after.",
        f"intro {changed}",
        f"intro {mixed}",
        "so: what colour IS the second, smallest moon",
        "What colour is the second largest moon?",
        *ODD_TEXTS,
        *random_texts(100),
    ]
    found = leaks(spark, texts)
    assert set(found) == {(0, 1), (1, 1), (2, 1), (3, 3)}
    assert found[0, 1]["changed_slots"] == 0 and found[1, 1]["changed_slots"] > 4
    assert 8 <= found[2, 1]["matched_words"] < found[1, 1]["matched_words"]
    monkeypatch.setattr(templates, "ITEMS_AT_ONCE", 1)
    assert leaks(spark, texts) == found


def test_a_conflicting_value_ends_a_run_but_not_the_search(spark):
    """Made-up variants of a made-up question."""
    item = "We know that Maria and also Maria saw 5 of the 5 red birds near the old mill by the river."
    texts = [
        item.replace("also Maria", "also Robert"),
        item.replace("5 of the 5", "6 of the 7"),
        "We know that Maria and also Robert saw 6 of the 7 red cats",
    ]
    items = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    found = {r["doc_id"]: (r["matched_words"], r["changed_slots"]) for r in find_leaks(docs(spark, texts), items).collect()}
    assert found == {0: (17, 1), 1: (12, 1)}


def test_exact_copies_need_no_plain_words(spark):
    """Made-up items of numbers and names."""
    names = "John Smith met Mary Jones and Peter Brown in Paris on 5 May 2020"
    items = spark.createDataFrame([(1, "Compute 12 * 7 + 3."), (2, names)], "item_id bigint, text string")
    texts = ["First compute 12 * 7 + 3, then rest.", f"We heard that {names}.", "Compute 13 * 8 + 4.", names.replace("Mary", "Ann")]
    found = {(r["doc_id"], r["item_id"], r["changed_slots"]) for r in find_leaks(docs(spark, texts), items).collect()}
    assert found == {(0, 1, 0), (1, 2, 0), (3, 2, 0)}


def test_no_rows(spark):
    assert not leaks(spark, [])
