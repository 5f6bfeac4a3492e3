"""Repeated rows and doc_ids when passages are removed; all texts are made up for the test."""

import pytest

from podium.llm.repeated_passages import without_repeats


def words(name, n=40):
    return " ".join(f"{name}{i}" for i in range(n))


@pytest.mark.parametrize("copies", [1, 2, 30])
def test_equal_rows_keep_their_text_and_later_documents_lose_it(spark, copies):
    rows = [(1, words("a"))] * copies + [(2, f"start {words('a')} end"), (3, None), (3, None)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == sorted(
        [(1, 40, 0, words("a"))] * copies + [(2, 42, 40, "start end"), (3, 0, 0, ""), (3, 0, 0, "")]
    )


def test_different_texts_with_one_id_are_judged_by_themselves(spark):
    rows = [(5, words("a")), (5, f"{words('b', 25)} {words('a')}"), (5, "short"), (6, words("b", 25))]
    found = {(row.doc_id, row.n_words): row.text for row in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[5, 1] == "short" and found[6, 25] == ""
    # the passage stays in one of the two
    assert (found[5, 40], found[5, 65]) in [(words("a"), words("b", 25)), ("", f"{words('b', 25)} {words('a')}")]
