"""Releasing a worker's memory leaves its results as they are."""

from ledgerline.llm.memory import releasing


def test_all_batches_come_through():
    assert list(releasing(lambda batches: (2 * x for x in batches))(iter([1, 2, 3]))) == [2, 4, 6]
    assert list(releasing(lambda batches: batches)(iter([]))) == []
