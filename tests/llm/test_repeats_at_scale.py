"""What exact substring deduplication spares itself on large inputs."""

from __future__ import annotations

import pyarrow as pa

from maskscope.llm import repeats


def test_passages_without_a_rival_are_not_sorted(monkeypatch):
    sorted_texts = []
    earliest_ids = repeats.earliest_ids
    monkeypatch.setattr(repeats, "earliest_ids", lambda texts, firsts: sorted_texts.extend(texts) or earliest_ids(texts, firsts))
    copied = bytes(range(60))
    one, other = bytes(range(100, 155)), bytes(range(101, 156))
    sent = repeats._message(
        block=pa.array([0, 1], pa.int64()),
        anchors=pa.array([[7, 9], [7, 9]], pa.list_(pa.int32())),
        passages=pa.array([[copied, one], [copied, other]], pa.list_(pa.binary())),
        numbers=pa.array([[0, 1], [0, 1]], pa.list_(pa.int32())),
        firsts=pa.array([[10, 10], [20, 20]], pa.list_(pa.int64())),
    )
    told = repeats.compare_passages(sent).to_pylist()
    # The second block loses all 11 strings of the copy, and the 5 that the other two passages share.
    assert [(r["block"], sorted(zip(r["numbers"], r["lows"], r["highs"]))) for r in told] == [(1, [(0, 0, 11), (1, 0, 5)])]
    assert sorted_texts == [one, other]


def test_messages_grow_slower_than_the_square_of_the_blocks():
    assert [repeats.shards_for(n) for n in (1, 40, 256)] == [1, 40, 256]
    assert repeats.shards_for(2480) == 620
