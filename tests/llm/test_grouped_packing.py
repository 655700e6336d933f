"""Packing of whole documents: every piece placed once, in about as few sequences as there can be."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache
from random import Random

import pytest
import tokenizers
from pyspark.sql import functions as F

from skyledger.llm.grouped_packing import fewest_sequences, pack_whole_documents, plan_sequences, runs
from skyledger.session import new_workspace


def fewest(lengths, capacity):
    """The least number of sequences, by trying everything."""

    @cache
    def best(rest, rooms):
        if not rest:
            return len(rooms)
        options = {tuple(sorted([*rooms[:k], room - rest[0], *rooms[k + 1 :]])) for k, room in enumerate(rooms) if room >= rest[0]}
        return min(best(rest[1:], rooms) for rooms in options | {tuple(sorted([*rooms, capacity - rest[0]]))})

    return best(tuple(sorted(lengths, reverse=True)), ())


def sequences_of(counts, capacity):
    """The number of sequences, after checks that each rank of each length lies in one and none is too full."""
    placed, held, last = defaultdict(set), Counter(), 0
    for s, first, end, sequence, each, offset in runs(plan_sequences(counts, capacity)):
        for rank in range(first, end):
            assert rank not in placed[s]
            placed[s].add(rank)
            held[sequence + (rank - first) // each] += s
            assert offset + (rank - first) % each * s + s <= capacity
    assert {s: len(ranks) for s, ranks in placed.items()} == {s: n for s, n in counts.items() if n}
    assert all(n <= capacity for n in held.values())
    return len(held)


@pytest.mark.parametrize("seed", range(12))
def test_as_few_sequences_as_any_packing_of_few_pieces(seed):
    draw = Random(seed)
    lengths = [draw.randint(1, 40) for _ in range(9)]
    assert sequences_of(Counter(lengths), 40) == fewest(lengths, 40)


@pytest.mark.parametrize("low, high, over", [(1, 4096, 1.04), (700, 2000, 1.025), (300, 1400, 1.015), (1, 300, 1.001)])
def test_little_padding_for_many_pieces(low, high, over):
    draw = Random(7)
    lengths = [draw.randint(low, high) for _ in range(20_000)]
    least = max(sum(lengths) / 4096, sum(s > 2048 for s in lengths))
    assert sequences_of(Counter(lengths), 4096) <= over * least + 1


def test_plans_for_lengths_that_all_documents_share():
    assert sequences_of({}, 4096) == 0
    assert sequences_of({4096: 3, 1: 2}, 4096) == 4
    plan = plan_sequences({1400: 3_000_000_000, 900: 1_500_000_000, 1: 7}, 4096)
    assert sum(x.count for x in plan) <= 1_500_000_001 and len(plan) < 200


def test_documents_keep_all_their_ids(spark, make_docs, tokenizer_dir, tmp_path):
    draw = Random(3)
    rows = [(k, " ".join(draw.choice(["weather", "Ärger", "x1", "and", "the"]) for _ in range(draw.choice([3, 40, 900])))) for k in range(150)]
    rows += [(None, "no id"), (2**60 + 1, None), (7, ""), (7, "long " * 20_000), *[(500, "a copy of a text")] * 40]
    docs = make_docs(rows).repartition(4)
    model = f"{tokenizer_dir}/word_bpe_49k.json"
    found = pack_whole_documents(spark, docs, model, new_workspace(spark, "packing"), capacity=512).collect()
    encoder = tokenizers.Tokenizer.from_file(model)
    want = Counter()
    for k, text in rows:
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 512)):
            own = ids[start : start + 512]
            want[k, piece, start, len(own), b"".join(i.to_bytes(4, "little") for i in own)] += 1
    assert Counter((r.id, r.piece, r.start, r.length, bytes(r.ids)) for r in found) == want
    by_sequence = defaultdict(list)
    for r in found:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for pieces in by_sequence.values():
        pieces.sort()
        assert all(offset == sum(n for _, n in pieces[:k]) for k, (offset, _) in enumerate(pieces)) and sum(n for _, n in pieces) <= 512
    assert len(by_sequence) <= -(-sum(r.length for r in found) // 512) + 1

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    whole = fewest_sequences(spark, str(tmp_path))
    assert whole.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert whole.where("piece = 0").count() == len(rows) and whole.agg(F.max("length")).first()[0] == 4096


def test_no_documents(spark, make_docs, tokenizer_dir):
    found = pack_whole_documents(spark, make_docs([]), f"{tokenizer_dir}/word_bpe_49k.json", new_workspace(spark, "packing"))
    assert found.collect() == []
