"""Packing of whole documents into as few sequences as possible, by linear grouping.

Only lengths decide what fits, and there are no more lengths than tokens in a
sequence. So one process plans the packing of any corpus from the number of
pieces of each length. Large pieces are sorted into groups of equal cardinality
and rounded up to the longest of their group; for the few sizes left, a linear
program finds how often to use which configuration. Actual pieces take the places,
and small ones go where they leave the least room. Each piece then finds its
place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import slices
from skyledger.llm.storage import stored
from skyledger.llm.tokenizers_io import read_file, word_end
from skyledger.session import new_workspace
from skyledger.sources.tables import read_table

_RUNS = "length long, first long, last long, sequence long, per_sequence long, offset long"


def dearest_filling(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size fill a sequence at the greatest total price."""
    room = np.arange(capacity + 1) - sizes[:, None]
    value, chosen = np.zeros(capacity + 1), []
    for _ in range(capacity // sizes.min()):
        options = np.where(room >= 0, value[np.maximum(room, 0)] + prices[:, None], -np.inf)
        best = options.argmax(0)
        gain = options[best, np.arange(capacity + 1)]
        better = gain > value + 1e-12
        chosen.append(np.where(better, best, -1))
        value = np.where(better, gain, value)
    counts, left = np.zeros(len(sizes)), capacity
    for choice in reversed(chosen):
        if choice[left] >= 0:
            counts[choice[left]] += 1
            left -= sizes[choice[left]]
    return counts


def configurations(sizes: np.ndarray, needed: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Fillings of a sequence and how often to use each, so that together they hold `needed` pieces in the fewest sequences.

    The numbers are fractions. Only fillings that lower the total are made, each
    from the prices that the present ones put on a piece. Any stop leaves a valid plan.
    """
    fillings = np.diag(capacity // sizes).astype(float)
    times = needed / np.diag(fillings)
    for _ in range(50 * len(sizes)):
        prices = np.linalg.solve(fillings.T, np.ones(len(sizes)))
        best = dearest_filling(sizes, prices, capacity)
        if best @ prices <= 1 + 1e-9:
            break
        change = np.linalg.solve(fillings, best)
        with np.errstate(divide="ignore", invalid="ignore"):
            ratios = np.where(change > 1e-9, times / change, np.inf)
        out = ratios.argmin()
        step = ratios[out]
        times = np.maximum(times - step * change, 0)
        fillings[:, out], times[out] = best, step
    return [(fillings[:, k].astype(int), times[k]) for k in range(len(sizes))]


@dataclass
class Sequences:
    """`count` sequences filled alike; a part (length, first, number) gives each the next `number` ranks of a length."""

    count: int
    used: int = 0
    parts: list[tuple[int, int, int]] = field(default_factory=list)

    def split(self, n: int) -> tuple[Sequences, Sequences]:
        return Sequences(n, self.used, self.parts), Sequences(self.count - n, self.used, [(s, first + n * k, k) for s, first, k in self.parts])


class Open:
    """Sequences by the room left in them."""

    def __init__(self, capacity: int):
        self.capacity, self.rooms, self.by_room = capacity, 0, defaultdict(list)

    def add(self, found: Sequences) -> None:
        if found.count:
            room = self.capacity - found.used
            self.by_room[room].append(found)
            self.rooms |= 1 << room

    def best_fit(self, s: int, first: int, n: int) -> None:
        """Puts `n` pieces of length `s` where each leaves the least room, and into new sequences when none has room."""
        while n:
            fitting = self.rooms >> s
            if not fitting:
                self.add(Sequences(-(-n // (self.capacity // s))))
                continue
            room = s + (fitting & -fitting).bit_length() - 1
            best = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms ^= 1 << room
            each = min(n, room // s)
            best, others = best.split(min(best.count, n // each))
            self.add(others)
            self.add(Sequences(best.count, best.used + each * s, [*best.parts, (s, first, each)]))
            first, n = first + best.count * each, n - best.count * each


def in_groups(pieces: list[tuple[int, int, int]], groups: int) -> dict[int, deque]:
    """Runs (length, first rank, number) in falling order, dealt into groups of equal cardinality, by each group's greatest length."""
    queues: dict[int, deque] = {}
    most, left, size = -(-sum(n for *_, n in pieces) // groups), 0, 0
    for s, first, n in pieces:
        while n:
            if not left:
                size, left = s, most
            taken = min(n, left)
            queues.setdefault(size, deque()).append((s, first, taken))
            first, n, left = first + taken, n - taken, left - taken
    return queues


def substituted(slots: list[deque], number: int) -> Iterator[Sequences]:
    """`number` sequences with a piece from each slot's queue, in runs of sequences with the same lengths."""
    own = []
    for queue in slots:
        taken, wanted = deque(), number
        while wanted:
            s, first, n = queue.popleft()
            if n > wanted:
                queue.appendleft((s, first + wanted, n - wanted))
            taken.append((s, first, min(n, wanted)))
            wanted -= taken[-1][2]
        own.append(taken)
    while number:
        run = min(parts[0][2] for parts in own)
        heads = [parts.popleft() for parts in own]
        yield Sequences(run, sum(s for s, *_ in heads), [(s, first, 1) for s, first, _ in heads])
        for parts, (s, first, n) in zip(own, heads):
            if n > run:
                parts.appendleft((s, first + run, n - run))
        number -= run


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = 32, levels: tuple[float, ...] = (0, 0.96, 0.98, 0.99, 0.995)) -> list[Sequences]:
    """Sequences that hold `counts[length]` pieces of each length from 1 to `capacity`.

    Pieces longer than an eighth of a sequence are large. Actual pieces are shorter
    than the sizes that the configurations were made for, so some sequences stay too
    empty: those filled below a level are given up, and their pieces placed like the
    small ones. So are pieces left over when the numbers of configurations are rounded
    down. The level with the fewest sequences is taken.
    """
    rest = [(s, 0, n) for s, n in sorted(counts.items(), reverse=True) if s < capacity and n]
    large = [x for x in rest if x[0] > capacity // 8]
    queues = in_groups(large, groups)
    used: list[Sequences] = []
    if queues:
        sizes = np.array(list(queues))
        needed = np.array([sum(n for *_, n in q) for q in queues.values()], float)
        for filling, times in configurations(sizes, needed, capacity):
            alike = dict(zip(sizes.tolist(), filling.tolist()))
            held = [sum(n for *_, n in queues[s]) // k for s, k in alike.items() if k]
            used += substituted([queues[s] for s, k in alike.items() for _ in range(k)], min(int(times), *held))
    over = [x for q in queues.values() for x in q]
    plans = []
    for level in levels if used else (0,):
        plan = Open(capacity)
        plan.add(Sequences(counts.get(capacity, 0), capacity, [(capacity, 0, 1)]))
        again = list(over)
        for same in used:
            if same.used >= level * capacity:
                plan.add(same)
            else:
                again += [(s, first, same.count) for s, first, _ in same.parts]
        for run in sorted(again, key=lambda x: (-x[0], x[1])) + rest[len(large) :]:
            plan.best_fit(*run)
        plans.append([x for room in sorted(plan.by_room) for x in plan.by_room[room]])
    return min(plans, key=lambda plan: sum(x.count for x in plan))


def runs(plan: list[Sequences]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """For each length, which ranks lie in which sequences: rows of _RUNS, `last` not included."""
    sequence = 0
    for same in plan:
        offset = 0
        for s, first, each in same.parts:
            yield s, first, first + same.count * each, sequence, each, offset
            offset += s * each
        sequence += same.count


def pack_whole_documents(
    spark: SparkSession, docs: DataFrame, tokenizer: str, path: str,
    id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096, end_id: int = 1,
) -> DataFrame:
    """Pieces of documents in as few sequences of at most `capacity` tokens as can be found.

    `tokenizer` is the path of a lower-case BPE tokenizer file with word ends. Each
    document gets `end_id` after its own ids; an empty or null text is that id alone.
    Only longer documents are cut, every `capacity` tokens. Returns for each piece
    `id`, `piece`, `start` and `length` within its document, `ids` (little-endian
    unsigned 32-bit integers), `sequence_id` and `offset` there. Rows may repeat or
    lack an id: each is a document. Work tables are stored below `path`.
    """
    model = read_file(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, part = word_end(model), np.array([end_id], "<u2").tobytes(), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            for rows in slices(batch):
                out = []
                for row, text in enumerate(rows.column("text").to_pylist()):
                    ids = np.frombuffer(encode(text or "") + end, "<u2").astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start : start + capacity]
                        out.append((row, piece, start, len(own), own.tobytes(), part, seen[len(own)]))
                        seen[len(own)] += 1
                row, *columns = zip(*out)
                types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(pa.array(row)), *map(pa.array, columns, types)],
                    ["id", "piece", "start", "length", "ids", "part", "number"],
                )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shape = f"id {source.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary, part int, number long"
    pieces = stored(source.mapInArrow(cut, shape), f"{path}/pieces")

    # `number` counts the pieces of a length within a partition; `before` those in earlier partitions.
    groups = pieces.groupBy("part", "length").count()
    groups = groups.withColumn("before", F.expr("sum(count) OVER (PARTITION BY length ORDER BY part) - count"))
    lengths = {r.length: r.n for r in groups.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(list(runs(plan_sequences(lengths, capacity))), _RUNS)
    # The plan's size depends on the capacity, not on the number of documents.
    places = groups.join(F.broadcast(plan), "length").where("first < before + count and last > before")
    found = pieces.join(places, ["part", "length"]).where("before + number >= first and before + number < last")
    at = "(before + number - first)"
    return found.select(
        "id", "piece", "start", "length", "ids",
        F.expr(f"sequence + {at} div per_sequence").alias("sequence_id"), F.expr(f"offset + {at} % per_sequence * length").alias("offset"),
    )


def fewest_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_whole_documents(spark, read_table(spark, sf_dir, "documents"), tokenizer, new_workspace(spark, "grouped-packing"))
    return pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
