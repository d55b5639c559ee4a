"""Language-model scores by masked pseudo-likelihood.

Every word is predicted from its neighbours, and the sum of all words' conditional
log-probabilities scores a document, so fluent text scores higher per word than word salad.

1. Every distinct word of the corpus is counted. The most frequent ones get a slot of their
   own, all others share the remaining slots.
2. A small network sees two words on each side of a masked word and predicts its slot, as a
   series of turns in a Huffman tree. Untrained, it gives the slots' corpus frequencies.
3. Words that share a slot are told apart by counts over the whole corpus: how often the word
   follows the one before it, and how often it occurs at all. Texts meet these counts slot
   by slot. Each pair counts once less than it occurs, so no word is foretold by itself.

Texts are read twice: to count their words, and to store these as numbers, from which training
and scoring start. The network trains on all documents: in each round every partition trains its own copy on the
round's share, and the copies are averaged by the words they have seen.

Defined cases: NULL, empty and blank texts have no words, a sum of 0 and no score per word;
repeated rows count and are scored each time; extra columns are ignored; an empty table
gives an empty result.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlane.llm.batches import hashes, map_batches
from cartlane.llm.storage import ROW, numbered, stored

_MIX = np.uint64(0x9E3779B97F4A7C15)
# Steps whose few nodes are all computed at once: from the root for every word, and from there on
# for the words that share a branch.
_CROWN = 4
_BRANCH = 5


@dataclass(frozen=True)
class NetworkSettings:
    slots: int = 1 << 15       # what the network predicts; the upper half is shared
    context: int = 1 << 11     # hashed words that predict
    side: int = 2              # words seen on each side
    hidden: int = 16
    rounds: int = 2
    batch: int = 8192
    rate: float = 0.05
    bucket: int = 1_000_000    # words in shared slots that are told apart together


def split_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a batch: hashes of the distinct ones, each word's place among them, and words per text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(batch.column("text").cast(pa.string()).fill_null("")))
    coded = lists.flatten().dictionary_encode()
    words, place = coded.dictionary.cast(pa.binary()), coded.indices.to_numpy()
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
    # White space at either end of a text leaves an empty word there.
    empty = pc.index(words, b"").as_py()
    if empty >= 0:
        filled = place != empty
        ends = np.concatenate([[0], np.cumsum(filled)])[ends]
        place = place[filled]
        place -= place > empty
        words = words.filter(pc.not_equal(words, b""))
    return hashes(words), place, np.diff(ends)


def encode_words(docs: DataFrame, frequent: dict[int, int], s: NetworkSettings) -> DataFrame:
    """doc_id, n_words, the slots of all words and the full hashes of those in shared slots, stored.

    `slots` ends with an empty slot for each word seen on one side, which sets texts apart.
    """
    shared = s.slots // 2

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, place, sizes = split_words(batch)
        known = np.fromiter((frequent.get(word, 0) for word in words.tolist()), np.uint64, len(words))
        numbers = np.where(known > 0, known, words | np.uint64(shared))
        slots = (numbers & np.uint64(s.slots - 1)).astype(_slot_type(s))
        slots, ends = slots.take(place), np.cumsum(sizes)
        rare = slots >= shared
        rests = np.concatenate([[0], np.cumsum(rare)])[ends]
        slots = np.insert(slots, np.repeat(ends, s.side), 0)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), _packed(slots, ends + s.side * np.arange(1, len(ends) + 1)),
             _packed(numbers.take(place[rare]), rests)], names=["doc_id", "n_words", "slots", "rare"])
    return numbered(map_batches(docs.select("doc_id", "text"), run, "doc_id long, n_words long, slots binary, rare binary"))


def _slot_type(s: NetworkSettings) -> np.dtype:
    return np.min_scalar_type(s.slots - 1)


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for the numbers up to each end."""
    offsets = (np.concatenate([[0], ends]) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def slot_stream(batch: pa.RecordBatch, s: NetworkSettings) -> np.ndarray:
    """The slots of all words of a batch, texts set apart by zeros."""
    slots = b"".join(batch.column("slots").to_pylist())
    return np.concatenate([np.zeros(s.side, np.int64), np.frombuffer(slots, _slot_type(s))])


def count_words(docs: DataFrame) -> DataFrame:
    """word (its hash) and n, the occurrences of every distinct word in the corpus."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, place, _ = split_words(batch)
        return pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), pa.array(np.bincount(place, minlength=len(words)))], names=["word", "n"])
    return stored(map_batches(docs.select("text"), run, "word long, n long")
                  .groupBy("word").agg(F.sum("n").alias("n")), "words")


def assign_slots(words: DataFrame, slots: int) -> tuple[dict[int, int], np.ndarray]:
    """Slots of the most frequent words by their hashes, and the occurrences in every slot."""
    shared = slots // 2
    top = words.orderBy(F.desc("n"), "word").limit(shared - 1).toArrow()
    hashes, n = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    slot = F.col("word").bitwiseOR(F.lit(shared).cast("long")).bitwiseAND(F.lit(slots - 1).cast("long"))
    sums = words.groupBy(slot.alias("slot")).agg(F.sum("n").alias("n")).toArrow()  # one row per slot
    counts = np.zeros(slots, np.int64)
    counts[sums.column("slot").to_numpy()] = sums.column("n").to_numpy()
    np.subtract.at(counts, ((hashes | np.uint64(shared)) & np.uint64(slots - 1)).astype(np.int64), n)
    counts[1:len(n) + 1] = n
    return dict(zip(hashes.tolist(), range(1, len(n) + 1))), counts


class Tree:
    """Huffman tree over slots: the nodes on the way to each slot, and the turn taken there."""

    def __init__(self, counts: np.ndarray):
        counts = counts.copy()
        counts[0] = 1  # a leaf that no word has, so that every way has a turn
        leaves = np.flatnonzero(counts)
        size = len(leaves)
        heap = [(n, i) for i, n in enumerate(counts[leaves].tolist())]
        heapq.heapify(heap)
        parent, turn = np.zeros((2, 2 * size), np.int64)
        prior = np.zeros(size - 1, np.float32)  # log-odds of turning to side 1
        for node in range(size, 2 * size - 1):
            (n, a), (m, b) = heapq.heappop(heap), heapq.heappop(heap)
            parent[[a, b]], turn[b] = node, 1
            prior[node - size] = np.log(m / n)
            heapq.heappush(heap, (n + m, node))
        at = owner = np.arange(size if size > 1 else 0)
        steps = []
        while len(at):
            steps.append((owner, parent[at] - size, turn[at]))
            at = parent[at]
            owner, at = owner[at < 2 * size - 2], at[at < 2 * size - 2]
        self.length = np.zeros(len(counts), np.uint8)
        self.nodes = np.zeros((len(steps), len(counts)), np.int32)
        self.sides = np.zeros((len(steps), len(counts)), np.float32)
        for owner, _, _ in steps:
            self.length[leaves[owner]] += 1
        for up, (owner, node, side) in enumerate(steps, 1):
            slot = leaves[owner]
            place = self.length[slot].astype(int) - up, slot  # from the root down
            self.nodes[place], self.sides[place] = node, 2 * side - 1
        self._gather_subtrees(prior)

    def _gather_subtrees(self, prior: np.ndarray) -> None:
        """Number the nodes anew, so that those of the crown and of each branch lie together."""
        ends = [0, _CROWN, _CROWN + _BRANCH]
        self.branch = np.zeros(len(self.length), np.uint8)  # of each slot; 0 for ways that end in the crown
        far = np.flatnonzero(self.length > _CROWN)
        if len(far):
            self.branch[far] = np.unique(self.nodes[_CROWN, far], return_inverse=True)[1] + 1
        groups = [(slice(*ends[:2]), np.arange(len(self.length)))]
        groups += [(slice(*ends[1:]), np.flatnonzero(self.branch == k)) for k in range(1, self.branch.max() + 1)]
        groups += [(slice(k, k + 1), far) for k in range(ends[2], len(self.nodes))]
        number, first = np.zeros(len(prior), np.int32), 0
        self.subtrees = []  # the nodes of the crown, then those of each branch
        for steps, slots in groups:
            nodes = np.unique(self.nodes[steps, slots][self.length[slots] > np.arange(len(self.nodes))[steps, None]])
            number[nodes] = np.arange(first, first + len(nodes))
            self.subtrees.append(slice(first, first + len(nodes)))
            first += len(nodes)
        self.subtrees = self.subtrees[:self.branch.max() + 1]
        self.prior = np.zeros_like(prior)
        self.prior[number] = prior
        self.nodes = number[self.nodes]

    def subtree_sides(self) -> list[np.ndarray]:
        """For every slot, the side taken at each node of the crown and of its branch; 0 at nodes off its way."""
        starts = np.array([part.start for part in self.subtrees])
        widths = [part.stop - part.start for part in self.subtrees]
        found = []
        for steps, width, start in ((range(_CROWN), widths[0], np.zeros(len(self.length), int)),
                                    (range(_CROWN, _CROWN + _BRANCH), max(widths[1:], default=0), starts[self.branch])):
            sides = np.zeros((len(self.length), width), np.float32)
            for step in steps[:max(0, len(self.nodes) - steps.start)]:
                slots = np.flatnonzero(self.length > step)
                sides[slots, self.nodes[step, slots] - start[slots]] = self.sides[step, slots]
            found.append(sides)
        return found

    def longest_first(self, slots: np.ndarray) -> np.ndarray:
        return np.argsort(~self.length[slots], kind="stable")

    def steps(self, slots: np.ndarray, first: int = 0):
        """One step for all slots at a time: each slot's node and its side (1 or -1). Slots come longest way first."""
        ends = np.searchsorted(~self.length[slots], ~np.arange(len(self.nodes), dtype=np.uint8))
        for nodes, sides, end in list(zip(self.nodes, self.sides, ends))[first:]:
            if end:
                yield nodes.take(slots[:end]).astype(np.intp), sides.take(slots[:end])


class Network:
    """One hidden layer fed by a table per neighbour position; it decides the turns in the tree."""

    def __init__(self, settings: NetworkSettings, tree: Tree, values: np.ndarray | None = None):
        s = self.settings = settings
        self.tree = tree
        shapes = [(2 * s.side, s.context + 1, s.hidden), (1, s.hidden), (s.slots, s.hidden)]
        ends = np.cumsum([int(np.prod(shape)) for shape in shapes])
        if values is None:
            values = np.random.default_rng(3).normal(0, 0.1, ends[-1]).astype(np.float32)
            values[ends[1]:] = 0
        self.values = values.copy()
        self.tables, self.bias, self.out = (p.reshape(x) for p, x in zip(np.split(self.values, ends[:-1]), shapes))
        self.seen = [np.ones(shape, np.float32) for shape in shapes]  # squares of the slopes so far
        self.sides = tree.subtree_sides()

    def batches(self, stream: np.ndarray):
        """The words of a stream of slots, a batch at a time: their neighbours and their own slots."""
        side, size = self.settings.side, self.settings.batch
        hashed = np.where(stream > 0, stream % self.settings.context + 1, 0)
        places = np.flatnonzero(stream)
        for first in range(0, len(places), size):
            at = places[first:first + size]
            yield [hashed.take(at + k) for k in range(-side, side + 1) if k], stream.take(at)

    def forward(self, near: list[np.ndarray]) -> np.ndarray:
        total = self.bias + self.tables[0].take(near[0], 0)
        for table, words in zip(self.tables[1:], near[1:]):
            total += table.take(words, 0)
        return np.tanh(total, out=total)

    def log_chances(self, near: list[np.ndarray], slots: np.ndarray) -> np.ndarray:
        """Log-probability of each slot between its neighbours."""
        order = self.tree.longest_first(slots)
        hidden, total, odds = self.forward(near).take(order, 0), np.zeros(len(slots)), np.ones(len(slots))
        for node, side in self.tree.steps(slots[order]):
            score = side * self._scores(hidden[:len(node)], self.out.take(node, 0), node)
            total[:len(node)] += np.minimum(score, 0)
            odds[:len(node)] *= 1 + np.exp(-np.abs(score))  # each at most 2, so one logarithm does for all
        logs = np.empty(len(slots))
        logs[order] = total - np.log(odds)
        return logs

    def learn(self, near: list[np.ndarray], slots: np.ndarray) -> None:
        """One AdaGrad step on the cross-entropy of a batch."""
        order = self.tree.longest_first(slots)
        near, slots = [words[order] for words in near], slots[order]
        hidden = self.forward(near)
        back = self._learn_subtree(0, hidden, slots)
        branch = self.tree.branch[slots]
        rows = np.argsort(branch, kind="stable")
        for k, part in enumerate(np.split(rows, np.cumsum(np.bincount(branch))[:-1])):
            if k and len(part):
                back[part] += self._learn_subtree(k, hidden.take(part, 0), slots[part])
        columns = hidden.T.copy()
        for node, side in self.tree.steps(slots, _CROWN + _BRANCH):
            weights = self.out.take(node, 0)
            error = 0.5 * np.tanh(0.5 * self._scores(hidden[:len(node)], weights, node)) - 0.5 * side
            weights *= error[:, None]
            back[:len(node)] += weights
            self._step(self.out, self.seen[2], *_sums(node, error * columns[:, :len(node)]))
        back *= 1 - hidden ** 2
        columns = back.T.copy()
        for table, seen, words in zip(self.tables, self.seen[0], near):
            self._step(table, seen, *_sums(words, columns))
        self._step(self.bias, self.seen[1], slice(None), columns.sum(1)[None])

    def _learn_subtree(self, k: int, hidden: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Learn all turns in the crown (0) or in one branch; returns the slopes of `hidden`."""
        nodes = self.tree.subtrees[k]
        weights = self.out[nodes]
        sides = self.sides[k > 0].take(slots, 0)[:, :len(weights)]
        error = np.tanh(0.5 * (hidden @ weights.T + self.tree.prior[nodes]))
        error *= np.abs(sides)
        error -= sides
        error *= 0.5
        back = error @ weights
        self._step(self.out, self.seen[2], nodes, error.T @ hidden)
        return back

    def _scores(self, hidden: np.ndarray, weights: np.ndarray, node: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", hidden, weights) + self.tree.prior.take(node)

    def _step(self, table: np.ndarray, seen: np.ndarray, rows: np.ndarray | slice, slope: np.ndarray) -> None:
        """Move some rows of a table against their slopes."""
        slope = slope.astype(np.float32, order="C")
        squares = slope * slope
        squares += seen[rows] if isinstance(rows, slice) else seen.take(rows, 0)
        seen[rows] = squares
        slope /= np.sqrt(squares, out=squares)
        slope *= np.float32(self.settings.rate)
        table[rows] -= slope


def _sums(place: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places that occur, and the sums of each column there."""
    found = np.flatnonzero(np.bincount(place))
    number = np.empty(found[-1] + 1, np.intp)
    number[found] = np.arange(len(found))
    place = number.take(place)
    return found, np.array([np.bincount(place, column) for column in columns]).T


def _averaged(copies: DataFrame, settings: NetworkSettings) -> np.ndarray | None:
    """Mean of the partitions' networks, weighted by words; 32 at a time until few are left."""
    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(v, np.float32) * n for v, n in zip(group["network"], group["n"]))
        n = group["n"].sum()
        return pd.DataFrame({"slot": [group["slot"].iloc[0] // 32], "n": [n],
                             "network": [(total / n).astype(np.float32).tobytes()]})
    schema = "slot long, n double, network binary"
    left = copies.rdd.getNumPartitions()
    while left > 32:
        copies = copies.groupBy(F.floor(F.col("slot") / 32).alias("group")).applyInPandas(add, schema)
        left = -(-left // 32)
    rows = copies.toArrow()
    if not rows.num_rows:
        return None
    networks = [np.frombuffer(v.as_py(), np.float32) for v in rows.column("network")]
    return np.average(networks, axis=0, weights=rows.column("n").to_numpy()).astype(np.float32)


def train_network(encoded: DataFrame, tree: Tree, settings: NetworkSettings) -> np.ndarray:
    """The values of a network trained on all documents."""
    values = Network(settings, tree).values
    for turn in range(settings.rounds):
        def run(batches, start=values):
            from pyspark import TaskContext
            own, n = Network(settings, tree, start), 0
            for batch in batches:
                for near, slots in own.batches(slot_stream(batch, settings)):
                    own.learn(near, slots)
                    n += len(slots)
            if n:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([TaskContext.get().partitionId()]), pa.array([float(n)]),
                     pa.array([own.values.tobytes()], pa.binary())], names=["slot", "n", "network"])
        share = encoded.where(F.pmod(F.xxhash64("doc_id"), F.lit(settings.rounds)) == turn).select("slots")
        trained = _averaged(share.mapInArrow(run, "slot long, n double, network binary"), settings)
        values = values if trained is None else trained
    return values


def log_shares(before: np.ndarray, words: np.ndarray, slots: int) -> np.ndarray:
    """Log-probability of each word among those of its slot, given the word before it.

    All words of a slot must be there. One occurrence of each pair is set aside; what that
    leaves open goes to the slot's words by their frequency.
    """
    slot = words & np.uint64(slots - 1)
    mixed = before * _MIX
    mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX
    _, example, pair, pairs = np.unique(mixed + words, return_index=True, return_inverse=True, return_counts=True)
    _, context, contexts = np.unique(mixed + slot, return_inverse=True, return_counts=True)
    kinds = np.bincount(context[example], minlength=len(contexts))
    _, word, n = np.unique(words, return_inverse=True, return_counts=True)
    share = n[word] / np.bincount(slot.astype(np.int64))[slot.astype(np.int64)]
    return np.log((pairs[pair] - 1 + kinds[context] * share) / contexts[context])


def tell_apart(group: pd.DataFrame, slots: int) -> pd.DataFrame:
    """One number for each word of a bucket, in the order in which the batches sent them.

    `packed` holds triples: row, word before, word.
    """
    tables = [np.frombuffer(v, np.uint64).reshape(-1, 3) for v in group["packed"]]
    table = np.concatenate(tables)
    logs = np.split(log_shares(table[:, 1], table[:, 2], slots), np.cumsum([len(t) for t in tables])[:-1])
    return pd.DataFrame({"batch": group["batch"], "rows": [t[:, 0].tobytes() for t in tables],
                         "logs": [part.tobytes() for part in logs]})


def _shared_slots(encoded: DataFrame, s: NetworkSettings) -> DataFrame:
    """What telling apart the words of shared slots adds to each row's sum: _id and more.

    Every batch of texts sends its words to their buckets and gets one number back for each, so
    what travels grows with the words, however many buckets there are.
    """
    size = encoded.agg(F.sum(F.length("rare"))).first()[0] or 0
    buckets = size // 8 // s.bucket + 1

    def spread(batches):
        for batch in batches:
            # Words in shared slots, each after the word before it.
            words = slot_stream(batch, s).astype(np.uint64)
            at = np.flatnonzero(words >= s.slots // 2)
            if not len(at):
                continue
            rare = batch.column("rare").to_pylist()
            words[at] = np.frombuffer(b"".join(rare), np.uint64)
            lengths = [len(v) // 8 for v in rare]
            table = np.column_stack([np.repeat(batch.column(ROW).to_numpy().view(np.uint64), lengths), words[at - 1], words[at]])
            bucket = (table[:, 2] & np.uint64(s.slots - 1)).astype(np.int64) % buckets
            order = np.argsort(bucket, kind="stable")
            names, starts = np.unique(bucket[order], return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), pa.array(np.full(len(names), batch.column(ROW)[0].as_py())),
                 pa.array([part.tobytes() for part in np.split(table[order], starts[1:])], pa.binary())],
                names=["bucket", "batch", "packed"])

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        rows, at = np.unique(np.frombuffer(b"".join(group["rows"]), np.int64), return_inverse=True)
        return pd.DataFrame({"_id": rows, "more": np.bincount(at, np.frombuffer(b"".join(group["logs"])))})
    parts = encoded.select(ROW, "slots", "rare").mapInArrow(spread, "bucket long, batch long, packed binary")
    told = parts.groupBy("bucket").applyInPandas(
        lambda group: tell_apart(group, s.slots), "batch long, rows binary, logs binary")
    return told.groupBy("batch").applyInPandas(add_up, "_id long, more double")


def score_documents(docs: DataFrame, settings: NetworkSettings = NetworkSettings()) -> DataFrame:
    """doc_id, n_words, log_likelihood (sum over words) and per_word of every document."""
    s = settings
    frequent, counts = assign_slots(count_words(docs), s.slots)
    encoded, tree = encode_words(docs, frequent, s), Tree(counts)
    values = train_network(encoded, tree, s)

    def run(batches):
        network = Network(s, tree, values)

        def score(batch: pa.RecordBatch) -> pa.RecordBatch:
            logs = [network.log_chances(*part) for part in network.batches(slot_stream(batch, s))]
            sizes = batch.column("n_words").to_numpy()
            owner = np.repeat(np.arange(len(sizes)), sizes)
            sums = np.bincount(owner, np.concatenate([np.zeros(0), *logs]), len(sizes))
            return pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("doc_id", "n_words", ROW)), pa.array(sums)],
                names=["doc_id", "n_words", ROW, "sum"])
        return map(score, batches)
    scored = encoded.select("doc_id", "n_words", ROW, "slots").mapInArrow(
        run, f"doc_id long, n_words long, {ROW} long, sum double")
    total = F.col("sum") + F.coalesce("more", F.lit(0.0))
    scored = scored.join(_shared_slots(encoded, s), F.col(ROW) == F.col("_id"), "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"))
    return scored.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
