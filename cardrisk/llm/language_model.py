"""A gated recurrent language model that scores whole documents.

Words fall into classes.  Each of the most frequent words belongs to a class of
words of similar frequency; all others share a last class, in which a word's
probability follows its count in the training texts and unseen words together
count as one more.  A word's probability is that of its class times that of
the word within the class, both given the words before it, so the output costs
little and still sums to one over everything a text can hold.

Training is spread over the corpus: each task runs truncated backpropagation
over its own training texts from the same start, and the weights are averaged
by the number of words.  A few such rounds cover all training texts once.
Texts are read in windows, and the recurrent state goes on from one window to
the next, in training as in scoring.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.tables import written
from cardrisk.llm.words import Words, split_words, text_blocks

# Frequent words that are predicted one by one, and their classes.
FREQUENT, CLASSES = 1024, 32
HIDDEN, WINDOW, LANES = 24, 16, 512
# Words whose counts every task holds; those of all others are joined.
KNOWN = 200_000
ROUNDS, RATE = 2, 0.05
_MEMBERS = FREQUENT // CLASSES

_COUNTS = "word string, count long"


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words of each block of texts; the end of a text is the null word."""
    for batch in text_blocks(batches, "text"):
        words = split_words(batch.column("text"), lower=True)
        counts = np.bincount(words.codes, minlength=len(words.values))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([words.values.take(pa.array(seen)), pa.nulls(1, pa.string())]),
             pa.array(np.append(counts[seen], len(batch)))], names=["word", "count"])


class Model:
    """Weights and their gradients.

    ``tables`` turns a word straight into what it adds to the gates, so the
    input layer costs one lookup.  Word ``FREQUENT`` stands for all others.
    """

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def start(cls, counts: np.ndarray | None = None, seed: int = 1) -> Model:
        """Small random weights; with the words' ``counts``, the outputs begin at their shares."""
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        model = cls({"tables": draw(FREQUENT + 1, 3 * HIDDEN), "gates": draw(HIDDEN, 2 * HIDDEN),
                    "state": draw(HIDDEN, HIDDEN), "class": draw(HIDDEN + 1, CLASSES + 1),
                    "member": draw(CLASSES, HIDDEN + 1, _MEMBERS)})
        if counts is not None:
            members = counts[:FREQUENT].reshape(CLASSES, _MEMBERS) + 0.01
            model.weights["member"][:, -1] = np.log(members / members.sum(1, keepdims=True))
            classes = np.append(members.sum(1), counts[FREQUENT] + 1)
            model.weights["class"][-1] = np.log(classes / classes.sum())
        return model

    def forward(self, words: np.ndarray, begins: np.ndarray, state: np.ndarray) -> list[tuple]:
        """States before and after each word of a window; ``words`` has one row per step."""
        w, kept = self.weights, []
        for step, fresh in zip(words, begins):
            if fresh.any():
                state = np.where(fresh[:, None], np.float32(0), state)
            x = w["tables"][step]
            both = 1 / (1 + np.exp(-(x[:, :2 * HIDDEN] + state @ w["gates"])))
            update, reset = both[:, :HIDDEN], both[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN:] + (reset * state) @ w["state"])
            kept.append((state, update, reset, new))
            state = state + update * (new - state)
        kept.append((state,))
        return kept

    def outputs(self, states: np.ndarray, targets: np.ndarray, gradient: dict | None = None):
        """Log probability of each target given the state before it, up to the last class's own share.

        With ``gradient``, adds to it and also returns the gradient of the states.
        """
        w = self.weights
        inputs = np.concatenate([states, np.ones((len(states), 1), np.float32)], 1)
        group = np.minimum(targets // _MEMBERS, CLASSES)
        rows = np.arange(len(states))
        shares = _softmax(inputs @ w["class"])
        found = np.log(shares[rows, group])
        back = None
        if gradient is not None:
            shares[rows, group] -= 1
            gradient["class"] += inputs.T @ shares
            back = shares @ w["class"].T
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(CLASSES + 1))
        for k in range(CLASSES):
            own = order[cuts[k]:cuts[k + 1]]
            if not len(own):
                continue
            shares = _softmax(inputs[own] @ w["member"][k])
            member = targets[own] - k * _MEMBERS
            at = np.arange(len(own))
            found[own] += np.log(shares[at, member])
            if gradient is not None:
                shares[at, member] -= 1
                gradient["member"][k] += inputs[own].T @ shares
                back[own] += shares @ w["member"][k].T
        return found, None if back is None else back[:, :-1]

    def learn(self, inputs: np.ndarray, targets: np.ndarray, begins: np.ndarray, state: np.ndarray,
              squares: dict[str, np.ndarray]) -> np.ndarray:
        """One step of truncated backpropagation over a window; returns the state after it."""
        w = self.weights
        kept = self.forward(inputs, begins, state)
        gradient = {name: np.zeros_like(value) for name, value in w.items()}
        states = _after(kept)
        back = self.outputs(states, targets.ravel(), gradient)[1].reshape(*inputs.shape, HIDDEN)
        carried, looked_up = np.zeros_like(state), np.empty((*inputs.shape, 3 * HIDDEN), state.dtype)
        for step in range(len(inputs) - 1, -1, -1):
            before, update, reset, new = kept[step]
            carried = carried + back[step]
            d_new = carried * update * (1 - new * new)
            inner = d_new @ w["state"].T
            d_both = np.concatenate([carried * (new - before) * update * (1 - update),
                                     inner * before * reset * (1 - reset)], 1)
            gradient["state"] += (reset * before).T @ d_new
            gradient["gates"] += before.T @ d_both
            looked_up[step, :, :2 * HIDDEN], looked_up[step, :, 2 * HIDDEN:] = d_both, d_new
            carried = carried * (1 - update) + inner * reset + d_both @ w["gates"].T
            carried[begins[step]] = 0
        order = np.argsort(inputs.ravel(), kind="stable")
        used, first = np.unique(inputs.ravel()[order], return_index=True)
        gradient["tables"][used] = np.add.reduceat(looked_up.reshape(-1, 3 * HIDDEN)[order], first)
        for name, value in w.items():
            g = gradient[name] / (WINDOW * LANES)
            squares[name] += g * g
            value -= RATE * g / np.sqrt(squares[name])
        return kept[-1][0]


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def _after(kept: list[tuple]) -> np.ndarray:
    """States after every word of a window, one below the other."""
    states = [before + update * (new - before) for before, update, _, new in kept[:-1]]
    return np.concatenate(states)


def _windows(codes: np.ndarray, bounds: np.ndarray, end: int) -> Iterator[tuple]:
    """Texts in windows, dealt over lanes: (inputs, targets, texts, begins), one row per step.

    A lane has whole texts one after another; ``begins`` marks where the state
    starts anew.  A text's first input is the end word, as is its last target.
    Lanes that are through are left out, so no place is idle.
    """
    sizes = (np.diff(bounds) + 1).tolist()
    lanes = [(0, k, []) for k in range(min(LANES, len(sizes)))]
    for text in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size, lane, own = lanes[0]
        own.append(text)
        heapq.heapreplace(lanes, (size + sizes[text], lane, own))
    lanes.sort(reverse=True)
    total = np.array([size for size, _, _ in lanes])
    targets = np.insert(codes, bounds[1:], end)
    inputs = np.concatenate([[end], targets[:-1]])
    firsts = np.zeros(len(targets), bool)
    firsts[bounds[:-1] + np.arange(len(sizes))] = True
    owner = np.repeat(np.arange(len(sizes)), sizes)
    # Places of each lane's words in the texts, lane after lane.
    place = np.argsort(np.repeat(_rank(lanes, len(sizes)), sizes), kind="stable")
    begin = np.cumsum(total) - total
    step = 0
    while step < (total[0] if len(total) else 0):
        active = int(np.count_nonzero(total > step))
        length = min(WINDOW, int(total[active - 1]) - step)
        at = place[begin[:active] + step + np.arange(length)[:, None]]
        yield inputs[at], targets[at], owner[at], firsts[at]
        step += length


def _rank(lanes: list[tuple], texts: int) -> np.ndarray:
    """Place of each text when lanes are read one after another."""
    rank = np.empty(texts, np.int64)
    rank[[text for _, _, own in lanes for text in own]] = np.arange(texts)
    return rank


def _frequent(words: Words, frequent: pa.Array) -> np.ndarray:
    """Each word's number among the frequent ones, or ``FREQUENT``."""
    known = pc.index_in(words.values, frequent).fill_null(FREQUENT).to_numpy(zero_copy_only=False)
    return known[words.codes].astype(np.int64)


def _train(batches: Iterator[pa.RecordBatch], weights: dict, frequent: pa.Array) -> Iterator[pa.RecordBatch]:
    """Train on a task's texts; one row for each array of weights."""
    model = Model({name: value.copy() for name, value in weights.items()})
    squares = {name: np.full_like(value, 1e-6) for name, value in weights.items()}
    count = 0
    for batch in text_blocks(batches, "text"):
        words = split_words(batch.column("text"), lower=True)
        state = np.zeros((LANES, HIDDEN), np.float32)
        for inputs, targets, _, begins in _windows(_frequent(words, frequent), words.bounds, len(frequent)):
            state = model.learn(inputs, targets, begins, state[:inputs.shape[1]], squares)
            count += inputs.size
    if count:
        names = list(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names), pa.array([count] * len(names)),
             pa.array([model.weights[n].ravel() for n in names], pa.list_(pa.float32()))], names=["name", "count", "weights"])


_SCORED = ("row long, id long, held_out boolean, n_tokens long, n_known long, n_rare long, logs double, "
           "rare_logs double, recurrent double, others array<string>")


def _score(batches: Iterator[pa.RecordBatch], weights: dict, frequent: pa.Array, known: pa.Array,
           counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What the recurrent part gives each text, and sums over its words with a known count.

    ``others`` lists the words whose count is yet to be joined.
    """
    model = Model(weights)
    logs = np.log(counts + 1.0)  # the last one is the end's
    for batch in text_blocks(batches, "text"):
        words = split_words(batch.column("text"), lower=True)
        texts = len(batch)
        codes, scores = _frequent(words, frequent), np.zeros(texts)
        state = np.zeros((LANES, HIDDEN), np.float32)
        for inputs, targets, owner, begins in _windows(codes, words.bounds, len(frequent)):
            kept = model.forward(inputs, begins, state[:inputs.shape[1]])
            found = model.outputs(_after(kept), targets.ravel())[0]
            scores += np.bincount(owner.ravel(), found, texts)
            state = kept[-1][0]
        sizes = np.diff(words.bounds)
        owner = np.repeat(np.arange(texts), sizes)
        place = pc.index_in(words.values, known).fill_null(-1).to_numpy(zero_copy_only=False)[words.codes]
        own, rare = place >= 0, codes == FREQUENT
        total = lambda which: np.bincount(owner[which], logs[place[which]], texts).astype(np.float64)
        other = words.values.take(pa.array(words.codes[~own]))
        ends = np.concatenate([[0], np.cumsum(~own)])[words.bounds]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("row", "id", "held_out")), pa.array(sizes + 1),
             pa.array(np.bincount(owner[own], minlength=texts) + int(counts[-1] > 0)),
             pa.array(np.bincount(owner[rare], minlength=texts)), pa.array(total(own) + logs[-1]),
             pa.array(total(own & rare)), pa.array(scores),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), other)],
            names=[f.split()[0] for f in _SCORED.split(", ")])


def _averaged(trained: DataFrame, weights: dict) -> dict:
    """Weights averaged over the tasks, by the words each has seen."""
    each = trained.select("name", "count", F.posexplode("weights").alias("at", "weight"))
    means = each.groupBy("name", "at").agg((F.sum(F.col("weight") * F.col("count")) / F.sum("count")).alias("weight"))
    # As many rows as the model has weights, whatever the corpus.
    out = {name: value.ravel().copy() for name, value in weights.items()}
    table = means.toArrow()
    names, at, value = (table.column(c).combine_chunks().to_numpy(zero_copy_only=False) for c in ("name", "at", "weight"))
    for name in out:
        out[name][at[names == name]] = value[names == name]
    return {name: out[name].reshape(weights[name].shape) for name in out}


def score_documents(df: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log probabilities of whole texts, learnt from the rows that are not ``held_out``.

    Returns (id, held_out, n_tokens, n_known, train_tokens, base_score, score)
    for every row of ``df``.  Words are parted at white space, with A-Z
    lower-cased; the end of a text counts as a token.  ``score`` is the model's
    log10 probability, ``base_score`` that of single words by their counts in
    the training texts, with one added to each and to unseen words together.
    Null and empty texts have the end only.  Rows count as often as they occur.
    A null ``held_out`` counts as held out.
    """
    texts = df.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.coalesce(held_out, F.lit(True)).alias("held_out"),
                      F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
    training = texts.where("NOT held_out")
    counts = written(training.select("text").mapInArrow(_word_counts, _COUNTS)
                     .groupBy("word").agg(F.sum("count").alias("count")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = counts.where("word IS NOT NULL").orderBy(F.desc("count"), "word").limit(KNOWN).toArrow()
    known = top.column("word").combine_chunks().cast(pa.string())
    ends = counts.where("word IS NULL").first()
    numbers = np.append(top.column("count").to_numpy(), ends["count"] if ends else 0).astype(np.int64)
    frequent = known.slice(0, FREQUENT - 1)
    rare = total - int(numbers[:len(frequent)].sum() + numbers[-1])
    rare_distinct = max(0, distinct - len(frequent) - 1)

    shares = np.zeros(FREQUENT + 1)
    shares[:len(frequent)], shares[len(frequent)], shares[FREQUENT] = numbers[:len(frequent)], numbers[-1], rare
    weights = Model.start(shares).weights
    for turn in range(ROUNDS):
        share = training.where(F.pmod(F.xxhash64("text", "id"), F.lit(ROUNDS)) == turn).select("text")
        trained = written(share.mapInArrow(lambda it, w=weights: _train(it, w, frequent),
                                           "name string, count long, weights array<float>"), "weights")
        weights = _averaged(trained, weights)

    rows = texts.select(F.monotonically_increasing_id().alias("row"), "id", "held_out", "text")
    scored = written(rows.mapInArrow(lambda it: _score(it, weights, frequent, known, numbers), _SCORED), "scored")
    others = (scored.select("row", F.explode("others").alias("word")).join(counts, "word", "left")
              .groupBy("row").agg(F.sum(F.log(F.coalesce("count", F.lit(0)) + 1.0)).alias("more_logs"),
                                  F.count("count").alias("more_known")))
    more = F.coalesce("more_logs", F.lit(0.0))
    ten = math.log(10)
    return scored.drop("others").join(others, "row", "left").select(
        "id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        ((F.col("logs") + more - F.col("n_tokens") * math.log(total + distinct + 1)) / ten).alias("base_score"),
        ((F.col("recurrent") + F.col("rare_logs") + more - F.col("n_rare") * math.log(rare + rare_distinct + 1)) / ten)
        .alias("score"))
