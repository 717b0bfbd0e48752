"""Text scores from a gated recurrent language model.

The model reads a text word by word.  Each word sets how much of the state is forgotten
and what is added to it.  The next word is predicted in two steps, first its class, then
the word within the class.  The most frequent words have learned probabilities in their
class; all others are classed by their ending and share their class by corpus counts, so
every word of an open vocabulary has a probability.

Training is truncated backpropagation in numpy.  Each task trains a copy on its own
documents and the copies are averaged, weighted by tokens; each round covers a different
part of the training documents, and together they cover all of them.  For scoring, the
state is carried from window to window, so a text is scored as a whole.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.texts import read_text_table
from dockflow.session import materialize

END = b""  # counted as a token after each text
SMOOTHING = 0.1

STATE = 16
WORD_CLASSES, CLASS_WORDS = 16, 64  # classes of frequent words, each with learned word probabilities
ENDING_CLASSES = 32
FREQUENT = WORD_CLASSES * CLASS_WORDS
CLASSES = WORD_CLASSES + ENDING_CLASSES

# Words whose counts go to every task; the counts of all others are joined.
KNOWN_WORDS = 262_144
COUNTED_AT_ONCE = 500_000  # distinct words a counting task holds before passing them on

LANES = 256  # texts read side by side
WINDOW_TOKENS = 8192  # tokens between two updates, over all lanes
ROUNDS = 2
RATE = 0.1
BLOCK = 16_384  # model parameters in one row while averaging


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, and the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def ending_class(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDING_CLASSES


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(tokens(text))
            if len(counts) > COUNTED_AT_ONCE:
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                counts.clear()
    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


@dataclass
class Lexicon:
    """The frequent words by falling count, and the corpus totals."""

    words: list[bytes]
    counts: np.ndarray
    total: int
    distinct: int
    ending_mass: np.ndarray  # smoothed count of all words outside the learned classes, by ending class

    def denominator(self) -> float:
        return self.total + SMOOTHING * (self.distinct + 1)

    def frequent(self) -> dict[bytes, int]:
        return {w: i for i, w in enumerate(self.words[:FREQUENT])}


def read_lexicon(vocabulary: DataFrame, most: int = KNOWN_WORDS) -> Lexicon:
    """Collect at most about ``most`` words: all words with at least some count, chosen so that they fit."""
    ending = F.crc32(F.when(F.length("word") > 2, F.expr("right(word, 2)")).otherwise(F.col("word"))) % ENDING_CLASSES
    by_count = sorted(vocabulary.groupBy("n").count().collect(), key=lambda r: -r["n"])
    least, size = by_count[0]["n"] if by_count else 0, 0
    for r in by_count:
        size += r["count"]
        if size > most:
            break
        least = r["n"]
    # The end comes first: the model must know it, since it clears the state.
    counts = {END: 0} | {bytes(r["word"]): r["n"] for r in vocabulary.where((F.col("n") >= least) | (F.length("word") == 0)).collect()}
    known = sorted(counts.items(), key=lambda x: (x[0] != END, -x[1], x[0]))
    mass = np.full(ENDING_CLASSES, SMOOTHING)
    for r in vocabulary.groupBy(ending.alias("e")).agg((F.sum("n") + SMOOTHING * F.count("*")).alias("m")).collect():
        mass[r["e"]] += r["m"]
    for word, n in known[:FREQUENT]:
        mass[ending_class(word)] -= n + SMOOTHING
    return Lexicon([w for w, _ in known], np.array([n for _, n in known], dtype=float),
                   sum(r["n"] * r["count"] for r in by_count), sum(r["count"] for r in by_count), np.maximum(mass, SMOOTHING))


class Model:
    """Parameters in one vector, with a view for each part."""

    SHAPES = {"forget": (FREQUENT + ENDING_CLASSES, STATE), "add": (FREQUENT + ENDING_CLASSES, STATE),
              "classes": (STATE, CLASSES), "class_bias": (CLASSES,),
              "words": (WORD_CLASSES, STATE, CLASS_WORDS), "word_bias": (WORD_CLASSES, CLASS_WORDS)}

    def __init__(self, vector: np.ndarray, end: int):
        self.vector, self.end, at = vector, end, 0
        for name, shape in self.SHAPES.items():
            setattr(self, name, vector[at:at + int(np.prod(shape))].reshape(shape))
            at += int(np.prod(shape))

    @classmethod
    def size(cls) -> int:
        return sum(int(np.prod(s)) for s in cls.SHAPES.values())

    @classmethod
    def start(cls, lexicon: Lexicon) -> Model:
        """Small random weights, and biases that give every word its corpus frequency."""
        end = lexicon.words.index(END)
        model = cls(np.random.default_rng(7).normal(0, 0.1, cls.size()).astype(np.float32), end)
        counts = np.full(FREQUENT, SMOOTHING)
        counts[:len(lexicon.counts)] += lexicon.counts[:FREQUENT]
        counts = counts.reshape(WORD_CLASSES, CLASS_WORDS)
        model.forget[:] += 2
        model.word_bias[:] = np.log(counts / counts.sum(axis=1, keepdims=True))
        model.class_bias[:] = np.log(np.concatenate([counts.sum(axis=1), lexicon.ending_mass]))
        model.class_bias -= model.class_bias.max()
        return model

    def gates(self) -> tuple[np.ndarray, np.ndarray]:
        """Share of the state kept and the values added, for every input; the end clears the state."""
        keep = 1 / (1 + np.exp(-self.forget))
        add = np.tanh(self.add)
        keep[self.end] = add[self.end] = 0
        return keep, add


def exponentials(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of each row, in place, and their sums."""
    np.exp(np.minimum(logits, 60, out=logits), out=logits)
    return logits, logits @ np.ones(logits.shape[1], dtype=logits.dtype)


def prediction_error(logits: np.ndarray, right: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Slope of the log-loss by the logits: probabilities, less one for the right answer."""
    shares, sums = exponentials(logits)
    shares *= (weight / sums)[:, None]
    shares[np.arange(len(right)), right] -= weight
    return shares


def log_share(logits: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Log-probability of the right answer in each row."""
    found = np.minimum(logits[np.arange(len(right)), right], 60)
    return found - np.log(exponentials(logits)[1])


def pack(lengths: np.ndarray, lanes: int) -> list[list[int]]:
    """Texts dealt to lanes, the longest first and each to the shortest lane."""
    heap = [(0, lane) for lane in range(min(lanes, len(lengths)))]
    dealt: list[list[int]] = [[] for _ in heap]
    for i in np.argsort(-lengths, kind="stable").tolist():
        size, lane = heapq.heappop(heap)
        dealt[lane].append(i)
        heapq.heappush(heap, (size + int(lengths[i]), lane))
    return dealt


def windows(sizes: np.ndarray, window_tokens: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions read together: a row per step and a column per lane that has tokens left, and which exist."""
    starts, at = np.concatenate([[0], np.cumsum(sizes)[:-1]]), 0
    while (active := int((sizes > at).sum())):
        steps = min(max(1, window_tokens // active), int(sizes[0]) - at)
        offsets = np.arange(at, at + steps)[:, None]
        there = offsets < sizes[:active]
        yield np.where(there, starts[:active] + offsets, -1), there
        at += steps


def read_states(keep: np.ndarray, add: np.ndarray, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """States before each token of a window, and the state after it."""
    kept = keep[inputs]
    added = (1 - kept) * add[inputs]
    states = np.empty_like(kept)
    for t in range(len(inputs)):
        states[t] = state
        state = kept[t] * state + added[t]
    return states, state


def class_groups(classes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of each class of frequent words."""
    order = np.argsort(classes, kind="stable")
    bounds = np.searchsorted(classes[order], np.arange(WORD_CLASSES + 1))
    for k in range(WORD_CLASSES):
        if bounds[k] < bounds[k + 1]:
            yield k, order[bounds[k]:bounds[k + 1]]


def classes_of(inputs: np.ndarray) -> np.ndarray:
    return np.where(inputs < FREQUENT, inputs // CLASS_WORDS, inputs - FREQUENT + WORD_CLASSES)


def token_scores(model: Model, inputs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Natural log-probability of each token's class, and of the word in it where that is learned."""
    keep, add = model.gates()
    scores = np.zeros(len(inputs) + 1, dtype=np.float32)
    state = np.zeros((len(sizes), STATE), dtype=np.float32)
    for places, there in windows(sizes, WINDOW_TOKENS):
        read = np.where(there, inputs[places], model.end)
        states, state = read_states(keep, add, read, state[:places.shape[1]])
        hidden, read = states.reshape(-1, STATE), read.ravel()
        classes = classes_of(read)
        found = log_share(hidden @ model.classes + model.class_bias, classes)
        for k, rows in class_groups(classes):
            found[rows] += log_share(hidden[rows] @ model.words[k] + model.word_bias[k], read[rows] - k * CLASS_WORDS)
        scores[places.ravel()] = found
    return scores[:-1]


class Trainer:
    """Truncated backpropagation with step sizes that shrink with past gradients."""

    def __init__(self, model: Model):
        self.model = model
        self.past = np.full(Model.size(), 10, dtype=np.float32)

    def train(self, inputs: np.ndarray, sizes: np.ndarray) -> None:
        state = np.zeros((len(sizes), STATE), dtype=np.float32)
        for places, there in windows(sizes, WINDOW_TOKENS):
            read = np.where(there, inputs[places], self.model.end)
            state = self.step(read, there, state[:places.shape[1]])

    def step(self, read: np.ndarray, there: np.ndarray, state: np.ndarray) -> np.ndarray:
        """One update from one window; returns the state that the next window starts from."""
        model, slope = self.model, Model(np.zeros(Model.size(), dtype=np.float32), self.model.end)
        keep, add = model.gates()
        states, after = read_states(keep, add, read, state)
        hidden, flat = states.reshape(-1, STATE), read.ravel()
        weight = there.ravel().astype(np.float32)
        classes = classes_of(flat)
        wrong = prediction_error(hidden @ model.classes + model.class_bias, classes, weight)
        slope.classes[:], slope.class_bias[:] = hidden.T @ wrong, wrong.sum(axis=0)
        back = wrong @ model.classes.T
        for k, mine in class_groups(classes):
            own = hidden[mine]
            wrong = prediction_error(own @ model.words[k] + model.word_bias[k], flat[mine] - k * CLASS_WORDS, weight[mine])
            slope.words[k], slope.word_bias[k] = own.T @ wrong, wrong.sum(axis=0)
            back[mine] += wrong @ model.words[k].T
        back = back.reshape(states.shape)
        kept = keep[read]
        flow, flows = np.zeros_like(state), np.empty_like(states)
        for t in range(len(read) - 1, -1, -1):  # flows[t]: slope of the state after reading token t
            flows[t] = flow
            flow = kept[t] * flow + back[t]
        order = np.argsort(flat, kind="stable")
        ids, first = np.unique(flat[order], return_index=True)
        added = add[read]
        to_keep = np.add.reduceat((flows * (states - added)).reshape(-1, STATE)[order], first)
        to_add = np.add.reduceat((flows * (1 - kept)).reshape(-1, STATE)[order], first)
        slope.forget[ids] = to_keep * keep[ids] * (1 - keep[ids])
        slope.add[ids] = to_add * (1 - add[ids] ** 2)
        self.past += slope.vector ** 2
        model.vector -= RATE * slope.vector / np.sqrt(self.past)
        return after


class Endings(dict):
    """Model input of a word outside the learned classes, by the word's last two bytes."""

    def __missing__(self, ending: bytes) -> int:
        self[ending] = FREQUENT + ending_class(ending)
        return self[ending]


def model_inputs(words: list[bytes], frequent: dict[bytes, int], endings: Endings) -> np.ndarray:
    """Model input of each word."""
    return np.array([i if (i := frequent.get(w)) is not None else endings[w[-2:]] for w in words], dtype=np.int32)


def portions(batches: Iterator[pd.DataFrame], most_chars: int = 8_000_000) -> Iterator[pd.DataFrame]:
    """Batches cut so that a portion's texts have at most ``most_chars`` characters, or are one text."""
    for batch in batches:
        sizes = np.cumsum(batch["text"].str.len().fillna(0).to_numpy(dtype=np.int64))
        start = 0
        while start < len(batch):
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + most_chars, side="right")))
            yield batch.iloc[start:end]
            start = end


def in_lanes(inputs: list[np.ndarray], lanes: int = LANES) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """All inputs lane after lane, the longest lane first; the lanes' sizes; the texts' order."""
    dealt = pack(np.array([len(x) for x in inputs]), lanes)
    dealt.sort(key=lambda lane: -sum(len(inputs[i]) for i in lane))
    order = [i for lane in dealt for i in lane]
    sizes = np.array([sum(len(inputs[i]) for i in lane) for lane in dealt])
    return np.concatenate([inputs[i] for i in order]), sizes, order


def train_model(docs: DataFrame, part: Column, lexicon: Lexicon) -> np.ndarray:
    """Parameters trained on ``docs``; ``part`` deals each document to one of the rounds."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon.frequent())
    model = Model.start(lexicon)
    for number in range(ROUNDS):
        vector, end = model.vector, model.end

        def train(batches: Iterator[pd.DataFrame], vector=vector, end=end) -> Iterator[pd.DataFrame]:
            trainer, endings, seen = Trainer(Model(vector.copy(), end)), Endings(), 0
            for batch in portions(batches):
                inputs, sizes, _ = in_lanes([model_inputs(tokens(t), shared.value, endings) for t in batch["text"]])
                trainer.train(inputs, sizes)
                seen += len(inputs)
            if seen:
                blocks = np.array_split(trainer.model.vector, range(BLOCK, len(vector), BLOCK))
                yield pd.DataFrame({"block": range(len(blocks)), "weight": float(seen),
                                    "part": [b.astype("<f4").tobytes() for b in blocks]})

        def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums: dict[int, list] = {}
            for batch in batches:
                for block, weight, part in zip(batch["block"], batch["weight"], batch["part"]):
                    held = sums.setdefault(block, [0.0, 0.0])
                    held[0], held[1] = held[0] + weight, held[1] + weight * np.frombuffer(part, "<f4").astype(float)
            if sums:
                yield pd.DataFrame({"block": list(sums), "part": [(s / w).astype("<f4").tobytes() for w, s in sums.values()]})

        copies = docs.where(part == number).select("text").mapInPandas(train, "block int, weight double, part binary")
        blocks = copies.repartition("block").mapInPandas(average, "block int, part binary").collect()
        if blocks:
            vector = np.concatenate([np.frombuffer(r["part"], "<f4") for r in sorted(blocks, key=lambda r: r["block"])])
            model = Model(vector.astype(np.float32), end)
    return model.vector


def score_texts(docs: DataFrame, vocabulary: DataFrame, lexicon: Lexicon, vector: np.ndarray) -> DataFrame:
    """Per document: tokens, those known from training, and log10 probabilities by word counts and by the model.

    Words outside the shared table are sent to their counts, once per document with
    their number; a row with an impossible word carries the document's own sums along.
    """
    end = Model.start(lexicon).end
    bottom = lexicon.denominator()
    shared = docs.sparkSession.sparkContext.broadcast(
        (lexicon.words, lexicon.frequent(), np.log10((lexicon.counts + SMOOTHING) / bottom), lexicon.counts > 0, vector))
    in_ending = np.log10(lexicon.ending_mass / bottom)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, frequent, by_count, met, vector = shared.value
        known, endings = {w: i for i, w in enumerate(words)}, Endings()
        model = Model(vector.copy(), end)
        for batch in portions(batches):
            ranks, inputs, unknown = [], [], []
            for text in batch["text"]:  # only numbers are held, not the words of all texts
                line = tokens(text)
                ranks.append(np.array([known.get(w, -1) for w in line], dtype=np.int32))
                inputs.append(model_inputs(line, frequent, endings))
                unknown.append(Counter(line[j] for j in np.flatnonzero(ranks[-1] < 0).tolist()))
            flat, sizes, order = in_lanes(inputs)
            rank = np.concatenate([ranks[i] for i in order])
            base = np.where(rank >= 0, by_count[rank], 0)
            # A word outside the learned classes has its count's share of its ending's probability.
            ending = np.where(flat >= FREQUENT, base - in_ending[np.maximum(flat - FREQUENT, 0)], 0)
            scores = token_scores(model, flat, sizes).astype(float) / np.log(10) + ending
            first = np.concatenate([[0], np.cumsum([len(inputs[i]) for i in order])[:-1]])
            sums = [np.add.reduceat(x, first) for x in (scores, base, ((rank >= 0) & met[rank]).astype(np.int64))]
            rows = batch["_row"].to_numpy()
            out = {"_row": [], "word": [], "n": []}
            for row, rare in zip(rows, unknown):
                out["_row"] += [row] * len(rare)
                out["word"] += rare
                out["n"] += rare.values()
            yield pd.DataFrame(out).assign(doc_id=None, n_tokens=0, known=0, score=0.0, base=0.0)
            yield pd.DataFrame({
                "_row": rows[order], "word": [b" %d" % r for r in rows[order]], "n": 0,
                "doc_id": batch["doc_id"].iloc[order].to_numpy(), "n_tokens": [len(inputs[i]) for i in order],
                "known": sums[2], "score": sums[0], "base": sums[1]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").withColumn("_row", F.monotonically_increasing_id()).mapInPandas(
        score, f"_row long, word binary, n long, doc_id {kind}, n_tokens long, known long, score double, base double")
    rare = F.sum(F.col("n") * F.log10((F.coalesce("count", F.lit(0)) + SMOOTHING) / bottom))
    return found.join(vocabulary.select("word", F.col("n").alias("count")), "word", "left").groupBy("_row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("known") + F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0))).alias("n_known"),
        (F.sum("base") + rare).alias("base_score"), (F.sum("score") + rare).alias("score")).drop("_row")


def language_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, under a model that learned from nine tenths of them.

    Documents whose id's CRC-32 is a multiple of 10 are held out of training.
    """
    docs = read_text_table(spark, tables_dir, "documents", "doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string")) % 10
    training = docs.where(fold != 0)
    vocabulary = materialize(training.select("text").mapInPandas(count_words, "word binary, n long")
                             .groupBy("word").agg(F.sum("n").alias("n")))
    lexicon = read_lexicon(vocabulary)
    vector = train_model(training, fold % ROUNDS, lexicon)
    return score_texts(docs, vocabulary, lexicon, vector).select(
        "doc_id", (fold == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(lexicon.total).cast("long").alias("train_tokens"), "base_score", "score")
