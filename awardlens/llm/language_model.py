"""Scoring documents with a gated recurrent language model.

The model predicts a text symbol by symbol: the end of a text, a frequent word, or an ending that rarer words
share. Its softmax is factored by classes: from the state of a recurrent network it predicts the next
symbol's class, and from the same state the symbol among those of its class. A rarer word's share of its
ending comes from counts over the whole training corpus, so words of any rarity get their due, and unseen
ones a part that was held back.

Training: a first network is fitted on the driver to a bounded sample by truncated backpropagation. Every
task then continues on all training documents of its partition, and the results are averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.llm.common import lowest_hashes, read_table, stage, text_or_empty
from awardlens.llm.language import fold

# Words with a symbol of their own: at most so many, each seen often enough to learn from.
FREQUENT_WORDS = 1024
LEAST_COUNT = 20
ENDINGS = 36
# Classes of the factored softmax, each with about the same part of all tokens.
CLASSES = 32
STATE = 16
WINDOW = 24
LANES = 512
# The first fit has fewer documents, so narrower windows give it enough steps.
FIRST_LANES = 128
# Documents of the first fit on the driver.
FIRST_DOCS = 1500
# Words whose counts every task holds; the counts of rarer ones are joined.
HELD_WORDS = 100_000
# Part of a count that is held back for unseen words of the class.
HELD_BACK = 0.5
# Weights of a trained network that a task returns in one row.
ROW_WEIGHTS = 64
# Tokens of documents that a task scores or learns from at a time.
CHUNK_TOKENS = 4_000_000
# Texts whose words are split at a time.
TEXTS = 1000

# The end of a text is a token of its own; no word can be equal to it, as words hold no white space.
END = b"\n"


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts' words in UTF-8, A to Z in lower case (other letters as they are), and each word's text by place."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, owner = split.flatten().cast("binary"), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(words), 0)  # white space at either end of a text leaves an empty piece
    return words.filter(real), owner.filter(real).to_numpy()


def places(words: pa.Array, among: pa.Array) -> np.ndarray:
    """Each word's place in ``among``; the length of ``among`` for a word that it lacks."""
    return pc.fill_null(pc.index_in(words, value_set=among), len(among)).to_numpy()


def endings_of(words: pa.Array) -> pa.Array:
    """What groups rare words: the last three bytes."""
    return pc.binary_slice(words, -3)


class Symbols:
    """Symbol numbers of words: 0 is the end of a text, 1 any word whose ending is not known.

    The next numbers are those of ``endings``, which rarer words share, and the last ones those of the
    ``frequent`` words, most frequent first.
    """

    def __init__(self, frequent: Sequence[bytes], endings: Sequence[bytes]):
        self.endings = {e: i + 2 for i, e in enumerate(endings)}
        self.shared = 2 + len(endings)
        self.number = self.shared + len(frequent)
        self._known, self._ends = pa.array([END, *frequent], "binary"), pa.array(endings, "binary")

    def of(self, words: pa.Array) -> np.ndarray:
        found = places(words, self._known)
        rare = found == len(self._known)
        ends = places(endings_of(words.filter(pa.array(rare))), self._ends)
        symbols = np.where(found == 0, 0, found + self.shared - 1).astype("int32")
        symbols[rare] = np.where(ends == len(self._ends), 1, ends + 2)
        return symbols


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _log_softmax(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Natural log probability of one column in each row; overwrites ``scores``."""
    own = scores[np.arange(len(scores)), chosen]
    np.exp(scores, out=scores)
    return own - np.log(scores @ np.ones(scores.shape[1], dtype="float32"))


def _softmax_error(scores: np.ndarray, chosen: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Gradient of the weighted loss by the scores, which it overwrites."""
    np.exp(scores, out=scores)
    scores *= (weight / (scores @ np.ones(scores.shape[1], dtype="float32")))[:, None]
    scores[np.arange(len(scores)), chosen] -= weight
    return scores


@dataclass
class Network:
    """Gated recurrent units over symbols; all weights are 32-bit floats.

    ``inputs`` holds each symbol's contribution to the update, reset and candidate gates, ``memory`` that of
    the state. ``output`` and ``bias`` turn a state into the classes' scores, ``words`` and ``word_bias`` into
    those of the symbols within a class. Class c has the symbols from ``bounds[c]`` to before ``bounds[c + 1]``.
    """

    inputs: np.ndarray
    memory: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    words: np.ndarray
    word_bias: np.ndarray
    bounds: np.ndarray

    def __post_init__(self):
        self.class_of = np.repeat(np.arange(len(self.bounds) - 1, dtype="int16"), np.diff(self.bounds))

    @classmethod
    def new(cls, frequencies: np.ndarray, state: int = STATE, classes: int = CLASSES, seed: int = 0) -> Network:
        rng = np.random.default_rng(seed)
        n = len(frequencies)
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype("float32")
        share = (frequencies + 0.5) / (frequencies + 0.5).sum()
        part = ((share.cumsum() - share / 2) * classes).astype("int64")
        bounds = np.append(np.flatnonzero(np.diff(part, prepend=-1)), n)
        of_class = np.add.reduceat(share, bounds[:-1])
        within = share / np.repeat(of_class, np.diff(bounds))
        return cls(
            draw(n, 3 * state),
            draw(state, 3 * state),
            draw(state, len(of_class)),
            np.log(of_class).astype("float32"),
            draw(n, state),
            np.log(within).astype("float32"),
            bounds,
        )

    @property
    def arrays(self) -> list[np.ndarray]:
        return [self.inputs, self.memory, self.output, self.bias, self.words, self.word_bias]

    def with_arrays(self, arrays: Iterable[np.ndarray]) -> Network:
        return Network(*arrays, self.bounds)

    def run(self, before: np.ndarray, state: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each step of ``before`` (steps x lanes of symbols), and what training needs.

        States are held as units x lanes, so that every gate is one contiguous block.
        """
        size, kept = len(state), []
        states = np.empty((len(before), *state.shape), dtype="float32")
        memory = np.ascontiguousarray(self.memory.T)
        for t, symbols in enumerate(before):
            given, held = np.ascontiguousarray(self.inputs[symbols].T), memory @ state
            gates = _sigmoid(given[: 2 * size] + held[: 2 * size])
            update, reset = gates[:size], gates[size:]
            candidate = reset * held[2 * size :]
            candidate += given[2 * size :]
            np.tanh(candidate, out=candidate)
            if keep:
                kept.append((state, update, reset, candidate, held[2 * size :]))
            state = np.subtract(state, candidate, out=states[t])
            state *= update
            state += candidate
        return states, kept

    def class_scores(self, states: np.ndarray) -> np.ndarray:
        """Scores of the classes after each state; their exponentials are proportional to the probabilities.

        A state lies between -1 and 1 and weights are small, so the exponentials stay in range.
        """
        scores = states @ self.output
        scores += self.bias
        return np.clip(scores, -60, 60, out=scores)

    def by_class(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, slice]]:
        """For each class of several symbols, the places that hold one of them, and the class's symbols."""
        classes = self.class_of[symbols]
        order = np.argsort(classes, kind="stable")
        ends = np.bincount(classes, minlength=len(self.bounds) - 1).cumsum()
        for start, end, first, last in zip([0, *ends[:-1]], ends, self.bounds[:-1], self.bounds[1:]):
            if end > start and last > first + 1:
                yield order[start:end], slice(first, last)

    def word_scores(self, states: np.ndarray, symbols: slice) -> np.ndarray:
        """Scores of a class's symbols after each state, like ``class_scores``."""
        scores = states @ self.words[symbols].T
        scores += self.word_bias[symbols]
        return np.clip(scores, -60, 60, out=scores)

    def log_probability(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Natural log probability of one symbol after each state: that of its class, and its own within it."""
        found = _log_softmax(self.class_scores(states), self.class_of[symbols])
        for places, members in self.by_class(symbols):
            found[places] += _log_softmax(self.word_scores(states[places], members), symbols[places] - members.start)
        return found

    def gradients(
        self, before: np.ndarray, after: np.ndarray, mask: np.ndarray, state: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Gradients of the mean loss over one window, and the state after it."""
        states, kept = self.run(before, state, keep=True)
        flat, wanted = states.transpose(0, 2, 1).reshape(-1, len(state)), after.reshape(-1)
        weight = (mask.reshape(-1) / max(1, mask.sum())).astype("float32")
        out = [np.zeros_like(a) for a in self.arrays]
        error = _softmax_error(self.class_scores(flat), self.class_of[wanted], weight)
        out[2], out[3] = flat.T @ error, error.sum(axis=0)
        from_output = error @ self.output.T
        for places, members in self.by_class(wanted):
            here = flat[places]
            error = _softmax_error(self.word_scores(here, members), wanted[places] - members.start, weight[places])
            out[4][members], out[5][members] = error.T @ here, error.sum(axis=0)
            from_output[places] += error @ self.words[members]
        from_output = np.ascontiguousarray(from_output.reshape(*before.shape, -1).transpose(0, 2, 1))
        size, back = len(state), np.zeros_like(state)
        given = np.empty((len(before), 3 * size, before.shape[1]), dtype="float32")
        for t in range(len(before) - 1, -1, -1):
            earlier, update, reset, candidate, held = kept[t]
            back = back + from_output[t]
            d_candidate = back * (1 - update) * (1 - candidate * candidate)
            given[t, :size] = back * (earlier - candidate) * update * (1 - update)
            given[t, size : 2 * size] = d_candidate * held * reset * (1 - reset)
            given[t, 2 * size :] = d_candidate
            d_held = given[t].copy()
            d_held[2 * size :] *= reset
            out[1] += earlier @ d_held.T
            back = back * update + self.memory @ d_held
        symbols = before.reshape(-1)
        for unit in range(3 * size):
            out[0][:, unit] = np.bincount(symbols, given[:, unit].reshape(-1), len(self.inputs))
        return out, states[-1]


def lanes(documents: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents' symbols laid out one after the other in up to ``width`` lanes of about equal length.

    Returns (steps x lanes) the symbol before each token, the token's symbol, and the document's number (-1
    where a lane has ended). Before its first token a document has symbol 0, the end of another.
    """
    width = max(1, min(width, len(documents)))
    ends, places = np.zeros(width, dtype="int64"), []
    for i in sorted(range(len(documents)), key=lambda i: -len(documents[i])):
        lane = int(ends.argmin())
        places.append((i, lane, int(ends[lane])))
        ends[lane] += len(documents[i])
    after, owner = np.zeros((int(ends.max()), width), dtype="int32"), np.full((int(ends.max()), width), -1, dtype="int32")
    for i, lane, start in places:
        after[start : start + len(documents[i]), lane] = documents[i]
        owner[start : start + len(documents[i]), lane] = i
    before = np.vstack([np.zeros((1, width), dtype="int32"), after[:-1]])
    return before, after, owner


def score_documents(network: Network, documents: list[np.ndarray], width: int = LANES) -> np.ndarray:
    """Natural log probability of each document's sequence of symbols, the state carried from end to end.

    The state starts from zero in every document.
    """
    before, after, owner = lanes(documents, width)
    state = np.zeros((network.memory.shape[0], before.shape[1]), dtype="float32")
    found = np.zeros(len(documents) + 1)
    starts = np.vstack([np.ones((1, before.shape[1]), bool), owner[1:] != owner[:-1]])
    lane = np.arange(before.shape[1])
    for t in range(0, len(before), WINDOW):
        live = owner[t, lane] >= 0
        lane, state = lane[live], state[:, live]  # lanes that have ended drop out
        part = slice(t, t + WINDOW)
        window, wanted, whose = before[part, lane], after[part, lane], owner[part, lane]
        states = _run_with_starts(network, window, state, starts[part, lane])
        state = states[-1]
        used = whose >= 0
        likely = network.log_probability(states.transpose(0, 2, 1)[used], wanted[used])
        found += np.bincount(whose[used], weights=likely, minlength=len(found))
    return found[:-1]


def _run_with_starts(network: Network, before: np.ndarray, state: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """States of one window; a lane's state is cleared where a document starts."""
    states, begin = [], 0
    for t in [*np.flatnonzero(starts.any(axis=1)), len(before)]:
        if t > begin:
            states.append(network.run(before[begin:t], state)[0])
            state = states[-1][-1]
        if t < len(before):
            state = np.where(starts[t], np.float32(0), state)
        begin = t
    return np.concatenate(states)


def train(network: Network, documents: list[np.ndarray], rate: float, epochs: int = 1, width: int = LANES) -> Network:
    """The network after truncated backpropagation over the documents (Adam; windows of WINDOW steps)."""
    network = network.with_arrays(a.copy() for a in network.arrays)
    mean, square, step = [np.zeros_like(a) for a in network.arrays], [np.zeros_like(a) for a in network.arrays], 0
    before, after, owner = lanes(documents, width)
    starts = np.vstack([np.ones((1, before.shape[1]), bool), owner[1:] != owner[:-1]])
    for _ in range(epochs):
        lane = np.arange(before.shape[1])
        state = np.zeros((network.memory.shape[0], len(lane)), dtype="float32")
        for t in range(0, len(before), WINDOW):
            part = slice(t, t + WINDOW)
            live = owner[t, lane] >= 0
            lane, state = lane[live], state[:, live]  # lanes that have ended drop out
            state = np.where(starts[t, lane], np.float32(0), state)
            real = (owner[part, lane] >= 0).astype("float32")
            found, state = network.gradients(before[part, lane], after[part, lane], real, state)
            step += 1
            norm = np.sqrt(sum(float((g**2).sum()) for g in found))
            for a, g, m, s in zip(network.arrays, found, mean, square):
                g = g * min(1.0, 1.0 / (norm + 1e-9))
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                a -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return network


def _sequences(symbols: np.ndarray, owner: np.ndarray, texts: int) -> list[np.ndarray]:
    """Each text's symbols and its end."""
    flat = np.zeros(len(symbols) + texts, dtype="int32")
    flat[np.arange(len(symbols)) + owner] = symbols
    return np.split(flat, np.cumsum(np.bincount(owner, minlength=texts) + 1)[:-1])


def _numbered(symbols: Symbols, texts: pa.Array) -> list[np.ndarray]:
    words, owner = words_of(texts)
    return _sequences(symbols.of(words), owner, len(texts))


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most TEXTS at a time."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS):
            yield batch.slice(start, TEXTS)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and their numbers, added up over CHUNK_TOKENS tokens at a time."""
    held, tokens = [], 0

    def flush() -> pa.RecordBatch:
        counts = pa.chunked_array(held, "binary").value_counts()
        return pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], names=["word", "n"])

    for part in _parts(batches):
        held += [words_of(part.column(0))[0], pa.array([END] * len(part), "binary")]
        tokens += len(held[-2]) + len(part)
        if tokens >= CHUNK_TOKENS:
            yield flush()
            held, tokens = [], 0
    if held:
        yield flush()


_WEIGHTS = [f"w{i}" for i in range(ROW_WEIGHTS)]


def _continue(network: Network, symbols: Symbols, rate: float) -> callable:
    """Trains on all documents of a partition; yields the weights times the number of tokens behind them."""

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, tokens, held, held_tokens = network, 0, [], 0
        for part in _parts(batches):
            documents = _numbered(symbols, part.column(0))
            held += documents
            held_tokens += sum(map(len, documents))
            if held_tokens >= CHUNK_TOKENS:
                own, tokens, held, held_tokens = train(own, held, rate), tokens + held_tokens, [], 0
        if held:
            own, tokens = train(own, held, rate), tokens + held_tokens
        if tokens:
            flat = np.concatenate([a.ravel() for a in own.arrays]).astype("float64") * tokens
            rows = np.pad(flat, (0, -len(flat) % ROW_WEIGHTS)).reshape(-1, ROW_WEIGHTS)
            columns = [pa.array(range(len(rows)), "int32"), pa.array([tokens] * len(rows), "int64"), *map(pa.array, rows.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, names=["place", "tokens", *_WEIGHTS])

    return learn


def train_on_all(texts: DataFrame, network: Network, symbols: Symbols, rate: float) -> Network:
    """The mean, by tokens, of the networks that every partition of ``texts`` trains from ``network``."""
    schema = ", ".join(["place int", "tokens long", *(f"{w} double" for w in _WEIGHTS)])
    learnt = texts.mapInArrow(_continue(network, symbols, rate), schema)
    mean = learnt.groupBy("place").agg(*((F.sum(w) / F.sum("tokens")).alias(w) for w in _WEIGHTS)).toPandas()
    flat, arrays = mean.sort_values("place")[_WEIGHTS].to_numpy("float32").ravel(), []
    for a in network.arrays:
        arrays.append(flat[: a.size].reshape(a.shape))
        flat = flat[a.size :]
    return network.with_arrays(arrays)


@dataclass
class LanguageModel:
    """The trained network with its symbols and the counts of the training corpus.

    ``words`` is the stored table of word, count ``n`` and ``symbol``; ``tokens`` and ``types`` are its
    totals, and ``symbol_tokens`` and ``symbol_types`` those of each symbol.
    """

    network: Network
    symbols: Symbols
    words: DataFrame
    tokens: int
    types: int
    symbol_tokens: np.ndarray
    symbol_types: np.ndarray


def fit_language_model(docs: DataFrame, text_column: str = "text") -> LanguageModel:
    """Learn from all texts of ``docs``; a NULL text counts as empty.

    Without any document, every symbol is as likely as any other.
    """
    texts = docs.select(text_or_empty(text_column).alias("text"))
    counts = stage(texts.mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    often = counts.where((F.col("word") != F.lit(bytearray(END))) & (F.col("n") >= LEAST_COUNT))
    top = often.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
    frequent = [bytes(r["word"]) for r in top.collect()]

    def number(symbols: Symbols) -> callable:
        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = pa.array(symbols.of(batch.column(0)))
                yield pa.RecordBatch.from_arrays([*batch.columns, found], names=["word", "n", "symbol"])

        return find

    numbered = "word binary, n long, symbol int"
    rare = counts.mapInArrow(number(Symbols(frequent, [])), numbered).where("symbol = 1")
    endings = rare.groupBy(_last_bytes().alias("_end")).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "_end").limit(ENDINGS)
    symbols = Symbols(frequent, [bytes(r["_end"]) for r in endings.collect()])
    words = stage(counts.mapInArrow(number(symbols), numbered), "word-symbols")
    symbol_tokens, symbol_types = np.zeros(symbols.number), np.zeros(symbols.number)
    for r in words.groupBy("symbol").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        symbol_tokens[r["symbol"]], symbol_types[r["symbol"]] = r["n"], r["v"]
    network = Network.new(symbol_tokens)
    if symbol_tokens.sum():
        first = lowest_hashes(texts, "text", FIRST_DOCS, int(symbol_tokens[0])).collect()
        first = _numbered(symbols, pa.array([r["text"] for r in first], "string"))
        network = train_on_all(texts, train(network, first, 0.01, epochs=3, width=FIRST_LANES), symbols, 0.002)
    tokens, types = int(symbol_tokens.sum()), int(symbol_types.sum())
    return LanguageModel(network, symbols, words, tokens, types, symbol_tokens, symbol_types)


def _last_bytes() -> Column:
    """``endings_of`` the column ``word``."""
    return F.expr("substring(word, greatest(1, length(word) - 2), 3)")


_SCORED = "_row long, word binary, _times long, n_tokens long, n_known long, base_score double, score double"


@dataclass
class HeldWords:
    """What a task knows of the most frequent words, and of the end of a text (in the last place).

    ``bases`` and ``shares`` are the parts that a word adds to the base score and, by its share of its symbol,
    to the score. ``known`` tells whether the training corpus has it.
    """

    words: pa.Array
    symbols: np.ndarray
    bases: np.ndarray
    shares: np.ndarray
    known: np.ndarray


def _score(network: Network, symbols: Symbols, held: HeldWords) -> callable:
    """For each document, a row with what is known in the task, and a row for each rarer word with its number."""
    schema = pa.schema(
        [("_row", "int64"), ("word", "binary"), ("_times", "int64"), ("n_tokens", "int64"), ("n_known", "int64")]
        + [("base_score", "float64"), ("score", "float64")]
    )

    def rows_of(*columns: object) -> pa.RecordBatch:
        found = [pa.array(c, f.type) for c, f in zip(columns, schema)]
        found += [pa.nulls(len(found[0]), f.type) for f in list(schema)[len(found) :]]
        return pa.RecordBatch.from_arrays(found, schema=schema)

    def flush(documents: list[np.ndarray], facts: list[np.ndarray]) -> pa.RecordBatch:
        rows, known, bases, shares = (np.concatenate(f) for f in zip(*facts))
        scores = shares + score_documents(network, documents) / np.log(10)
        return rows_of(rows, [b"\n%d" % r for r in rows], np.zeros(len(rows)), [len(d) for d in documents], known, bases, scores)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, facts, tokens = [], [], 0
        for part in _parts(batches):
            rows, number = part.column(0).to_numpy(), len(part)
            words, owner = words_of(part.column(1))
            found = places(words, held.words)
            rare = found == len(held.words)
            rare_words, rare_owner = words.filter(pa.array(rare)), owner[rare]
            numbers = held.symbols[found]
            numbers[rare] = symbols.of(rare_words)
            documents += _sequences(numbers, owner, number)
            tokens += len(words) + number
            # A rarer word adds nothing here; every text has one end.
            sums = [
                np.bincount(owner, np.where(rare, 0, values[found]), number) + values[-1]
                for values in (held.known, held.bases, held.shares)
            ]
            facts.append((rows, *sums))
            if len(rare_words):
                coded = rare_words.dictionary_encode()
                distinct = len(coded.dictionary)
                pairs, times = np.unique(rare_owner.astype("int64") * distinct + coded.indices.to_numpy(), return_counts=True)
                yield rows_of(rows[pairs // distinct], coded.dictionary.take(pa.array(pairs % distinct)), times)
            if tokens >= CHUNK_TOKENS:
                yield flush(documents, facts)
                documents, facts, tokens = [], [], 0
        if documents:
            yield flush(documents, facts)

    return score


def score_texts(docs: DataFrame, model: LanguageModel, row: Column, text_column: str = "text") -> DataFrame:
    """One row per value of ``row``: ``_row``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``row`` is a whole number that tells the documents apart. ``score`` is the model's log10 probability of
    the whole text and its end, ``base_score`` that of single-word counts (each plus a half). ``n_known``
    counts the tokens that the training corpus has. A NULL text counts as empty; an empty table gives no rows.
    """
    tokens, types, shared = model.tokens, model.types, model.symbols.shared
    symbol_tokens = model.symbol_tokens
    total = np.log10(tokens + 0.5 * (types + 1))

    top = model.words.where(F.col("word") != F.lit(bytearray(END))).orderBy(F.desc("n"), "word").limit(HELD_WORDS).toPandas()
    counts = np.append(top["n"].to_numpy("float64"), symbol_tokens[0])
    numbers = np.append(top["symbol"].to_numpy("int32"), np.int32(0))
    known = counts > 0
    held = HeldWords(
        pa.array([bytes(w) for w in top["word"]], "binary"),
        numbers,
        np.log10(counts + 0.5) - total,
        np.log10(np.where(known, (counts - HELD_BACK) / np.maximum(1, symbol_tokens[numbers]), 1)),
        known.astype("int64"),
    )
    texts = docs.select(row.cast("long").alias("_row"), text_or_empty(text_column).alias("_text"))
    scored = texts.mapInArrow(_score(model.network, model.symbols, held), _SCORED)

    # A rare word has its share of its ending's count, a frequent one its symbol to itself. Unseen words of a
    # symbol have what is held back of its words.
    of_ending = list(zip(symbol_tokens[:shared].tolist(), model.symbol_types[:shared].tolist()))
    unseen = [float(np.log10(HELD_BACK * v / n)) if n else 0.0 for n, v in of_ending]
    sizes = F.array(*(F.lit(float(max(1, n))) for n, _ in of_ending))
    size = F.when(F.col("symbol") < shared, F.get(sizes, F.col("symbol"))).otherwise(F.col("n"))
    symbol = F.lit(1)
    if model.symbols.endings:
        ends = F.create_map(*(F.lit(x) for e, i in model.symbols.endings.items() for x in (bytearray(e), i)))
        symbol = F.coalesce(ends[_last_bytes()], symbol)
    times = F.col("_times")
    share = F.when(F.col("n").isNotNull(), F.log10((F.col("n") - HELD_BACK) / size)).otherwise(
        F.get(F.array(*map(F.lit, unseen)), symbol)
    )
    joined = scored.join(model.words, "word", "left").select(
        "_row",
        F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"),
        F.coalesce("n_known", F.when(F.col("n").isNotNull(), times), F.lit(0)).alias("n_known"),
        F.coalesce("base_score", times * (F.log10(F.coalesce("n", F.lit(0)) + 0.5) - float(total))).alias("base_score"),
        F.coalesce("score", times * share).alias("score"),
    )
    return joined.groupBy("_row").agg(*(F.sum(c).alias(c) for c in joined.columns[1:]))


def run_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every stored document; a fifth of them is held out from learning.

    Rows that repeat a ``doc_id``, or have none, are documents of their own.
    """
    held_out = F.coalesce(fold("doc_id", 5) == 1, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    docs = stage(docs.withColumn("_row", F.monotonically_increasing_id()), "scored-documents")
    model = fit_language_model(docs.where("NOT held_out"))
    scores = score_texts(docs, model, F.col("_row"))
    return docs.select("_row", "doc_id", "held_out").join(scores, "_row").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
