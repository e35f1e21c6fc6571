"""A hidden Markov language model that scores whole documents.

A state goes on to the next one and chooses the next word.  A word is as likely
as its share of the training tokens, times how much the state prefers it.  So
the hidden states learn what kind of text goes on, such as its language, while
the vocabulary may grow with the corpus.

1. Texts are read once into blocks: word numbers, and the words they stand for.
2. Baum-Welch: each step computes expected counts in every block, adds them up
   across partitions and sets the model's tables.  These steps tell words apart
   by a hash only, so that the tables' size is fixed.
3. A last step gives expected counts for each word and state.  They are added up
   over the corpus in a table of all words, and sent back to the blocks.
4. The scaled forward recursion gives each document's exact likelihood.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import stored, text_slices, utf8

cloudpickle.register_pickle_by_value(sys.modules[text_slices.__module__])
cloudpickle.register_pickle_by_value(sys.modules[__name__])

END = b"\n"  # stands for the end of a text; no word holds it
STATES = 6
CLASSES = 2048
STEPS = 2
BLOCK_BYTES = 5 << 20
# A task holds so many blocks when it writes or reads them, however large its share of the texts.
BLOCKS_AT_ONCE = 4
UNSEEN = 0.1
# Training treats each stretch of so many tokens as a sequence of its own; scoring joins them again.
STRETCH = 512
# A word's state preferences are whole numbers from 1 to LEVELS, packed into one.
LEVEL_BITS = 10
LEVELS = (1 << LEVEL_BITS) - 1
# How many tokens the corpus average counts among a word's own.
AVERAGE_TOKENS = 0.3


@dataclass
class Model:
    """start: state; move: state, next state; emit: class, state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def word_class(word: bytes) -> int:
    """The end of a text has class 0 for itself."""
    return 0 if word == END else zlib.crc32(word) % (CLASSES - 1) + 1


def _one_list(values: pa.Array) -> pa.ListArray:
    """A column of one row that holds all of ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def word_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of texts as numbers: one row per stretch of up to 5 MB of text.

    ``doc_ids``, ``held_out`` and ``lengths`` have an entry per document.
    ``tokens`` are compressed positions in ``words``, and ``classes`` and ``counts`` give
    each word's class and its number of training tokens in the block."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for part in text_slices(batches, max_bytes=BLOCK_BYTES):
            texts = [text.lower().split() for text in utf8(part.column("text"))]
            lengths = np.array([len(text) + 1 for text in texts], np.int32)
            tokens = list(chain.from_iterable(chain(text, (END,)) for text in texts))
            del texts
            number = {word: n for n, word in enumerate(dict.fromkeys(tokens))}
            found = np.fromiter(map(number.__getitem__, tokens), np.int32, len(tokens))
            learned = np.repeat(~np.array(part.column("held_out").to_pylist(), bool), lengths)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int64()),
                "doc_ids": _one_list(part.column("doc_id")),
                "held_out": _one_list(part.column("held_out")),
                "lengths": pa.array([lengths.tobytes()], pa.binary()),
                "tokens": pa.array([packed(found)], pa.binary()),
                "words": _one_list(pa.array(list(number), pa.binary()).cast(pa.string())),
                "classes": _one_list(pa.array(np.fromiter(map(word_class, number), np.int32, len(number)))),
                "counts": _one_list(pa.array(np.bincount(found[learned], minlength=len(number)))),
            })
            block += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"block long, doc_ids array<{kind}>, held_out array<boolean>, lengths binary, tokens binary, words array<string>, classes array<int>, counts array<long>"
    return docs.select("doc_id", "text", "held_out").mapInArrow(rows, schema)


def _steps(lengths: np.ndarray) -> np.ndarray:
    """How many sequences, sorted from long to short, have a token at each step."""
    return np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")


def forward(model: Model, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: np.ndarray, states: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The natural log probability of each sequence of classes, and the probability of each state at its end.

    Sequences are sorted from long to short; all take each step together.
    ``first`` has the probabilities of each one's first state.  The state
    probabilities are scaled to 1 at every step, and the scales multiply to the
    likelihood.  ``states`` receives them for each token."""
    total, end = np.zeros(len(starts)), np.empty((len(starts), len(model.start)))
    at = None
    for step, running in enumerate(_steps(lengths)):
        tokens = starts[:running] + step
        at = (first if at is None else at[:running] @ model.move) * model.emit[classes[tokens]]
        scale = at.sum(axis=1)
        at /= scale[:, None]
        total[:running] += np.log(scale)
        end[:running] = at
        if states is not None:
            states[tokens] = at
    return total, end


def log_likelihood(model: Model, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The exact natural log probability of each sequence, however long.

    Sequences are cut into stretches that take their steps together.  A stretch
    that continues another runs once from each state; then the runs are joined."""
    sequence = np.repeat(np.arange(len(lengths)), -(-lengths // STRETCH))
    part = np.arange(len(sequence)) - np.searchsorted(sequence, sequence)
    begin = starts[sequence] + part * STRETCH
    size = np.minimum(STRETCH, starts[sequence] + lengths[sequence] - begin)
    leading, later = np.flatnonzero(part == 0), np.flatnonzero(part)

    def run(stretches: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(-size[stretches], kind="stable")
        total, end = np.empty(len(stretches)), np.empty((len(stretches), len(model.start)))
        if len(order):
            total[order], end[order] = forward(model, classes, begin[stretches[order]], size[stretches[order]], first[order])
        return total, end

    total, end = run(leading, np.tile(model.start, (len(leading), 1)))
    states = len(model.start)
    scales, ends = run(np.repeat(later, states), np.tile(model.move, (len(later), 1)))
    scales, ends = scales.reshape(-1, states), ends.reshape(-1, states, states)
    for row, n in enumerate(sequence[later]):
        highest = scales[row].max()
        weight = end[n] * np.exp(scales[row] - highest)
        total[n] += highest + np.log(weight.sum())
        end[n] = weight / weight.sum() @ ends[row]
    return total


def expected_counts(model: Model, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Model:
    """Expected uses of each table entry over all sequences, sorted from long to short."""
    states = np.zeros((len(classes), len(model.start)))
    forward(model, classes, starts, lengths, np.tile(model.start, (len(starts), 1)), states)
    moves, running = np.zeros_like(model.move), _steps(lengths)
    after = np.ones((len(starts), len(model.start)))
    for step in range(lengths[0] - 2, -1, -1):
        going = running[step + 1]
        here, ahead = starts[:going] + step, after[:going] * model.emit[classes[starts[:going] + step + 1]]
        behind = ahead @ model.move.T
        moves += (states[here] / (states[here] * behind).sum(axis=1)[:, None]).T @ ahead
        after[:going] = behind / behind.sum(axis=1)[:, None]
        states[here] *= after[:going]
        states[here] /= states[here].sum(axis=1)[:, None]
    emitted = np.stack([np.bincount(classes, states[:, k], len(model.emit)) for k in range(len(model.start))], axis=1)
    return Model(states[starts].sum(axis=0), moves * model.move, emitted)


def fitted(counts: Model, shares: np.ndarray) -> Model:
    """The tables that expected counts give; ``shares`` of the classes smooth what a state never emits."""
    emit = counts.emit + 10 * shares[:, None]
    return Model((counts.start + 1) / (counts.start + 1).sum(), (counts.move + 1) / (counts.move + 1).sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def packed(tokens: np.ndarray) -> bytes:
    """32-bit numbers compressed byte by byte, the lowest bytes first: most high ones are zero."""
    return pa.compress(np.ascontiguousarray(tokens.view(np.uint8).reshape(-1, 4).T), "zstd", asbytes=True)


def _block_tokens(batch: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of a block's texts, and their tokens."""
    lengths = np.frombuffer(batch.column("lengths")[n].as_py(), np.int32)
    size = int(lengths.sum())
    planes = np.frombuffer(pa.decompress(batch.column("tokens")[n].as_buffer(), 4 * size, "zstd"), np.uint8)
    return lengths, np.ascontiguousarray(planes.reshape(4, size).T).view(np.int32).ravel()


def _training_stretches(batch: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The training tokens of a block, and where its stretches start and how long they are, from long to short."""
    lengths, tokens = _block_tokens(batch, n)
    learned = ~np.array(batch.column("held_out")[n].as_py(), bool)
    ends = np.cumsum(lengths[learned])
    cuts = np.concatenate([np.arange(end - length, end, STRETCH) for end, length in zip(ends, lengths[learned])] or [np.empty(0, int)])
    sizes = np.diff(np.append(cuts, ends[-1:]))
    order = np.argsort(-sizes, kind="stable")
    return tokens[np.repeat(learned, lengths)], cuts[order], sizes[order]


def _block_counts(blocks: DataFrame, count) -> Model:
    """Add up ``count(classes, starts, lengths)`` over the training stretches of all blocks."""
    shapes = ((STATES,), (STATES, STATES), (CLASSES, STATES))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(int(np.prod(shape)) for shape in shapes))
        for batch in batches:
            for n in range(batch.num_rows):
                tokens, starts, sizes = _training_stretches(batch, n)
                if len(tokens):
                    counts = count(batch.column("classes")[n].values.to_numpy()[tokens], starts, sizes)
                    total += np.concatenate([counts.start, counts.move.ravel(), counts.emit.ravel()])
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    values = np.zeros(sum(int(np.prod(shape)) for shape in shapes))
    for row in blocks.select("held_out", "lengths", "tokens", "classes").mapInArrow(rows, "place long, value double").groupBy("place").agg(F.sum("value")).collect():
        values[row[0]] = row[1]
    start, move, emit = np.split(values, np.cumsum([np.prod(shape) for shape in shapes])[:-1].astype(int))
    return Model(start, move.reshape(shapes[1]), emit.reshape(shapes[2]))


def class_shares(blocks: DataFrame) -> np.ndarray:
    """Each class's share of the training tokens."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES)
        for batch in batches:
            total += np.bincount(batch.column("classes").flatten().to_numpy(), batch.column("counts").flatten().to_numpy(), CLASSES)
        yield pa.RecordBatch.from_pydict({"class": np.arange(CLASSES), "tokens": total})

    tokens = np.full(CLASSES, UNSEEN)
    for row in blocks.select("classes", "counts").mapInArrow(rows, "class long, tokens double").groupBy("class").agg(F.sum("tokens")).collect():
        tokens[row[0]] += row[1]
    return tokens / tokens.sum()


def train(blocks: DataFrame, shares: np.ndarray, steps: int = STEPS) -> Model:
    """Fit the model to the training documents of ``blocks``.

    ``shares`` are those of ``class_shares``.  The first counts
    come from one state per stretch of text: the one of several fixed random
    directions in which the stretch differs most from the corpus.  Stretches of
    one language or style so start out in the same state."""
    directions = np.random.default_rng(7).standard_normal((CLASSES, STATES))

    def first(classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Model:
        counts = Model(np.zeros(STATES), np.eye(STATES), np.zeros((CLASSES, STATES)))
        weight = directions / np.sqrt(shares + 1e-6)[:, None]
        middle = shares @ weight
        for start, length in zip(starts, lengths):
            seen = classes[start : start + length]
            state = int(np.argmax(weight[seen].mean(axis=0) - middle))
            counts.start[state] += 1
            counts.move[state, state] += length
            counts.emit[:, state] += np.bincount(seen, minlength=CLASSES)
        return counts

    model = fitted(_block_counts(blocks, first), shares)
    for _ in range(steps):
        current = model
        model = fitted(_block_counts(blocks, lambda *sequences: expected_counts(current, *sequences)), shares)
    return model


def word_states(blocks: DataFrame, model: Model) -> DataFrame:
    """(word, count, state_0, ...): each word's training tokens in the corpus, and the expected number in each state."""
    names = [f"state_{k}" for k in range(STATES)]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                classes, count = (batch.column(c)[n].values.to_numpy() for c in ("classes", "counts"))
                expected = np.zeros((len(classes), STATES))
                tokens, starts, sizes = _training_stretches(batch, n)
                if len(tokens):
                    expected = expected_counts(Model(model.start, model.move, model.emit[classes]), tokens, starts, sizes).emit
                # Words that only held-out texts have need no row.
                seen = np.flatnonzero(count)
                # Rounded to eighths, which shrinks what is shuffled.
                states = {name: np.rint(8 * expected[seen, k]).astype(np.int32) for k, name in enumerate(names)}
                yield pa.RecordBatch.from_pydict({"word": batch.column("words")[n].values.take(pa.array(seen)), "count": count[seen]} | states)

    schema = "word string, count long, " + ", ".join(f"{name} int" for name in names)
    found = blocks.select("held_out", "lengths", "tokens", "words", "classes", "counts").mapInArrow(rows, schema)
    return found.groupBy("word").agg(F.sum("count").alias("count"), *((F.sum(name) / 8).alias(name) for name in names))


def with_preferences(words: DataFrame, average: list[float]) -> DataFrame:
    """(word, count, preference): how likely each state is at a word, as packed whole numbers.

    ``average`` is each state's share of all training tokens."""
    own = sum(F.col(f"state_{k}") for k in range(STATES)) + AVERAGE_TOKENS
    levels = [F.greatest(F.lit(1), F.round(LEVELS * (F.col(f"state_{k}") + AVERAGE_TOKENS * average[k]) / own)).cast("long") for k in range(STATES)]
    return words.select("word", "count", sum(F.shiftleft(level, LEVEL_BITS * k) for k, level in enumerate(levels)).alias("preference"))


def unpacked(preference: np.ndarray) -> np.ndarray:
    """(word, state): packed preferences as numbers."""
    return (preference[:, None] >> LEVEL_BITS * np.arange(STATES) & LEVELS).astype(np.float64)


def score_documents(docs: DataFrame, steps: int = STEPS) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Needs doc_id, text and a boolean ``held_out``; the model learns from the
    other documents.  Tokens are the lower-case words and one end of text.
    ``n_known`` of them occur in training.  ``base_score`` is the log10
    probability of the tokens by their training counts alone, ``score`` that of
    the text under the model.  A null text is empty, a null ``held_out`` false.
    Repeated rows and rows with a null doc_id are learned from and scored like
    others, and further columns are ignored.
    """
    named = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    blocks = stored(word_blocks(named), "word-blocks", BLOCKS_AT_ONCE)
    model = train(blocks, class_shares(blocks), steps)
    counted = stored(word_states(blocks, model), "word-states")
    sums = counted.agg(F.sum("count"), F.count("*"), *(F.sum(f"state_{k}") for k in range(STATES))).first()
    train_tokens, train_words = sums[0] or 0, sums[1]
    average = np.array([n or 0 for n in sums[2:]], float) + 1
    average /= average.sum()
    words = with_preferences(counted, average.tolist())
    every = train_tokens + UNSEEN * (train_words + 1)
    # What each state's preferences add up to over all words, so that its word probabilities add up to 1.
    level = [F.shiftright("preference", LEVEL_BITS * k).bitwiseAND(LEVELS) for k in range(STATES)]
    weighted = words.agg(*(F.sum((F.col("count") + UNSEEN) * value) for value in level)).first()
    unseen = np.maximum(1, np.rint(LEVELS * average))
    norm = (np.array([n or 0 for n in weighted], float) + UNSEEN * unseen) / every

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                lengths, found = _block_tokens(batch, n)
                known = batch.column("known")[n].values
                places, count, preference = (known.field(c).to_numpy() for c in ("place", "count", "preference"))
                counts = np.zeros(batch.column("size")[n].as_py(), np.int64)
                emit = np.tile(unseen, (len(counts), 1))
                counts[places], emit[places] = count, unpacked(preference)
                starts = np.cumsum(lengths) - lengths
                base = np.log10((counts + UNSEEN) / every)
                likelihood = log_likelihood(Model(model.start, model.move, emit / norm), found, starts, lengths) / np.log(10)
                base_score = np.add.reduceat(base[found], starts)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_ids")[n].values,
                    "held_out": batch.column("held_out")[n].values,
                    "n_tokens": lengths.astype(np.int64),
                    "n_known": np.add.reduceat((counts > 0)[found], starts, dtype=np.int64),
                    "train_tokens": np.full(len(lengths), train_tokens),
                    "base_score": base_score,
                    "score": likelihood + base_score,
                })

    # A frequent word has a row for each block; adaptive execution splits such a join.
    places = blocks.select("block", F.posexplode("words").alias("place", "word"))
    known = places.join(words, "word").groupBy("block").agg(F.collect_list(F.struct("place", "count", "preference")).alias("known"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    nothing = F.array().cast("array<struct<place:int,count:bigint,preference:bigint>>")
    return (
        blocks.select("block", "doc_ids", "held_out", "lengths", "tokens", F.size("counts").alias("size")).join(known, "block", "left")
        .select("doc_ids", "held_out", "lengths", "tokens", "size", F.coalesce("known", nothing).alias("known"))
        .mapInArrow(rows, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )
